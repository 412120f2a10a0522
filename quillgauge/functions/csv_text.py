"""Column expressions that parse raw CSV text into records and fields.

Spark's CSV reader requires the same encoding and header for all files, and does not expose a record's field
count. Source files vary in all three, so they are parsed with regular expressions instead.

Fields are comma-delimited and records end with LF or CRLF. A field that starts with a double quote may contain
commas, line breaks and doubled quotes. Quotes elsewhere are treated literally, as are backslashes.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    is_valid_utf8,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    substr,
    substring,
    transform,
    when,
)

from quillgauge.functions.basics import ColumnOrName, as_column, let, matches

UTF_8, LATIN_1 = "utf-8", "latin-1"
_BYTE_ORDER_MARK = "\ufeff"

# Repeated groups use possessive quantifiers, which Java matches iteratively, avoiding stack overflow on long fields.
_QUOTED_TEXT = r'(?>[^"]*)(?:""[^"]*)*+'
_FIELD = rf'(?>(?:"{_QUOTED_TEXT}"?)?[^,\n]*)'
_RECORD = rf"\G(?:\r?\n)*+(?!\r?\z)({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AND_COMMA = rf"\G({_FIELD}),"
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'


def encoding_name(is_utf8: ColumnOrName) -> Column:
    return when(as_column(is_utf8), UTF_8).otherwise(LATIN_1)


def is_utf8(raw: ColumnOrName) -> Column:
    return is_valid_utf8(as_column(raw).cast("string"))


def decode(raw: ColumnOrName, encoding: ColumnOrName) -> Column:
    raw = as_column(raw)
    return when(as_column(encoding) == UTF_8, raw.cast("string")).otherwise(
        F.decode(raw, "ISO-8859-1")
    )


@cache
def decode_file(raw: str, encoding: str) -> Column:
    """Decode file contents and strip any leading byte-order mark."""
    text = decode(raw, encoding)
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def records(text: ColumnOrName) -> Column:
    """Split file contents into unparsed records, starting with the header and skipping empty lines."""
    return matches(text, _RECORD, 1)


@cache
def header(text: str) -> Column:
    """Parse the first record's fields without scanning the rest. Return an empty array if there are no records."""
    first_row = regexp_extract(text, _RECORD, 1)
    return let(
        first_row,
        lambda row: when(row != "", fields(strip_carriage_return(row))).otherwise(
            array()
        ),
    )


def strip_carriage_return(record: ColumnOrName) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    record = as_column(record)
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def fields(record: ColumnOrName) -> Column:
    """Split a record into fields and unquote them. A final field with an unclosed quote is omitted."""

    def unquote(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
            field
        )

    return transform(matches(concat(record, lit(",")), _FIELD_AND_COMMA, 1), unquote)


def ends_inside_quotes(line: ColumnOrName, starts_inside_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field, given whether it starts inside one."""
    return concat(lit('"' if starts_inside_quotes else ""), line).rlike(_UNCLOSED_QUOTE)
