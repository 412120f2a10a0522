"""Parse list cells such as `['Ana Qel, Jr.', "Bo O'Vex"]`, which the catalogue uses for authors and categories.

There are three parsing rules. `literal` parses correctly; the other two exist to reproduce results from
less accurate tools.

| Rule      | `["O'Vex", 'Ana Qel']` gives  |
| --------- | ----------------------------- |
| `literal` | `O'Vex` and `Ana Qel`         |
| `toggle`  | one name, `OVex, Ana Qel`     |
| `split`   | one name, `"O'Vex", 'Ana Qel` |

The two main expressions take hundreds of JVM calls to build, so they are cached by column name.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    conv,
    decode,
    format_string,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    translate,
    trim,
    unhex,
    when,
)

from quillgauge.functions.basics import ColumnOrName, as_column, let, matches
from quillgauge.functions.text import squeeze, strip, tidy

LIST_RULES = ("literal", "toggle", "split")

_HEX = "[0-9a-fA-F]"
_HEX_ESCAPE = rf"\\(?:x{_HEX}{{2}}|u{_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}})"
_OCTAL_ESCAPE = r"\\[0-7]{1,3}"
_ESCAPE = rf"{_HEX_ESCAPE}|{_OCTAL_ESCAPE}|\\[^xuU]"
_QUOTED = rf"""(?:'(?:[^'\\]+|{_ESCAPE})*+'|"(?:[^"\\]+|{_ESCAPE})*+")"""
_WELL_FORMED = rf"\A\[ ?(?:{_QUOTED} ?(?:, ?|(?=\])))*+\]\z"
# Fast path: most cells hold single-quoted ASCII names with no escapes or extra whitespace, and can be split directly.
_PLAIN_WORD = r"[!-&(-\[\]-~]+"
_PLAIN_LIST = rf"\A\['{_PLAIN_WORD}(?:(?: |', '){_PLAIN_WORD})*+'\]\z"
_UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"

# Translation table from the character after a backslash to its unescaped value.
_ESCAPE_LETTERS = "\\'\"abfnrtv"
_ESCAPED_CHARACTERS = "\\'\"\a\b\f\n\r\t\v"


def is_list(cell: ColumnOrName) -> Column:
    """Return whether the cell contains both `[` and `]`. Any other cell is treated as having no items."""
    return as_column(cell).contains("[") & as_column(cell).contains("]")


@cache
def list_names(cell: str, rule: str = "literal") -> Column:
    """Parse a raw or cleaned cell into its non-empty names, preserving order and duplicates. Never returns null."""
    if rule == "literal":
        fast_path = split(substring(cell, 3, length(cell) - 4), "', '")
        parsed = transform(let(squeeze(cell), _items), lambda item: squeeze(item))
        names = when(col(cell).rlike(_PLAIN_LIST), fast_path).otherwise(parsed)
    elif rule == "toggle":
        names = _split_outside_quotes(repair_list(cell))
    elif rule == "split":
        names = split_list_items(repair_list(cell))
    else:
        raise ValueError(
            f"Unknown list rule {rule!r}; choose from {', '.join(LIST_RULES)}"
        )
    return coalesce(array_remove(names, ""), array())


@cache
def repair_list(cell: str) -> Column:
    """Normalize the whitespace and quoting of a list cell: `[A, B]` becomes `['A', 'B']`."""

    def format_list(tidied: Column) -> Column:
        items = array_join(transform(_items(tidied), _quote), ", ")
        return coalesce(concat(lit("["), items, lit("]")), tidied)

    return when(col(cell).rlike(_PLAIN_LIST), col(cell)).otherwise(
        let(tidy(cell), format_list)
    )


def split_list_items(cell: ColumnOrName) -> Column:
    """Split the cell on the literal delimiter `','`. A list with spaces after its commas remains a single item."""
    return transform(split(strip(cell, "[]'"), "','"), lambda piece: strip(piece, "' "))


def _split_outside_quotes(cell: Column) -> Column:
    """Split the bracketed text on commas that follow an even number of single quotes, then remove all quotes."""
    body = regexp_extract(cell, r"(?s)\A[^\[]*+\[(.*)\]", 1)
    pieces = matches(body, r"(?:[^,']+|'[^']*'?)++")
    return transform(pieces, lambda piece: trim(translate(piece, "'\"", "")))


def _items(tidied: Column) -> Column:
    """Parse a list's items, falling back to a comma split if it is malformed. Return null for non-lists."""
    parsed_items = transform(matches(tidied, _QUOTED), _unquote)
    fallback_items = transform(
        split(strip(tidied, "[]"), ","), lambda piece: strip(trim(piece), "'\"")
    )
    return when(tidied.rlike(_WELL_FORMED), parsed_items).when(
        is_list(tidied), fallback_items
    )


def _unquote(quoted: Column) -> Column:
    body = substring(quoted, 2, length(quoted) - 2)
    decoded = array_join(transform(matches(body, rf"[^\\]+|{_ESCAPE}"), _unescape), "")
    return when(quoted.contains("\\"), decoded).otherwise(body)


def _unescape(piece: Column) -> Column:
    """Decode an escape sequence. Plain text and unknown escapes are returned unchanged."""
    escape_body = substr(piece, lit(2))
    return (
        when(~piece.startswith("\\"), piece)
        .when(piece.rlike(_HEX_ESCAPE), _decode_code_point(substr(piece, lit(3))))
        .when(piece.rlike(_OCTAL_ESCAPE), _decode_code_point(conv(escape_body, 8, 16)))
        .when(
            lit(_ESCAPE_LETTERS).contains(escape_body),
            translate(escape_body, _ESCAPE_LETTERS, _ESCAPED_CHARACTERS),
        )
        .otherwise(piece)
    )


def _decode_code_point(hex_digits: Column) -> Column:
    """Convert a hex code point to its character. Surrogates, which UTF-8 cannot encode, become U+FFFD."""
    code_point = regexp_replace(
        lpad(hex_digits, 8, "0"), r"(?i)\A0000d[89a-f]..", "0000fffd"
    )
    return decode(unhex(concat(lit("0000feff"), code_point)), "UTF-32")


def _quote(item: Column) -> Column:
    """Format an item as a Python string literal, as `repr` does."""
    backslash_escaped = replace(item, lit("\\"), lit("\\\\"))
    unprintable_escaped = array_join(
        transform(matches(backslash_escaped, "(?s)."), _escape), ""
    )
    body = when(item.rlike(_UNPRINTABLE), unprintable_escaped).otherwise(
        backslash_escaped
    )
    return when(
        item.contains("'") & ~item.contains('"'), concat(lit('"'), body, lit('"'))
    ).otherwise(concat(lit("'"), replace(body, lit("'"), lit("\\'")), lit("'")))


def _escape(character: Column) -> Column:
    code_point = F.ascii(character)
    return (
        when(~character.rlike(_UNPRINTABLE), character)
        .when(
            character.isin(*"\t\n\r"),
            concat(lit("\\"), translate(character, "\t\n\r", "tnr")),
        )
        .when(code_point <= 0xFF, format_string("\\x%02x", code_point))
        .when(code_point <= 0xFFFF, format_string("\\u%04x", code_point))
        .otherwise(format_string("\\U%08x", code_point))
    )
