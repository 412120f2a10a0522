"""Validate, count and clean the records of delivered CSV files."""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    arrays_overlap,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from quillgauge.functions.basics import literal_array
from quillgauge.functions.lists import list_names
from quillgauge.functions.text import has_text, tidy, to_number, to_whole_number
from quillgauge.operators.cleaning import RULES, clean
from quillgauge.operators.relational import skew_join
from quillgauge.sources.delivery import (
    Delivery,
    cell,
    record_error,
    is_accepted_record,
    is_record,
    missing_columns,
    padded_fields,
    header_index,
    required_columns,
)
from quillgauge.sources.schemas import (
    DATASETS,
    HEADER_NAMES,
    REQUIRED_COLUMNS,
    header_name,
)
from quillgauge.sources.storage import materialize

# The columns of the three datasets that cleaning rules or analyses refer to.
CORE_COLUMNS = (
    "title",
    "review_score",
    "review_text",
    "authors",
    "categories",
    "author_name",
    "about",
)
# Column limit across the datasets' merged headers. A file with columns left out is also written with its own header.
MAX_COLUMNS = 2_000


def clean_records(
    delivery: Delivery, columns: tuple[str, ...] = CORE_COLUMNS
) -> DataFrame:
    """Clean the accepted records of all files, returning `file_id`, `record_no`, `dataset` and the given columns."""
    return clean(delivery.table(columns), ChainMap({"dataset": col}, *RULES.values()))


def get_usable_records(delivery: Delivery, dataset: str) -> DataFrame:
    """Return a dataset's cleaned required columns from the files that contain all of them."""
    return clean_records(delivery.of(dataset).accepted(), REQUIRED_COLUMNS[dataset])


def collect_header_names(delivery: Delivery) -> dict[str, list[str]]:
    """Merge each known dataset's file headers, ordering names by average position and appending missing required ones.

    If there are more than `MAX_COLUMNS` names, core columns take priority, then those from usable files, then the most
    frequent. A file that exceeds the limit on its own contributes only its core columns, to avoid widening every other
    file's records.
    """
    core_files = delivery.of(*DATASETS).files.where(has_core_column())
    is_usable = (size(missing_columns()) == 0).alias("is_usable")
    is_core = array_contains(_core_header_names(), col("name"))
    positions = core_files.select(
        "dataset", "header", is_usable, posexplode("header").alias("position", "name")
    )
    positions = positions.where(is_core | (size("header") <= MAX_COLUMNS))
    header_stats = positions.groupBy("dataset", "name").agg(
        avg("position").alias("position"),
        count_if("is_usable").alias("n_usable"),
        count("*").alias("n"),
    )
    priority_order = [
        is_core.desc(),
        desc("n_usable"),
        desc("n"),
        "position",
        "dataset",
        "name",
    ]
    top_headers = header_stats.orderBy(*priority_order).take(MAX_COLUMNS)
    names_by_dataset: dict[str, list[str]] = {
        dataset: [] for dataset in REQUIRED_COLUMNS
    }
    for row in sorted(top_headers, key=lambda row: (row.position, row.name)):
        names_by_dataset[row.dataset].append(row.name)
    return {
        dataset: list(
            dict.fromkeys([*names_by_dataset[dataset], *map(header_name, required)])
        )
        for dataset, required in REQUIRED_COLUMNS.items()
    }


def has_core_column() -> Column:
    """Check whether a file's first record contains any core column name."""
    return arrays_overlap("header", _core_header_names())


def has_unmapped_columns(headers: list[str]) -> Column:
    """Check whether a file has a column that `clean_dataset` would omit, given these header names."""
    n_mapped = when(
        has_core_column(), size(array_intersect("header", literal_array(headers)))
    ).otherwise(0)
    return n_mapped < size("header")


def clean_dataset(delivery: Delivery, dataset: str, headers: list[str]) -> DataFrame:
    """Clean a dataset's accepted records, with one column per header name. Files with no core column are skipped."""
    column_names = _disambiguate_column_names(headers)
    records = delivery.of(dataset).kept_records().where(has_core_column())
    projected = records.select(
        *(cell(name).alias(column_names[name]) for name in headers)
    )
    return clean(
        projected,
        {header_name(column): rule for column, rule in RULES[dataset].items()},
    )


def clean_lines(delivery: Delivery, dataset: str) -> DataFrame:
    """Serialize each file of a dataset as cleaned, fully quoted CSV lines, with no column limit.

    Returns `file_id`, `record_no` and `line`. The header is line 0.
    """

    def clean_field(value: Column, position: Column) -> Column:
        result = tidy(value)
        for column in rules:
            result = when(
                position == header_index(header_name(column)), col(column)
            ).otherwise(result)
        return result

    def quote_field(value: Column) -> Column:
        return concat_ws("", lit('"'), replace(value, lit('"'), lit('""')), lit('"'))

    rules = RULES[dataset]
    df = delivery.of(dataset).rows.where(~is_record() | is_accepted_record())
    df = df.withColumns({column: cell(header_name(column)) for column in rules})
    df = df.withColumns(
        {column: rule(column).cast("string") for column, rule in rules.items()}
    )
    headers = transform("header", lambda name: regexp_replace(name, r"[\r\n]+", " "))
    values = when(is_record(), transform(padded_fields(), clean_field)).otherwise(
        headers
    )
    return df.select(
        "file_id",
        "record_no",
        array_join(transform(values, quote_field), ",").alias("line"),
    )


def validate_files(delivery: Delivery) -> DataFrame:
    """Report each file's encoding, required column positions, missing columns, and whether it is accepted."""
    return delivery.files.select(
        "file_id",
        "dataset",
        "file_name",
        "encoding",
        size("header").alias("n_columns"),
        transform(required_columns(), lambda name: header_index(name)).alias(
            "positions"
        ),
        missing_columns().alias("missing"),
    ).withColumn("accepted", size("missing") == 0)


def find_bad_records(delivery: Delivery) -> DataFrame:
    """Return the records that have the wrong field count or repeat the header, with the `reason` and raw text."""
    return delivery.records.select(
        "file_id",
        "file_name",
        "record_no",
        record_error().alias("reason"),
        size("fields").alias("n_fields"),
        size("header").alias("n_expected"),
        is_accepted_record().alias("kept"),
        "record",
    ).where(col("reason").isNotNull())


def record_counts(delivery: Delivery, has_header: bool = True) -> DataFrame:
    """Count files and records per dataset. Multi-line records count once, and malformed records are included."""
    return delivery.rows.groupBy("dataset").agg(
        count_if(~is_record()).alias("n_files"),
        count_if(_is_counted(has_header)).alias("n_records"),
    )


def file_record_counts(delivery: Delivery, has_header: bool = True) -> DataFrame:
    """Count the delivered and accepted records per file. With no header to validate against, all are accepted."""
    is_counted = _is_counted(has_header)
    return delivery.rows.groupBy("file_id", "file_name").agg(
        count_if(is_counted).alias("n_records"),
        count_if(is_accepted_record() if has_header else is_counted).alias("n_kept"),
    )


def count_record_outcomes(delivery: Delivery) -> DataFrame:
    """Count records and files per dataset and outcome: `used` in the main report, or the reason for exclusion.

    Records are pre-aggregated by file, title and name before any join, so no review text is shuffled.
    """
    dataset, title = col("dataset"), col("title")
    rejection_reason = (
        when(~dataset.isin(*DATASETS), "unassigned_file")
        .when(size(missing_columns()) > 0, "refused_file")
        .when(~is_accepted_record(), record_error())
    )
    columns = (
        cell(header_name(name)).alias(name)
        for name in ("title", "review_text", "authors", "author_name")
    )
    records = delivery.records.select(
        "file_id", "dataset", rejection_reason.alias("unusable"), *columns
    )
    cleaned = clean(records, ChainMap({"dataset": col}, *RULES.values()))
    derived_keys = [
        col("review_text").isNotNull().alias("has_text"),
        list_names("authors").alias("names"),
    ]
    counts = materialize(
        cleaned.groupBy(
            "file_id", "dataset", "unusable", "title", "author_name", *derived_keys
        ).count()
    )

    is_review = dataset == "reviews"
    is_book = dataset == "books"
    has_author = size("names") > 0
    usable = counts.where(col("unusable").isNull())
    title_flags = usable.groupBy("title").agg(
        bool_or(is_book).alias("is_listed"),
        bool_or(is_book & has_author).alias("is_credited"),
        bool_or(is_review & col("has_text")).alias("is_reviewed"),
    )
    authors = usable.where(is_book).select(
        explode("names").alias("author_name"), lit(True).alias("is_author")
    )
    joined = skew_join(
        skew_join(counts, title_flags, "title", "left"),
        authors.distinct(),
        "author_name",
        "left",
    )
    review_reason = (
        when(title.isNull(), "no_title")
        .when(~col("has_text"), "no_text")
        .when(~col("is_listed"), "no_book")
        .when(~col("is_credited"), "no_author")
    )
    book_reason = (
        when(~has_author, "no_author")
        .when(title.isNull(), "no_title")
        .when(~col("is_reviewed"), "unreviewed")
    )
    profile_reason = when(col("author_name").isNull(), "no_name").when(
        col("is_author").isNull(), "unmatched"
    )
    unmatched_reason = (
        when(is_review, review_reason)
        .when(is_book, book_reason)
        .otherwise(profile_reason)
    )
    return joined.groupBy(
        "dataset", coalesce("unusable", unmatched_reason, lit("used")).alias("outcome")
    ).agg(F.sum("count").alias("n_records"), count_distinct("file_id").alias("n_files"))


def infer_column_types(delivery: Delivery) -> DataFrame:
    """Infer bigint, double or string for each dataset and header name, using all accepted records."""
    column_name = explode(array_distinct("header")).alias("column_name")
    # Include header rows with a null value so that the columns of files without records still appear.
    exploded = delivery.rows.where(~is_record() | is_accepted_record()).select(
        "dataset", "record_no", "header", "fields", column_name
    )
    value = when(is_record(), coalesce(cell(col("column_name")), lit("")))
    counts = (
        exploded.withColumn("value", value)
        .groupBy("dataset", "column_name")
        .agg(
            count_if(has_text("value")).alias("n_values"),
            count_if(~has_text("value")).alias("n_missing"),
            count(to_number("value")).alias("n_numbers"),
            count(to_whole_number("value")).alias("n_whole"),
        )
    )
    inferred_type = (
        when(col("n_values") == 0, "string")
        .when(col("n_whole") == col("n_values"), "bigint")
        .when(col("n_numbers") == col("n_values"), "double")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type).drop("n_whole")


def _is_counted(has_header: bool) -> Column:
    return is_record() if has_header else size("header") > 0


def _core_header_names() -> Column:
    return literal_array(map(header_name, CORE_COLUMNS))


def _disambiguate_column_names(headers: list[str]) -> dict[str, str]:
    """Map headers to column names that are unique under Spark's case-insensitive resolution.

    For example, if `Title` is present, an extra `title` becomes `title_2`.
    """
    known_headers = {
        *HEADER_NAMES.values(),
        *(header_name(column) for rules in RULES.values() for column in rules),
    }
    used_names = {"", *(name.lower() for name in known_headers if name in headers)}
    column_names = {name: name for name in headers if name in known_headers}
    for name in headers:
        if name not in known_headers:
            candidates = [
                name,
                *(f"{name}_{suffix}" for suffix in range(2, len(headers) + 3)),
            ]
            column_names[name] = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(column_names[name].lower())
    return column_names
