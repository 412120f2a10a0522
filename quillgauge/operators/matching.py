"""Match authors to profiles. An author is *matched* if a normalized profile name equals theirs exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    struct,
)

from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.functions.lists import split_list_items
from quillgauge.functions.scores import LABELS, percentage
from quillgauge.functions.text import has_text, squeeze, strip
from quillgauge.operators.authors import classify_authors
from quillgauge.operators.relational import require_columns

ALL_LABELS = "all"


def named_profiles(profiles: DataFrame) -> DataFrame:
    """Return the profiles with a non-blank `author_name`, normalizing its whitespace."""
    require_columns(profiles, ["author_name"], "The profile table")
    return profiles.where(has_text("author_name")).withColumn(
        "author_name", squeeze("author_name")
    )


def profile_names(profiles: DataFrame, column: str = "author_name") -> DataFrame:
    """Return the distinct whitespace-normalized profile names."""
    return named_profiles(profiles).select(col("author_name").alias(column)).distinct()


def match_authors(authors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Filter to authors with a profile, without duplicating rows when several profiles share a name."""
    return authors.join(profile_names(profiles, "author"), "author", "left_semi")


def with_match_flag(
    authors: DataFrame, profiles: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the `matched` flag. A `full` join also keeps profile names that match no author."""
    names = profile_names(profiles, "author").withColumn("matched", lit(True))
    return authors.join(names, "author", how).fillna({"matched": False})


def match_count_aggregates(
    labels: Sequence[str], row_filter: Column | None = None, *tags: Column
) -> list[Column]:
    """Build one aggregate per label (or `all`): a struct of the tags, `label`, `n_authors` and `n_matched`.

    A report built from these has a row for each label, even if no author has that label.
    """

    def build_aggregate(label: str) -> Column:
        condition = (
            col("label").isNotNull() if label == ALL_LABELS else col("label") == label
        )
        condition = condition if row_filter is None else condition & row_filter
        return struct(
            *tags,
            lit(label).alias("label"),
            count_if(condition).alias("n_authors"),
            count_if(condition & col("matched")).alias("n_matched"),
        )

    return [build_aggregate(label) for label in labels]


def with_match_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn("match_pct", percentage("n_matched", "n_authors"))


def match_summary(labelled_authors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Report author counts, match counts and match rates per label and overall, plus the profile name count."""
    return summarize_matches(with_match_flag(labelled_authors, profiles, "full"))


def summarize_matches(flagged_authors: DataFrame) -> DataFrame:
    """Compute `match_summary` from the full outer join produced by `with_match_flag`."""
    memberships = flagged_authors.withColumns(
        {label: col("label") == label for label in LABELS}
    )
    return summarize_match_totals(memberships.agg(*match_total_aggregates()))


def build_name_memberships(
    labelled_authors: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per `author` or profile name, with a flag per label and `matched` if it has a profile.

    Both inputs share one aggregation, which needs no sort and deduplicates names map-side before the only shuffle.
    """
    profile_rows = named_profiles(profiles).select("author_name", lit("matched"))
    flags = (
        F.expr(f"bool_or(label = '{flag}') AS {flag}") for flag in (*LABELS, "matched")
    )
    return (
        labelled_authors.select("author", "label")
        .union(profile_rows)
        .groupBy("author")
        .agg(*flags)
    )


def get_matched_labels(memberships: DataFrame) -> DataFrame:
    """Unpivot the matched rows from `build_name_memberships` into `author` and `label` pairs."""
    label_exprs = ", ".join(
        f"IF({label} AND matched, '{label}', NULL)" for label in LABELS
    )
    return memberships.selectExpr(
        "author", f"stack({len(LABELS)}, {label_exprs}) AS label"
    ).where("label IS NOT NULL")


def match_total_aggregates() -> list[Column]:
    """Build the count aggregates for `match_summary`, to apply to the output of `build_name_memberships`."""
    predicates = {label: label for label in LABELS} | {
        ALL_LABELS: f"({' OR '.join(LABELS)})"
    }
    metrics = {f"{label}_authors": expr for label, expr in predicates.items()}
    metrics |= {
        f"{label}_matched": f"{expr} AND matched" for label, expr in predicates.items()
    } | {"n_profiles": "matched"}
    return [F.expr(f"count_if({expr}) AS {name}") for name, expr in metrics.items()]


def summarize_match_totals(totals: DataFrame) -> DataFrame:
    """Compute `match_summary` by unpivoting the single row produced by `match_total_aggregates`."""
    stack_args = ", ".join(
        f"'{label}', {label}_authors, {label}_matched"
        for label in (*LABELS, ALL_LABELS)
    )
    summary = totals.selectExpr(
        f"stack({len(LABELS) + 1}, {stack_args}) AS (label, n_authors, n_matched)",
        "n_profiles",
    )
    return with_match_pct(summary).select(
        "label", "n_authors", "n_matched", "match_pct", "n_profiles"
    )


def build_author_reputation_report(
    books: DataFrame,
    reviews: DataFrame,
    profiles: DataFrame,
    lexicon: AnyLexicon = DEFAULT_LEXICON,
    **options,
) -> DataFrame:
    """Build the main report as one plan that scans each table once. `options` are passed to `classify_authors`."""
    return match_summary(classify_authors(books, reviews, lexicon, **options), profiles)


def count_matches_by_label(
    labelled_authors: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return `n_authors` and `n_matched` per label, with the overall totals `all_authors` and `all_matched`."""
    totals = with_match_flag(labelled_authors, profiles).agg(
        array(*match_count_aggregates(LABELS)).alias("rows"),
        count("*").alias("all_authors"),
        count_if("matched").alias("all_matched"),
    )
    return totals.select(inline("rows"), "all_authors", "all_matched")


def compute_label_shares(labelled_authors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each label's share of the matched authors."""
    share = percentage("n_matched", "all_matched", decimals=1)
    return count_matches_by_label(labelled_authors, profiles).select(
        "label", "n_matched", share.alias("share_pct")
    )


def intersect_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct names present in both single-column DataFrames."""
    return left.distinct().intersect(right.distinct())


def find_common_authors_ignoring_case(
    books: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the lowercased names found in both raw tables. This quick check skips the usual cleaning and repair."""
    authors = books.select(explode(split_list_items("authors")).alias("author")).select(
        lower("author").alias("author")
    )
    profile_authors = profiles.select(lower(strip("author_name")))
    return intersect_names(authors.where(col("author") != ""), profile_authors)
