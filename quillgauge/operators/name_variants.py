"""Find name variants that exact matching misses because of case, accents, punctuation or typos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    levenshtein,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quillgauge.functions.names import deletion_hashes, normalized_name_key
from quillgauge.operators.catalogue import get_credited_names, get_distinct_authors
from quillgauge.operators.matching import named_profiles, profile_names
from quillgauge.operators.relational import skew_join, union_all
from quillgauge.sources.storage import materialize

MATCH_LEVELS = ("exact", "case", "loose")


def name_spellings(books: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the lowercased names that have multiple case variants, with all `spellings` and the most frequent one."""
    credit_rows = get_credited_names(books).select(
        col("author").alias("spelling"), lit(True).alias("is_credit")
    )
    profile_rows = named_profiles(profiles).select(
        col("author_name").alias("spelling"), lit(False).alias("is_credit")
    )
    spelling_counts = (
        union_all([credit_rows, profile_rows])
        .groupBy("spelling")
        .agg(count("*").alias("n"), count_if("is_credit").alias("n_credits"))
    )
    spellings_by_key = spelling_counts.groupBy(
        lower("spelling").alias("match_key")
    ).agg(
        sort_array(collect_list("spelling")).alias("spellings"),
        min_by("spelling", struct(-col("n"), "spelling")).alias("usual_spelling"),
        F.sum("n_credits").alias("n_credits"),
        F.sum(col("n") - col("n_credits")).alias("n_profile_rows"),
    )
    return spellings_by_key.where(size("spellings") > 1)


def classify_match_levels(books: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find each author's strictest `match_level`, with the number of matching profile names and the first by name."""
    profile_keys = (
        _explode_match_keys(profile_names(profiles), "author_name")
        .groupBy("level", "key")
        .agg(count("*").alias("n_names"), F.min("author_name").alias("profile_name"))
        .where(col("key") != "")
    )
    candidates = skew_join(
        _explode_match_keys(get_distinct_authors(books), "author"),
        profile_keys,
        ["level", "key"],
        "left",
    )
    match = when(col("n_names").isNotNull(), struct("level", "n_names", "profile_name"))
    return (
        candidates.groupBy("author")
        .agg(F.min(match).alias("match"))
        .select(
            "author",
            coalesce(get(lit(list(MATCH_LEVELS)), "match.level"), lit("none")).alias(
                "match_level"
            ),
            coalesce("match.n_names", lit(0)).alias("n_names"),
            "match.profile_name",
        )
    )


def find_fuzzy_matches(books: DataFrame, profiles: DataFrame) -> DataFrame:
    """For authors without a case-insensitive match, find all profile names at edit distance 1."""
    names = profile_names(profiles, "profile_name")
    unmatched = get_distinct_authors(books).join(
        names, lower("author") == lower("profile_name"), "left_anti"
    )
    pairs = materialize(
        find_single_edit_pairs(unmatched, "author", names, "profile_name")
    )
    return skew_join(
        pairs, pairs.groupBy("author").agg(count("*").alias("n_candidates")), "author"
    )


def find_single_edit_pairs(
    left: DataFrame, left_column: str, right: DataFrame, right_column: str
) -> DataFrame:
    """Find all pairs of names that differ, ignoring case, by exactly one insertion, deletion or substitution.

    Names are joined on hashes of their single-character deletions. This finds every pair with very few false
    positives, so it needs neither an all-pairs comparison nor a cap on block size. Only the hashes are shuffled
    once per character; the names are joined back afterwards.
    """
    left_hashes = _explode_deletion_hashes(left, left_column, "left")
    right_hashes = _explode_deletion_hashes(right, right_column, "right")
    left_gap = col("left_gap")
    right_gap = col("right_gap")
    id_pairs = (
        left_hashes.join(right_hashes, "hash")
        .where((left_gap == right_gap) | (left_gap == 0) | (right_gap == 0))
        .select("left_id", "right_id")
        .distinct()
    )
    with_left_names = id_pairs.join(
        left, col("left_id") == xxhash64(lower(left_column))
    )
    pairs = with_left_names.join(
        right, col("right_id") == xxhash64(lower(right_column))
    )
    return pairs.where(
        levenshtein(lower(left_column), lower(right_column), 1) == 1
    ).select(left_column, right_column)


def _explode_deletion_hashes(names: DataFrame, column: str, side: str) -> DataFrame:
    lowercased = names.select(lower(column).alias("name")).distinct()
    names_with_ids = lowercased.withColumn(f"{side}_id", xxhash64("name"))
    return names_with_ids.select(
        f"{side}_id", posexplode(deletion_hashes("name")).alias(f"{side}_gap", "hash")
    )


def _explode_match_keys(names: DataFrame, column: str) -> DataFrame:
    keys = names.select(
        column,
        lower(column).alias("lowered"),
        normalized_name_key(column).alias("loose"),
    )
    return keys.select(
        column, posexplode(array(column, "lowered", "loose")).alias("level", "key")
    )
