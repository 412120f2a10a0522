"""Detect new records in a file using a stored record count and digest.

A file's prefix digest is the XOR of its first n records' hashes, each combined with its record number. It is independent
of partitioning, and changes if a record is modified, moved or deleted. If the prefix digest still matches an earlier
version at the same record count, the file has only been appended to and all subsequent records are new.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, lit, max_by, struct, xxhash64

from quillgauge.functions.basics import ColumnOrName
from quillgauge.sources.storage import materialize

# A version with `is_whole` set to false tracks a job's progress through a partially processed file.
VERSION = "location string, kin string, size bigint, modified bigint, n_records bigint, digest bigint, is_whole boolean"
CHANGED = "changed"

# Maximum number of record hashes sorted per window partition, regardless of file size.
_BLOCK_RECORDS = 2**18


def record_digest(record_hash: ColumnOrName) -> Column:
    """Combine a record's hash with its `record_no` to get its contribution to the file digest."""
    return xxhash64("record_no", record_hash)


def prefix_digests(hashed_df: DataFrame) -> DataFrame:
    """Compute the cumulative file `digest` up to and including each record, from `file_id`, `record_no` and `hash`."""
    block = expr(f"record_no div {_BLOCK_RECORDS}").alias("block")
    records = materialize(
        hashed_df.select(
            "file_id", "record_no", block, record_digest("hash").alias("hash")
        )
    )
    blocks = records.groupBy("file_id", "block").agg(bit_xor("hash").alias("hash"))
    prior_xor = (
        bit_xor("hash")
        .over(Window.partitionBy("file_id").orderBy("block"))
        .bitwiseXOR(col("hash"))
    )
    running_xor = bit_xor("hash").over(
        Window.partitionBy("file_id", "block").orderBy("record_no")
    )
    joined = records.join(
        blocks.select("file_id", "block", prior_xor.alias("before")),
        ["file_id", "block"],
    )
    return materialize(
        joined.select(
            "file_id",
            "record_no",
            running_xor.bitwiseXOR(col("before")).alias("digest"),
        )
    )


def compare_with_versions(
    source_files: DataFrame, digests: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compare `source_files` (`file_id`, `location` and `kin`) with their stored versions.

    Adds the current `n_records` and `digest`, `n_known` (the number of leading records already seen), and
    `is_changed` (whether the file no longer starts with the records last ingested from its location).

    Files with the same `kin` may be copies, so records of a stored version count as seen regardless of location. When
    one incoming file is a prefix of another, the shared records are new only in the shortest (ties broken by location).
    """
    latest = versions.groupBy("location").agg(
        F.max(struct("n_records", "digest", "kin")).alias("last")
    )
    latest = latest.select("location", "last.*")
    final_digests = digests.groupBy("file_id").agg(
        F.max("record_no"), max_by("digest", "record_no")
    )
    expected = source_files.join(latest.where("n_records > 0"), "location").select(
        "file_id", "digest"
    )
    verified = digests.join(expected, ["file_id", "digest"], "left_semi").select(
        "file_id"
    )
    changed = expected.join(verified, "file_id", "left_anti").select(
        "file_id", lit(True).alias("is_changed")
    )
    files = source_files.join(
        final_digests.toDF("file_id", "n_records", "digest"), "file_id", "left"
    )
    files = files.join(changed, "file_id", "left")
    files = materialize(
        files.fillna({"n_records": 0, "digest": 0, "is_changed": False})
    )

    # Stored versions get an empty location, which differs from every incoming file's and sorts first.
    stored = (
        versions.where("is_whole")
        .select("kin", "digest")
        .union(latest.select("kin", "digest"))
    )
    incoming = files.where("NOT is_changed").select("kin", "digest", "location")
    sources = incoming.union(stored.withColumn("location", lit(""))).groupBy(
        "kin", "digest"
    )
    matches = digests.join(files.select("file_id", "location", "kin"), "file_id").join(
        sources.agg(F.min("location").alias("source")), ["kin", "digest"]
    )
    known_counts = (
        matches.where("source != location")
        .groupBy("file_id")
        .agg(F.max("record_no").alias("n_known"))
    )
    return materialize(
        files.join(known_counts, "file_id", "left").fillna({"n_known": 0})
    )


def find_unrecorded_versions(
    compared_files: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the current `VERSION` rows that aren't stored yet, excluding files flagged `is_changed`."""
    current_versions = compared_files.where("NOT is_changed").withColumn(
        "is_whole", lit(True)
    )
    return current_versions.select(*versions.columns).subtract(versions)
