"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the previous stage's output, and the input table directory, which holds the labels and
benchmarks. All stages except the last filter rows of `documents` without modifying them. Each stage's output is
checkpointed as Parquet under the shared `spark.checkpoint.dir`, so completed stages survive executor loss.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quillgauge import get_session
from quillgauge.llm import decontamination, jaccard_join, mixing, quality, toxicity
from quillgauge.llm.frames import eager_shuffle_cleanup
from quillgauge.llm.queries import STEPPED_MIX, read_table, training_labels
from quillgauge.sources.storage import (
    Location,
    save,
    create_scratch_folder,
    scratch_scope,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic after normalizing obfuscated text.

    Null and empty texts are kept, and long texts are scored by their most toxic passage. Documents scoring exactly at
    the threshold are dropped. Duplicate rows are kept or dropped together, empty input yields empty output, and all
    columns are preserved, including null values.
    """
    model = toxicity.fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or too high a proportion of text in low-quality lines.

    Null and empty texts are dropped, and every line of a long text is scored. Documents scoring exactly at the
    threshold are kept. Duplicate rows are kept or dropped together, empty input yields empty output, and all columns
    are preserved, including null values.
    """
    model = quality.fit_line_crf(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return quality.drop_low_quality(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates.

    Texts are compared without truncation, and the similarity threshold is inclusive. Rows with no words or no ID are
    never matched as duplicates. Among rows with the same ID, the one whose text sorts first is kept. Empty input
    yields empty output, and all columns are preserved regardless of their names.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item.

    Null and empty texts are kept, and long texts are scanned in full. A single match drops a document, so there are no
    ties to break. Duplicate rows are kept or dropped together, empty input yields empty output, an empty benchmark
    drops nothing, and all columns are preserved, including null values.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into blocks and assign them to shuffled shards, sampling each source by its weight.

    Null and empty texts are never sampled, and long texts span multiple blocks. A null source sorts last. Duplicate
    rows and rows without an ID are treated as ordinary documents. Ties are broken by the seed. Empty input yields
    empty output, and only `doc_id`, `source` and `text` are read, regardless of the other column names.
    """
    return mixing.mix_sources(docs, STEPPED_MIX)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir` and return the mix. At most two stage checkpoints exist at a time."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    scratch_dir = Location(spark, create_scratch_folder(spark, "pipeline"))
    for name, stage in STAGES:
        stage_dir = scratch_dir.new_folder(name)
        with scratch_scope(spark), eager_shuffle_cleanup(spark):
            docs = save(stage(spark, docs, sf_dir), (stage_dir / "rows").path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder for the mix, which gets one subfolder per shard"
    )
    args = parser.parse_args()
    shards_df = (
        run(get_session(), args.tables)
        .repartition("shard")
        .sortWithinPartitions("shard", "position", "offset")
    )
    shards_df.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
