"""Queries that run the operators with default settings on a folder of Parquet tables.

Each query takes a Spark session and the folder. Queries that train a model hold out one fold of the documents and
flag its rows, so results can be evaluated on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size, when

from quillgauge.llm import (
    alignment,
    decontamination,
    html_templates,
    jaccard_join,
    language_id,
    minhash,
    mixing,
    quality,
    sentence_pieces,
    suffix_tree,
    toxicity,
)
from quillgauge.llm.vocabularies import ByteLevelVocabulary, resolve_tokenizer_path

STEPPED_MIX = mixing.MixConfig(mixing.cyclic_weights(1, 2, 3))
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

_CLASSIFIER_FOLDS = 4
_LANGUAGE_MODEL_FOLDS = 7
_HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(n_folds: int = _CLASSIFIER_FOLDS) -> Column:
    """Return whether `doc_id` is in the held-out fold. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(_HELD_OUT_FOLD)
        .alias("held_out")
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~held_out())


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching items."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM words WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS spelling
    FROM words JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.place, own.place + own.width)) AS word
    FROM windows own JOIN windows item USING (spelling) WHERE item.is_item AND NOT own.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM words LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with the byte-level neural network."""
    documents = read_table(spark, folder, "documents")
    model = language_id.fit_language_network(documents.where(~held_out()))
    return language_id.identify_languages(documents, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words the data mix takes from each document, with source weights cycling through 1, 2, 3."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"), STEPPED_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = html_templates.extract_main_text(read_table(spark, folder, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a similarity cluster using the exact Jaccard join."""
    return jaccard_join.assign_similarity_clusters(
        read_table(spark, folder, "documents")
    )


def similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs from the exact Jaccard join, with one representative document per group of duplicates."""
    return jaccard_join.find_similar_pairs(read_table(spark, folder, "documents"))


def minhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using MinHash LSH with candidate verification."""
    return minhash.cluster_near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and flag whether it meets the threshold."""
    documents = read_table(spark, folder, "documents")
    model = quality.fit_line_crf(documents, training_labels(spark, folder))
    return _with_prediction(
        quality.score_quality(documents, model), quality.QUALITY_THRESHOLD
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under the suffix tree model and a unigram baseline."""
    documents = read_table(spark, folder, "documents")
    tree = suffix_tree.fit_suffix_tree(
        documents.where(~held_out(_LANGUAGE_MODEL_FOLDS))
    )
    train_tokens = lit(tree.n_tokens).cast("long").alias("train_tokens")
    return suffix_tree.score_texts(documents, tree).select(
        "doc_id",
        held_out(_LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is classified as toxic."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(documents, training_labels(spark, folder))
    return _with_prediction(
        toxicity.score_toxicity(documents, model), toxicity.TOXICITY_THRESHOLD
    )


def token_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens and report link frequency statistics."""
    byte_vocab = ByteLevelVocabulary(
        resolve_tokenizer_path(BYTE_LEVEL_FILE, tokenizer_dir)
    )
    piece_model = sentence_pieces.PieceModel(
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    count_cols = ["n_a", "n_b", "n_groups"]
    aligned = alignment.align_tokens(
        read_table(spark, folder, "documents"),
        byte_vocab,
        piece_model,
        [*count_cols, "groups", "links"],
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    link_stats = alignment.with_link_support(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return link_stats.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    model = sentence_pieces.PieceModel(
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return sentence_pieces.with_round_trip(
        read_table(spark, folder, "documents"), model
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
