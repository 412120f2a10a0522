"""Toxicity scoring for deobfuscated text.

Each text is first restored by `deobfuscation`. Selected words and word prefixes of the restored text (the features,
or `cues`) have learned, non-negative weights. Scores are max-pooled over windows: the logit is a bias plus the
maximum sum of weights in any window. As a result, neither padding around an insult nor chance matches in a long clean
text shift the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    size,
    sqrt,
    try_divide,
)

from quillgauge.llm.arrays import (
    distinct,
    lists,
    lengths_to_offsets,
    records,
    run_start_mask,
    mix_hash64,
    to_string_array,
    segment_sums,
)
from quillgauge.llm.deobfuscation import CharacterModel, fit_character_model
from quillgauge.llm.frames import (
    chunk_slices,
    apply_text_kernel,
    stored,
    with_struct_fields,
)
from quillgauge.llm.training import (
    Parameters,
    descend,
    sample_labelled_documents,
    sigmoid,
    collect_within_budget,
)
from quillgauge.llm.words import PUNCTUATION_TABLE, TokenizedTexts, hash_ranges

TOXICITY_THRESHOLD = 0.3

# A word's features are the word itself and its prefixes of these byte lengths, which inflections and compounds share.
_STEM_BYTE_LENGTHS = (4, 5, 6, 7, 8)
# Words per segment. A window spans two adjacent segments.
_WINDOW_WORDS = 100
# Prior log odds that a text is toxic.
_PRIOR_LOGIT = -3.0
# Number of top-ranked features in the initial active set. Others are added once their gradient outweighs their penalty.
_INITIAL_FEATURE_COUNT = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: a character model for deobfuscation, feature hashes (`cues`), `weights` and a `bias`."""

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, restored_texts: list[bytes]) -> np.ndarray:
        max_sums, _ = _Hits.find(restored_texts, self.cues).worst_windows(self.weights)
        return sigmoid(self.bias + max_sums)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 12_000,
    max_hits: int = 2_000_000,
    steps: int = 300,
    penalty: float = 1.0,
    dropout: float = 0.25,
) -> ToxicityModel:
    """Fit the character model on all documents, and the feature weights on those labelled 1 (toxic) or 0.

    The labelled sample is capped at `max_examples` whole documents and `max_hits` feature occurrences. An L1
    `penalty` selects among all features that are more common in toxic documents, and is lower for those more strongly
    associated with toxicity. Each step masks a `dropout` fraction of the words, so that co-occurring insults each get
    their own weight.

    Most weights stay zero, so only an active set is fitted. Spark then sums the residuals for every other feature,
    and those whose sum exceeds their penalty are added to the set. This repeats until no more are added.

    Labels are read from `label_col` in `labels`. Null labels are ignored, and duplicate labels are averaged. With no
    training examples, nothing is classified as toxic.
    """
    character_model = fit_character_model(documents)
    restored_text = apply_text_kernel(
        lambda texts: pa.array(character_model.restore(texts), pa.binary()), "binary"
    )
    sample = stored(
        sample_labelled_documents(
            documents, labels, label_col, max_examples
        ).withColumn("text", restored_text)
    )
    candidates = stored(
        _select_candidate_features(sample).select(
            "cue", (penalty / sqrt("promise")).alias("cost")
        )
    )
    active_set = (
        candidates.orderBy("cost", "cue").limit(_INITIAL_FEATURE_COUNT).toArrow()
    )
    while True:
        features = active_set["cue"].to_numpy()
        weights, bias, residuals = _fit_weights(
            sample, features, active_set["cost"].to_numpy(), max_hits, steps, dropout
        )
        sample_with_residuals = sample.join(
            broadcast(sample.sparkSession.createDataFrame(residuals)), "doc_id"
        )
        residual_sums = _aggregate_by_feature(sample_with_residuals, "shortfall")
        eligible_features = (
            candidates.join(residual_sums, "cue")
            .where("total > cost")
            .select("cue", "cost")
            .toArrow()
            .sort_by("cue")
        )
        new_features = eligible_features.filter(
            ~np.isin(eligible_features["cue"].to_numpy(), features)
        )
        if not len(new_features):
            return ToxicityModel(
                character_model, features[weights > 0], weights[weights > 0], bias
            )
        active_set = pa.concat_tables(
            [active_set, new_features.cast(active_set.schema)]
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a `score` column holding the toxicity of the full `text`, from 0 to 1.

    Null texts and texts with no matching features get the minimum score, which is set by the bias. Duplicate rows get
    equal scores, and empty input produces empty output.
    """
    return documents.withColumn("score", _score(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    return documents.where(_score(model) < threshold)


def restore_text(model: ToxicityModel) -> Column:
    """Return the deobfuscated `text` seen by the model, to help explain its score. Null becomes an empty string."""
    return apply_text_kernel(
        lambda texts: to_string_array(model.characters.restore(texts)), "string"
    )


def _score(model: ToxicityModel) -> Column:
    return apply_text_kernel(
        lambda texts: pa.array(model.scores(model.characters.restore(texts))), "double"
    )


def _fit_weights(
    sample: DataFrame,
    cues: np.ndarray,
    l1_penalties: np.ndarray,
    max_hits: int,
    steps: int,
    dropout: float,
) -> tuple[np.ndarray, float, pa.Table]:
    """Fit on the given features and return their weights, the bias and each example's residual (label minus score)."""

    def find_hits(texts: list[bytes]) -> pa.Array:
        hits = _Hits.find(texts, cues)
        return records(
            places=lists(hits.places, hits.offsets), cues=lists(hits.cues, hits.offsets)
        )

    sample_with_hits = with_struct_fields(
        sample, apply_text_kernel(find_hits, "places array<long>, cues array<long>")
    )
    examples = collect_within_budget(
        sample_with_hits.drop("text"), size("cues"), max_hits
    )
    positions, feature_indices = (
        examples[name].combine_chunks() for name in ("places", "cues")
    )
    all_hits = _Hits(
        positions.value_lengths().to_numpy(),
        positions.flatten().to_numpy(),
        feature_indices.flatten().to_numpy(),
    )
    labels = examples["label"].to_numpy()
    seeds = count()

    def compute_gradients(parameters: Parameters) -> Parameters:
        (weights, bias), hits = parameters, all_hits.thinned(dropout, next(seeds))
        max_sums, in_max_window = hits.worst_windows(weights)
        errors = sigmoid(bias + max_sums) - labels
        weight_gradients = np.bincount(
            hits.cues[in_max_window], errors[hits.owners[in_max_window]], len(cues)
        )
        return [
            weight_gradients + l1_penalties,
            errors.sum() + 0.1 * (bias - _PRIOR_LOGIT),
        ]

    def clip_negative_weights(parameters: Parameters) -> Parameters:
        return [np.maximum(parameters[0], 0), parameters[1]]

    weights, (bias,) = descend(
        compute_gradients,
        [np.zeros(len(cues)), np.array([_PRIOR_LOGIT])],
        steps,
        0.3,
        clip_negative_weights,
    )
    residuals = labels - sigmoid(bias + all_hits.worst_windows(weights)[0])
    return (
        weights,
        bias,
        pa.table({"doc_id": examples["doc_id"], "shortfall": residuals}),
    )


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary index and a row of feature hashes per distinct word, where 0 means no feature."""
    hashes = words.hashes()
    codes, unique_indices = distinct(hashes)
    starts = words.starts[unique_indices]
    ends = words.ends[unique_indices]
    features = np.zeros((len(unique_indices), 1 + len(_STEM_BYTE_LENGTHS)), np.uint64)
    features[:, 0] = hashes[unique_indices]
    for column, length in enumerate(_STEM_BYTE_LENGTHS, 1):
        eligible_rows = np.flatnonzero(ends - starts >= length)
        features[eligible_rows, column] = ~hash_ranges(
            words.data, starts[eligible_rows], starts[eligible_rows] + length
        )
    return codes, features.view(np.int64)


class _Hits:
    """Ordered feature occurrences in a batch of texts: feature indices (`cues`) and word positions (`places`).

    Positions are relative to the start of each text.
    """

    def __init__(self, counts: np.ndarray, places: np.ndarray, cues: np.ndarray):
        self.offsets = lengths_to_offsets(counts)
        self.places = places
        self.cues = cues
        self.owners = np.repeat(np.arange(len(counts)), counts)

    @classmethod
    def find(cls, texts: list[bytes], target_features: np.ndarray) -> "_Hits":
        words = TokenizedTexts(texts, PUNCTUATION_TABLE)
        codes, features = _extract_features(words)
        feature_indices = (
            pd.Index(target_features)
            .get_indexer(features.ravel())
            .reshape(features.shape)
        )
        positions = np.flatnonzero((feature_indices >= 0).any(axis=1)[codes])
        rows, columns = np.nonzero(feature_indices[codes[positions]] >= 0)
        positions = positions[rows]
        text_indices = words.text_of(positions)
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            counts,
            positions - words.offsets[text_indices],
            feature_indices[codes[positions], columns],
        )

    def thinned(self, dropout: float, seed: int) -> "_Hits":
        """Return the hits that remain after randomly masking a `dropout` fraction of the words."""
        keep_mask = (
            mix_hash64(mix_hash64((self.owners << 32) + self.places) + seed)
            >= dropout * 2.0**64
        )
        return _Hits(
            segment_sums(keep_mask, self.offsets),
            self.places[keep_mask],
            self.cues[keep_mask],
        )

    def worst_windows(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum sum of weights in a window, and a mask of the hits in the first such window."""
        hit_segments = (self.owners << 32) + self.places // _WINDOW_WORDS
        starts = np.flatnonzero(run_start_mask(hit_segments))
        segments = hit_segments[starts]
        sums = np.add.reduceat(weights[self.cues], starts)
        sums[:-1] += np.where(np.diff(segments) == 1, sums[1:], 0)
        max_sums = np.zeros(len(self.offsets) - 1)
        first_max_segments = np.full(len(self.offsets) - 1, 2**62)
        np.maximum.at(max_sums, segments >> 32, sums)
        max_segments = segments[sums == max_sums[segments >> 32]]
        np.minimum.at(first_max_segments, max_segments >> 32, max_segments)
        distances = hit_segments - first_max_segments[self.owners]
        return max_sums, (distances == 0) | (distances == 1)


def _select_candidate_features(sample: DataFrame) -> DataFrame:
    """Select features that recur and are overrepresented in toxic documents. `promise` is the log-likelihood ratio."""

    def kl_term(observed: Column, expected: Column) -> Column:
        return coalesce(observed * log(try_divide(observed, expected)), lit(0))

    toxic_rate = col("total") / col("n")
    base_rate = lit(sample.agg(avg("label")).first()[0])
    candidates = _aggregate_by_feature(sample, "label").where(
        (col("total") >= 2) & (toxic_rate > base_rate)
    )
    log_likelihood_ratio = col("n") * (
        kl_term(toxic_rate, base_rate) + kl_term(1 - toxic_rate, 1 - base_rate)
    )
    return candidates.withColumn("promise", log_likelihood_ratio).where("promise > 0")


def _aggregate_by_feature(sample: DataFrame, value_col: str) -> DataFrame:
    """Return each feature's document frequency (`n`) and the sum of `value_col` over those documents (`total`)."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            words = TokenizedTexts(chunk["text"].to_pylist(), PUNCTUATION_TABLE)
            codes, features = _extract_features(words)
            feature_indices, unique_features = pd.factorize(features.ravel())
            text_indices = np.repeat(np.arange(len(chunk)), words.counts)
            pairs = np.sort(
                (
                    (feature_indices.reshape(features.shape)[codes] << 32)
                    | text_indices[:, None]
                )[features[codes] != 0]
            )
            feature_indices, text_indices = np.divmod(
                pairs[run_start_mask(pairs)], 2**32
            )
            doc_counts = np.bincount(feature_indices, minlength=len(unique_features))
            totals = np.bincount(
                feature_indices,
                chunk[value_col].to_numpy()[text_indices],
                len(unique_features),
            ).astype(float)
            yield pa.record_batch(
                {"cue": unique_features, "n": doc_counts, "total": totals}
            ).filter(doc_counts > 0)

    partial_aggregates = sample.mapInArrow(
        aggregate_partition, "cue long, n long, total double"
    )
    return partial_aggregates.groupBy("cue").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
