"""Document quality from a linear-chain conditional random field over lines (Lafferty, McCallum and Pereira, 2001).

Each line containing words has a binary label, good or bad. Unary potentials use the surface features of the line and
its neighbours, and a pairwise potential favours equal labels on adjacent lines. Forward-backward gives each line's
marginal probability of being good, and the document score is their mean, weighted by line length.

Human labels are per document, so line labels are latent: the CRF is trained to fit the weighted mean to the
document labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size

from quillgauge.llm.arrays import (
    distinct,
    segment_positions,
    lists,
    lengths_to_offsets,
    records,
    run_start_mask,
    mix_hash64,
    segment_sums,
)
from quillgauge.llm.frames import apply_text_kernel, with_struct_fields
from quillgauge.llm.training import (
    Parameters,
    descend,
    sample_labelled_documents,
    sigmoid,
    collect_within_budget,
)
from quillgauge.llm.words import TokenizedTexts, joined

QUALITY_THRESHOLD = 0.7

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SENTENCE_ENDS = b".!?"
# Byte classes; the fraction of a line's bytes in each class is a feature.
_BYTE_KINDS = (
    _CAPITALS,
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_KIND_OF_BYTE = bytes(
    sum(k for k, members in enumerate(_BYTE_KINDS, 1) if byte in members)
    for byte in range(256)
)
_N_FEATURES = len(_BYTE_KINDS) + 9
# Prior log odds that a line is good.
_PRIOR = 2.0
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LineCRF:
    """CRF parameters. `weights` has one column each for the previous, current and next line's standardised features.

    `biases` holds the global, first-line and last-line biases. `stickiness` is the transition weight: the log odds
    that adjacent lines share a label.
    """

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    stickiness: np.ndarray

    def marginals(self, features: np.ndarray, chain: "Chain") -> np.ndarray:
        unary = _unary_potentials(
            (features - self.centre) / self.scale, chain, self.weights, self.biases
        )
        return chain.forward_backward(unary, self.stickiness[0])[0]


def fit_line_crf(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 6000,
    max_lines: int = 60_000,
    steps: int = 120,
    l2_penalty: float = 0.5,
) -> LineCRF:
    """Fit an L2-regularised CRF on whole documents whose `label_col` in `labels` is 1 (good) or 0 (bad).

    The sample is capped at `max_examples` documents and `max_lines` lines. Null labels and texts without words are
    ignored, and duplicate labels are averaged. With no training examples, the model classifies every line as good.
    """
    sample = sample_labelled_documents(documents, labels, label_col, max_examples)
    features_df = with_struct_fields(
        sample,
        apply_text_kernel(
            _extract_feature_records, "features array<double>, lengths array<long>"
        ),
    )
    examples = collect_within_budget(
        features_df.drop("text").where(size("lengths") > 0), size("lengths"), max_lines
    )

    initial_params = [np.zeros((_N_FEATURES, 3)), np.array([_PRIOR, 0, 0]), np.zeros(1)]
    if not len(examples):
        return LineCRF(np.zeros(_N_FEATURES), np.ones(_N_FEATURES), *initial_params)
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    lengths = examples["lengths"].combine_chunks()
    chain = Chain(lengths.value_lengths().to_numpy())
    inputs = (
        (features - centre) / scale,
        lengths.flatten().to_numpy(),
        chain,
        examples["label"].to_numpy(),
    )

    def compute_regularised_gradients(params: Parameters) -> Parameters:
        l2_terms = (
            l2_penalty * (values - initial)
            for values, initial in zip(params, initial_params)
        )
        return [
            gradient + l2_term
            for gradient, l2_term in zip(_compute_gradients(params, *inputs), l2_terms)
        ]

    return LineCRF(
        centre,
        scale,
        *descend(compute_regularised_gradients, initial_params, steps, rate=0.2),
    )


def score_quality(documents: DataFrame, model: LineCRF) -> DataFrame:
    """Add a quality `score` from 0 to 1 for the full `text`, and `line_scores` for the lines that contain words.

    Existing columns with these names are replaced. Text that is null or has no words gets no line scores and a score
    of 0. Duplicate rows get identical scores, and empty input gives empty output.
    """
    return with_struct_fields(documents, _score_column(model))


def drop_low_quality(
    documents: DataFrame, model: LineCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to rows that score at least `threshold`, leaving all columns unchanged."""
    return documents.where(_score_column(model).score >= threshold)


def _score_column(model: LineCRF) -> Column:
    def score_batch(texts: list[bytes]) -> pa.Array:
        features, lengths, n_lines = line_features(texts)
        chain = Chain(n_lines)
        p_good = model.marginals(features, chain)
        return records(
            score=chain.means(p_good, lengths), line_scores=lists(p_good, chain.offsets)
        )

    return apply_text_kernel(score_batch, "score double, line_scores array<double>")


class Chain:
    """A flattened batch of lines, with one chain of binary labels per document."""

    def __init__(self, n_lines: np.ndarray):
        self.offsets = lengths_to_offsets(n_lines)
        self.owners, self._n_before = segment_positions(n_lines)
        self._n_after = n_lines[self.owners] - 1 - self._n_before
        self.is_first, self.is_last = self._n_before == 0, self._n_after == 0

    def means(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        totals = np.maximum(segment_sums(weights, self.offsets), 1)
        return np.clip(segment_sums(values * weights, self.offsets) / totals, 0, 1)

    def previous(self, values: np.ndarray) -> np.ndarray:
        return np.where(self.is_first, 0, np.roll(values, 1))

    def following(self, values: np.ndarray) -> np.ndarray:
        return np.where(self.is_last, 0, np.roll(values, -1))

    def forward_backward(
        self, unary: np.ndarray, transition_weight: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's probabilities of being good and of sharing the next line's label, given unary log odds."""
        unary = np.clip(unary, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        forward = _forward_log_odds(unary, transition_weight, self._n_before)
        backward = _forward_log_odds(
            unary[::-1], transition_weight, self._n_after[::-1]
        )[::-1]
        next_backward = self.following(backward)
        agreement = (
            transition_weight
            + np.logaddexp(forward + next_backward, 0)
            - np.logaddexp(forward, next_backward)
        )
        return sigmoid(forward + backward - unary), np.where(
            self.is_last, 0, sigmoid(agreement)
        )


def _forward_log_odds(
    unary: np.ndarray, transition_weight: float, positions: np.ndarray
) -> np.ndarray:
    """Compute each line's log odds given the lines up to and including it.

    Each step maps the odds x to (a x + b) / (c x + 1). These maps compose, so a prefix scan with a doubling stride
    needs only O(log n) array operations for a document of n lines.
    """
    odds = np.exp(unary)
    transition_odds = np.where(positions > 0, np.exp(transition_weight), 1.0)
    a = odds.copy()
    b = odds / transition_odds
    c = 1 / transition_odds
    stride, active = 1, np.flatnonzero(positions > 0)
    while len(active):
        (a1, b1, c1), (a2, b2, c2) = (
            (a[idx], b[idx], c[idx]) for idx in (active - stride, active)
        )
        norm = 1 / (c2 * b1 + 1)
        a[active], b[active], c[active] = (
            (a2 * a1 + b2 * c1) * norm,
            (a2 * b1 + b2) * norm,
            (c2 * a1 + c1) * norm,
        )
        stride *= 2
        active = active[positions[active] >= stride]
    return np.log(b)


def _unary_potentials(
    features: np.ndarray, chain: Chain, weights: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    previous_term, current_term, next_term = (features @ weights).T
    position_bias = biases[0] + biases[1] * chain.is_first + biases[2] * chain.is_last
    return (
        chain.previous(previous_term)
        + current_term
        + chain.following(next_term)
        + position_bias
    )


def _compute_gradients(
    params: Parameters,
    features: np.ndarray,
    lengths: np.ndarray,
    chain: Chain,
    labels: np.ndarray,
) -> Parameters:
    """Compute the gradients of the document-level cross-entropy loss.

    The gradient of a loss on marginals is the change in expected statistics when the unary potentials are perturbed
    along the loss gradient (Domke, 2010), so it takes only one extra forward-backward pass.
    """
    weights, biases, (transition_weight,) = params
    epsilon, min_prob = 1e-6, 0.01
    unary = _unary_potentials(features, chain, weights, biases)
    p_good, p_agree = chain.forward_backward(unary, transition_weight)
    # Labels are noisy; bound predictions away from 0 and 1 so one wrong label can't outweigh many correct ones.
    predicted = min_prob + (1 - 2 * min_prob) * chain.means(p_good, lengths)
    loss_grads = (
        (predicted - labels)
        / (predicted * (1 - predicted))
        / segment_sums(lengths, chain.offsets)
    )
    perturbed_good, perturbed_agree = chain.forward_backward(
        unary + epsilon * loss_grads[chain.owners] * lengths, transition_weight
    )
    unary_grads = (perturbed_good - p_good) / epsilon
    return [
        features.T
        @ np.column_stack(
            [chain.following(unary_grads), unary_grads, chain.previous(unary_grads)]
        ),
        np.array(
            [
                unary_grads.sum(),
                unary_grads[chain.is_first].sum(),
                unary_grads[chain.is_last].sum(),
            ]
        ),
        np.array([(perturbed_agree - p_agree).sum() / epsilon]),
    ]


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and byte length of each line containing words, and the count of such lines per text."""
    words = TokenizedTexts(texts)
    buffer, _ = joined(texts, b"\n")
    raw = np.frombuffer(buffer, np.uint8)
    offsets = np.unique(np.searchsorted(words.starts, np.flatnonzero(raw == ord("\n"))))
    starts = words.starts[offsets[:-1]]
    ends = words.ends[offsets[1:] - 1]
    n_words = np.diff(offsets)
    lengths = ends - starts
    text_indices = words.text_of(offsets[:-1])

    byte_classes = np.frombuffer(buffer.translate(_KIND_OF_BYTE), np.uint8)
    class_ratios = [
        np.diff(
            np.searchsorted(
                np.flatnonzero(byte_classes == class_id), np.append(starts, len(raw))
            )
        )
        / lengths
        for class_id in range(1, len(_BYTE_KINDS) + 1)
    ]

    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    line_word_keys = (
        np.repeat(np.arange(len(starts), dtype=np.uint64), n_words) << 32
    ) | (hashes >> 32)
    adjacent_repeat_ratio = (
        segment_sums(~run_start_mask(line_word_keys), offsets) / n_words
    )
    duplicate_word_ratio = (
        segment_sums(~run_start_mask(np.sort(line_word_keys)), offsets) / n_words
    )
    line_group_ids, _ = distinct(
        segment_sums(hashes, offsets) + mix_hash64(text_indices)
    )
    features = [
        *np.sqrt([*class_ratios, adjacent_repeat_ratio]),
        duplicate_word_ratio,
        segment_sums(word_lengths <= 3, offsets) / n_words,
        segment_sums(word_lengths == 1, offsets) / n_words,
        np.log(lengths / n_words),
        np.log(n_words),
        np.bincount(line_group_ids)[line_group_ids] > 1,
        np.isin(raw[starts], list(_CAPITALS)),
        np.isin(raw[ends - 1], list(_SENTENCE_ENDS)),
    ]
    return (
        np.column_stack(features),
        lengths,
        np.bincount(text_indices, minlength=len(texts)),
    )


def _extract_feature_records(texts: list[bytes]) -> pa.Array:
    features, lengths, n_lines = line_features(texts)
    offsets = lengths_to_offsets(n_lines)
    return records(
        features=lists(features.ravel(), offsets * _N_FEATURES),
        lengths=lists(lengths, offsets),
    )
