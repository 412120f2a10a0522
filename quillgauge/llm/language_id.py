"""Language identification with a small convolutional network over UTF-8 bytes.

Filters of several widths are convolved over a window of one-hot encoded bytes, followed by global max pooling, ReLU
and a softmax layer. Each text is split into fixed-length windows, which are scored in batches. Their probabilities
are then averaged, weighted by the number of letter bytes in each window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, map_from_arrays, octet_length

from quillgauge.functions.basics import literal_array, deterministic_uniform
from quillgauge.llm.arrays import (
    segment_positions,
    lengths_to_offsets,
    records,
    to_string_array,
    segment_sums,
)
from quillgauge.llm.frames import apply_text_kernel, stored, utf8, with_struct_fields
from quillgauge.llm.training import Parameters, descend
from quillgauge.llm.words import SPACE, joined

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_IS_LETTER_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
# Windows per batch, small enough for the activations to fit in the CPU cache.
_BATCH = 64


@dataclass(frozen=True)
class LanguageNetwork:
    """Byte-level CNN. `filters` has a (position, byte, filter) array per width; `weights` and `bias` are the output layer."""

    languages: list[str]
    window: int
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return one row of language probabilities per text, or zeros if none of its bytes could be a letter."""
        buffer, text_offsets = joined(texts)
        data = np.frombuffer(buffer.lower(), np.uint8)
        # Windows overlap so that the widest filter sees every position once, and include the spaces around a text.
        stride = self.window - max(map(len, self.filters)) + 1
        n_windows = -(-np.diff(text_offsets) // stride)
        text_indices, window_indices = segment_positions(n_windows)
        starts = text_offsets[text_indices] - 1 + stride * window_indices
        ends = text_offsets[text_indices + 1] - 1
        window_scores = np.empty((len(text_indices), len(self.languages)))
        for batch_start in range(0, len(text_indices), _BATCH):
            batch = slice(batch_start, batch_start + _BATCH)
            windows = _extract_windows(data, starts[batch], ends[batch], self.window)
            pooled = np.concatenate(
                [_convolve(windows, kernel).max(axis=0) for kernel in self.filters],
                axis=1,
            )
            probabilities = _softmax(np.maximum(pooled, 0) @ self.weights + self.bias)
            window_scores[batch] = (
                probabilities
                * _IS_LETTER_BYTE[windows[: stride + 1]].sum(axis=0)[:, None]
            )
        totals = segment_sums(window_scores, lengths_to_offsets(n_windows))
        return totals / np.maximum(
            totals.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )


def fit_language_network(
    documents: DataFrame,
    max_examples: int = 8000,
    widths: Sequence[int] = (2, 3, 5),
    n_filters: int = 16,
    window: int = 64,
    steps: int = 1500,
    seed: int = 0,
    max_bytes: int = 64 * 2**20,
) -> LanguageNetwork:
    """Train on `text` and `lang`, with `n_filters` filters of each width, for `steps` batches of random windows.

    The training sample is stratified evenly by language and capped at `max_examples` untruncated rows and `max_bytes`
    in total. Windows can start anywhere in a text. Rows with a null language or no letters are ignored, and duplicate
    rows count once. If there are no examples, the network has no languages. No other column is read.
    """
    examples = _sample_training_data(documents, max_examples, max_bytes)
    languages, labels = np.unique(
        np.array(examples["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    shapes = [
        *((width, 256, n_filters) for width in widths),
        (len(widths) * n_filters, len(languages)),
    ]
    parameters = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    parameters.append(np.zeros(len(languages), np.float32))
    buffer, text_offsets = joined(examples["text"].to_pylist())
    data = np.frombuffer(buffer.lower(), np.uint8)

    def compute_batch_gradients(current_parameters: Parameters) -> Parameters:
        rows = rng.integers(len(labels), size=_BATCH)
        ends = text_offsets[rows + 1] - 1
        starts = rng.integers(
            text_offsets[rows] - 1, np.maximum(ends - window // 2, text_offsets[rows])
        )
        # Randomly truncate some windows to simulate short texts.
        ends = np.minimum(
            ends, starts + rng.integers(window // 8, 2 * window, size=_BATCH)
        )
        return _compute_gradients(
            current_parameters,
            _extract_windows(data, starts, ends, window),
            labels[rows],
        )

    *filters, weights, bias = descend(
        compute_batch_gradients,
        parameters,
        steps if len(languages) > 1 else 0,
        rate=0.02,
    )
    return LanguageNetwork(list(languages), window, filters, weights, bias)


def identify_languages(documents: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and `score`, its probability.

    Existing columns with these names are replaced. Ties go to the language that sorts first. The result is `und` with
    score 0 if the text is null or has no letters, or if the network has no languages. Duplicate rows get identical
    results, and empty input gives empty output.
    """

    def predict_batch(texts: list[bytes]) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if network.languages:
            has_letter = pc.match_substring_regex(
                to_string_array(texts), _LETTER
            ).to_numpy(zero_copy_only=False)
            probabilities = network.predict(texts)[has_letter]
            predictions[has_letter] = np.array(network.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        return records(lang_pred=pa.array(predictions, pa.string()), score=scores)

    return with_struct_fields(
        documents, apply_text_kernel(predict_batch, "lang_pred string, score double")
    )


def _sample_training_data(
    documents: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    labelled = documents.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_examples)
    )
    rates = [max_examples / len(counts) / count for count in counts.values()]
    rate = map_from_arrays(literal_array(counts), literal_array(rates, "double"))[
        col("lang")
    ]
    candidates = labelled.withColumn(
        "draw", deterministic_uniform("text", "lang") / rate
    ).where("draw <= 1")
    sample = stored(
        candidates.where(col("text").rlike(_LETTER))
        .select("draw", "lang", utf8().alias("text"))
        .distinct()
    )
    # Sort only the sizes of the sampled rows, keeping the texts out of the global window.
    sizes = sample.select("draw", octet_length("text").alias("size"))
    draw_window = Window.orderBy("draw")
    within_limits = (F.count("*").over(draw_window) <= max_examples) & (
        F.sum("size").over(draw_window) <= max_bytes
    )
    selected = (
        sizes.where(col("size") <= max_bytes)
        .withColumn("fits", within_limits)
        .where("fits")
    )
    return (
        sample.join(broadcast(selected), "draw", "left_semi").toArrow().sort_by("draw")
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a (position, window) array of bytes, with each window right-padded with spaces."""
    indices = starts + np.arange(length)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), SPACE).astype(
        np.intp
    )


def _convolve(windows: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Return the (position, window, filter) activations. On one-hot input, each kernel tap is a table lookup."""
    n_positions = len(windows) - len(kernel) + 1
    activations = kernel[0].take(windows[:n_positions], axis=0)
    for offset in range(1, len(kernel)):
        activations += kernel[offset].take(
            windows[offset : offset + n_positions], axis=0
        )
    return activations


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_gradients(
    parameters: Parameters, windows: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Backpropagate the mean cross-entropy loss. Max pooling passes gradients only to each filter's argmax position."""
    *filters, weights, bias = parameters
    feature_maps = [_convolve(windows, kernel) for kernel in filters]
    pooled = np.maximum(
        np.concatenate(
            [feature_map.max(axis=0) for feature_map in feature_maps], axis=1
        ),
        0,
    )
    rows = np.arange(len(labels))
    logit_grads = _softmax(pooled @ weights + bias)
    logit_grads[rows, labels] -= 1
    logit_grads /= len(labels)
    pooled_grads = np.split(
        (logit_grads @ weights.T) * (pooled > 0), len(filters), axis=1
    )
    kernel_grads = [np.zeros_like(kernel) for kernel in filters]
    for kernel_grad, feature_map, pooled_grad in zip(
        kernel_grads, feature_maps, pooled_grads
    ):
        max_positions = feature_map.argmax(axis=0)
        for offset, tap_grad in enumerate(kernel_grad):
            flat_indices = windows[
                max_positions + offset, rows[:, None]
            ] * tap_grad.shape[1] + np.arange(tap_grad.shape[1])
            np.add.at(tap_grad.reshape(-1), flat_indices.ravel(), pooled_grad.ravel())
    return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]
