"""Vectorized word tokenization, shingling and hashing for batches of texts, with no Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quillgauge.llm.arrays import (
    segment_positions,
    lengths_to_offsets,
    run_start_mask,
    mix_hash64,
    concat_ranges,
    segment_sums,
)

SPACE = ord(" ")
SHINGLE_WORDS = 5

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def make_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps bytes matching the pattern to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = make_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = make_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def joined(texts: list[bytes], separator: bytes = b" ") -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their start offsets. Separators surround each text and pad the end."""
    return (
        separator.join([b"", *texts, separator * 8]),
        lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in a padded buffer, reading 8-byte chunks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix_hash64(
            uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)]
        ) + (end - start).astype(np.uint64)

    hashes = hash_chunk(starts, ends)
    long_ranges = np.flatnonzero(ends - starts > 8)
    range_ids, chunk_ids = segment_positions(
        (ends[long_ranges] - starts[long_ranges] - 1) // 8
    )
    range_ids = long_ranges[range_ids]
    np.add.at(
        hashes,
        range_ids,
        mix_hash64(
            hash_chunk(starts[range_ids] + 8 * (chunk_ids + 1), ends[range_ids])
        ),
    )
    return mix_hash64(hashes)


class TokenizedTexts:
    """A batch of UTF-8 texts split into words using `rule`, a table from `make_translation_table`.

    Text i contains the words with indices from `offsets[i]` up to `offsets[i + 1]`.
    """

    def __init__(self, texts: list[bytes], rule: bytes = WHITESPACE_TABLE):
        buffer, self.origins = joined(texts)
        self.data = np.frombuffer(buffer.translate(rule), np.uint8)
        in_word = self.data != SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the normalised bytes of the given words."""
        boundaries = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_separators.take(2 * word_indices)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `width` hashes."""
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for position, multiplier in enumerate(_position_multipliers(width)):
        window_hashes += hashes[position : position + len(window_hashes)] * multiplier
    return window_hashes


def _position_multipliers(width: int) -> np.ndarray:
    return mix_hash64(np.arange(width)) | 1


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        digest_parts = np.column_stack(
            [
                segment_sums(part, self.offsets)
                for part in (self.hashes, mix_hash64(self.hashes))
            ]
        )
        return pa.array([row.tobytes() for row in digest_parts], pa.binary())


def build_shingle_sets(texts: list[bytes], width: int = SHINGLE_WORDS) -> ShingleSets:
    """Build each text's set of `width`-word shingles. A shorter text yields one shingle, or none if it has no words."""
    words = TokenizedTexts(texts)
    # Zero-pad each text so that windows don't cross text boundaries and short texts fill a whole window.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    text_starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    hashes = mix_hash64(hash_windows(padded, width)[concat_ranges(text_starts, counts)])
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[is_first_occurrence],
        lengths_to_offsets(segment_sums(is_first_occurrence, offsets)),
    )
