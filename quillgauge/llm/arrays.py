"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array."""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + _GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and its position within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty one. Sums of hashes wrap around on overflow."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros((len(is_nonempty), *nonempty_sums.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize keys without sorting. Return each key's code and one representative index per code."""
    codes, uniques = pd.factorize(keys)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices


def approx_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort unsigned hashes by their high bits. Equal hashes are almost always adjacent.

    Each index is packed into the low bits before a plain sort, which is several times faster than `argsort`.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint32)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def approx_unique_counts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an index and a count for each distinct hash, in `approx_argsort` order. Rarely, a hash appears twice."""
    order = approx_argsort(hashes)
    run_starts = np.flatnonzero(run_start_mask(hashes.take(order)))
    return order[run_starts], np.diff(run_starts, append=len(hashes))


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_string_array(texts: Iterable[bytes]) -> pa.StringArray:
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
