"""Noisy-channel decoding of leetspeak, letter spacing and character repetition.

The channel may replace a letter with a look-alike, insert separators between letters, or repeat a letter. Each
observed byte therefore has a few candidate decodings, which form a lattice. Viterbi decoding finds the most likely
path under the channel model and a character 4-gram model of the corpus's words. Most words have only one path
and are left unchanged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgauge.llm.arrays import (
    distinct,
    segment_positions,
    lengths_to_offsets,
    concat_ranges,
)
from quillgauge.llm.frames import text_chunks, utf8
from quillgauge.llm.words import SPACE, TokenizedTexts, hash_ranges, joined

# Maps each character to the letters it commonly replaces.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " .-_*~/"

# Channel costs in nats. For scale, a letter costs about 2 nats under the language model.
_LOOK_ALIKE_COST = 1.0
_SYMBOL_IN_WORD_COST = 12.0
_SYMBOL_BY_WORD_COST = 8.0
_PUNCTUATION_COST = 1.0
_DROPPED_SEPARATOR_COST = 0.5
_KEPT_SEPARATOR_COST = 2.0
_DOUBLED_COST = 5.0
_STRETCHED_COST = 0.5

# The model's alphabet is the word boundary, a-z, and five classes for non-ASCII bytes.
_BITS = 5
_N_SYMBOLS = 2**_BITS
_N_STATES = 2 ** (3 * _BITS)
_N_GRAMS = 2 ** (4 * _BITS)
_SYMBOLS = bytes(
    27 + byte % 5 if byte > 127 else byte - 96 if chr(byte).islower() else 0
    for byte in range(256)
)
_LETTER, _LOOK_ALIKE, _SEPARATOR = 1, 2, 4
_ROLES = bytes(
    _LETTER * bool(_SYMBOLS[byte])
    + _LOOK_ALIKE * (chr(byte) in LOOK_ALIKES)
    + _SEPARATOR * (chr(byte) in SEPARATORS)
    for byte in range(256)
)
# Flags added to a byte to form its context code: it is between letters or look-alikes, it repeats the previous
# character, it does so in a run of three or more, or it starts a word.
_INSIDE = 256
_DOUBLED = 512
_STRETCHED = 1024
_LEADING = 2048
# Sentinel for a deletion. This byte never occurs in valid UTF-8.
_NOTHING = 0xFF
_SYMBOL_OF = np.array([*_SYMBOLS[:_NOTHING], _N_SYMBOLS])
# Lattices up to this many bytes are decoded in a batch. Longer ones are too rare to benefit and are decoded singly.
_BATCHED_BYTES = 256


@dataclass(frozen=True)
class CharacterModel:
    """Within-word 4-gram model. `costs` holds each symbol's negative log probability given the previous three."""

    costs: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, max_weight: float = 0.9
    ) -> "CharacterModel":
        """Interpolate all orders with Witten-Bell weights of at most `max_weight`, so unseen words remain possible."""
        counts = counts.reshape([_N_SYMBOLS] * 4)
        probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for order in range(1, 5):
            ngram_counts = counts.sum(axis=tuple(range(4 - order)))
            total = ngram_counts.sum(axis=-1, keepdims=True)
            n_distinct = (ngram_counts > 0).sum(axis=-1, keepdims=True)
            weighted = max_weight * ngram_counts / np.maximum(total + n_distinct, 1)
            probabilities = (
                weighted + (1 - weighted.sum(axis=-1, keepdims=True)) * probabilities
            )
        return cls(-np.log(probabilities).astype(np.float32).ravel())

    def restore(self, texts: list[bytes]) -> list[bytes]:
        """Return the most likely deobfuscated form of each text, in lowercase."""
        texts = list(map(_lower, texts))
        buffer, text_offsets = joined(texts, b"\n")
        data = np.frombuffer(buffer, np.uint8)
        roles = np.frombuffer(buffer.translate(_ROLES), np.uint8)
        starts, ends = _find_ambiguous_spans(TokenizedTexts(texts), data, roles)
        codes, unique_indices = distinct(hash_ranges(data, starts, ends))
        lengths = ends - starts
        byte_indices = concat_ranges(starts[unique_indices], lengths[unique_indices])
        decoded = self._viterbi(
            _byte_contexts(data[byte_indices], lengths[unique_indices]),
            lengths[unique_indices],
        )
        restored = data.copy()
        restored[concat_ranges(starts, lengths)] = decoded[
            concat_ranges(lengths_to_offsets(lengths[unique_indices])[codes], lengths)
        ]
        output = restored.tobytes()
        return [
            output[start : start + len(text)].replace(bytes([_NOTHING]), b"")
            for start, text in zip(text_offsets, texts)
        ]

    def _viterbi(self, contexts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decode every byte in a batch of lattices, keeping only the lowest-cost path to each state."""
        offsets = lengths_to_offsets(lengths)
        lattice_ids = np.flatnonzero(lengths <= _BATCHED_BYTES)
        states = np.zeros_like(lattice_ids)
        costs = np.zeros(len(lattice_ids))
        backpointers = []
        while len(lattice_ids):
            positions = offsets[lattice_ids] + len(backpointers)
            parents, arc_offsets = segment_positions(_N_READINGS[contexts[positions]])
            arcs = _FIRST_READING[contexts[positions]][parents] + arc_offsets
            states, transition_costs = self._step(
                states[parents], _SYMBOL_OF[_READ_AS[arcs]]
            )
            lattice_ids = lattice_ids[parents]
            costs = costs[parents] + _READING_COSTS[arcs] + transition_costs
            is_done = lengths[lattice_ids] == len(backpointers) + 1
            states[is_done], final_costs = self._step(states[is_done], 0)
            costs[is_done] += final_costs
            best = _argmin_by_group(lattice_ids * _N_STATES + states, costs)
            backpointers.append(
                (
                    positions[parents[best]],
                    _READ_AS[arcs[best]],
                    parents[best],
                    is_done[best],
                )
            )
            active = best[~is_done[best]]
            lattice_ids = lattice_ids[active]
            states = states[active]
            costs = costs[active]

        decoded = np.empty(len(contexts), np.uint8)
        best_parents = np.empty(0, np.int64)
        for positions, output_bytes, parents, is_done in reversed(backpointers):
            on_path = np.concatenate(
                [np.flatnonzero(is_done), np.flatnonzero(~is_done)[best_parents]]
            )
            decoded[positions[on_path]], best_parents = (
                output_bytes[on_path],
                parents[on_path],
            )
        for lattice_id in np.flatnonzero(lengths > _BATCHED_BYTES):
            lattice_slice = slice(offsets[lattice_id], offsets[lattice_id + 1])
            decoded[lattice_slice] = self._viterbi_alone(
                contexts[lattice_slice].tolist()
            )
        return decoded

    def _viterbi_alone(self, contexts: list[int]) -> list[int]:
        """Decode a single lattice without vectorization. Paths are linked lists of (last byte, previous path)."""
        ngram_costs = memoryview(self.costs)
        survivors = {0: (0.0, None)}
        for context in contexts:
            next_survivors = {}
            for state, (cost, path) in survivors.items():
                for byte, arc_cost in _READINGS[context]:
                    next_state, total = state, cost + arc_cost
                    if byte != _NOTHING and (ngram := state << _BITS | _SYMBOLS[byte]):
                        next_state = ngram % _N_STATES if _SYMBOLS[byte] else 0
                        total = total + ngram_costs[ngram]
                    if (
                        next_state not in next_survivors
                        or total < next_survivors[next_state][0]
                    ):
                        next_survivors[next_state] = total, (byte, path)
            survivors = next_survivors
        costs, paths = zip(*survivors.values())
        _, final_costs = self._step(np.array(list(survivors)), 0)
        path = paths[np.argmin(np.array(costs) + final_costs)]
        output_bytes = []
        while path:
            byte, path = path
            output_bytes.append(byte)
        return output_bytes[::-1]

    def _step(
        self, states: np.ndarray, symbols: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and transition costs. Deletions and repeated word boundaries are no-ops."""
        ngrams = (states << _BITS) | (symbols & (_N_SYMBOLS - 1))
        is_noop = (symbols == _N_SYMBOLS) | (ngrams == 0)
        next_states = np.where(symbols == 0, 0, ngrams & (_N_STATES - 1))
        return np.where(is_noop, states, next_states), np.where(
            is_noop, 0, self.costs[ngrams]
        )


def fit_character_model(documents: DataFrame) -> CharacterModel:
    """Fit a character 4-gram model to the words in `text`. The model has a fixed size and is uniform on empty input."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            map(count_grams, text_chunks(batches)), np.zeros(_N_GRAMS, np.int64)
        )
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_df = documents.select(utf8().alias("text")).mapInArrow(
        count_partition_ngrams, "gram long, count long"
    )
    totals = partial_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_N_GRAMS, np.int64)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel.from_counts(counts)


def count_grams(texts: list[bytes]) -> np.ndarray:
    symbols = np.frombuffer(
        b"   ".join([b"", *map(_lower, texts), b""]).translate(_SYMBOLS), np.uint8
    )
    ngrams = symbols[3:].astype(np.uint32)
    within_word = True
    for lag in (1, 2, 3):
        prev_symbols = symbols[3 - lag : len(symbols) - lag] * within_word
        ngrams |= prev_symbols.astype(np.uint32) << (_BITS * lag)
        within_word = prev_symbols > 0
    counts = np.bincount(ngrams, minlength=_N_GRAMS)
    counts[0] = 0
    return counts


def _lower(text: bytes) -> bytes:
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )


def _find_ambiguous_spans(
    words: TokenizedTexts, data: np.ndarray, roles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of words and spaced-out character runs that have a letter and multiple decodings."""
    is_joined = _spaced_letter_mask(words, data, roles)
    starts = words.starts[~np.roll(is_joined, 1)]
    ends = words.ends[~is_joined]
    is_letter = roles == _LETTER
    flags = is_letter.view(np.uint8) | (roles & _LOOK_ALIKE)
    is_repeat = data[:-1] == data[1:]
    is_separator = (roles[:-1] == _SEPARATOR) & (data[:-1] != SPACE)
    flags[:-1] |= ((is_repeat | is_separator) & is_letter[1:]).view(
        np.uint8
    ) * _LOOK_ALIKE
    flags[words.ends[is_joined]] |= _LOOK_ALIKE
    ambiguous = np.flatnonzero(
        np.bitwise_or.reduceat(flags, starts) == _LETTER | _LOOK_ALIKE
    )
    return starts[ambiguous], ends[ambiguous]


def _spaced_letter_mask(
    words: TokenizedTexts, data: np.ndarray, roles: np.ndarray
) -> np.ndarray:
    """Flag words that join the next in a run of three or more single characters. Trailing punctuation is allowed."""
    lead_bytes = data[words.starts]
    n_extra_bytes = (
        words.ends - words.starts - 1 - (lead_bytes >= 0xC0) - (lead_bytes >= 0xE0)
    )
    is_letter_like = roles[words.starts] & (_LETTER | _LOOK_ALIKE) > 0
    can_end_run = is_letter_like & (
        (n_extra_bytes == 0) | (n_extra_bytes == 1) & (roles[words.ends - 1] != _LETTER)
    )
    joins_next = is_letter_like & (n_extra_bytes == 0) & (data[words.ends] == SPACE)
    joins_next &= np.roll(can_end_run, -1) & (
        np.roll(words.starts, -1) == words.ends + 1
    )
    return joins_next & (np.roll(joins_next, 1) | np.roll(joins_next, -1))


def _byte_contexts(observed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the context code of each byte in concatenated spans of the given lengths."""
    roles, (span_ids, positions) = np.frombuffer(_ROLES, np.uint8)[
        observed
    ], segment_positions(lengths)

    def lead(values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` bytes ahead (behind if negative), or zero outside the span."""
        return np.roll(values, -offset) * (
            (positions + offset >= 0) & (positions + offset < lengths[span_ids])
        )

    is_letter_like = roles & (_LETTER | _LOOK_ALIKE) > 0
    prev_bytes = np.where(
        lead(roles, -1) == _SEPARATOR, lead(observed, -2), lead(observed, -1)
    )
    is_doubled = is_letter_like & (observed == prev_bytes)
    is_stretched = is_doubled & np.any(
        [lead(observed * is_doubled, n) == observed for n in (-2, -1, 1, 2)], axis=0
    )
    word_continues = (lead(observed, 1) != observed) | lead(
        is_letter_like & ~is_doubled, 2
    )
    is_inside = lead(is_letter_like, -1) & lead(is_letter_like, 1) & word_continues
    return (
        observed
        + _INSIDE * is_inside
        + _DOUBLED * is_doubled
        + _STRETCHED * is_stretched
        + _LEADING * (positions == 0)
    )


def get_lattice_arcs(context: int) -> list[tuple[int, float]]:
    """Return the lattice arcs for a byte's context code as (output byte, cost) pairs."""
    byte = context % 256
    character = chr(byte)
    literal_cost = 0.0
    alternatives = []
    if character in LOOK_ALIKES:
        alternatives += [
            (ord(letter), _LOOK_ALIKE_COST * len(LOOK_ALIKES[character]))
            for letter in LOOK_ALIKES[character]
        ]
        if context & _INSIDE and not context & _DOUBLED:
            literal_cost = _SYMBOL_IN_WORD_COST
        elif character == "*" or (character == "!" and not context & _LEADING):
            literal_cost = 0.0 if context & _DOUBLED else _PUNCTUATION_COST
        elif not context & _DOUBLED:
            literal_cost = _SYMBOL_BY_WORD_COST
    if character in SEPARATORS and context & _INSIDE:
        literal_cost = max(literal_cost, _KEPT_SEPARATOR_COST)
        alternatives.append((_NOTHING, _DROPPED_SEPARATOR_COST))
    elif (
        context & _DOUBLED
        and _ROLES[byte] & (_LETTER | _LOOK_ALIKE)
        and character.isascii()
    ):
        alternatives.append(
            (_NOTHING, _STRETCHED_COST if context & _STRETCHED else _DOUBLED_COST)
        )
    return [(byte, literal_cost), *alternatives]


def _argmin_by_group(groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost in each group, breaking ties by lowest index."""
    codes, unique_indices = distinct(groups)
    min_costs = np.full(len(unique_indices), np.inf)
    np.minimum.at(min_costs, codes, costs)
    candidates = np.flatnonzero(costs == min_costs[codes])
    min_indices = np.full(len(unique_indices), len(costs))
    np.minimum.at(min_indices, codes[candidates], candidates)
    return min_indices


_READINGS = [get_lattice_arcs(context) for context in range(2 * _LEADING)]
_N_READINGS = np.array([len(arcs) for arcs in _READINGS])
_FIRST_READING = lengths_to_offsets(_N_READINGS)
_READ_AS = np.array([byte for arcs in _READINGS for byte, _ in arcs], np.uint8)
_READING_COSTS = np.array([cost for arcs in _READINGS for _, cost in arcs])
