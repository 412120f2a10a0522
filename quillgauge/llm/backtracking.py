"""Byte-pair encoding (BPE) by left-to-right backtracking, without running merges over the text.

Standard BPE starts from single characters and repeatedly merges the adjacent pair that forms the lowest-ranked token,
taking the leftmost on ties. A token sequence is the BPE encoding if and only if every adjacent pair is compatible,
meaning it re-encodes to the same two tokens. The search therefore takes the longest token compatible with the previous
one, and backtracks when there is none. Only one valid sequence reaches any position, so a position that has failed
never needs to be revisited, and the running time is linear in the text length.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import inf

import ahocorasick

# Maximum size of the pair compatibility cache, which is cleared when full.
_CACHED_PAIRS = 500_000


class BacktrackingEncoder:
    """BPE encoder for tokens with the given `ids` and `merge_ranks`. Every character of a token must be a token too."""

    def __init__(self, ids: dict[str, int], merge_ranks: dict[str, float]):
        self._ranks = merge_ranks
        self._n_ids = max(ids.values()) + 1
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # Indexed by token id: the length, the longest token that is a proper prefix, and the merge history.
        self._lengths, self._shorter, self._histories = (
            [0] * self._n_ids,
            [-1] * self._n_ids,
            [()] * self._n_ids,
        )
        self._compatible: dict[int, bool] = {}
        for token in sorted(ids, key=len):
            history = tuple(self._merge(token))
            token_id = ids[token]
            # Skip unreachable tokens: if a token's own characters don't merge into it, BPE never emits it.
            if history[-1][1] == token:
                prefix_ids = (
                    self._matcher.get(token[:end], -1)
                    for end in range(len(token) - 1, 0, -1)
                )
                self._shorter[token_id] = next(
                    (prefix_id for prefix_id in prefix_ids if prefix_id >= 0), -1
                )
                self._lengths[token_id], self._histories[token_id] = len(token), history
                self._matcher.add_word(token, token_id)
        self._matcher.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Encode a text of any length into token ids. Every character must be in the vocabulary."""
        lengths = self._lengths
        longest_prefix = self._shorter
        pair_cache = self._compatible
        n_ids = self._n_ids
        longest_match = [-1] * (len(text) + 1)
        # Matches are ordered by end position, so the last match for each start position is the longest.
        for last_pos, token_id in self._matcher.iter(text):
            longest_match[last_pos + 1 - lengths[token_id]] = token_id
        failed_bitset = bytearray(len(text) // 8 + 1)
        token_ids, pos, token_id = [], 0, longest_match[0]
        while token_id >= 0:
            end = pos + lengths[token_id]
            is_valid = not failed_bitset[end >> 3] >> (end & 7) & 1
            if (
                is_valid
                and token_ids
                and (is_valid := pair_cache.get(token_ids[-1] * n_ids + token_id))
                is None
            ):
                is_valid = self._check(token_ids[-1], token_id)
            if is_valid:
                token_ids.append(token_id)
                pos, token_id = end, longest_match[end]
                continue
            while longest_prefix[token_id] < 0:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                token_id = token_ids.pop()
                pos -= lengths[token_id]
            token_id = longest_prefix[token_id]
        return token_ids

    def _check(self, left_id: int, right_id: int) -> bool:
        if len(self._compatible) >= _CACHED_PAIRS:
            self._compatible.clear()
        is_compatible = self._compatible[left_id * self._n_ids + right_id] = (
            self._stay_apart(left_id, right_id)
        )
        return is_compatible

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay both tokens' merge histories and return True if no merge across their boundary takes priority."""
        left_steps = iter(self._histories[left_id])
        right_steps = iter(self._histories[right_id])
        (left_rank, _, tail), (right_rank, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self._ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_steps)
            elif left_rank < inf:
                left_rank, _, tail = next(left_steps)
            else:
                return True

    def _merge(self, text: str) -> Iterator[tuple[float, str, str]]:
        """Run BPE on a text, yielding at each step the next merge's rank and the current first and last symbols."""
        symbols = list(text)
        while True:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(symbols)
            ]
            min_rank = min(ranks, default=inf)
            yield min_rank, symbols[0], symbols[-1]
            if min_rank == inf:
                return
            pos = ranks.index(min_rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
