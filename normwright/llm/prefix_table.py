"""Byte-pair encoding (BPE) using dynamic programming over prefixes instead of repeated merging.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that the pair's bytes
encode to the same two tokens. Each input prefix therefore has exactly one valid last token: the one that ends there and
is compatible with the last token of the preceding prefix. The table of last tokens is built one byte at a time, and
appending bytes never changes existing entries.
"""

import base64
from array import array
from collections.abc import Mapping
from functools import cache
from pathlib import Path

from normwright.errors import InputError

_PAIR_CACHE_SIZE = 1 << 18


class Vocabulary:
    """BPE tokens by rank, their merge pairs, and an Aho-Corasick automaton to find the tokens ending at any byte.

    Every task holds a copy, so per-token and per-state values are stored in flat arrays, with -1 for missing values.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        # The left and right parts of each token's final merge. Unset for single bytes and unreachable tokens.
        self.heads, self.tails = self._per_token(), self._per_token()
        self.lengths = self._per_token()
        reachable_ranks = {}
        for token, rank in ranks.items():
            self.tokens[rank], self.lengths[rank] = token, len(token)
            if len(parts := self._merged_to_two(token)) == 2:
                self.heads[rank], self.tails[rank] = ranks[parts[0]], ranks[parts[1]]
            if len(parts) in (1, 2):
                reachable_ranks[token] = rank
        self._build_automaton(reachable_ranks)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse order, checking at each step that no merge across the token boundary would have
        been applied first. Rank ties are resolved in favor of the leftmost merge.
        """
        ranks = self.ranks
        tokens = self.tokens
        heads = self.heads
        tails = self.tails
        rank_limit = len(tokens)
        while ranks.get(tokens[left] + tokens[right], rank_limit) >= rank_limit:
            tail, head = tails[left], heads[right]
            if tail >= 0 and (left > right or head < 0):
                rank_limit, left = left, tail
            elif head >= 0:
                rank_limit, right = right + 1, head
            else:
                return True
        return False

    def _per_token(self) -> array:
        return array("i", [-1]) * len(self.tokens)

    def _merged_to_two(self, token: bytes) -> list[bytes]:
        parts = [token[i : i + 1] for i in range(len(token))]
        sentinel_rank = len(self.tokens)
        while len(parts) > 2:
            merge_ranks = [
                self.ranks.get(left + right, sentinel_rank)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(merge_ranks)) == sentinel_rank:
                break
            i = merge_ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _build_automaton(self, reachable_ranks: Mapping[bytes, int]) -> None:
        """Build the Aho-Corasick automaton, with one state per token prefix.

        `longest` maps each state to its longest suffix token, and `shorter` maps each token to the next shorter one.
        """
        prefixes = {
            token[:end] for token in reachable_ranks for end in range(len(token) + 1)
        }
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self.steps = {
            states[prefix[:-1]] << 8 | prefix[-1]: state
            for prefix, state in states.items()
            if prefix
        }
        self.fallbacks, self.longest, self.shorter = (
            array("i", [0]),
            array("i", [-1]),
            self._per_token(),
        )
        for prefix in list(states)[1:]:
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            suffix_token = self.longest[states[suffix]]
            self.fallbacks.append(states[suffix])
            self.longest.append(reachable_ranks.get(prefix, suffix_token))
            if prefix in reachable_ranks:
                self.shorter[reachable_ranks[prefix]] = suffix_token


class PrefixTable:
    """Stores the last token of every prefix of `data`, so any prefix's encoding can be recovered by backtracking."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = b""
        self._vocabulary = vocabulary
        self._last, self._states = [-1], [0]
        self._apart: dict[int, bool] = {}

    def append(self, chunk: bytes) -> None:
        """Append `chunk` and extend the table in constant time per byte."""
        vocabulary = self._vocabulary
        last_tokens = self._last
        states = self._states
        pair_cache = self._apart
        transitions = vocabulary.steps
        failure_links = vocabulary.fallbacks
        state = states[-1]
        longest = vocabulary.longest
        shorter = vocabulary.shorter
        lengths = vocabulary.lengths
        for byte in chunk:
            while (next_state := transitions.get(state << 8 | byte)) is None:
                state = failure_links[state]
            state, token = next_state, longest[next_state]
            # One of the tokens ending here must be valid, so the shortest needs no compatibility check.
            while (shorter_token := shorter[token]) >= 0 and (
                prev_token := last_tokens[-lengths[token]]
            ) >= 0:
                if (
                    is_compatible := pair_cache.get(
                        pair_key := prev_token << 24 | token
                    )
                ) is None:
                    if len(pair_cache) == _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = vocabulary.stay_apart(
                        prev_token, token
                    )
                if is_compatible:
                    break
                token = shorter_token
            last_tokens.append(token)
            states.append(state)
        self.data += chunk

    def rewrite(self, data: bytes) -> None:
        """Rebuild the table for `data`, reusing the entries for its common prefix with the current data."""
        prefix_length = 0
        for old_byte, new_byte in zip(self.data, data):
            if old_byte != new_byte:
                break
            prefix_length += 1
        del self._last[prefix_length + 1 :], self._states[prefix_length + 1 :]
        self.data = data[:prefix_length]
        self.append(data[prefix_length:])

    def ids(self, end: int | None = None) -> list[int]:
        """Return the token ids for the first `end` bytes, or for all bytes by default."""
        tokens = self._vocabulary.tokens
        last_tokens = self._last
        token_ids = []
        end = len(self.data) if end is None else end
        while end:
            token_ids.append(last_tokens[end])
            end -= len(tokens[last_tokens[end]])
        return token_ids[::-1]


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load and validate a rank file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >> 24
    ):
        raise InputError(
            f"{path} needs a token for every byte, and ranks below 2 ** 24"
        )
    vocabulary = Vocabulary(ranks)
    heads, tails = vocabulary.heads, vocabulary.tails
    if any(
        part_rank > rank and heads[part_rank] >= 0
        for rank, pair in enumerate(zip(heads, tails))
        for part_rank in pair
    ):
        raise InputError(
            f"the ranks in {path} are not the order in which its tokens were merged"
        )
    return vocabulary
