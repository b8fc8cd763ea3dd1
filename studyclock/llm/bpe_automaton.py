"""A deterministic automaton that counts the tokens in the byte-pair encoding of a word.

A token sequence is a word's encoding if and only if no merge would apply across the boundary of two
adjacent tokens (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", CIAA
2024). It is therefore enough to track hypotheses, each holding a token prefix and the tokens with
that prefix that may follow the previous token. A state is the set of active hypotheses, each with
its pending token count. Each transition emits the count that all hypotheses have completed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Use a lone surrogate as the sentinel because it never occurs in valid text.
END_OF_WORD = "\ud800"


class Hypothesis(NamedTuple):
    """A partial token. `allowed` is a bitmask over the tokens starting with `prefix`, sorted by spelling.

    While the prefix is empty, `allowed` instead holds the previous token's index, or -1 if there is none.
    """

    prefix: str
    allowed: int


State = tuple[tuple[Hypothesis, int], ...]
START_STATE: State = ((Hypothesis("", -1), 0),)


class BpeAutomaton:
    """Token-counting automaton for `merges` over `alphabet`, where a word's last token ends in `suffix`."""

    def __init__(
        self, alphabet: Sequence[str], merges: Sequence[Sequence[str]], suffix: str
    ):
        spellings = {char: char for char in alphabet}
        spellings |= {char + suffix: char + END_OF_WORD for char in alphabet}
        # Sorting by lineage puts each token before those that extend it to the right, latest merge first.
        lineage_by_token = {token: (index,) for index, token in enumerate(spellings)}
        self._made_by: dict[str, tuple[int, str]] = {}
        self._ranks_by_left = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            if (
                left not in spellings
                or right not in spellings
                or left + right in spellings
            ):
                raise ValueError(
                    f"merge {rank} must make a new token of two earlier ones"
                )
            spellings[left + right] = spellings[left] + spellings[right]
            lineage_by_token[left + right] = (*lineage_by_token[left], -rank)
            self._made_by[left + right] = rank, right
            self._ranks_by_left[left].append(rank)

        self._tokens = sorted(spellings, key=spellings.get)
        self._spellings = [spellings[token] for token in self._tokens]
        lineages = sorted(lineage_by_token.values())
        lineage_index = {lineage: index for index, lineage in enumerate(lineages)}
        self._lineage_place = np.array(
            [lineage_index[lineage_by_token[token]] for token in self._tokens]
        )
        # For each merge, the range of tokens that still start with its right operand when it is applied.
        self._exposed = np.array(
            [
                (
                    lineage_index[lineage_by_token[right]],
                    bisect_left(lineages, (*lineage_by_token[right], 1 - rank)),
                )
                for rank, (_, right) in enumerate(merges)
            ],
            int,
        ).reshape(-1, 2)
        self._followers = lru_cache(maxsize=8192)(self._find_followers)
        self._span = lru_cache(maxsize=1 << 17)(self._find_span)

    def step(self, state: State, symbol: str) -> tuple[State, int]:
        """Consume an alphabet symbol or `END_OF_WORD` and return the next state and emitted token count."""
        hypotheses = []
        for (prefix, allowed), pending in state:
            next_prefix = prefix + symbol
            start, end = self._span(next_prefix)
            if start == end:
                continue
            allowed = allowed if prefix else self._followers(allowed)
            allowed = (allowed >> (start - self._span(prefix)[0])) & (
                (1 << (end - start)) - 1
            )
            if allowed & 1 and self._spellings[start] == next_prefix:
                if symbol == END_OF_WORD:
                    return START_STATE, pending + 1
                hypotheses.append((Hypothesis("", start), pending + 1))
                allowed -= 1
            if allowed:
                hypotheses.append((Hypothesis(next_prefix, allowed), pending))
        emitted = min(pending for _, pending in hypotheses)
        return (
            tuple(
                sorted(
                    (hypothesis, pending - emitted)
                    for hypothesis, pending in hypotheses
                )
            ),
            emitted,
        )

    def _find_span(self, prefix: str) -> tuple[int, int]:
        """Return the half-open index range of tokens whose spelling starts with `prefix`."""
        return bisect_left(self._spellings, prefix), bisect_left(
            self._spellings, prefix + "\uffff"
        )

    def _find_followers(self, token_index: int) -> int:
        """Return a bitmask of the tokens that may follow the given token.

        Walks the right spine of the token's merge tree. If a subtoken is the left operand of a merge
        ranked before the one that consumed it, that merge would apply across the token boundary, so
        the tokens in its `_exposed` range cannot follow.
        """
        crossing_ranks = []
        subtoken = self._tokens[token_index] if token_index >= 0 else None
        rank_limit = len(self._exposed)
        while subtoken is not None:
            ranks = self._ranks_by_left.get(subtoken, [])
            crossing_ranks += ranks[: bisect_left(ranks, rank_limit)]
            rank_limit, subtoken = self._made_by.get(subtoken, (0, None))
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(self._tokens) + 1)
            for bounds in self._exposed[crossing_ranks].T
        )
        is_allowed = (np.cumsum(start_counts - end_counts) == 0)[self._lineage_place]
        return int.from_bytes(
            np.packbits(is_allowed, bitorder="little").tobytes(), "little"
        )
