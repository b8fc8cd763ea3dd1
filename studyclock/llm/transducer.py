"""Compile a tokenizer into a deterministic transducer from code points to token counts.

Lowercasing, word splitting, UTF-8 encoding and byte-pair encoding are each finite-state, and so is
their composition. Each transition stores the number of tokens it emits. Transitions are compiled on
first use, as in a regex engine's lazy DFA, since a corpus visits few of the possible states.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from studyclock.llm import byte_level
from studyclock.llm.bpe_automaton import END_OF_WORD, START_STATE, BpeAutomaton

# The pre-tokenizer pattern that `CountingTransducer._split` implements as a state machine.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPLIT_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])

MAX_TRANSITIONS = 1_000_000
_SPECIAL_TOKEN_MARKER = "\ud801"
_SLOT_BITS = 21
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class CountingTransducer:
    """Token-counting transducer for a `tokenizers` JSON definition. State 0 is the word boundary."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        check_supported(config)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._words = BpeAutomaton(
            byte_level.ALPHABET, merges, model["end_of_word_suffix"]
        )
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

        # Delegate lowercasing and character classes to `tokenizers` so the Unicode versions match.
        minimal_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._lowered = cache(tokenizer.normalizer.normalize_str)
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._kind = cache(self._find_kind)
        self._forget()

    def symbols(self, text: str) -> str:
        """Normalize text to NFC and replace each special token with a single marker symbol."""
        return _SPECIAL_TOKEN_MARKER.join(
            (
                part
                if unicodedata.is_normalized("NFC", part)
                else NFC().normalize_str(part)
            )
            for part in self._special.split(text)
        )

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of `symbols` from its start state; return final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for row in symbols:
            keys = states << 32 | row
            slots = (keys.view(np.uint64) * _GOLDEN_RATIO >> (64 - _SLOT_BITS)).view(
                np.int64
            )
            transitions = self._slot_moves[slots]
            cache_misses = np.flatnonzero(self._slot_keys[slots] != keys)
            if len(cache_misses):
                transitions[cache_misses] = [
                    self._move(key) for key in keys[cache_misses].tolist()
                ]
                self._slot_keys[slots[cache_misses]] = keys[cache_misses]
                self._slot_moves[slots[cache_misses]] = transitions[cache_misses]
            states = transitions >> 32
            counts += transitions & 0xFFFFFFFF
        return states, counts

    def trim(self) -> None:
        """Clear the transition cache if it is too large, invalidating all state ids except 0."""
        if len(self._moves) > MAX_TRANSITIONS:
            self._forget()

    def _forget(self) -> None:
        self._states = [("", START_STATE)]
        self._numbers = {self._states[0]: 0}
        self._moves: dict[int, int] = {}
        self._slot_keys = np.full(1 << _SLOT_BITS, -1, np.int64)
        self._slot_moves = np.zeros(1 << _SLOT_BITS, np.int64)

    def _move(self, key: int) -> int:
        """Map a bit-packed (state, code point) key to a bit-packed (next state, token count)."""
        if key not in self._moves:
            state, count = self._compile(
                *self._states[key >> 32], chr(key & 0xFFFFFFFF)
            )
            state_id = self._numbers.setdefault(state, len(self._states))
            if state_id == len(self._states):
                self._states.append(state)
            self._moves[key] = state_id << 32 | count
        return self._moves[key]

    def _compile(self, mode: str, bpe_state, symbol: str) -> tuple[tuple, int]:
        count = int(symbol == _SPECIAL_TOKEN_MARKER)
        mode, output = self._split(
            mode, " " if symbol == _SPECIAL_TOKEN_MARKER else self._lowered(symbol)
        )
        for character in output:
            for bpe_symbol in (
                END_OF_WORD
                if character == END_OF_WORD
                else byte_level.bytes_to_unicode(character.encode())
            ):
                bpe_state, n_emitted = self._words.step(bpe_state, bpe_symbol)
                count += n_emitted
        return (mode, bpe_state), count

    def _split(self, mode: str, characters: str) -> tuple[str, str]:
        """Advance the word splitter and return its next mode and output.

        The output has `END_OF_WORD` after each word. The mode is empty between words; otherwise it
        is the character class of the current run, or the buffered prefix of a possible contraction.
        """
        output = ""
        for character in characters:
            char_class, buffered = self._kind(character), mode + character
            if not mode.startswith("'"):
                output += END_OF_WORD if mode and char_class != mode else ""
                if character == "'" and char_class != mode:
                    mode = character
                elif char_class in ("letter", "symbol"):
                    mode, output = char_class, output + character
                else:
                    mode = ""
                    output = output + (
                        character + END_OF_WORD if char_class == "digit" else ""
                    )
            elif buffered in CONTRACTIONS:
                mode, output = "", output + buffered + END_OF_WORD
            elif any(contraction.startswith(buffered) for contraction in CONTRACTIONS):
                mode = buffered
            else:
                mode, flushed = self._split("symbol", buffered)
                output += flushed
        return mode, output

    def _find_kind(self, character: str) -> str:
        if not self._pieces(character):
            return "space"
        if len(self._pieces("a" + character)) == 1:
            return "letter"
        return "symbol" if len(self._pieces("!" + character)) == 1 else "digit"


def check_supported(definition: dict) -> None:
    """Raise `ValueError` for unsupported tokenizers rather than produce incorrect counts.

    Only lowercasing byte-level BPE with an end-of-word suffix is supported.
    """
    model = definition["model"]
    split_step, *remaining_steps = (definition["pre_tokenizer"] or {}).get(
        "pretokenizers", [{}]
    )
    normalizers = (definition["normalizer"] or {}).get("normalizers", [])
    unsupported_flags = ("single_word", "normalized")
    is_supported = (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and [step["type"] for step in normalizers] == ["NFC", "Replace", "Lowercase"]
        and (normalizers[1]["pattern"], normalizers[1]["content"])
        == ({"Regex": r"\s+"}, " ")
        and split_step.get("pattern") == {"Regex": SPLIT_PATTERN}
        and [
            (step["type"], step.get("add_prefix_space"), step.get("use_regex"))
            for step in remaining_steps
        ]
        == [("ByteLevel", False, False)]
        and not any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    )
    if not is_supported:
        raise ValueError(
            "only lower-casing byte-level BPE with word ends can be compiled"
        )
