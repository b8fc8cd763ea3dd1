"""Encode batches of text with the `tokenizers` library, caching the result for each word."""

from __future__ import annotations

import json
import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from studyclock.llm import byte_level
from studyclock.llm.batches import to_byte_buffer, from_bytes

MAX_CACHE_SIZE = 500_000
_PUNCTUATION = ".,:;!?"
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_SINGLE_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")


class Encoder:
    """Produce the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, packed as `id_type`.

    A plain byte-level tokenizer always splits at the start of whitespace and between a letter and
    punctuation, so texts are split at those boundaries and the ids of each segment are cached. Any
    other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        self._splits_at_words = _splits_at_words(json.loads(tokenizer_json))
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self.n_ids = max(self._library.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. The array must not contain nulls."""
        if not self._splits_at_words:
            return [self.pack(self._ids(text)) for text in texts.to_pylist()]
        data, offsets = to_byte_buffer(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = from_bytes(data, segment_offsets).dictionary_encode()
        if len(self._recent) > MAX_CACHE_SIZE:
            self._recent, self._older = {}, self._recent
        get_cached = self._recent.get
        packed = [
            get_cached(segment) or self._learn(segment)
            for segment in segments.dictionary.to_numpy(False)
        ]
        ids, id_offsets = to_byte_buffer(
            pa.array(packed, pa.large_binary()).take(segments.indices)
        )
        return from_bytes(
            ids, id_offsets[np.searchsorted(segment_offsets, offsets)]
        ).to_pylist()

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.id_type).tobytes()

    def _learn(self, segment: bytes) -> bytes:
        packed = self._older.get(segment)
        if packed is None:
            if _SINGLE_WORD_PATTERN.fullmatch(text := segment.decode()):
                ids = [
                    token.id
                    for token in self._model.tokenize(
                        byte_level.bytes_to_unicode(segment)
                    )
                ]
            else:
                ids = self._ids(text)
            packed = self.pack(ids)
        if len(segment) <= 64:
            self._recent[segment] = packed
        return packed

    def _ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _SINGLE_WORD_PATTERN.fullmatch(token["content"])
            or set(token["content"]) & set(string.whitespace + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    )


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode("latin-1")))


_IS_SPACE, _IS_STOP, _IS_LETTER = map(
    _build_byte_mask, (string.whitespace, _PUNCTUATION, string.ascii_letters)
)
_IS_VISIBLE = _build_byte_mask(
    string.ascii_letters + string.digits + string.punctuation
)
# UTF-8 continuation bytes of the letters from U+00C0 to U+00FF, whose lead byte is 0xC3.
_ENDS_ACCENTED = _build_byte_mask(
    "".join(chr(ord(c) - 0x40) for c in _LETTERS if "À" <= c <= "ÿ")
)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word boundaries over the byte offsets 0 to `len(data)` inclusive."""
    is_boundary = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero((_IS_SPACE | _IS_STOP)[data[2:]]) + 2
    prev_bytes = data[positions - 1]
    after_letter = (
        _IS_LETTER[prev_bytes]
        | (data[positions - 2] == 0xC3) & _ENDS_ACCENTED[prev_bytes]
    )
    is_boundary[positions] = (
        after_letter | _IS_VISIBLE[prev_bytes] & _IS_SPACE[data[positions]]
    )
    return is_boundary
