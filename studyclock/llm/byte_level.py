"""The byte-level tokenizer alphabet, which maps each byte to one printable character."""

from __future__ import annotations

_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def bytes_to_unicode(data: bytes) -> str:
    """Decode as Latin-1, remapping space and non-printable bytes to code points starting at U+0100."""
    return data.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


ALPHABET = bytes_to_unicode(bytes(range(256)))
