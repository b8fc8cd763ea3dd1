"""Column functions for normalizing and matching free text."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def enumerate_char_class(characters: str) -> str:
    """Escape ASCII characters individually for a regex character class, without using ranges.

    Java matches single characters with a lookup table, but chains a call for each range. On eight
    cores, a negated class of four ranges was ten times slower.
    """
    return "".join(rf"\x{code:02X}" for code in characters.encode("ascii"))


def words(text: Column) -> Column:
    """Return the words of `text` joined by single spaces.

    Non-alphanumeric ASCII characters are treated as separators; all other characters are preserved.
    """
    return F.trim(F.regexp_replace(text, f"[{enumerate_char_class(SEPARATORS)}]+", " "))


def normalize_text(text: Column) -> Column:
    """Normalize separators and lowercase ASCII letters so that spellings can be compared."""
    return F.translate(words(text), string.ascii_uppercase, string.ascii_lowercase)


def contains_ignore_case(text: Column, substring: str) -> Column:
    return text.rlike(f"(?iu){re.escape(substring)}")


def last_word(text: Column) -> Column:
    return F.substring_index(text, " ", -1)


def blank_to_null(text: Column) -> Column:
    """Return `text` unchanged, or null if it is empty or contains only spaces."""
    return F.when(F.trim(text) != "", text)
