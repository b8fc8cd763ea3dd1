"""Column functions that extract order details from a study's `rules` column.

The column holds JSON with escaped quotes and is often malformed. The exam name, contrast code and
priority are extracted with regexes, so they tolerate corruption elsewhere in the string. All other
fields require a valid JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyclock.functions.json_text import json_array, parse_json_object, json_string
from studyclock.functions.text import words

CONTRAST_XRAY_CODE = 43
SPECIAL_XRAY = "XRAY Special"

_STRING_PATTERN = r'"[^"]*+"'
_BARE_VALUE_PATTERN = r'[^"\[\]{},]++(?=[,}])'
_FLAT_LIST_PATTERN = rf'\[(?:{_STRING_PATTERN}|[^"\[\]]++)*+\]'

# Matches a quoted string (possibly unterminated), a bracket, or a run of other characters.
_TOKEN_PATTERN = r'"[^"]*+"?|[\[\]{}]|[^"\[\]{}]++'

# The values are optional so that the first occurrence of a key always matches, never a later one.
# A nested value is captured in a separate group, together with the rest of the string.
_LIST_VALUE_PATTERN = rf'(?s)"list":\s*+(?:({_FLAT_LIST_PATTERN}|{_STRING_PATTERN}|{_BARE_VALUE_PATTERN})|([\[{{].*))?'
_CODE_VALUE_PATTERN = r'"mod_study":(?:"?([+-]?[0-9]+))?'
_PRIORITY_VALUE_PATTERN = r'"priority":\s*+(?:"([^"]*+)")?'

_NON_SINGLETON_LIST_PATTERN = rf'"list"\s*+:\s*+\[(?!\s*+{_STRING_PATTERN}\s*+\])'


def strip_backslashes(rules: Column) -> Column:
    """Remove all backslashes from `rules`. Null becomes ''."""
    return F.replace(F.coalesce(rules, F.lit("")), F.lit("\\"))


def study_name(rules: Column) -> Column:
    """Extract the words of the first "list" value, or '' if it is missing or truncated."""
    flat, nested = (
        F.regexp_extract(strip_backslashes(rules), _LIST_VALUE_PATTERN, group)
        for group in (1, 2)
    )
    tokens = F.array(F.regexp_extract_all(nested, F.lit(_TOKEN_PATTERN), 0))
    return words(
        F.coalesce(
            F.nullif(flat, F.lit("")),
            F.get(F.transform(tokens, _take_balanced_tokens), 0),
        )
    )


def _take_balanced_tokens(pieces: Column) -> Column:
    """Concatenate tokens through the matching closing bracket, at any depth; '' if unbalanced."""
    opening = F.get(pieces, 0)
    closing = F.when(opening == "[", "]").otherwise("}")

    def make_state(depth: Column, token_count: Column) -> Column:
        return F.struct(depth.alias("depth"), token_count.alias("taken"))

    def consume_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token == opening, 1).when(token == closing, -1).otherwise(0)
        )
        is_open = (acc.depth > 0) | (acc.taken == 0)
        return F.when(
            is_open, make_state(acc.depth + depth_delta, acc.taken + 1)
        ).otherwise(acc)

    def get_balanced_length(acc: Column) -> Column:
        return F.when(acc.depth == 0, acc.taken).otherwise(0)

    length = F.aggregate(
        pieces, make_state(F.lit(0), F.lit(0)), consume_token, get_balanced_length
    )
    return F.array_join(F.slice(pieces, 1, length), "")


def is_special_xray(modalities: Column, rules: Column) -> Column:
    """Check for an XRAY-only study with the contrast code directly after its first "mod_study":."""
    code = F.nullif(
        F.regexp_extract(strip_backslashes(rules), _CODE_VALUE_PATTERN, 1), F.lit("")
    )
    return modalities.eqNullSafe("XRAY") & code.try_cast("bigint").eqNullSafe(
        CONTRAST_XRAY_CODE
    )


def modality(modalities: Column, rules: Column) -> Column:
    """Return `modalities`, with contrast x-rays relabeled as `SPECIAL_XRAY`."""
    return F.when(is_special_xray(modalities, rules), SPECIAL_XRAY).otherwise(
        modalities
    )


def priority(rules: Column) -> Column:
    """Extract the first "priority" value, such as routine or urgent, or '' if it is missing."""
    return F.regexp_extract(strip_backslashes(rules), _PRIORITY_VALUE_PATTERN, 1)


def parse_order(rules: Column) -> Column:
    """Parse `list` and `mod_study` as variants, or return null if `rules` is not a JSON object."""
    return parse_json_object(
        strip_backslashes(rules), "list: variant, mod_study: variant"
    )


def exam_count(order: Column) -> Column:
    """Return the length of a parsed order's `list`, or 0 if it is missing or not an array."""
    return F.coalesce(F.array_size(json_array(order["list"])), F.lit(0))


def has_multiple_exams(rules: Column) -> Column:
    """Check whether `exam_count` is at least 2. Most orders list one exam and skip JSON parsing."""
    may_have_multiple = strip_backslashes(rules).rlike(_NON_SINGLETON_LIST_PATTERN)
    return may_have_multiple & (exam_count(parse_order(rules)) >= 2)


def exam_names(order: Column) -> Column:
    """Return a parsed order's `list`, with non-string elements replaced by null."""
    return F.transform(json_array(order["list"]), json_string)
