"""Strict JSON parsing for string columns.

`get_json_object` accepts single quotes, ignores trailing content and does not distinguish numbers
from strings. The reports need to detect malformed documents and type mismatches, so they parse
with `from_json` and extract values as variants, which preserve the JSON type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Generated randomly per process, so it cannot collide with stored data.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse `text` into a struct of `fields_ddl`, or null unless it is exactly one JSON object.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an
    array and followed by a sentinel, which must be parsed as the second and last element.

    JSON allows duplicate keys, but variants only accept them with a session config, which is set
    here. The parser rejects documents nested about a thousand levels deep.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    schema = (
        f"items array<struct<{fields_ddl}, {_END_SENTINEL}: boolean>>, error string"
    )
    parsed = F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    return F.get(F.transform(F.array(parsed), _extract_single_item), 0)


def _extract_single_item(parsed: Column) -> Column:
    """Unwrap the object if it is valid. Called via `transform` so `parsed` is evaluated once."""
    items = parsed["items"]
    is_valid = (
        parsed["error"].isNull() & (F.size(items) == 2) & F.get(items, 1)[_END_SENTINEL]
    )
    return F.when(is_valid, F.get(items, 0))


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number, otherwise return null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def json_array(value: Column) -> Column:
    """Cast a variant to an array of variants if it is a JSON array, otherwise return null."""
    return value.try_cast("array<variant>")


def json_id(value: Column) -> Column:
    """Cast a JSON integer or ASCII digit string to bigint; null for other values or on overflow."""
    is_id = (F.schema_of_variant(value) == "BIGINT") | json_string(value).rlike(
        r"\A[0-9]+\z"
    )
    return F.when(is_id, value.try_cast("string").try_cast("bigint"))
