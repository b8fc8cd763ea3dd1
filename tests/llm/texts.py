"""Helpers for building test documents. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyclock.session import create_local_df

SYLLABLES = ("ba", "ke", "lin", "mo", "nu", "pra", "sé", "ti", "vor", "zu", "ße", "al")

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = tuple(
    "row key group draw cell before total size start words shard spans score count kept".split()
)


def random_text(n_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Return (id, text, source) rows with nulls, blanks, a very long text and duplicate rows/ids."""
    duplicate_row = (905, random_text(80, "repeated"), "b")
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\r\n", ""),
        (903, random_text(long_words, "long"), "a"),
        (904, "İstanbul ΟΔΟΣ é 🦴 \x00 漢字 x", "é"),
        duplicate_row,
        duplicate_row,
        (905, random_text(70, "same id"), "b"),
        (None, random_text(60, "no id"), None),
        (None, None, None),
        (-(2**63), "one", "b"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding columns operators must tolerate."""
    rows = [(*row, "a")[:3] for row in rows]
    df = create_local_df(spark, rows, "doc_id long, text string, source string")
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).repartition(partitions)


def collect_document_rows(df: DataFrame) -> list[tuple]:
    """Collect (id, text, source), asserting the extra `make_documents_df` columns are unchanged."""
    assert df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(row[3:] == CONFLICTING_COLUMNS for row in rows)
    return [row[:3] for row in rows]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
