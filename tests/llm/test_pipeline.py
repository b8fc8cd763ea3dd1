"""Test that each pipeline stage removes the documents it targets and passes the rest through."""

from collections import Counter

import corpus_pipeline
from studyclock.llm.token_files import read_token_files
from studyclock.session import create_local_df
from tests.llm.texts import (
    make_edge_case_rows,
    make_documents_df,
    collect_document_rows,
    random_text,
)

# Made-up words that stand in for toxic language.
TOXIC_TEMPLATE = "{} grumpwit {} snarfle"
BENCHMARK_QUESTION = random_text(12, "question")
CLEAN_DOCS = [
    (id, random_text(100, id), "small" if id < 10 else "large") for id in range(200)
]
TOXIC_DOCS = [
    (id, TOXIC_TEMPLATE.format(random_text(20, id), random_text(20, -id)), "large")
    for id in range(200, 240)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "large"),
    (301, CLEAN_DOCS[1][1].replace("a", "A"), "small"),
]
CONTAMINATED_DOCS = [(400, f"{random_text(50, 400)} {BENCHMARK_QUESTION}", "small")]


def run(spark, base_dir, rows):
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS[:30]]
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{base_dir}/{name}.parquet")
    return corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/out")


def test_filters_documents_at_expected_stage_and_tokenizes_mixture(spark, tmp_path):
    edge_cases = make_edge_case_rows(long_words=2000)
    index = run(
        spark,
        tmp_path,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + edge_cases,
    )
    non_toxic, deduplicated, decontaminated, mixed = (
        Counter(collect_document_rows(spark.read.parquet(f"{tmp_path}/out/{name}")))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    representatives = [edge_cases[i] for i in (0, 3, 4, 5, 7, 8, 10)]
    assert non_toxic == Counter(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + edge_cases
    )
    assert deduplicated == Counter(CLEAN_DOCS + CONTAMINATED_DOCS + representatives)
    assert decontaminated == Counter(CLEAN_DOCS + representatives)
    assert mixed.keys() < decontaminated.keys() and {
        mixed[row] for row in CLEAN_DOCS[:10]
    } == {3}
    assert Counter(row.doc_id for row in index.collect()) == Counter(
        r[0] for r in mixed.elements()
    )
    assert read_token_files(spark, f"{tmp_path}/out/tokens", [0]).count() == 3


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert run(spark, tmp_path, []).isEmpty()
