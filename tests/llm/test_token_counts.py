"""The transducer's token counts exactly match those of the `tokenizers` library."""

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studyclock.llm import queries
from studyclock.llm import transducer as transducers
from studyclock.llm.corpus import resolve_tokenizer_path
from studyclock.llm.token_counts import count_text_tokens, count_tokens
from tests.compare import assert_same_rows
from tests.llm.texts import make_edge_case_rows, make_documents_df, random_text

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "'v",
    "l",
    "r",
    "e",
    "S",
    "a",
    "the",
    "1",
    "½",
    "!",
    ".",
    " ",
]
EDGE_CASE_FRAGMENTS += [
    "\n",
    "\x1c",
    "\x85",
    "́",
    "̸",
    "İ",
    "Σ",
    "ß",
    "🦴",
    "漢",
    "ᄀ",
    "ᅡ",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "</w>",
    "\x00",
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def transducer(path):
    return transducers.CountingTransducer(Path(path).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def counted(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: list(
        map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    ),
    st.sampled_from([1, 2, 3, 8, 17]),
)
def test_counts_match_tokenizer_for_any_chunk_size(
    transducer, counted, texts, chunk_size
):
    assert count_text_tokens(transducer, texts, chunk_size).tolist() == counted(texts)


def test_scan_propagates_state_for_words_spanning_many_chunks(transducer, counted):
    patterns = ("a", "ha", "!", "-=", "'", "abc", "🦴", ".")
    texts = [" " * offset + pattern * 3001 for pattern in patterns for offset in (0, 3)]
    texts.append(random_text(3000, 1).replace(" ", ""))
    for chunk_size in (31, 256):
        assert count_text_tokens(transducer, texts, chunk_size).tolist() == counted(
            texts
        )


def test_counts_match_tokenizer_for_concatenated_vocabulary_tokens(
    transducer, counted, path
):
    tokens = [
        token.removesuffix("</w>")
        for token in sorted(Tokenizer.from_file(path).get_vocab())
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(tokens, k=3)) for _ in range(1500)]
    assert count_text_tokens(transducer, texts, 16).tolist() == counted(texts)


def test_clearing_transition_cache_does_not_change_counts(
    transducer, counted, monkeypatch
):
    monkeypatch.setattr(transducers, "MAX_TRANSITIONS", 0)
    for texts in ([random_text(50, 1)], [random_text(50, 2), ""]):
        assert count_text_tokens(transducer, texts).tolist() == counted(texts)


def test_edge_case_rows_are_counted_independently(spark, path, counted):
    ids, texts = zip(*((id, text or "") for id, text, _ in make_edge_case_rows()))
    expected = zip(ids, (len(text.encode()) for text in texts), counted(list(texts)))
    assert_same_rows(
        count_tokens(make_documents_df(spark, make_edge_case_rows()), path).collect(),
        expected,
    )
    assert count_tokens(make_documents_df(spark, []), path).isEmpty()


def test_sample_counts_match_tokenizer(spark, sample, sample_documents, counted):
    counts = counted([text for _, text, _ in sample_documents])
    expected = [
        (d[0], len(d[1].encode()), n, n > 2048)
        for d, n in zip(sample_documents, counts)
    ]
    assert_same_rows(queries.token_counts(spark, sample).collect(), expected)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            make_documents_df(spark, []),
            resolve_tokenizer_path(queries.ENCODING_TOKENIZER),
        )
