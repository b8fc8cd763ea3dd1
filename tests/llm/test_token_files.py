"""Token files return exactly the reference tokenizer's ids, on full scans and document lookups."""

import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studyclock.llm import queries, token_files
from studyclock.llm.corpus import resolve_tokenizer_path
from studyclock.llm.encoding import Encoder
from studyclock.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from tests.compare import assert_same_rows
from tests.llm.texts import make_edge_case_rows, make_documents_df

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "a",
    "The",
    "é",
    "à",
    "×",
    "ª",
]
EDGE_CASE_FRAGMENTS += [
    "'",
    "'s",
    "'ll",
    ".",
    ",",
    "!",
    "-",
    "7",
    "🦴",
    "́",
    "<|endoftext|>",
    "\x00",
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.ENCODING_TOKENIZER)


@pytest.fixture(
    scope="module", params=[queries.ENCODING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_bytes(path: str, texts: list) -> list[bytes]:
    tokenizer = Tokenizer.from_file(path)
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array(texts))
    actual = [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_frames_are_independent_and_checksummed():
    file = io.BytesIO()
    contents = [b"first" * 100, b"second", b"third"]
    writer = SeekableWriter(file)
    for content in contents:
        writer.add(content)
    writer.finish(b"a note")
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        file.getvalue(), read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(contents)

    # Deliberately corrupt the second frame.
    reader = SeekableReader(io.BytesIO(file.getvalue().replace(b"second", b"sekond")))
    assert (reader.content(2), reader.content(0)) == (b"third", contents[0])
    assert reader.note() == b"a note"
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.content(1)
    for truncated in (file.getvalue()[:-1], b""):
        with pytest.raises(CorruptFileError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))


def test_edge_case_rows_round_trip_in_order_and_by_id(
    spark, path, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_FILE", 2)
    ids, texts, _ = zip(*make_edge_case_rows())
    output_dir = tmp_path / "token files"
    token_files.write_token_files(
        make_documents_df(spark, make_edge_case_rows()), str(output_dir), path, end_id=2
    )
    first_file, *_ = sorted((output_dir / "data").iterdir())
    first_file.with_name("tokens-of-a-lost-attempt.zst").write_bytes(
        first_file.read_bytes()
    )

    rows = (
        token_files.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    )
    assert_same_rows(
        [(row.doc_id, bytes(row.ids)) for row in rows],
        zip(ids, reference_token_bytes(path, texts)),
    )
    assert [row.doc_id for row in rows] == sorted(set(ids) - {None}) + [
        905,
        905,
        None,
        None,
    ]
    end_offsets = np.cumsum([row.n_tokens for row in rows]).tolist()
    assert [row.start for row in rows] == [0, *end_offsets[:-1]]

    first_file.write_bytes(b"damaged on purpose, and not needed for these documents")
    selected_rows = token_files.read_token_files(
        spark, str(output_dir), [904, 901, 5000]
    ).collect()
    assert sorted(selected_rows) == [row for row in rows if row.doc_id in (901, 904)]


def test_empty_input_produces_empty_store(spark):
    assert queries.round_trip_token_files(make_documents_df(spark, [])).isEmpty()


def test_sample_round_trips(spark, path, sample, sample_documents):
    ids, texts, _ = zip(*sample_documents)
    contents = reference_token_bytes(path, texts)
    counts = [len(content) // 4 for content in contents]
    expected = zip(
        ids, np.cumsum([0, *counts]).tolist(), counts, map(zlib.crc32, contents)
    )
    assert_same_rows(queries.token_file_index(spark, sample).collect(), expected)
