"""Count tokens exactly, without materializing them, using a transducer and a parallel prefix scan.

Texts are split into fixed-size chunks regardless of word boundaries, and all chunks are processed
in parallel. A chunk's entry state is not known in advance, so each possible entry state is mapped
to an exit state and a token count. These maps compose associatively, so a prefix scan over them
gives the cumulative count at every chunk (Mytkowicz et al., "Data-parallel finite-state
machines", ASPLOS 2014). As a result, one long text costs no more than many short ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from studyclock.llm.batches import Batches, split_batches_by_bytes, map_batches
from studyclock.llm.corpus import text_or_empty
from studyclock.llm.transducer import CountingTransducer, check_supported

CHUNK_SIZE = 256


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, matching `tokenizers`.

    No special tokens are added, and a special token string within a text counts as one token. Null
    and empty texts have 0 bytes and 0 tokens. Each row is counted independently, regardless of its
    id or length, and other columns are ignored. The tokenizer file is read once and broadcast; no
    shuffle is needed.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    check_supported(json.loads(definition))
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)

    def count_partition(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", 2 << 20):
            counts = count_text_tokens(
                _get_cached_transducer(broadcast_definition.value),
                batch["text"].to_pylist(),
            )
            yield batch["doc_id"], pc.binary_length(batch["text"]), counts

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return map_batches(
        texts, count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


def count_text_tokens(
    transducer: CountingTransducer, texts: Sequence[str], chunk_size: int = CHUNK_SIZE
) -> np.ndarray:
    """Count tokens in one or more texts. Spaces terminate each text and pad its last chunk."""
    transducer.trim()
    padded = [
        text + " " * (chunk_size - len(text) % chunk_size)
        for text in map(transducer.symbols, texts)
    ]
    symbols = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4")
    cumulative_counts = _prefix_scan(
        *_compute_state_maps(
            transducer, np.ascontiguousarray(symbols.reshape(-1, chunk_size).T)
        )
    )
    last_chunk_indices = np.cumsum([len(text) // chunk_size for text in padded]) - 1
    return np.diff(cumulative_counts[last_chunk_indices], prepend=0)


@lru_cache(maxsize=1)
def _get_cached_transducer(definition: str) -> CountingTransducer:
    """Return a transducer shared by a worker's tasks, so each transition is compiled only once."""
    return CountingTransducer(definition)


def _compute_state_maps(
    transducer: CountingTransducer, symbols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return entry states, exit states and counts, with one column per chunk and -1 in unused rows.

    Each chunk is first run from state 0, then from each exit state of the previous chunk, until no
    new states appear. Most runs quickly converge with the baseline run from state 0 and reuse its
    result for the rest of the chunk.
    """
    head, tail = np.split(symbols, [len(symbols) // 8])
    n_chunks = symbols.shape[1]
    entry_states = [np.zeros(n_chunks, np.int64)]
    baseline_state, head_count = transducer.run(entry_states[0], head)
    baseline_exit, tail_count = transducer.run(baseline_state, tail)
    exit_states = [baseline_exit]
    counts = [head_count + tail_count]
    while True:
        incoming = np.append(-1, exit_states[-1][:-1])
        is_new = (incoming >= 0) & (incoming != entry_states).all(axis=0)
        new_indices = np.flatnonzero(is_new)
        if not len(new_indices):
            return np.array(entry_states), np.array(exit_states), np.array(counts)
        outgoing = np.where(is_new, baseline_exit, -1)
        count = tail_count.copy()
        state, head_count = transducer.run(incoming[new_indices], head[:, new_indices])
        is_divergent = state != baseline_state[new_indices]
        if is_divergent.any():
            rerun_indices = new_indices[is_divergent]
            outgoing[rerun_indices], count[rerun_indices] = transducer.run(
                state[is_divergent], tail[:, rerun_indices]
            )
        count[new_indices] += head_count
        entry_states.append(np.where(is_new, incoming, -1))
        exit_states.append(outgoing)
        counts.append(count)


def _prefix_scan(
    entry_states: np.ndarray, exit_states: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the cumulative token count at each chunk's end. Each step doubles every map's span."""
    next_rows = np.zeros_like(exit_states)
    for row, states in enumerate(entry_states):
        next_rows[:, :-1][exit_states[:, :-1] == states[1:]] = row
    stride, n_chunks = 1, entry_states.shape[1]
    while stride < n_chunks:
        next_indices = next_rows[:, :-stride].copy(), np.arange(stride, n_chunks)
        counts[:, stride:] = counts[:, :-stride] + counts[next_indices]
        next_rows[:, stride:] = next_rows[next_indices]
        stride *= 2
    return counts[0]
