"""Find and remove passages of test sets in training texts, on built-in functions alone.

The hashes of the benchmark's word n-grams are broadcast. Every window that begins with the first
word of an n-gram of its length is looked up there inside the scan, so items of many lengths cost
little more than items of one. A hit counts once its words are verified. Only hits are shuffled.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. An item
of fewer than `n` words is one n-gram. Null and empty texts have no words and match nothing.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyclock.functions.text import SEPARATORS, enumerate_char_class
from studyclock.llm import steps
from studyclock.llm.corpus import document_key, text_or_empty, wrap_in_struct
from studyclock.operators.barrier import optimizer_barrier
from studyclock.operators.stack import union_by_name

WORD_PATTERN = f"[^{enumerate_char_class(SEPARATORS)}]+"
_SEPARATOR_PATTERN = f"[{enumerate_char_class(SEPARATORS)}]*"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, n: int = 10
) -> DataFrame:
    """For each row: `doc_id`, `n_words`, `hit_words` and `item_ids`.

    `hit_words` are the ascending positions, from 0, of the words inside any n-gram of `benchmark`
    (`item_id`, `text`). `item_ids` are the distinct, ascending ids of the items found; an item with
    a null id hits words but is not listed. Repeated rows and null ids get a result like any other
    row, other columns are ignored, and an empty benchmark hits nothing.
    """
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    rows = documents.select(
        "doc_id", document_key().alias("key"), n_words.alias("n_words")
    )
    return rows.join(_find_matches(documents, benchmark, n), "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, n: int = 10
) -> DataFrame:
    """The rows, with all their columns, that hold no n-gram of the benchmark."""
    rows = wrap_in_struct(documents, key=document_key())
    return rows.join(_find_matches(documents, benchmark, n), "key", "left_anti").select(
        "row.*"
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, n: int = 10
) -> DataFrame:
    """All rows, with each hit word and the separators after it cut from `text`."""
    hits = _find_matches(documents, benchmark, n)
    rows = wrap_in_struct(documents, key=document_key()).join(hits, "key", "left")
    text = F.col("row.text")
    clean = F.col("hit_words").isNull()
    pieces = F.when(
        ~clean, F.regexp_extract_all(text, F.lit(WORD_PATTERN + _SEPARATOR_PATTERN), 0)
    )
    rows = rows.withColumn("pieces", optimizer_barrier(pieces))
    kept = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), "hit_words")
    rest = F.array_join(F.transform(kept, lambda place: F.get("pieces", place)), "")
    cut = F.when(clean, text).otherwise(
        F.concat(F.regexp_extract(text, f"^{_SEPARATOR_PATTERN}", 0), rest)
    )
    return rows.select(F.col("row").withField("text", cut).alias("row")).select("row.*")


def _find_matches(documents: DataFrame, benchmark: DataFrame, n: int) -> DataFrame:
    """The `hit_words` and `item_ids` of each contaminated `key`, ready to be joined.

    A benchmark beyond the broadcast limit is split by hash, and the parts are scanned for in turn.
    """
    if n < 1:
        raise ValueError("n must be positive")
    grams = steps.checkpoint_and_free_shuffles(_build_benchmark_ngrams(benchmark, n))
    size = grams.agg(F.sum(F.octet_length("gram") + 64)).first()[0]
    parts = math.ceil((size or 1) / steps.MAX_BROADCAST_BYTES)
    found = union_by_name(
        steps.checkpoint_and_free_shuffles(
            _match_ngrams(documents, grams.filter(F.pmod("hash", F.lit(parts)) == part))
        )
        for part in range(parts)
    )
    if parts > 1:
        merged = (
            _sorted_union(F.collect_list(name)).alias(name)
            for name in ("hit_words", "item_ids")
        )
        found = steps.checkpoint_and_free_shuffles(found.groupBy("key").agg(*merged))
    row_bytes = 96 + 4 * F.size("hit_words") + 16 * F.size("item_ids")
    return F.broadcast(found) if steps.fits_broadcast(found, row_bytes) else found


def _build_benchmark_ngrams(benchmark: DataFrame, n: int) -> DataFrame:
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    windows = _explode_windows(
        items.withColumn("length", F.least(F.size("words"), F.lit(n)))
    )
    return windows.select(
        _first_word_hash().alias("opening"),
        F.xxhash64(_window()).alias("hash"),
        F.array_join(_window(), " ").alias("gram"),
        "length",
        "item_id",
    ).distinct()


def _match_ngrams(documents: DataFrame, grams: DataFrame) -> DataFrame:
    by_opening = grams.groupBy("opening").agg(F.collect_set("length").alias("lengths"))
    by_hash = grams.groupBy("hash").agg(
        F.collect_list(F.struct("gram", "item_id")).alias("listed")
    )
    texts = documents.select(document_key().alias("key"), _words())
    places = _explode_windows(texts.withColumn("length", F.lit(1)))
    windows = (
        places.join(F.broadcast(by_opening), _first_word_hash() == F.col("opening"))
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("start") + F.col("length") <= F.size("words"))
    )
    candidates = windows.join(
        F.broadcast(by_hash), F.xxhash64(_window()) == F.col("hash")
    ).select(
        "key", "start", "length", F.array_join(_window(), " ").alias("seen"), "listed"
    )
    verified = candidates.select("*", F.inline("listed")).filter(
        F.col("seen") == F.col("gram")
    )
    covered = F.sequence("start", F.col("start") + F.col("length") - 1)
    return verified.groupBy("key").agg(
        _sorted_union(F.collect_set(covered)).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _words() -> Column:
    folded = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return optimizer_barrier(
        F.regexp_extract_all(folded, F.lit(WORD_PATTERN), 0)
    ).alias("words")


def _explode_windows(texts: DataFrame) -> DataFrame:
    """A row for each `start` at which `length` of the `words` follow."""
    last = F.size("words") - F.col("length")
    return texts.filter(last >= 0).withColumn(
        "start", F.explode(F.sequence(F.lit(0), last))
    )


def _window() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def _first_word_hash() -> Column:
    return F.xxhash64(F.get("words", F.col("start")))


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
