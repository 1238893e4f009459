"""Finding and removing documents that contain passages of a benchmark.

The words of each shard of the corpus are put into a suffix array. Every run of test
words is then located by binary search, one word at a time, which gives all verbatim
occurrences and their places. Longer matches are runs of overlapping occurrences and
are reported as one span. Suffixes that begin with a word pair of no test item cannot
match and are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.llm.texts import Words, mix, unused_name, utf8_chunks
from pledgeflow.sources.tables import read_table

WINDOW_WORDS = 10
#: Test text that is sent to the tasks at once; larger benchmarks are searched in several blocks.
BLOCK_BYTES = 32_000_000

#: Words are runs of digits, letters and non-ASCII characters, in lower case.
SEPARATORS = np.r_[0x00:0x30, 0x3A:0x61, 0x7B:0x80]

_RESULT = "struct<n_words:bigint,spans:array<struct<item:bigint,start:int,end:int>>>"
_SPAN = pa.struct([("item", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


class Passages:
    """All windows of the test items as rows of word fingerprints, each different window once."""

    def __init__(self, texts: pa.Array, window: int):
        words = Words(SEPARATORS)
        rows: dict[bytes, list[int]] = {}
        item = 0
        for content, offsets in utf8_chunks(texts):
            prints, _, first = words.find(content, offsets)
            for begin, end in zip(first[:-1], first[1:], strict=True):
                for at in range(begin, max(end - window, begin) + 1 if end > begin else begin):
                    rows.setdefault(prints[at : min(at + window, end)].tobytes(), []).append(item)
                item += 1
        keys = sorted(rows, key=len)
        self.lengths = np.array([len(key) // 8 for key in keys], np.int64)
        self.words = np.zeros((len(keys), window), np.uint64)
        for row, key in enumerate(keys):
            self.words[row, : len(key) // 8] = np.frombuffer(key, np.uint64)
        self.items = [sorted(set(rows[key])) for key in keys]
        self.single = np.unique(self.words[self.lengths == 1, 0])
        longer = self.words[self.lengths > 1]
        self.pairs = np.unique(_pair(longer[:, 0], longer[:, 1])) if window > 1 else self.single[:0]


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(3) + right)


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _bound(column: np.ndarray, low: np.ndarray, high: np.ndarray, values: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each value in its own sorted range of ``column``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        seen = column[np.minimum(middle, len(column) - 1)]
        right = open_ & ((seen <= values) if after else (seen < values))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find_passages(prints: np.ndarray, owner: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """(window, word position) of every occurrence of a test window within one text of the shard."""
    window = passages.words.shape[1]
    follows = np.append(prints[1:], np.uint64(0))
    begins = np.flatnonzero(_contains(passages.single, prints) | _contains(passages.pairs, _pair(prints, follows)))
    none = np.empty(0, np.int64)
    if not len(begins):
        return none, none
    # Word columns of the suffixes; past the end of a text stands 0, which no word has.
    places = begins[:, None] + np.arange(window)
    inside = np.minimum(places, len(prints) - 1)
    suffixes = np.where((places < len(prints)) & (owner[inside] == owner[begins][:, None]), prints[inside], np.uint64(0))
    order = np.lexsort(suffixes.T[::-1])
    begins, suffixes = begins[order], suffixes[order]
    which = np.arange(len(passages.lengths))
    low, high = np.zeros(len(which), np.int64), np.full(len(which), len(begins))
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for depth in range(window):
        column, values = np.ascontiguousarray(suffixes[:, depth]), passages.words[which, depth]
        low, high = _bound(column, low, high, values, False), _bound(column, low, high, values, True)
        found = low < high
        which, low, high = which[found], low[found], high[found]
        whole = passages.lengths[which] == depth + 1
        done.append((which[whole], low[whole], high[whole]))
        which, low, high = which[~whole], low[~whole], high[~whole]
    which, low, high = (np.concatenate(parts) for parts in zip(*done, strict=True))
    counts = high - low
    each = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return np.repeat(which, counts), begins[each]


def _matches(texts: pa.Array, passages: Passages, ids: list[int | None]) -> pa.Array:
    words, out = Words(SEPARATORS), []
    for content, offsets in utf8_chunks(texts):
        prints, owner, first = words.find(content, offsets)
        counts = np.diff(first)
        spans: dict[int, dict[int, list[tuple[int, int]]]] = {}
        windows, places = find_passages(prints, owner, passages)
        for k in np.argsort(places, kind="stable").tolist():
            window, place = int(windows[k]), int(places[k])
            text = int(owner[place])
            start = place - int(first[text])
            end = start + int(passages.lengths[window])
            for item in passages.items[window]:
                runs = spans.setdefault(text, {}).setdefault(item, [])
                if runs and start <= runs[-1][1]:
                    runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
                else:
                    runs.append((start, end))
        for text, n_words in enumerate(counts.tolist()):
            found = [(s, e, i) for i, runs in spans.get(text, {}).items() for s, e in runs]
            out.append({"n_words": n_words, "spans": [{"item": ids[i], "start": s, "end": e} for s, e, i in sorted(found)]})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN))]))


def _search(text: Column, items: DataFrame, window: int) -> Column:
    """The matches of one block of items in each text."""
    rows = items.toArrow()
    ids = rows.column(0).to_pylist()
    passages = items.sparkSession.sparkContext.broadcast(Passages(rows.column(1).combine_chunks(), window))

    @F.arrow_udf(_RESULT)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _matches(texts, passages.value, ids)

    return search(text)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    column: str = "matches",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a column of struct<n_words, spans>, the places where test items occur word for word.

    A span is (item, start, end) in words, end exclusive: the union of overlapping runs of
    ``window`` words that the text shares with the item. An item of fewer words must occur
    whole. Null texts have no words, and items without words occur nowhere. An item listed
    twice is found twice. All columns of ``docs`` but one named like ``column`` stay.
    """
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = [_search(F.col(text_column), items.where(part == block), window) for block in range(blocks)]
    if blocks == 1:
        return docs.withColumn(column, found[0])
    names = [f"_{column}_{block}" for block in range(blocks)]
    merged = F.struct(F.col(names[0])["n_words"].alias("n_words"), F.flatten(F.array(*[F.col(n)["spans"] for n in names])).alias("spans"))
    return docs.withColumns(dict(zip(names, found, strict=True))).withColumn(column, merged).drop(*names)


def hit_words(matches: str = "matches") -> Column:
    """How many words of a text lie in any span."""
    places = F.transform(F.col(matches)["spans"], lambda s: F.sequence(s["start"], s["end"] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no passage with the benchmark, with their columns."""
    matches = unused_name(docs, "matches")
    found = benchmark_matches(docs, benchmark, window, column=matches)
    return found.where(F.size(F.col(matches)["spans"]) == 0).select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document how many of its words repeat benchmark passages, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform(F.array_distinct(F.transform(F.col("matches")["spans"], lambda s: s["item"])), lambda i: i.cast("string")))
    return found.select("doc_id", F.col("matches")["n_words"].alias("n_words"), hit_words().alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
