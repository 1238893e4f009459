"""Words grouped with the commoner spelling that they differ from by one letter.

Every word's one-letter edits are generated and looked up in Bloom filters of the vocabulary.
The few that may exist are then joined with the vocabulary itself, which removes the false
ones. Only deletions and replacements by a smaller letter are generated: together they meet
every pair of near words once.

There is one filter for each length of word. Filters are broadcast in groups of a fixed size,
and a length with more words than that is split, so memory does not grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log2, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeflow.llm.texts import mix
from pledgeflow.session import cut_lineage, spread

#: The letters of words: a-z and U+00C0 to U+00FF, of which only A-Z are ever lower-cased.
LETTERS = np.concatenate([np.arange(ord("a"), ord("z") + 1), np.arange(0xC0, 0x100)])
RUN = "[A-Za-z\\u00C0-\\u00FF]"
#: Words whose filters are broadcast together; two share a 64-bit block on average.
FILTER_WORDS = 8_000_000
WORDS_PER_BLOCK = 2

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_LETTER_VALUES = mix(LETTERS.astype(np.uint64))


class Shard(NamedTuple):
    """The blocks that hold the words of one length, or those of one of its ``parts``."""

    start: int
    blocks: int
    part: int
    parts: int

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(whether it belongs here, block, bits) of each fingerprint."""
        mixed = mix(prints)
        block = self.start + ((mixed >> np.uint64(32)) * np.uint64(self.blocks) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(len(mixed), np.uint64)
        for shift in (0, 6, 12, 18, 24):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        here = mix(mixed) % np.uint64(self.parts) == self.part if self.parts > 1 else np.ones(len(mixed), bool)
        return here, block, bits


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """(doc_id, word): every maximal run of at least ``min_length`` letters in ``text``, A-Z lower-cased."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"{RUN}{{{min_length},}}"), F.lit(0)))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", runs.alias("run")).select("doc_id", F.translate("run", capitals, capitals.lower()).alias("word"))


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, positions in ``words``, matrix of code points) of all words of each length."""
    texts = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in texts], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, texts[rows].astype(f"<U{length}").view(np.uint32).reshape(len(rows), length)


def _powers(length: int) -> np.ndarray:
    powers = np.full(length, _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _blocks_of(batches: Iterator[pa.RecordBatch], shards: dict[int, Shard]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length, _, codes in _by_length(batch.column("word")):
            prints = (mix(codes.astype(np.uint64)) * _powers(length)).sum(1, dtype=np.uint64)
            here, block, bits = shards[length].find(prints)
            yield pa.RecordBatch.from_arrays([pa.array(block[here]), pa.array(bits[here].view(np.int64))], ["block", "bits"])


def _edits(codes: np.ndarray, shards: dict[int, Shard], table: np.ndarray) -> Iterator[tuple[np.ndarray, int, list[str]]]:
    """(rows, position, new letter or '' for none) of the edits that the filters may hold."""
    length = codes.shape[1]
    powers, values = _powers(length), mix(codes.astype(np.uint64))
    terms = values * powers
    total, before = terms.sum(1, dtype=np.uint64), np.zeros(len(codes), np.uint64)

    def held(prints: np.ndarray, shard: Shard) -> np.ndarray:
        here, block, bits = shard.find(prints)
        return np.flatnonzero(here & (table[block] & bits == bits))

    for i in range(length):
        if length in shards:
            smaller = np.searchsorted(LETTERS, codes[:, i])
            rows = np.repeat(np.arange(len(codes)), smaller)
            letter = np.arange(len(rows)) - np.repeat(np.cumsum(smaller) - smaller, smaller)
            hits = held(total[rows] + (_LETTER_VALUES[letter] - values[rows, i]) * powers[i], shards[length])
            yield rows[hits], i, [chr(c) for c in LETTERS[letter[hits]]]
        after = total - before - terms[:, i]
        if length - 1 in shards:
            # Of equal neighbours only the last is deleted; the others would give the same word.
            rows = np.flatnonzero(codes[:, i] != codes[:, i + 1]) if i + 1 < length else np.arange(len(codes))
            hits = held(before[rows] + after[rows] * _INVERSE, shards[length - 1])
            yield rows[hits], i, [""] * len(hits)
        before += terms[:, i]


def _candidates(batches: Iterator[pa.RecordBatch], filters) -> Iterator[pa.RecordBatch]:
    shards, table = filters.value
    for batch in batches:
        words, counts = batch.column("word"), batch.column("n")
        for _, members, codes in _by_length(words):
            for rows, i, letters in _edits(codes, shards, table):
                if len(rows):
                    at = pa.array(members[rows])
                    found = words.take(at)
                    edited = [w[:i] + c + w[i + 1 :] for w, c in zip(found.to_pylist(), letters, strict=True)]
                    yield pa.RecordBatch.from_arrays([found, counts.take(at), pa.array(edited)], ["word", "n", "near"])


def _groups(sizes: dict[int, int], limit: int) -> Iterator[dict[int, Shard]]:
    """Shards by length of word, together for at most ``limit`` words."""
    group: dict[int, Shard] = {}
    start = words = 0
    for length, count in sorted(sizes.items()):
        parts = ceil(count / limit)
        for part in range(parts):
            share = ceil(count / parts)
            if group and (words + share > limit or length in group):
                yield group
                group, start, words = {}, 0, 0
            blocks = ceil(share / WORDS_PER_BLOCK)
            group[length] = Shard(start, blocks, part, parts)
            start, words = start + blocks, words + share
    if group:
        yield group


def near_words(vocabulary: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """(word, n, near, near_n): every ordered pair of words of ``vocabulary`` (word, n) one edit apart."""
    spark = vocabulary.sparkSession
    length = F.char_length("word")
    # One row per length of word.
    sizes = {r[0]: r[1] for r in vocabulary.groupBy(length).count().collect()}
    found = []
    for shards in _groups(sizes, filter_words):
        members = vocabulary.where(length.isin(list(shards))).select("word")
        blocks = members.mapInArrow(lambda b, s=shards: _blocks_of(b, s), "block bigint, bits bigint")
        # At most one row per word of the group, whose number is limited.
        rows = blocks.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        table = np.zeros(sum(s.blocks for s in shards.values()), np.uint64)
        table[rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        filters = spark.sparkContext.broadcast((shards, table))
        askers = vocabulary.where(length.isin([*shards, *(k + 1 for k in shards)]))
        found.append(askers.mapInArrow(lambda b, f=filters: _candidates(b, f), "word string, n bigint, near string"))
    if not found:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    exact = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = reduce(DataFrame.unionByName, found).join(exact, "near")
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back)))


def spelling_groups(
    words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """One row per different word of ``words`` (word, a row per occurrence) with its usual spelling.

    Returns word; form (the commonest word one edit away, the smallest of equals, if it occurs
    ``ratio`` times as often, else null); root (where following forms ends); n (occurrences);
    n_near (words one edit away); form_n (occurrences of form). Words shorter than
    ``min_length`` or rarer than ``min_count`` take no part, nor do nulls and words with
    characters other than ``LETTERS``.
    """
    usable = F.col("word").rlike(f"^{RUN}+\\z") & (F.char_length("word") >= min_length)
    counted = words.where(usable).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = cut_lineage(spread(counted.where(F.col("n") >= min_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    around = near_words(vocabulary, filter_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= ratio * F.col("n")
    grouped = vocabulary.join(around, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n"),
    )
    grouped = cut_lineage(grouped)
    roots = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    # Every step multiplies the count, which bounds the steps; each join doubles those taken.
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    for _ in range(ceil(log2(max(1, log10(most) / log10(ratio)))) if ratio > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
