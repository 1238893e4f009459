"""Groups of near-duplicate documents by SetSketch registers.

Each document is the set of its shingles, which are runs of a few words. A sketch holds one small number for
each of many hash functions: the exponent of the smallest hash value, on a fine
exponential scale. Sketches of parts merge by taking the larger number, and the share of
equal numbers in two sketches follows the similarity of the sets.

1. Documents with equal sets form one node; only one of them goes on.
2. Bands of register values make buckets. The nodes of a bucket are compared with its
   smallest node.
3. Where a bucket still holds nodes of different groups, their sketches tell which nodes
   may have a link into which other group. Each such node is compared with that whole
   group, whose texts are sent once and not for each pair.

Before two full sets are compared, the likelihood of both sketches must allow the
similarity asked for. Links are confirmed on the full sets only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.llm.components import connected_components
from pledgeflow.llm.texts import Words, mix, utf8_chunks
from pledgeflow.operators.lookup import bounded
from pledgeflow.session import cut_lineage
from pledgeflow.sources.tables import read_table

#: A pair at the limit of 0.8 shares no band with probability 1e-7.
BANDS, BAND_REGISTERS = 40, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Base of the exponential scale and the largest register value.
SCALE, TRUNCATED = 1.001, 32767
#: Percent of the union that two sets must share.
SIMILARITY = 80
#: Estimates may be this much too low, four standard errors.
ESTIMATE_ERROR = 0.115
#: Nodes of one bucket that are compared in one task with as many others.
BLOCK = 1024
#: Rows that are compared in one call, from many small buckets or a few large ones.
CALL_ROWS = 4096
#: Shingles of one group, and of one call, whose full sets are held in a task together.
BLOCK_SHINGLES = 1_000_000

SEPARATORS = np.r_[0x09:0x0E, 0x20]

_random = np.random.default_rng(4)
_FACTORS = _random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 62, (BANDS, BAND_REGISTERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SKETCH = "struct<n_shingles:bigint,print_a:bigint,print_b:bigint,registers:binary>"
_ARROW_SKETCH = pa.struct([("n_shingles", pa.int64()), ("print_a", pa.int64()), ("print_b", pa.int64()), ("registers", pa.binary())])


def shingle_sets(texts: pa.Array, length: int = 2) -> Iterator[np.ndarray]:
    """The sorted fingerprints of each text's different runs of ``length`` words.

    A text of fewer words is its only shingle; one without words has none.
    """
    words = Words(SEPARATORS)
    for content, offsets in utf8_chunks(texts):
        prints, _, first = words.find(content, offsets)
        # runs[n - 1] holds the fingerprint of n words from each word on.
        runs = [prints]
        for n in range(1, length):
            runs.append(mix(runs[-1][:-1] * np.uint64(3) + prints[n:]) if len(runs[-1]) else runs[-1])
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            n = min(length, end - begin)
            yield np.unique(runs[n - 1][begin : end - n + 1]) if n else prints[begin:end]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set; those of a union are the larger ones of its parts."""
    lowest = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(lowest, (values[at : at + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, TRUNCATED).astype(np.uint16)


def _sketches(texts: pa.Array, length: int) -> pa.Array:
    rows = []
    for shingles in shingle_sets(texts, length):
        sums = [int(part.sum(dtype=np.uint64).view(np.int64)) for part in (shingles, mix(shingles + np.uint64(1)))]
        rows.append((len(shingles), *sums, sketch(shingles).tobytes() if len(shingles) else None))
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SKETCH, strict=True)], fields=list(_ARROW_SKETCH))


def _band_keys(registers: pa.Array) -> pa.Array:
    values = np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
    keys = mix((values * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel())


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely similarity of pairs of sets, from which registers are larger, smaller and equal.

    With known sizes, a register of the left set is larger with probability
    p(u - v * J) and smaller with p(v - u * J), where u and v are the shares of the sizes
    and p(x) = -log_b(1 - x * (b - 1) / b).
    """
    larger, smaller = (left > right).sum(axis=-1), (left < right).sum(axis=-1)
    u = n_left / (n_left + n_right)
    grid = np.linspace(0.3, 1, 71)
    most = np.minimum(u, 1 - u) / np.maximum(u, 1 - u)
    similarity = np.minimum(grid, most[..., None])

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-9, 1)

    up = chance(u[..., None] - (1 - u)[..., None] * similarity)
    down = chance((1 - u)[..., None] - u[..., None] * similarity)
    equal = REGISTERS - larger - smaller
    likelihood = larger[..., None] * np.log(up) + smaller[..., None] * np.log(down) + equal[..., None] * np.log(np.maximum(1 - up - down, 1e-9))
    return np.take_along_axis(similarity, likelihood.argmax(axis=-1)[..., None], -1)[..., 0]


def _registers(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, REGISTERS)


def _likely(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose sketches allow a similarity of ``least``."""

    @F.pandas_udf("boolean")
    def likely(left: pd.Series, right: pd.Series, n_left: pd.Series, n_right: pd.Series) -> pd.Series:
        return pd.Series(estimated_similarity(_registers(left), _registers(right), n_left.to_numpy(), n_right.to_numpy()) >= least)

    sides = [nodes.select(F.col("node").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("registers").alias(f"r_{s}")) for s in "ab"]
    near = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * least
    return pairs.join(sides[0], "a").join(sides[1], "b").where(near).where(likely("r_a", "r_b", "n_a", "n_b")).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, length: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share ``percent`` of their union."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(shingle_sets(left, length), shingle_sets(right, length), strict=True):
            shared = len(one) + len(other) - len(np.union1d(one, other))
            out.append(100 * shared >= percent * (len(one) + len(other) - shared))
        return pa.array(out, pa.bool_())

    sides = [texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").where(linked("text_a", "text_b")).select("a", "b")


def _reached(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """The other groups that each searching node of a bucket may have a link into."""
    rows = rows.sort_values("meeting", ignore_index=True)
    sketches = _registers(rows["registers"])
    sizes, groups, own, met = (rows[name].to_numpy() for name in ("n_shingles", "component", "own", "met"))
    bounds = np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1
    lefts, rights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for begin, end in zip([0, *bounds], [*bounds, len(rows)], strict=True):
        right = begin + np.flatnonzero(met[begin:end])
        left = begin + np.flatnonzero(own[begin:end])
        step = max(1, 20_000 // max(1, len(right)))
        for part in (left[at : at + step] for at in range(0, len(left), step)):
            # Equal registers alone bound the similarity closely enough to leave most pairs out.
            equal = (sketches[part][:, None] == sketches[right]).mean(axis=2, dtype=np.float32)
            i, j = np.nonzero((equal >= least - 0.02) & (groups[part][:, None] != groups[right]))
            lefts.append(part[i])
            rights.append(right[j])
    left, right = np.concatenate(lefts), np.concatenate(rights)
    likely = [np.empty(0, bool)]
    for k in range(0, len(left), 5000):
        x, y = left[k : k + 5000], right[k : k + 5000]
        likely.append(estimated_similarity(sketches[x], sketches[y], sizes[x], sizes[y]) >= least)
    kept = np.concatenate(likely)
    return pd.DataFrame({"node": rows["node"].to_numpy()[left[kept]], "component": groups[right[kept]]}).drop_duplicates()


def _other_groups(buckets: DataFrame, members: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """(node, component) of nodes that may have a link into another group that they meet in a bucket."""
    met = buckets.where("size > 2").join(members.select("node", "component"), "node")
    parts = met.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("key").agg(F.count(F.lit(1)).alias("parts"), F.max_by("component", F.struct("n", "component")).alias("main"))
    # Any link between groups has an end outside the bucket's main group: only those nodes search.
    met = cut_lineage(met.join(main.where("parts > 1").select("key", "main"), "key").withColumn("own", F.col("component") != F.col("main")).drop("main"))
    # A large bucket is dealt out in blocks, and every block meets every other.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = met.withColumns({"met": F.lit(True), "own_blocks": blocks, "met_blocks": blocks})
    both = met.where("own").withColumn("met", F.lit(False)).unionByName(met.withColumn("own", F.lit(False)))
    calls = met.count() // CALL_ROWS + 1

    def reached(rows: pd.DataFrame) -> pd.DataFrame:
        return _reached(rows, least)

    rows = _meetings(both, "key").join(nodes.select("node", "n_shingles", "registers"), "node")
    return rows.groupBy(F.pmod("meeting", F.lit(calls)).alias("call")).applyInPandas(reached, "node bigint, component bigint").distinct()


def _meetings(rows: DataFrame, key: str) -> DataFrame:
    """Deal the searching (own) and the searched (met) rows of each key into blocks, and let every two blocks meet."""

    def place(side: str, blocks: str) -> Column:
        every = F.sequence(F.lit(0), F.col(blocks) - 1)
        return F.when(F.col(side), F.array(F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int"))).otherwise(every)

    rows = rows.withColumn("x", F.explode(place("own", "own_blocks"))).withColumn("y", F.explode(place("met", "met_blocks")))
    return rows.withColumn("meeting", F.xxhash64(key, "x", "y")).select("meeting", "node", "component", "own", "met")


def _linked(rows: pd.DataFrame, percent: int, length: int) -> pd.DataFrame:
    """The searching nodes whose full sets link them with a node of the group they meet."""
    rows = rows.sort_values("meeting", ignore_index=True)
    sets = list(shingle_sets(pa.array(rows["text"], pa.large_string()), length))
    own = rows["own"].to_numpy()
    bounds = np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1
    linked = np.zeros(len(rows), bool)
    for begin, end in zip([0, *bounds], [*bounds, len(rows)], strict=True):
        left = begin + np.flatnonzero(own[begin:end])
        right = begin + np.flatnonzero(~own[begin:end])
        if not len(left) or not len(right):
            continue
        sizes = np.array([len(sets[j]) for j in right])
        shingles, places = np.unique(np.concatenate([sets[j] for j in right]), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        for i in left:
            held = np.isin(shingles, sets[i], assume_unique=True)
            shared = np.add.reduceat(held[places], starts, dtype=np.int64)
            linked[i] = (100 * shared >= percent * (len(sets[i]) + sizes - shared)).any()
    return rows.loc[linked, ["node", "component"]]


def _linked_groups(reach: DataFrame, members: DataFrame, texts: DataFrame, percent: int, length: int) -> DataFrame:
    """The rows (node, component) of ``reach`` whose node has a link into that group; some rows may repeat.

    A group's texts travel once for each block of searching nodes, not once for each pair.
    """
    own = reach.join(members.select("node", "n_shingles"), "node").withColumn("own", F.lit(True))
    met = members.join(bounded(reach.select("component").distinct()), "component").withColumn("own", F.lit(False))
    rows = own.unionByName(met).withColumn("met", ~F.col("own"))

    def blocks(side: str) -> Column:
        return F.ceil(F.sum(F.when(F.col(side), F.col("n_shingles"))) / BLOCK_SHINGLES).cast("int").alias(f"{side}_blocks")

    rows = rows.join(bounded(rows.groupBy("component").agg(blocks("own"), blocks("met"))), "component")
    rows = cut_lineage(_meetings(rows, "component").join(members.select("node", "n_shingles"), "node"))
    calls = (rows.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES + 1

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        return _linked(rows, percent, length)

    return (
        rows.select("meeting", "node", "component", "own")
        .join(texts, "node")
        .groupBy(F.pmod("meeting", F.lit(calls)).alias("call"))
        .applyInPandas(linked, "node bigint, component bigint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: int = SIMILARITY,
    shingle_words: int = 2,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    A document is the set of its runs of ``shingle_words`` words; one with fewer words is its
    only run. Two documents are linked if their sets share at least ``similarity`` percent of their
    union, and a component holds all that are linked directly or through others; it is
    named by its smallest id. Null and empty texts, and texts without words, stand alone.
    Rows with a null id are left out, as nothing can refer to them. Other columns are
    ignored.
    """

    @F.arrow_udf(_SKETCH)
    def sketches(texts: pa.Array) -> pa.Array:
        return _sketches(texts, shingle_words)

    @F.arrow_udf("array<bigint>")
    def band_keys(registers: pa.Array) -> pa.Array:
        return _band_keys(registers)

    least = similarity / 100 - ESTIMATE_ERROR
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sketched = cut_lineage(texts.select("doc_id", sketches("text").alias("s")).select("doc_id", "s.*"))
    same = sketched.where("n_shingles > 0").groupBy("n_shingles", "print_a", "print_b").agg(F.min(F.struct("doc_id", "registers")).alias("first"))
    nodes = cut_lineage(same.select("n_shingles", "print_a", "print_b", F.col("first.doc_id").alias("node"), F.col("first.registers").alias("registers")))

    keys = nodes.select("node", F.explode(band_keys("registers")).alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("lowest")).where("size > 1")
    buckets = cut_lineage(keys.join(shared, "key"))
    # Nodes that share several bands often fill several equal buckets; one of these is enough.
    different = buckets.groupBy("key", "size", "lowest").agg(F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"))
    different = different.groupBy("size", "lowest", "members").agg(F.min("key").alias("key"))
    buckets = cut_lineage(buckets.join(different.select("key"), "key"))
    # Most documents share no bucket; only the others are compared.
    involved = bounded(buckets.select("node").distinct())
    compared = cut_lineage(nodes.select("node", "n_shingles", "registers").join(involved, "node", "left_semi"))
    texts = cut_lineage(texts.withColumnRenamed("doc_id", "node").join(involved, "node", "left_semi").dropDuplicates(["node"]))

    pairs = buckets.where("node != lowest").select(F.col("node").alias("a"), F.col("lowest").alias("b")).distinct()
    links = cut_lineage(_confirmed(_likely(pairs, compared, least), texts, similarity, shingle_words))
    groups = connected_components(links)
    members = compared.join(groups, "node", "left").select("node", "n_shingles", F.coalesce("component", "node").alias("component"))
    members = cut_lineage(members)
    reach = cut_lineage(_other_groups(buckets, members, compared, least))
    more = _linked_groups(reach, members, texts, similarity, shingle_words).join(members.select("node", F.col("component").alias("a")), "node")
    # The groups found so far are the nodes of a much smaller graph.
    merged = connected_components(more.select("a", F.col("component").alias("b"))).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    groups = members.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))

    of_node = nodes.join(groups, "node", "left").select("n_shingles", "print_a", "print_b", F.coalesce("component", "node").alias("component_id"))
    return sketched.join(of_node, ["n_shingles", "print_a", "print_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def remove_near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``docs`` with only the smallest id of every near-duplicate group; rows with a null id stay.

    Texts count as near duplicates by runs of five words, which keeps texts that only share
    common phrases. Of rows with the same id one stays.
    """
    extra = near_duplicate_groups(docs, shingle_words=shingle_words).where("component_id != doc_id").select("doc_id")
    kept = docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
    counted = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    repeated = cut_lineage(counted.where("rows > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
