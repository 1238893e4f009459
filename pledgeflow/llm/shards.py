"""Byte-balanced sharding by histogram sort, with DataFrame operations only.

Documents are ordered by a 62-bit key: the upper half is a hash of the text, the lower
half a hash of the id. Equal texts are neighbours in that order, and a shard boundary
separates them only where keeping them together would make shards uneven. Boundaries are found
without sorting: the bytes below evenly spaced probe keys are counted exactly, the
interval around each wanted boundary is probed again more finely, and so on until every
boundary is within the tolerance. Only then do the rows move, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pledgeflow.session import cut_lineage
from pledgeflow.sources.tables import read_table

SHARDS = 24
KEY_BITS = 62
#: The lower bits of a key, which tell equal texts apart.
ID_BITS = 31
#: Each refinement splits an interval into at most 2 ** PROBE_BITS parts.
PROBE_BITS = 11
#: A boundary may miss its target by this share of a shard's bytes.
TOLERANCE = 0.001
#: The same where it would otherwise separate equal texts, so groups of up to twice this share stay whole.
GROUP_TOLERANCE = 0.02
ROW_OVERHEAD = 8


def _splitters(keyed: DataFrame, shards: int, tolerance: float, group_tolerance: float) -> list[int]:
    """The first key of every shard but shard 0, by repeated exact counts below probe keys.

    Each round brings at most ``(shards - 1) * 2 ** PROBE_BITS`` sums to the driver,
    whatever the size of the table.
    """
    below = {0: 0}  # start of each interval being probed: bytes before it
    targets: list[float] = []
    found: dict[int, int] = {}
    shift, total = KEY_BITS, 0
    while shift and (shift == KEY_BITS or len(found) < shards - 1):
        # One refinement ends exactly at the groups of equal texts.
        parent, shift = shift, max(ID_BITS if shift > ID_BITS else 0, shift - PROBE_BITS)
        probe = F.shiftright("key", shift)
        inside = keyed if parent == KEY_BITS else keyed.where(F.shiftright("key", parent).isin([start >> parent for start in below]))
        sums: dict[int, list[tuple[int, int]]] = {}
        for row in inside.groupBy(probe.alias("probe")).agg(F.sum("size").alias("bytes")).collect():
            start = (row["probe"] << shift) >> parent << parent
            sums.setdefault(start, []).append((row["probe"] << shift, row["bytes"]))
        if parent == KEY_BITS:
            total = sum(size for _, size in sums.get(0, []))
            targets = [total * k / shards for k in range(1, shards)]
        allowed = (group_tolerance if shift == ID_BITS else tolerance) * total / shards
        nearer: dict[int, int] = {}
        for start, parts in sums.items():
            before = below[start]
            for key, size in sorted(parts):
                after = before + size
                for k, target in enumerate(targets):
                    if k in found or not before <= target < after:
                        continue
                    key_after = key + (1 << shift)
                    miss, splitter = min((target - before, key), (after - target, key_after))
                    if miss <= allowed or not shift:
                        found[k] = splitter
                    else:
                        nearer[key] = before
                before = after
        below = nearer
    return [found.get(k, 1 << KEY_BITS) for k in range(shards - 1)]


def shard_by_bytes(
    docs: DataFrame,
    shards: int = SHARDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    tolerance: float = TOLERANCE,
    group_tolerance: float = GROUP_TOLERANCE,
) -> DataFrame:
    """One row per document: id, size, text_crc32, shard and its gapless slot in the shard.

    Size is the text's UTF-8 bytes plus a fixed overhead; a null text has only the
    overhead and the checksum of an empty text. Repeated rows each get a slot. Equal texts
    share a shard unless they make up more than twice ``group_tolerance`` of its bytes. Shards of
    tables smaller than the shard count may be empty. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = cut_lineage(
        docs.select(
            F.col(id_column).alias(id_column),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), 31)
            .bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.col(id_column)), 33))
            .alias("key"),
        )
    )
    splitters = _splitters(keyed, shards, tolerance, group_tolerance)
    shard = F.size(F.filter(F.array(*[F.lit(s).cast("long") for s in splitters]), lambda s: s <= F.col("key"))) if splitters else F.lit(0)
    # The exchange. Numbering rows by their position in it needs it to be stored first.
    moved = cut_lineage(
        keyed.withColumn("shard", shard)
        .repartitionByRange("shard", "key")
        .sortWithinPartitions("shard", "key")
        .withColumns({"part": F.spark_partition_id(), "position": F.monotonically_increasing_id()})
    )
    runs = moved.groupBy("shard", "part").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # At most one run for each shard and each partition of the exchange.
    return moved.join(F.broadcast(runs), ["shard", "part"]).select(
        id_column, "size", "text_crc32", "shard", (F.col("position") + F.col("shift")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_by_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
