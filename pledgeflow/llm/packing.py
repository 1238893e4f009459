"""Packing documents into training sequences of several permitted lengths.

Texts become sequences of their UTF-8 bytes, the tokens of byte-level models. Documents
longer than the longest permitted sequence are cut into pieces; every other document
stays in one piece. Pieces are placed longest first, each into the open sequence that it
fills best. Where none has room, a new one is opened at the length that costs least for each
byte it would hold, found by filling every permitted length with the pieces still to come. At
the end each sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.sources.tables import read_table

CAPACITIES = (2048, 4096, 8192, 16384)
#: Text bytes that are packed together; the last few sequences of each group are less full.
GROUP_BYTES = 16_000_000

_SCHEMA = "capacity int, used int, doc_ids array<bigint>, starts array<bigint>, lengths array<int>, tokens binary"
_ARROW_SCHEMA = pa.schema(
    [
        ("capacity", pa.int32()),
        ("used", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("tokens", pa.binary()),
    ]
)


def training_cost(capacity: int) -> float:
    """Relative cost of one padded sequence: linear layers plus attention, which grows with the square."""
    return capacity * (1 + capacity / 65536)


def _contents(falling: Sequence[int], at: int, capacity: int) -> int:
    """Bytes in a sequence of ``capacity`` that takes piece ``at``, then always the longest later one that fits."""
    used = -falling[at]
    while used < capacity:
        at = bisect_left(falling, used - capacity, at + 1)
        if at == len(falling) or not falling[at]:
            break
        used -= falling[at]
    return used


def _opening(falling: Sequence[int], at: int, capacities: Sequence[int], cost: Callable[[int], float]) -> int:
    """The capacity of least cost a byte for a new sequence that begins with piece ``at``; ties go to the shortest."""

    def rate(capacity: int) -> float:
        used = _contents(falling, at, capacity)
        return cost(capacities[bisect_left(capacities, used)]) / max(used, 1)

    return min(capacities[bisect_left(capacities, -falling[at]) :], key=rate)


def best_fit(lengths: Sequence[int], capacities: Sequence[int], cost: Callable[[int], float]) -> list[tuple[int, list[int]]]:
    """Pack pieces of the given ``lengths`` into sequences of several capacities.

    Returns (final capacity, indexes of the pieces) of each sequence. ``capacities`` ascend
    and no piece is longer than the last.
    """
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    falling = [-lengths[i] for i in order]  # ascending, for bisection
    bins: list[list[int]] = []
    used: list[int] = []
    rooms: list[tuple[int, int]] = []  # (free space, bin), ascending
    for at, piece in enumerate(order):
        length = lengths[piece]
        tightest = bisect_left(rooms, (length, -1))
        if tightest < len(rooms):
            room, target = rooms.pop(tightest)
        else:
            room, target = _opening(falling, at, capacities, cost), len(bins)
            bins.append([])
            used.append(0)
        bins[target].append(piece)
        used[target] += length
        if room > length:
            insort(rooms, (room - length, target))
    return [(capacities[bisect_left(capacities, total)], pieces) for total, pieces in zip(used, bins, strict=True)]


def _sequences(docs: list[tuple[int | None, bytes]], capacities: Sequence[int], cost) -> pa.RecordBatch:
    longest = capacities[-1]
    pieces = [
        (doc_id, start, text[start : start + longest]) for doc_id, text in docs for start in range(0, len(text) or 1, longest)
    ]
    rows = []
    for capacity, inside in best_fit([len(text) for _, _, text in pieces], capacities, cost):
        ids, starts, texts = zip(*(pieces[i] for i in inside), strict=True)
        tokens = b"".join(texts)
        rows.append((capacity, len(tokens), ids, starts, [len(text) for text in texts], tokens))
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA, strict=True)], schema=_ARROW_SCHEMA)


def _packed(batches: Iterator[pa.RecordBatch], capacities, cost, group_bytes: int) -> Iterator[pa.RecordBatch]:
    docs, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            docs.append((doc_id.as_py(), text.as_py() or b""))
            size += len(docs[-1][1])
            if size >= group_bytes:
                yield _sequences(docs, capacities, cost)
                docs, size = [], 0
    if docs:
        yield _sequences(docs, capacities, cost)


def pack_documents(
    docs: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    id_column: str = "doc_id",
    text_column: str = "text",
    cost: Callable[[int], float] = training_cost,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """One row per training sequence: sequence_id, capacity, used, the pieces inside, and their tokens.

    ``doc_ids``, ``starts`` and ``lengths`` describe the pieces in order; a piece begins at
    byte ``starts`` of its document. Every document is in the result in full: null and
    empty texts as pieces of length 0, repeated rows once each. Documents are packed where
    they are read, so nothing is shuffled. Other columns are ignored.
    """
    capacities = tuple(sorted(capacities))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(batches, capacities, cost, group_bytes)

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))
    packed = texts.mapInArrow(pack, _SCHEMA)
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as byte-level training sequences of 2,048 to 16,384 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
