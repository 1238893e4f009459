"""Chat transcripts made to alternate: an optional system turn, then user and assistant in turn.

Faulty turns are found first, then every conversation is aligned with the strings of roles
that are allowed, and the cheapest edits turn one into the other. An edit keeps a turn (K),
gives it the role that is due (R), deletes it (D) or inserts an empty one (I).

Long conversations are cut into short runs of turns. Each run is aligned on its own for every
role that may stand before it and after it, and the runs are then joined, so no task aligns
a whole long conversation.

A null or missing ``role`` or ``text`` is read as one space. Turns without a ``conv_id`` belong
to no conversation and are left out. Turns that share a number are taken in a fixed order
that follows from what they say.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from pledgeflow.session import cut_lineage

DELETE, RENAME, INSERT, CUT_OFF = 2, 1, 5, 5
#: Turns aligned together.
RUN = 32
#: White space of the ASCII range.
BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

_IMPOSSIBLE = 1 << 40
_EDITS = StructType().add("cost", LongType()).add("audit", StringType())
_WAYS = ArrayType(StructType([*StructType().add("before", StringType()).add("after", StringType()), *_EDITS]))


def _readable(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role, text)
    return rows.withColumn("said", F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))))


def _in_order() -> list[Column]:
    return [F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), F.col("said").asc()]


def _allowed(before: str, length: int) -> list[str]:
    """The strings of ``length`` roles that may follow the role ``before`` ('' at the start)."""
    pair = "au" if before == "u" else "ua"
    rest = (pair * (length // 2 + 1))[:length]
    return [rest] if before or not length else [rest, "s" + rest[:-1]]


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits from ``turns`` to the roles ``target``, the first in ASCII order of equals.

    ``turns`` has one letter a turn: its role's initial, upper case if its text is cut off, or
    ``x`` if it must go. Only the cells that a path within ``limit`` can cross are filled
    in; None if there is no such path.
    """
    n, m = len(turns), len(target)
    most, least = limit // INSERT, -(limit // DELETE)
    table: list[dict[int, int]] = [{} for _ in range(n + 2)]

    def step(i: int, j: int) -> tuple[int, str]:
        turn = turns[i]
        if turn == "x":
            return _IMPOSSIBLE, "K"
        extra = CUT_OFF if turn.isupper() else 0
        if turn.lower() == target[j]:
            return extra, "K"
        return (_IMPOSSIBLE, "R") if target[j] == "s" else (extra + RENAME, "R")

    for i in range(n, -1, -1):
        row, below = table[i], table[i + 1]
        for j in range(min(m, i + most, i + m - n - least), max(0, i + least, i + m - n - most) - 1, -1):
            cost = 0 if i == n and j == m else _IMPOSSIBLE
            if i < n:
                cost = min(cost, DELETE + below.get(j, _IMPOSSIBLE))
            if j < m:
                cost = min(cost, INSERT + row.get(j + 1, _IMPOSSIBLE))
            if i < n and j < m:
                cost = min(cost, step(i, j)[0] + below.get(j + 1, _IMPOSSIBLE))
            row[j] = cost
    total = table[0].get(0, _IMPOSSIBLE)
    if total > limit:
        return None
    i = j = 0
    audit = []
    while i < n or j < m:
        left = table[i][j]
        if i < n and left == DELETE + table[i + 1].get(j, _IMPOSSIBLE):
            audit.append("D")
            i += 1
        elif j < m and left == INSERT + table[i].get(j + 1, _IMPOSSIBLE):
            audit.append("I")
            j += 1
        else:
            audit.append(step(i, j)[1])
            i, j = i + 1, j + 1
    return total, "".join(audit)


def _first_guess(turns: str, before: str, after: str) -> int:
    """What it costs to drop faulty turns and rename the others in turn, ending with the role ``after``."""
    cost, last = 0, before
    for turn in turns:
        if turn == "x" or turn.isupper():
            cost += DELETE
        else:
            due = "a" if last == "u" else "u"
            cost += turn != due
            last = due
    if last == after:
        return cost
    # One or two inserted turns lead to any role but the system's, which only deleting everything else keeps.
    return cost + 2 * INSERT if after in ("u", "a") else DELETE * len(turns) + CUT_OFF


@lru_cache(maxsize=50_000)
def joins(turns: str) -> list[tuple[str, str, int, str]]:
    """(role before, role after, cost, edits) of the cheapest way through ``turns`` for every pair of roles."""
    n, found = len(turns), []
    for before in ("", "s", "u", "a"):
        for after in ("", "s", "u", "a"):
            limit, best = _first_guess(turns, before, after), None
            # The likeliest lengths come first, so that the others meet a tight limit.
            for length in sorted(range(max(0, n - limit // DELETE), n + limit // INSERT + 1), key=lambda m: abs(n - m)):
                if INSERT * (length - n) > limit or DELETE * (n - length) > limit:
                    continue
                for target in _allowed(before, length):
                    if (before + target)[-1:] == after and (way := align(turns, target, limit)):
                        best = min(best or way, way)
                        limit = best[0]
            if best:
                found.append((before, after, *best))
    return found


def _joined(first: list, second: list) -> list:
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for before, middle, cost, audit in first:
        for start, after, more, rest in second:
            if start == middle:
                way = (cost + more, audit + rest)
                best[before, after] = min(best.get((before, after), way), way)
    return [(*ends, *way) for ends, way in best.items()]


@F.pandas_udf(_WAYS)
def _run_joins(turns: pd.Series) -> pd.Series:
    return turns.map(lambda t: [dict(zip(("before", "after", "cost", "audit"), way, strict=True)) for way in joins(t)])


@F.pandas_udf(_EDITS)
def _whole(runs: pd.Series) -> pd.DataFrame:
    """The cheapest edits of a whole conversation from those of its runs, which are joined two by two."""
    out = []
    for parts in runs:
        parts = [[(w["before"], w["after"], w["cost"], w["audit"]) for w in part] for part in parts]
        while len(parts) > 1:
            pairs = [_joined(a, b) for a, b in zip(parts[::2], parts[1::2], strict=False)]
            parts = pairs + parts[len(pairs) * 2 :]
        # A conversation ends with the assistant or is empty.
        out.append(min((cost, audit) for before, after, cost, audit in parts[0] if not before and after in ("", "a")))
    return pd.DataFrame(out, columns=["cost", "audit"])


def conversation_audits(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and the edits that mend it.

    Returns conv_id; gaps (missing turn numbers); blank, duplicate and truncated (turns by their
    first fault: no text, said before by the same role, no full stop, exclamation or question
    mark at the end); illegal (neighbours whose roles may not follow each other); cost and
    audit (the cheapest edits, one letter each, in order).
    """
    trimmed = F.rtrim(F.col("text"), F.lit(BLANKS))
    facts = _readable(turns).select(
        "conv_id",
        "turn",
        "said",
        F.substring("role", 1, 1).alias("initial"),
        (trimmed == "").alias("blank"),
        (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
    )
    facts = cut_lineage(facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies")))
    first = facts.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"))
    repeated = ~F.struct("turn").eqNullSafe(F.col("first"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    fault = F.when(F.col("blank"), "b").when(repeated, "d").when(F.col("cut_off"), "t").otherwise("-")
    again = F.when(F.col("blank"), "b").otherwise("d")
    more = (F.col("copies") - 1).cast("int")
    rows = (
        facts.join(first, ["conv_id", "said"])
        .withColumn("initials", F.repeat(known, F.col("copies").cast("int")))
        .withColumn("faults", F.concat(fault, F.repeat(again, more)))
        .orderBy(*_in_order())
        .select("conv_id", "initials", "faults", F.monotonically_increasing_id().alias("place"))
    )
    # Neighbours in this order have neighbouring places, also where a conversation spans tasks.
    rows = cut_lineage(rows)
    runs = rows.groupBy("conv_id", F.floor(F.col("place") / RUN).alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("place", "initials", "faults"))).alias("turns")
    )
    runs = runs.select(
        "conv_id",
        "run",
        F.array_join("turns.initials", "").alias("initials"),
        F.array_join("turns.faults", "").alias("faults"),
    )
    letters = F.transform(
        F.sequence(F.lit(1), F.length("initials")),
        lambda i: F.when(F.substring("faults", i, F.lit(1)).isin("b", "d"), "x")
        .when(F.substring("faults", i, F.lit(1)) == "t", F.upper(F.substring("initials", i, F.lit(1))))
        .otherwise(F.substring("initials", i, F.lit(1))),
    )
    runs = runs.withColumn("ways", _run_joins(F.array_join(letters, "")))
    whole = runs.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("run", "initials", "faults", "ways"))).alias("runs")
    )
    faults, initials = F.array_join("runs.faults", ""), F.array_join("runs.initials", "")
    counts = [F.regexp_count(faults, F.lit(k)).cast("long").alias(n) for k, n in zip("bdt", ("blank", "duplicate", "truncated"), strict=True)]
    # Every pair that may stand together is found by looking ahead; the rest is illegal.
    legal = F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    whole = whole.select(
        "conv_id", *counts, (F.length(initials) - 1 - legal).cast("long").alias("illegal"), _whole("runs.ways").alias("edits")
    )
    numbers = facts.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    return numbers.join(whole, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit"
    )


def _edited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its turns, in one pass over sorted rows."""
    conv, audit, at, place, last = None, "", 0, 0, ""
    for batch in batches:
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal place, last
            out.append((conv, place, role, text))
            place, last = place + 1, role[:1]

        def insert() -> None:
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                put(ROLES["a" if last == "u" else "u"], "")
                at += 1

        for row in batch.to_pylist():
            if row["audit"] is not None:
                conv, audit, at, place, last = row["conv_id"], row["audit"], 0, 0, ""
                insert()
                continue
            edit, at = audit[at], at + 1
            if edit == "K":
                put(row["role"], row["text"])
            elif edit == "R":
                put(ROLES["a" if last == "u" else "u"], row["text"])
            insert()
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema=schema)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns (conv_id, place from 0, role, text) left and made by the edits that ``audits`` lists.

    A conversation's turns come out next to each other and in order. They pass through one task
    as a stream, which holds one batch of rows and the audit.
    """
    rows = _readable(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", "audit")
    rows = heads.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    order = [F.col("conv_id"), F.col("audit").isNull(), *_in_order()[1:]]
    rows = rows.sortWithinPartitions(*order).select("conv_id", "role", "text", "audit")
    empty = rows.select("conv_id", F.lit(0).cast("long").alias("place"), "role", "text")
    kind = pa.int64() if dict(rows.dtypes)["conv_id"] == "bigint" else pa.string()
    schema = pa.schema([("conv_id", kind), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return rows.mapInArrow(lambda batches: _edited(batches, schema), empty.schema)


def _hashed(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            line = f"{row['role']}:{row['text']}".encode()
            if row["place"] == 0:
                done += [(conv, digest.hexdigest())] if digest else []
                conv, digest = row["conv_id"], hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
        yield _digests(done, conv_type)
    if digest:
        yield _digests([(conv, digest.hexdigest())], conv_type)


def _digests(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    ids, texts = ([r[i] for r in rows] for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(ids, conv_type), pa.array(texts, pa.string())], ["conv_id", "repaired_sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the ``role:text`` lines of ``repaired_turns``, which must be its direct result."""
    kind = dict(repaired.dtypes)["conv_id"]
    arrow = pa.int64() if kind == "bigint" else pa.string()
    return repaired.mapInArrow(lambda batches: _hashed(batches, arrow), f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conversation_audits`` and ``conversation_digests`` for every conv_id of ``conversations``.

    A conversation without turns has no faults, no edits and the digest of an empty text.
    """
    audits = cut_lineage(conversation_audits(turns))
    digests = conversation_digests(repaired_turns(turns, audits.select("conv_id", "audit")))
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    none = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    none |= {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(audits, "conv_id", "left").join(digests, "conv_id", "left").na.fill(none)
