"""Top-k lists and dense global ranks without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgeflow.session import cut_lineage

# monotonically_increasing_id keeps the partition index in the upper 31 bits
# and the row position inside the partition in the lower 33 bits.
_POSITION_BITS = 33


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged in one small
    step (TakeOrderedAndProject), never a full sort. ``order`` must be a total
    order, or equal rows may swap ranks between runs.
    """
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order))).select(
        rank_col, *[c for c in df.columns]
    )


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its dense, unique position (from 1) in ``order``.

    A window without partitioning would pull every row into one task. Instead the
    rows are range-partitioned by ``order``, each row takes its position inside its
    partition, the sorted table is checkpointed, and a per-partition offset (one
    row per partition, so its size is bounded by the partition count) is added.
    ``order`` must be a total order.
    """
    cols = df.columns
    numbered = df.orderBy(*order).withColumn("__rank_id", F.monotonically_increasing_id())
    numbered = cut_lineage(numbered)
    numbered = numbered.withColumn("__rank_part", F.shiftright("__rank_id", _POSITION_BITS)).withColumn(
        "__rank_pos", F.col("__rank_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    sizes = numbered.groupBy("__rank_part").agg(F.count(F.lit(1)).alias("__rank_n"))
    before = Window.orderBy("__rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__rank_part", F.coalesce(F.sum("__rank_n").over(before), F.lit(0)).alias("__rank_offset")
    )
    return numbered.join(F.broadcast(offsets), "__rank_part").select(
        (F.col("__rank_offset") + F.col("__rank_pos") + F.lit(1)).alias(rank_col), *cols
    )


def largest(df: DataFrame, value: str, tiebreak: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest integer ``value``, ties at the cut-off by ``tiebreak``.

    For a large ``k`` a per-task top-k would merge up to k rows from every task
    in one place. Instead: count rows per distinct value (at most about
    sqrt(2 * sum of values) distinct values when values are counts), find the
    cut-off value with a running sum over that small table, keep every row above
    it, and fill the rest from the rows at the cut-off in ``tiebreak`` order with
    a distributed rank. Only one row (the cut-off) reaches the driver.
    """
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per distinct value, so this window runs over a small table.
    cumulative = per_value.select(value, "__n", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__above"))
    cut = cumulative.where((F.col("__above") < F.lit(k)) & (F.col("__above") + F.col("__n") >= F.lit(k))).first()
    if cut is None:
        return df
    threshold, above = cut[value], int(cut["__above"])
    kept = df.where(F.col(value) > F.lit(threshold))
    tied = df.where(F.col(value) == F.lit(threshold))
    ranked = global_rank(tied, [F.col(tiebreak).asc()], "__tie_rank")
    fill = ranked.where(F.col("__tie_rank") <= F.lit(k - above)).drop("__tie_rank")
    return kept.unionByName(fill)
