"""Running (prefix) aggregates within ordered groups that may be huge.

A window partitioned by the group puts a whole group in one task, so one file
holding a third of all lines would be processed by a single core. Here each
group is cut into chunks of consecutive order values; the running aggregate is
computed inside each chunk (many tasks), the chunk totals are aggregated
(a small table, one row per chunk), their running carry is computed per group,
and the carry is joined back. The work per task is bounded by the chunk size
plus the number of chunks of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group handled together; the chunk table has (rows / CHUNK) rows per group.
CHUNK = 65536


def with_chunks(df: DataFrame, order: str, chunk: int = CHUNK, out: str = "__chunk") -> DataFrame:
    """Add ``out``: the chunk of consecutive ``order`` values each row falls in."""
    return df.withColumn(out, F.floor(F.col(order) / F.lit(chunk)).cast("bigint"))


def running(
    df: DataFrame,
    group: str,
    order: str,
    value: Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    chunk: int = CHUNK,
    chunk_col: str | None = None,
) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` over rows of the same
    ``group`` with a smaller ``order`` (and the row itself when ``inclusive``).

    ``order`` must be an integer column, unique within a group. Nulls are ignored;
    a running max over no values is null, a running sum over no values is 0.
    Passing ``chunk_col`` (from ``with_chunks``) keeps the chunks across several
    running aggregates, so the rows are shuffled by (group, chunk) only once and
    later passes reuse that partitioning; only the chunk tables move again.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"unsupported running aggregate {how!r}")
    agg = F.sum if how == "sum" else F.max
    own_chunks = chunk_col is None
    chunk_col = chunk_col or "__scan_chunk"
    val = "__scan_value"
    rows = with_chunks(df, order, chunk, chunk_col) if own_chunks else df
    rows = rows.withColumn(val, value)
    frame_end = Window.currentRow if inclusive else -1
    local_window = (
        Window.partitionBy(group, chunk_col).orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    )
    rows = rows.withColumn("__scan_local", agg(val).over(local_window))
    totals = rows.groupBy(group, chunk_col).agg(agg(val).alias("__scan_total"))
    carry_window = Window.partitionBy(group).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(group, chunk_col, agg("__scan_total").over(carry_window).alias("__scan_carry"))
    joined = rows.join(carries, [group, chunk_col], "left")
    if how == "sum":
        combined = F.coalesce(F.col("__scan_carry"), F.lit(0)) + F.coalesce(F.col("__scan_local"), F.lit(0))
    else:
        carry, local = F.col("__scan_carry"), F.col("__scan_local")
        combined = F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(F.greatest(carry, local))
    result = joined.withColumn(out, combined).drop(val, "__scan_local", "__scan_carry")
    return result.drop(chunk_col) if own_chunks else result
