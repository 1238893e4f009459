"""Table profiling: shape, numeric summaries, column profiles, value counts, quantiles.

Reports are small DataFrames. Each is computed in one or two aggregation passes
with map-side partial aggregation; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.operators.ranking import top_k

SUMMARY_STATS = ["count", "mean", "stddev", "min", "max"]


def shape(df: DataFrame) -> DataFrame:
    """``[n_rows, n_columns]`` of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """``summary`` (count, mean, stddev, min, max) with one double column per input column.

    Counts non-null values; stddev is the sample standard deviation (null below two
    values). One aggregation pass, then the five statistics are unpivoted.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    one_row = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(s).alias("summary"), *[F.col(f"{c}__{s}").alias(c) for c in columns])
                for s in SUMMARY_STATS
            ]
        )
    )
    return one_row.select(rows)


def unpivot_values(df: DataFrame, columns: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per input row and column: the column's name and its value as text."""
    return df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns])
        )
    )


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``[column_name, n_null, n_empty, n_distinct]`` for every column.

    Values are unpivoted and counted per (column, value) first, which a map-side
    combine shrinks to the distinct values; a second small aggregation reads the
    per-column figures. Exact distinct counts, without one Expand copy per column.
    Values of 64 bytes and more are shuffled as SHA-256 digests, which shorter values cannot equal.
    """
    columns = columns or df.columns
    short = F.when(F.octet_length("value") < F.lit(64), F.col("value")).otherwise(F.sha2("value", 256)).alias("value")
    per_value = unpivot_values(df, columns).groupBy("column_name", short).agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("value") == F.lit(""), F.col("n"))), F.lit(0)).cast("bigint").alias("n_empty"),
        F.count(F.col("value")).cast("bigint").alias("n_distinct"),
    )


def value_counts(df: DataFrame, column: str | Column, name: str, k: int = 100) -> DataFrame:
    """``[rank, <name>, n_rows]``: the ``k`` most frequent values, ties by value ascending."""
    c = F.col(column) if isinstance(column, str) else column
    counts = df.groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = top_k(counts, [F.col("n_rows").desc(), F.col(name).asc_nulls_first()], k)
    return ranked.select(F.col("rank").cast("int"), name, "n_rows")


def pair_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """``[a, b, n_rows]`` for every observed pair."""
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n_rows"))


def parse_failures(df: DataFrame, parsers: dict[str, Column]) -> DataFrame:
    """``[column_name, present, failed, example]`` for each column and its parser.

    ``failed`` counts non-null values the parser turns into null; ``example`` is
    the smallest of them in binary order. One aggregation pass over the table.
    """
    aggs = []
    for c, parsed in parsers.items():
        raw = F.col(c)
        failed = raw.isNotNull() & parsed.isNull()
        aggs += [
            F.count(raw).alias(f"{c}__present"),
            F.count(F.when(failed, F.lit(1))).alias(f"{c}__failed"),
            F.min(F.when(failed, raw.cast("string"))).alias(f"{c}__example"),
        ]
    one_row = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__present").cast("bigint").alias("present"),
                    F.col(f"{c}__failed").cast("bigint").alias("failed"),
                    F.col(f"{c}__example").alias("example"),
                )
                for c in parsers
            ]
        )
    )
    return one_row.select(rows)


def label_states(df: DataFrame, label: Column) -> DataFrame:
    """``[state, n_rows]`` for states zero, one, null and other; absent states give 0."""
    states = {
        "zero": label == F.lit(0),
        "one": label == F.lit(1),
        "null": label.isNull(),
        "other": label.isNotNull() & ~label.isin(0, 1),
    }
    one_row = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(s) for s, cond in states.items()])
    rows = F.inline(
        F.array(*[F.struct(F.lit(s).alias("state"), F.col(s).cast("bigint").alias("n_rows")) for s in states])
    )
    return one_row.select(rows)


def head_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by every column in table order, ascending, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def approx_quantiles(
    df: DataFrame, columns: list[str], probabilities: list[float], accuracy: int = 10000
) -> DataFrame:
    """``[column, p, value]``: approximate quantiles, rank error at most ``n / accuracy``.

    ``percentile_approx`` keeps a bounded-size sketch per task and merges the
    sketches, so memory does not grow with the table.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [F.percentile_approx(F.col(c), probs, accuracy).alias(c) for c in columns]
    one_row = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.lit(float(p)).alias("p"),
                    F.get(F.col(c), F.lit(i)).cast("bigint").alias("value"),
                )
                for c in columns
                for i, p in enumerate(probabilities)
            ]
        )
    )
    return one_row.select(rows)
