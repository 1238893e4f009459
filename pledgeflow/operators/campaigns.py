"""Cleaning raw campaign rows into the prepared classifier table.

All steps are projections over native expressions, so preparing a table is one
scan with no shuffle. Only deduplication and the keyed upsert aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.functions.casts import INT32, INT64, lenient_int
from pledgeflow.functions.codes import (
    MISSING_NUMBER,
    UNKNOWN,
    filled_code,
    filled_number,
    repaired_country,
    repaired_currency,
)
from pledgeflow.functions.dates import day_span, epoch_to_utc_string
from pledgeflow.functions.text import merge_text, merge_text_skip_nulls

# Integer-bearing raw columns and the width each is parsed to.
INT32_COLUMNS = ["goal", "backers_count", "final_status"]
INT64_COLUMNS = ["deadline", "state_changed_at", "created_at", "launched_at"]
EPOCH_COLUMNS = ["deadline", "created_at", "launched_at"]
# A nearly constant flag, and two columns known only after the outcome.
LEAKAGE_COLUMNS = ["disable_communication", "backers_count", "state_changed_at"]

PREPARED_COLUMNS = [
    "project_id",
    "final_status",
    "text",
    "days_campaign",
    "days_prepa",
    "goal",
    "country",
    "currency",
]


def cast_lenient(
    df: DataFrame, int32: list[str] = INT32_COLUMNS, int64: list[str] = INT64_COLUMNS
) -> DataFrame:
    """Replace each named column with its lenient integer parse, keeping all other columns."""
    parsed = {c: lenient_int(c, INT32) for c in int32 if c in df.columns}
    parsed.update({c: lenient_int(c, INT64) for c in int64 if c in df.columns})
    return df.withColumns(parsed)


def drop_leakage(df: DataFrame, columns: list[str] = LEAKAGE_COLUMNS) -> DataFrame:
    """Drop the near-constant flag and the columns that leak the outcome."""
    return df.drop(*columns)


def epoch_strings(df: DataFrame, columns: list[str] = EPOCH_COLUMNS) -> DataFrame:
    """Replace epoch-second text columns with UTC ``yyyy-MM-dd HH:mm:ss`` strings."""
    return df.withColumns({c: epoch_to_utc_string(lenient_int(c, INT64)) for c in columns})


def day_counts(deadline: Column, launched_at: Column, created_at: Column) -> dict[str, Column]:
    """Campaign length and preparation time in UTC calendar days."""
    return {
        "days_campaign": day_span(deadline, launched_at),
        "days_prepa": day_span(launched_at, created_at),
    }


def repaired_codes(country: str = "country", currency: str = "currency") -> dict[str, Column]:
    """Country and currency repaired from the raw values; country sees the raw currency."""
    return {country: repaired_country(country, currency), currency: repaired_currency(currency)}


def prepare(
    raw: DataFrame,
    fill_numbers: bool = True,
    skip_null_text_parts: bool = False,
    number_fill: int = MISSING_NUMBER,
    code_fill: str = UNKNOWN,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Raw all-string campaign rows -> the prepared table, one output row per input row.

    Output columns: project_id, final_status int, text, days_campaign int,
    days_prepa int, goal int, country, currency. final_status is parsed, never
    filled. ``fill_numbers=False`` leaves null day counts and goals, which the
    summary reports count. Missing ``final_status`` (unfinished campaigns) gives
    a null label column. ``extra`` adds further columns computed from the raw row.
    """
    text = merge_text_skip_nulls if skip_null_text_parts else merge_text
    deadline = lenient_int("deadline", INT64)
    launched = lenient_int("launched_at", INT64)
    created = lenient_int("created_at", INT64)
    days = day_counts(deadline, launched, created)
    goal = lenient_int("goal", INT32)
    label = lenient_int("final_status", INT32) if "final_status" in raw.columns else F.lit(None).cast("int")
    country = filled_code(repaired_country("country", "currency"), code_fill)
    currency = filled_code(repaired_currency("currency"), code_fill)
    if fill_numbers:
        days = {k: filled_number(v, number_fill) for k, v in days.items()}
        goal = filled_number(goal, number_fill)
    return raw.select(
        F.col("project_id"),
        label.alias("final_status"),
        text("name", "desc", "keywords").alias("text"),
        days["days_campaign"].alias("days_campaign"),
        days["days_prepa"].alias("days_prepa"),
        goal.alias("goal"),
        country.alias("country"),
        currency.alias("currency"),
        *[v.alias(k) for k, v in (extra or {}).items()],
    )


def fill_prepared(
    df: DataFrame,
    numbers: list[str],
    codes: list[str],
    number_fill: int = MISSING_NUMBER,
    code_fill: str = UNKNOWN,
) -> DataFrame:
    """Fill nulls of ``numbers`` with ``number_fill`` and of ``codes`` with ``code_fill``."""
    filled = {c: filled_number(c, number_fill) for c in numbers}
    filled.update({c: filled_code(c, code_fill) for c in codes})
    return df.withColumns(filled)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column exactly (null equals null).

    The aggregation has a map-side phase, so a row repeated many times is
    collapsed inside each task before the shuffle.
    """
    return df.distinct()


def latest_by_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, null versions lowest.

    Ties on ``version`` go to the greatest remaining row, compared column by
    column, so the winner depends only on the set of rows, never on their order
    or batching. ``max`` over a struct aggregates partially inside each task, so a
    key holding a third of all rows is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, version)]
    ranked = F.struct(
        F.col(version).isNotNull().alias("__has_version"),
        F.col(version).alias(version),
        *[F.col(c) for c in others],
    )
    best = df.groupBy(key).agg(F.max(ranked).alias("__best"))
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in others], F.col(f"__best.{version}").alias(version))
