"""DuckDB statements stating what the campaign reports return, used to test them.

Each statement reads the tables as views named after them.
"""

from __future__ import annotations


def _int(col: str, sql_type: str = "INTEGER") -> str:
    """Lenient integer parse: integer part of a trimmed plain decimal, else null."""
    return f"TRY_CAST(regexp_extract(trim({col}), '^([+-]?[0-9]+)([.][0-9]*)?\\z', 1) AS {sql_type})"


def _day(col: str) -> str:
    return f"CAST(floor({_int(col, 'BIGINT')} / 86400.0) AS BIGINT)"


def _span(end: str, start: str) -> str:
    d = f"({_day(end)} - {_day(start)})"
    return f"CASE WHEN {d} BETWEEN -2147483648 AND 2147483647 THEN CAST({d} AS INTEGER) END"


def _datetime(col: str) -> str:
    x = _int(col, "BIGINT")
    return (
        f"CASE WHEN {x} BETWEEN -62135596800 AND 253402300799 THEN "
        f"strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({x}), '%Y-%m-%d %H:%M:%S') END"
    )


_TEXT = """lower(name) || ' ' || lower("desc") || ' ' || lower(keywords)"""
_COUNTRY = "CASE WHEN country = 'False' THEN currency ELSE country END"
_CURRENCY = "CASE WHEN length(currency) = 3 THEN currency END"


def _prepared(fill_numbers: bool) -> str:
    days_campaign = _span("deadline", "launched_at")
    days_prepa = _span("launched_at", "created_at")
    goal = _int("goal")
    if fill_numbers:
        days_campaign, days_prepa, goal = (f"coalesce({x}, -1)" for x in (days_campaign, days_prepa, goal))
    return f"""
SELECT project_id, {_int('final_status')} AS final_status, {_TEXT} AS text,
       {days_campaign} AS days_campaign, {days_prepa} AS days_prepa, {goal} AS goal,
       coalesce({_COUNTRY}, 'unknown') AS country, coalesce({_CURRENCY}, 'unknown') AS currency
FROM campaigns"""


# The prepared campaign table.
PREPARE_CAMPAIGNS = _prepared(fill_numbers=True)

DROP_LEAKAGE = """
SELECT project_id, name, "desc", goal, keywords, country, currency, deadline, created_at, launched_at, final_status
FROM campaigns"""

EPOCH_TO_DATETIME = f"""
SELECT project_id, {_datetime('deadline')} AS deadline, {_datetime('created_at')} AS created_at,
       {_datetime('launched_at')} AS launched_at
FROM campaigns"""

DURATIONS = f"""
SELECT project_id, {_span('deadline', 'launched_at')} AS days_campaign,
       {_span('launched_at', 'created_at')} AS days_prepa
FROM campaigns"""

REPAIR_CODES = f"SELECT project_id, {_COUNTRY} AS country, {_CURRENCY} AS currency FROM campaigns"

FILL_NULLS = """
SELECT project_id, text, coalesce(country2, 'unknown') AS country2, coalesce(currency2, 'unknown') AS currency2,
       coalesce(days_campaign, -1) AS days_campaign, coalesce(hours_prepa, -1) AS hours_prepa,
       coalesce(goal, -1) AS goal, final_status
FROM training_set"""

MERGE_TEXT = f"SELECT project_id, {_TEXT} AS text FROM campaigns"

MERGE_TEXT_SKIP_NULLS = """
SELECT project_id, concat_ws(' ', lower(name), lower("desc"), lower(keywords)) AS text FROM campaigns"""

DROP_DUPLICATE_ROWS = "SELECT DISTINCT * FROM campaigns"

CAST_LENIENT = f"""
SELECT project_id, {_int('goal')} AS goal, {_int('backers_count')} AS backers_count,
       {_int('final_status')} AS final_status, {_int('deadline', 'BIGINT')} AS deadline,
       {_int('state_changed_at', 'BIGINT')} AS state_changed_at, {_int('created_at', 'BIGINT')} AS created_at,
       {_int('launched_at', 'BIGINT')} AS launched_at
FROM campaigns"""


def _failures(col: str, sql_type: str) -> str:
    failed = f"{col} IS NOT NULL AND {_int(col, sql_type)} IS NULL"
    return f"""
SELECT '{col}' AS column_name, CAST(count({col}) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE {failed}) AS BIGINT) AS failed,
       min({col}) FILTER (WHERE {failed}) AS example
FROM campaigns"""


CAST_FAILURES = " UNION ALL ".join(
    [_failures(c, "INTEGER") for c in ("goal", "backers_count", "final_status")]
    + [_failures(c, "BIGINT") for c in ("deadline", "state_changed_at", "created_at", "launched_at")]
)

TABLE_SHAPE = "SELECT CAST(count(*) AS BIGINT) AS n_rows, 14 AS n_columns FROM campaigns"


def _describe(source: str, columns: list[str]) -> str:
    parts = []
    for stat, fn in [
        ("count", "CAST(count({c}) AS DOUBLE)"),
        ("mean", "avg({c})"),
        ("stddev", "stddev_samp({c})"),
        ("min", "CAST(min({c}) AS DOUBLE)"),
        ("max", "CAST(max({c}) AS DOUBLE)"),
    ]:
        cols = ", ".join(f"{fn.format(c=c)} AS {c}" for c in columns)
        parts.append(f"SELECT '{stat}' AS summary, {cols} FROM ({source})")
    return " UNION ALL ".join(parts)


DESCRIBE_NUMERIC = _describe(
    f"SELECT {_int('goal')} AS goal, {_int('backers_count')} AS backers_count, "
    f"{_int('final_status')} AS final_status FROM campaigns",
    ["goal", "backers_count", "final_status"],
)

DESCRIBE_PREPARED = _describe(PREPARE_CAMPAIGNS, ["days_campaign", "days_prepa", "goal"])

_RAW_COLUMNS = [
    "project_id", "name", "desc", "goal", "keywords", "disable_communication", "country", "currency",
    "deadline", "state_changed_at", "created_at", "launched_at", "backers_count", "final_status",
]

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE "{c}" = '') AS BIGINT) AS n_empty,
       CAST(count(DISTINCT "{c}") AS BIGINT) AS n_distinct FROM campaigns"""
    for c in _RAW_COLUMNS
)

HEAD_ROWS = (
    "SELECT * FROM campaigns ORDER BY "
    + ", ".join(f'"{c}" ASC NULLS FIRST' for c in _RAW_COLUMNS)
    + " LIMIT 10"
)

LABEL_VALIDATION = f"""
WITH l AS (SELECT {_int('final_status')} AS y FROM campaigns)
SELECT 'zero' AS state, CAST(count(*) FILTER (WHERE y = 0) AS BIGINT) AS n_rows FROM l
UNION ALL SELECT 'one', CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) FROM l
UNION ALL SELECT 'null', CAST(count(*) FILTER (WHERE y IS NULL) AS BIGINT) FROM l
UNION ALL SELECT 'other', CAST(count(*) FILTER (WHERE y NOT IN (0, 1)) AS BIGINT) FROM l"""


def _value_counts(col: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) AS INTEGER) AS rank, {col},
       CAST(count(*) AS BIGINT) AS n_rows
FROM ({PREPARE_CAMPAIGNS}) GROUP BY {col} ORDER BY n_rows DESC, {col} LIMIT 100"""


VALUE_COUNTS_CURRENCY = _value_counts("currency")
VALUE_COUNTS_COUNTRY = _value_counts("country")
VALUE_COUNTS_PREP_DAYS = _value_counts("days_prepa")

COUNTRY_CURRENCY_COUNTS = f"""
SELECT country, currency, CAST(count(*) AS BIGINT) AS n_rows FROM ({PREPARE_CAMPAIGNS}) GROUP BY 1, 2"""

PREPARED_SUMMARY = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE final_status IN (0, 1)) AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS null_text,
       CAST(count(*) FILTER (WHERE goal IS NULL) AS BIGINT) AS null_goal,
       CAST(count(*) FILTER (WHERE days_campaign IS NULL) AS BIGINT) AS null_days_campaign,
       CAST(count(*) FILTER (WHERE days_prepa IS NULL) AS BIGINT) AS null_days_prepa,
       CAST(count(*) FILTER (WHERE country = 'unknown') AS BIGINT) AS unknown_country,
       CAST(count(*) FILTER (WHERE currency = 'unknown') AS BIGINT) AS unknown_currency,
       CAST(coalesce(sum(days_campaign), 0) AS BIGINT) AS sum_days_campaign,
       CAST(coalesce(sum(days_prepa), 0) AS BIGINT) AS sum_days_prepa,
       CAST(coalesce(sum(goal), 0) AS BIGINT) AS sum_goal
FROM ({_prepared(fill_numbers=False)})"""

PARQUET_ROUNDTRIP = PREPARE_CAMPAIGNS
CSV_ROUNDTRIP = "SELECT * FROM campaigns"

# Latest state per campaign: greatest parsed state_changed_at wins; ties are open,
# so this states the rows only for campaigns whose greatest state is unique.
UPSERT_KEYS = f"""
SELECT project_id, max({_int('state_changed_at', 'BIGINT')}) AS state_changed_at FROM campaigns GROUP BY 1"""

# Funded share per prepared country, labelled rows only.
FUNDED_SHARE_BY_COUNTRY = f"""
SELECT country, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE final_status = 1) AS BIGINT) AS n_funded,
       avg(CAST(final_status AS DOUBLE)) AS funded_share
FROM ({PREPARE_CAMPAIGNS}) WHERE final_status IN (0, 1) GROUP BY country"""
