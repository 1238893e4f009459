from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pledgeflow.functions.casts import INT32, INT64, lenient_int
from pledgeflow.functions.dates import day_span, epoch_to_utc_string
from pledgeflow.functions.text import merge_text
from pledgeflow.operators import campaigns as C
from pledgeflow.operators import profile as P
from pledgeflow.plans import campaigns as plans
from pledgeflow.plans import campaigns_sql as sql
from pledgeflow.plans import upsert
from tests.conftest import duck, duck_rows, rows_of

SQL_CHECKED = [
    ("drop_leakage", sql.DROP_LEAKAGE),
    ("epoch_to_datetime", sql.EPOCH_TO_DATETIME),
    ("durations", sql.DURATIONS),
    ("repair_codes", sql.REPAIR_CODES),
    ("fill_nulls", sql.FILL_NULLS),
    ("merge_text", sql.MERGE_TEXT),
    ("merge_text_skip_nulls", sql.MERGE_TEXT_SKIP_NULLS),
    ("drop_duplicate_rows", sql.DROP_DUPLICATE_ROWS),
    ("cast_lenient", sql.CAST_LENIENT),
    ("cast_failures", sql.CAST_FAILURES),
    ("table_shape", sql.TABLE_SHAPE),
    ("describe_numeric", sql.DESCRIBE_NUMERIC),
    ("describe_prepared", sql.DESCRIBE_PREPARED),
    ("column_profile", sql.COLUMN_PROFILE),
    ("head_rows", sql.HEAD_ROWS),
    ("label_validation", sql.LABEL_VALIDATION),
    ("value_counts_currency", sql.VALUE_COUNTS_CURRENCY),
    ("value_counts_country", sql.VALUE_COUNTS_COUNTRY),
    ("value_counts_prep_days", sql.VALUE_COUNTS_PREP_DAYS),
    ("country_currency_counts", sql.COUNTRY_CURRENCY_COUNTS),
    ("prepared_summary", sql.PREPARED_SUMMARY),
    ("prepare_campaigns", sql.PREPARE_CAMPAIGNS),
    ("parquet_roundtrip", sql.PARQUET_ROUNDTRIP),
    ("csv_roundtrip", sql.CSV_ROUNDTRIP),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name, query", SQL_CHECKED, ids=[n for n, _ in SQL_CHECKED])
def test_campaign_reports_match_sql(spark, table_dir, name, query):
    got = rows_of(getattr(plans, name)(spark, table_dir))
    assert got == duck_rows(duck(table_dir), query)


def test_lenient_int_cases(spark):
    df = spark.createDataFrame(
        [("20.0",), ("20.9",), ("-3.7",), (" 7 ",), ("abc",), ("1e3",), ("3000000000",), (None,), ("",), ("20.",)],
        "v string",
    )
    got = [r[0] for r in df.select(lenient_int("v", INT32)).collect()]
    assert got == [20, 20, -3, 7, None, None, None, None, None, 20]
    assert df.select(lenient_int("v", INT64)).collect()[6][0] == 3000000000


def test_code_repair_then_fill(spark):
    rows = [("US", "USD"), ("False", "GB"), ("False", "USD"), ("False", None), (None, "EUR"), ("false", "EURO")]
    df = spark.createDataFrame(rows, "country string, currency string")
    out = df.select(*[F.coalesce(v, F.lit("unknown")).alias(k) for k, v in C.repaired_codes().items()]).collect()
    assert [tuple(r) for r in out] == [
        ("US", "USD"),
        ("GB", "unknown"),
        ("USD", "USD"),
        ("unknown", "unknown"),
        ("unknown", "EUR"),
        ("false", "unknown"),
    ]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "America/Los_Angeles"])
def test_epochs_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(86399, 86400), (0, 86399), (-1, 0)], "a bigint, b bigint")
        got = df.select(epoch_to_utc_string("a"), day_span("b", "a")).collect()
        assert [tuple(r) for r in got] == [("1970-01-01 23:59:59", 1), ("1970-01-01 00:00:00", 0), ("1969-12-31 23:59:59", 1)]
        # 2010-03-14 10:30:00 UTC is 02:30 in Los Angeles, a time skipped by daylight saving.
        edges = spark.createDataFrame([(1268562600,), (-62135596800,), (253402300799,), (253402300800,)], "a bigint")
        assert [r[0] for r in edges.select(epoch_to_utc_string("a")).collect()] == [
            "2010-03-14 10:30:00",
            "0001-01-01 00:00:00",
            "9999-12-31 23:59:59",
            None,
        ]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_merge_text_nulls(spark):
    df = spark.createDataFrame([("A", "É", "k"), ("A", None, "k"), ("", "", "")], "n string, d string, k string")
    got = [r[0] for r in df.select(merge_text("n", "d", "k")).collect()]
    assert got == ["a é k", None, "  "]


def test_describe_small(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (None,)], "x int")
    got = {r.summary: r.x for r in P.describe(df, ["x"]).collect()}
    assert got["count"] == 3 and got["min"] == 1 and got["max"] == 4
    assert round(got["mean"], 6) == 2.333333 and round(got["stddev"], 6) == 1.527525


def test_upsert_is_order_free_and_idempotent(spark, scratch, medium_dir):
    raw = plans.raw_campaigns(spark, medium_dir)
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    a, b = f"{scratch}/a", f"{scratch}/b"
    upsert.merge_batch(spark, a, first)
    upsert.merge_batch(spark, a, second)
    upsert.merge_batch(spark, b, second)
    upsert.merge_batch(spark, b, first)
    upsert.merge_batch(spark, b, first)
    got_a, got_b = rows_of(upsert.read_current(spark, a)), rows_of(upsert.read_current(spark, b))
    assert got_a == got_b
    keys = duck_rows(duck(medium_dir), sql.UPSERT_KEYS)
    assert sorted((r[0], r[-1]) for r in got_a) == sorted(keys, key=lambda r: r[0])


def test_compaction_and_failed_merges_leave_the_table_as_it_is(spark, scratch, small_dir):
    raw, table = plans.raw_campaigns(spark, small_dir), f"{scratch}/table"
    batches = raw.randomSplit([0.4, 0.3, 0.3], seed=8)
    assert upsert.read_current(spark, table) is None
    upsert.compact(spark, table)
    sizes = []
    for batch in batches[:2]:
        number = upsert.merge_batch(spark, table, batch)
        sizes.append(spark.read.parquet(f"{table}/version={number}").count())
    assert sizes == [b.select("project_id").distinct().count() for b in batches[:2]]
    before = rows_of(upsert.read_current(spark, table))
    # What a compaction and a merge leave that were stopped half way.
    os.makedirs(f"{table}/compacted_to=9")
    os.makedirs(f"{table}/version=9")
    assert rows_of(upsert.read_current(spark, table)) == before
    upsert.compact(spark, table)
    assert rows_of(upsert.read_current(spark, table)) == before
    for batch in (batches[2], batches[0]):
        upsert.merge_batch(spark, table, batch)
    upsert.merge_batch(spark, f"{scratch}/whole", raw)
    assert rows_of(upsert.read_current(spark, table)) == rows_of(upsert.read_current(spark, f"{scratch}/whole"))


def test_profile_of_long_values(spark):
    rows = [("a" * 64,), ("a" * 63,), ("a" * 64,), ("é" * 40,), ("",), (None,), ("b" * 5000,)]
    got = P.column_profile(spark.createDataFrame(rows, "v string")).first()
    assert (got.n_null, got.n_empty, got.n_distinct) == (1, 1, 5)


def test_funded_share_by_country(spark, table_dir):
    got = rows_of(plans.funded_share_by_country(spark, table_dir))
    assert got == duck_rows(duck(table_dir), sql.FUNDED_SHARE_BY_COUNTRY)


def test_goal_deciles_by_outcome_rank_error(spark, medium_dir):
    got = plans.goal_deciles_by_outcome(spark, medium_dir).collect()
    goals = {}
    for r in plans.prepared_campaigns(spark, medium_dir, fill_numbers=False).where("final_status IN (0, 1)").collect():
        if r.goal is not None:
            goals.setdefault(r.final_status, []).append(r.goal)
    assert {r.final_status for r in got} == set(goals)
    for r in got:
        values = sorted(goals[r.final_status])
        n = len(values)
        lo = sum(v < r.goal for v in values)
        hi = sum(v <= r.goal for v in values)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n
