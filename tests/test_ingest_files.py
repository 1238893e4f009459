"""CSV export files in, raw table and quarantine out. All records are made up for the tests."""

from __future__ import annotations

import os

import pytest

from pledgeflow.functions.casts import lenient_int
from pledgeflow.plans import csv_ingest, prepare, upsert
from pledgeflow.sources.tables import RAW_CAMPAIGN_COLUMNS

HEADER = ",".join(RAW_CAMPAIGN_COLUMNS)
RECORD = ["p1", "Name", "a, b", "100.0", "my-name", "False", "US", "USD", "1300000000", "1300000001", "1200000000", "1250000000", "3", "1"]


def _line(fields: list[str]) -> str:
    return ",".join(f'"{f}"' if "," in f else f for f in fields)


def _write(folder: str, *lines: str, name: str = "a b.csv") -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    return folder


def test_short_and_long_records_are_quarantined(spark, scratch):
    short, long = RECORD[:3], [*RECORD, "x", "y"]
    folder = _write(f"{scratch}/in", HEADER, _line(RECORD), _line(short), _line(long))
    run = prepare.run(spark, folder, f"{scratch}/out", "csv")
    assert [r.project_id for r in run.prepared.collect()] == ["p1"]
    assert sorted(r.field_count for r in spark.read.parquet(f"{scratch}/out_quarantine").collect()) == [3, 16]


def test_byte_order_mark_costs_no_column(spark, scratch):
    folder = _write(f"{scratch}/in", "\ufeff" + HEADER, _line(RECORD))
    run = csv_ingest.ingest_files(spark, folder, f"{scratch}/raw", f"{scratch}/bad")
    assert [tuple(r) for r in run.accepted.select(*RAW_CAMPAIGN_COLUMNS).collect()] == [tuple(RECORD)]


def test_unknown_header_fails_by_name(spark, scratch):
    folder = _write(f"{scratch}/in", HEADER.replace("goal", "target"), _line(RECORD))
    with pytest.raises(Exception, match="lacks the columns goal"):
        csv_ingest.ingest_files(spark, folder, f"{scratch}/raw", f"{scratch}/bad")


def test_line_ends_are_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("20\n",), ("20\r",), ("20\r\n",), ("20",)], "c string")
    assert [r[0] for r in rows.select(lenient_int("c")).collect()] == [None, None, None, 20]


def test_merge_succeeds_after_an_interrupted_one(spark, small_dir, scratch):
    table, raw = f"{scratch}/table", spark.read.parquet(f"{small_dir}/campaigns.parquet").limit(20)
    first = upsert.merge_batch(spark, table, raw)
    os.makedirs(f"{table}/version={first + 1}")
    assert upsert.merge_batch(spark, table, raw) == first + 2
    assert upsert.read_current(spark, table).count() == raw.select("project_id").distinct().count()


def test_folder_of_different_headers(spark, scratch):
    folder = _write(f"{scratch}/in", "\ufeffgoal,project_id,desc", '5,p1,"two\r\nlines, ""quoted"""', ",p2,", "1,2", name="a+b c%.csv")
    _write(folder, "project_id,name\r", 'p3," x "\r', 'p4,"a\r\nb"\r', name="returns.csv")
    run = csv_ingest.load_folder(spark, folder, f"{scratch}/raw", f"{scratch}/bad")
    got = {r.project_id: (r.name, r.desc, r.goal, r.country) for r in run.accepted.collect()}
    assert got == {
        "p1": (None, 'two\r\nlines, "quoted"', "5", None),
        "p2": (None, None, None, None),
        "p3": (" x ", None, None, None),
        "p4": ("a\nb", None, None, None),
    }
    (bad,) = run.malformed.collect()
    assert (os.path.basename(bad.file_name), bad.field_count, bad.raw) == ("a+b c%.csv", 2, "1,2")


@pytest.mark.parametrize("header, message", [("project_id,colour", "new one.csv holds the unknown columns colour"), ("goal,goal", "new one.csv names a column twice")])
def test_folder_with_an_unusable_header_fails_by_name(spark, scratch, header, message):
    folder = _write(f"{scratch}/in", "project_id,name", "p1,x", name="good.csv")
    _write(folder, header, name="new one.csv")
    with pytest.raises(Exception, match=message):
        csv_ingest.load_folder(spark, folder, f"{scratch}/raw", f"{scratch}/bad")
