"""The line-table CSV parser against a brute-force character-by-character parser."""

from __future__ import annotations

import os

import pytest

from pledgeflow.sources import csv_records
from pledgeflow.sources.tables import RAW_CAMPAIGN_COLUMNS


def brute_force_parse(lines: list[tuple[str, int, str]], width: int):
    """Accepted and malformed records, parsed one character at a time."""
    by_file: dict[str, list[tuple[int, str]]] = {}
    for f, n, text in lines:
        by_file.setdefault(f, []).append((n, text[:-1] if text.endswith("\r") else text))
    accepted, malformed = [], []
    for f, rows in by_file.items():
        rows.sort()
        recs = []
        i = 0
        while i < len(rows):
            start, text = rows[i]
            if text == "":
                i += 1
                continue
            fields, raw = [], [text]
            value, quoted, state = "", False, "start"
            pos = 0
            while True:
                if pos == len(text):
                    if state == "quoted" and i + 1 < len(rows):
                        i += 1
                        text = rows[i][1]
                        raw.append(text)
                        value += "\n"
                        pos = 0
                        continue
                    fields.append(value if (quoted or value) else None)
                    break
                c = text[pos]
                if state == "start":
                    if c == '"':
                        state, quoted, value = "quoted", True, ""
                    elif c == ",":
                        fields.append(None)
                    else:
                        state, quoted, value = "plain", False, c
                elif state == "plain":
                    if c == ",":
                        fields.append(value if value else None)
                        state, value = "start", ""
                    else:
                        value += c
                elif state == "quoted":
                    if c == '"':
                        if pos + 1 < len(text) and text[pos + 1] == '"':
                            value += '"'
                            pos += 1
                        else:
                            state = "after"
                    else:
                        value += c
                elif state == "after":
                    if c == ",":
                        fields.append(value)
                        state, value, quoted = "start", "", False
                    else:
                        value += c
                pos += 1
            recs.append((start, fields, "\n".join(raw)))
            i += 1
        if not recs:
            continue
        header = recs[0][1]
        for start, fields, raw in recs[1:]:
            if len(fields) == width:
                accepted.append((f, start, *dict(zip(header, fields)).values()))
            else:
                malformed.append((f, start, len(fields), raw))
    return sorted(accepted, key=repr), sorted(malformed, key=repr)


def spark_parse(spark, lines, chunk=csv_records.CHUNK):
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    acc, bad = csv_records.parse(df, RAW_CAMPAIGN_COLUMNS, chunk=chunk)
    return sorted(map(tuple, acc.collect()), key=repr), sorted(map(tuple, bad.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("chunk", [csv_records.CHUNK, 7])
def test_export_lines_parse_like_brute_force(spark, data_root, folder, chunk):
    rows = spark.read.parquet(os.path.join(data_root, folder, "csv_lines.parquet")).collect()
    lines = [(r.file_name, r.line_no, r.line) for r in rows]
    expected = brute_force_parse(lines, len(RAW_CAMPAIGN_COLUMNS))
    assert spark_parse(spark, lines, chunk) == expected
    assert expected[0]


def test_hand_written_documents(spark):
    # Made-up export lines covering quoting edge cases.
    head = ",".join(RAW_CAMPAIGN_COLUMNS)
    tail = ",".join(["x"] * 12)
    lines = [
        ("a.csv", 1, head + "\r"),
        ("a.csv", 2, f'p1,"say ""hi"", ok",{tail}\r'),
        ("a.csv", 3, f'p2,"two\r'),
        ("a.csv", 4, ""),
        ("a.csv", 5, f'lines",{tail}'),
        ("a.csv", 6, ""),
        ("a.csv", 7, f'p3,"",{tail}'),
        ("a.csv", 8, "p4,short"),
        ("a.csv", 9, f'p5,ab"c,{tail}'),
        ("a.csv", 10, f'p6,"x"y,{tail},extra'),
        ("a.csv", 11, 'p7,"open'),
        ("a.csv", 12, "never closed"),
        ("b.csv", 3, head),
        ("b.csv", 5, f'p8,,{tail}'),
        # Long made-up lines: thousands of fields, escaped quotes and quoted commas.
        ("c.csv", 1, head),
        ("c.csv", 2, ",".join(['"a""b"'] * 3000)),
        ("c.csv", 3, 'p9,"' + 'x "" y, ' * 3000 + '",' + tail),
        ("c.csv", 4, 'p10,"' + '""' * 2001),
        ("c.csv", 5, ",".join(["z"] * 2000) + '",' + tail),
    ]
    expected = brute_force_parse(lines, len(RAW_CAMPAIGN_COLUMNS))
    assert spark_parse(spark, lines, 2) == expected
    accepted = {r[2]: r for r in expected[0]}
    assert accepted["p1"][3] == 'say "hi", ok'
    assert accepted["p2"][3] == "two\n\nlines"
    assert accepted["p3"][3] == "" and accepted["p8"][3] is None
    assert accepted["p5"][3] == 'ab"c'
    bad = {r[1]: r for r in expected[1]}
    assert bad[8][2] == 2 and bad[10][2] == 15 and bad[11][3] == 'p7,"open\nnever closed'
    assert bad[2][2] == 3000 and accepted["p9"][3].count('"') == 3000


def test_prepare_from_csv_equals_prepare_of_ingest(spark, medium_dir):
    from pledgeflow.operators import campaigns as C
    from pledgeflow.plans import csv_ingest
    from tests.conftest import rows_of

    ingested = csv_ingest.csv_ingest(spark, medium_dir).select(*RAW_CAMPAIGN_COLUMNS)
    prepared = csv_ingest.prepare_campaigns_from_csv(spark, medium_dir)
    assert rows_of(prepared) == rows_of(C.prepare(ingested))


def test_backslash_escape_reads_every_file(spark, medium_dir):
    from pledgeflow.plans import csv_ingest

    df = csv_ingest.csv_parse_backslash_escape(spark, medium_dir)
    assert df.columns == RAW_CAMPAIGN_COLUMNS and df.count() > 0
