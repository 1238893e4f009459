from __future__ import annotations

import os

from pledgeflow.__main__ import main


def test_jobs_run_from_the_command_line(spark, small_dir, scratch, capsys):
    prepared = os.path.join(scratch, "prepared")
    assert main(["prepare", "--input", f"{small_dir}/campaigns.parquet", "--output", prepared], spark) == 0
    assert spark.read.parquet(prepared).count() == spark.read.parquet(f"{small_dir}/campaigns.parquet").count()

    model = os.path.join(scratch, "model")
    assert main(["train", "--input", f"{small_dir}/training_set.parquet", "--model", model], spark) == 0
    scores = os.path.join(scratch, "scores")
    assert main(["score", "--model", model, "--input", f"{small_dir}/open_campaigns.parquet", "--output", scores], spark) == 0
    assert spark.read.parquet(scores).count() == spark.read.parquet(f"{small_dir}/open_campaigns.parquet").count()

    raw, bad = os.path.join(scratch, "raw"), os.path.join(scratch, "bad")
    assert main(["ingest", "--lines", f"{small_dir}/csv_lines.parquet", "--raw", raw, "--quarantine", bad], spark) == 0

    text = os.path.join(scratch, "text")
    spark.read.parquet(f"{small_dir}/text_lines.parquet").select("value").write.text(text)
    assert main(["wordcount", "--input", text, "--k", "3"], spark) == 0
    assert "folded" in capsys.readouterr().out
