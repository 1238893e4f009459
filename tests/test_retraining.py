"""Yearly backtests, the full grid and retraining."""

from __future__ import annotations

import os

import pytest
from pledgeflow.operators import campaigns as C
from pledgeflow.plans import retraining
from pledgeflow.plans.models import as_classifier_input
from pledgeflow.sources import model_store


def test_full_grid_works_without_any_term(spark, small_dir):
    rows = sorted(retraining.tune_full_grid(spark, small_dir).collect())
    assert [(r.min_df, r.elastic_net) for r in rows] == [(m, e) for m in (50, 70, 90, 95) for e in (0.0, 0.5, 1.0)]
    terms = [r.n_terms for r in rows]
    assert terms == sorted(terms, reverse=True) and terms[-1] == 0
    assert [r.rmse for r in rows if r.chosen] == [min(r.rmse for r in rows)]


def test_retraining_keeps_one_model_for_readers(spark, small_dir, scratch):
    new = as_classifier_input(C.prepare(spark.read.parquet(f"{small_dir}/campaigns.parquet")))
    old = spark.read.parquet(f"{small_dir}/training_set.parquet").select(*new.columns)
    open_campaigns = spark.read.parquet(f"{small_dir}/open_campaigns.parquet")
    run = retraining.retrain(old, new, open_campaigns, f"{scratch}/store", f"{scratch}/scores")
    rows = {r.model: r for r in run.models.collect()}
    assert rows["new"].kept == (rows["new"].auc > rows["current"].auc) != rows["current"].kept
    assert rows["new"].train_rows > rows["current"].train_rows and rows["new"].test_rows == rows["current"].test_rows
    assert run.scores.count() == open_campaigns.count()
    # A version without its last file is never read, nor is its number used again.
    os.makedirs(f"{scratch}/store/model=2/metadata")
    kept = model_store.current(spark, f"{scratch}/store")
    assert model_store.publish(kept, f"{scratch}/store").endswith("model=3")
