"""What to look at around scoring: drift, similar campaigns, reasons for a score, and how far to trust it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.operators import campaigns as C
from pledgeflow.operators import model as ML
from pledgeflow.operators.drift import drift
from pledgeflow.operators.explain import explain, fit_calibration
from pledgeflow.operators.similar import most_similar
from pledgeflow.plans.models import KEY, as_classifier_input, run_training, score_rows, split_sets
from pledgeflow.session import cut_lineage, scratch_path, stored
from pledgeflow.sources.tables import CAMPAIGNS, OPEN_CAMPAIGNS, TRAINING_SET, read_table, table_path

NUMBERS = ["days_campaign", "days_prepa", "goal"]


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the open campaigns has moved from the rows the classifier was trained on."""
    old, _ = split_sets(read_table(spark, data_dir, TRAINING_SET))
    old = old.withColumnsRenamed({"country2": "country", "currency2": "currency", "hours_prepa": "days_prepa"})
    columns = ["country", "currency", "text", *NUMBERS]
    old = C.fill_prepared(old.select(*columns), NUMBERS, [])
    new = C.prepare(read_table(spark, data_dir, OPEN_CAMPAIGNS)).select(*columns)
    old, new = old.persist(), new.persist()
    try:
        return cut_lineage(drift(old, new, ["country", "currency"], NUMBERS, "text"))
    finally:
        old.unpersist()
        new.unpersist()


def _numbered(rows: DataFrame) -> DataFrame:
    return stored(rows.distinct().withColumn("id", F.monotonically_increasing_id()), "numbered")


def comparable_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten finished campaigns whose text is most similar to each open one's, and how they ended."""
    unfinished = _numbered(C.prepare(read_table(spark, data_dir, OPEN_CAMPAIGNS)).select("project_id", "text"))
    finished = _numbered(C.prepare(read_table(spark, data_dir, CAMPAIGNS)).select("project_id", "text", "final_status"))
    found = most_similar(unfinished.select("id", "text"), finished.select("id", "text"))
    ended = finished.select(F.col("id").alias("other"), F.col("project_id").alias("similar_id"), "final_status")
    return found.join(unfinished.select("id", "project_id"), "id").join(ended, "other").select(
        "project_id", "rank", "similar_id", "similarity", "final_status"
    )


def _saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The tuned classifier, saved by the training job and loaded back."""
    run = run_training(spark, table_path(data_dir, TRAINING_SET), scratch_path(spark, "tuned_model"))
    return PipelineModel.load(run.model_path)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features that most raise or lower each open campaign's chance, compared with an average campaign."""
    train, _ = split_sets(read_table(spark, data_dir, TRAINING_SET))
    rows = as_classifier_input(C.prepare(read_table(spark, data_dir, OPEN_CAMPAIGNS)))
    return explain(_saved_model(spark, data_dir), train, rows, [KEY])


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of the held-out campaigns, corrected by how they ended; the open campaigns' are written alike."""
    _, test = split_sets(read_table(spark, data_dir, TRAINING_SET))
    model = _saved_model(spark, data_dir)
    scored = cut_lineage(ML.score(model, test, [KEY, ML.LABEL]).drop("prediction"))
    calibration = fit_calibration(scored)
    chances = calibration.transform(score_rows(model, read_table(spark, data_dir, OPEN_CAMPAIGNS)))
    chances.select(KEY, "probability", "calibrated").write.parquet(scratch_path(spark, "calibrated_chances"))
    return calibration.transform(scored)
