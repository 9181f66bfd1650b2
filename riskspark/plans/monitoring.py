"""Jobs that watch models in use: calibration, reasons for decisions, drift of the book."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.scoring import APPROVE, load_scorecard, pd_column
from riskspark.operators.calibration import calibrated, isotonic_blocks
from riskspark.operators.reasons import reasons
from riskspark.operators.stability import snapshots, stability_index
from riskspark.plans.common import BASE_MODEL, scored_book
from riskspark.schema import FEATURE_ORDER, NUMERIC_FEATURES
from riskspark.sources import tables
from riskspark.sources.storage import run_dir

BASELINE_END = datetime(2025, 1, 1, tzinfo=timezone.utc)


def recalibrate_pd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn each saved run's best non-decreasing map from PD to observed default rate and write
    all its scored predictions with their corrected PD; returns the map's blocks."""
    out = run_dir(spark, "recalibrate_pd", tables_dir)
    runs = tables.read_prediction_runs(spark, tables_dir)
    path = os.path.join(out, "blocks")
    isotonic_blocks(runs).write.parquet(path)
    blocks = spark.read.parquet(path)
    calibrated(runs, blocks).where(F.col("pd_calibrated").isNotNull()).write.partitionBy("run_id").parquet(
        os.path.join(out, "predictions"))
    return blocks


def explain_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features that raise the default risk most, for every application that the base
    scorecard doesn't approve."""
    card = load_scorecard(tables.read_scorecards(spark, tables_dir), BASE_MODEL)
    catalog = tables.read_feature_catalog(spark, tables_dir).select("feature", "label")
    refused = scored_book(spark, tables_dir).where(F.col("decision") != APPROVE)
    return reasons(refused, card).join(F.broadcast(catalog), "feature", "left").select(
        "application_id", "decision", "rank", "feature", "label", "contribution")


def population_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each numeric feature and the PD have moved since the book as received before
    2025."""
    card = load_scorecard(tables.read_scorecards(spark, tables_dir), BASE_MODEL)
    rows = snapshots(tables.read_applications(spark, tables_dir), BASELINE_END, FEATURE_ORDER)
    return stability_index(rows.withColumn("pd_default", pd_column(card)), [*NUMERIC_FEATURES, "pd_default"])
