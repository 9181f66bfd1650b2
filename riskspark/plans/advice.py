"""Jobs that help to change decisions: offers that would be approved, misjudged segments, repaired codes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.scoring import APPROVE, decision, load_scorecard, pd_column
from riskspark.operators.offers import counter_offers as offers_of
from riskspark.operators.repairs import misspelt_codes, repaired_code
from riskspark.operators.segments import misjudged_segments as segments_of
from riskspark.plans.common import BASE_MODEL, book, scored_book
from riskspark.schema import CATEGORICAL_FEATURES
from riskspark.sources import tables
from riskspark.sources.storage import run_dir


def counter_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pending application that isn't approved, the smaller amounts and shorter terms
    at which it would be. Terms are those that occur in the book."""
    card = load_scorecard(tables.read_scorecards(spark, tables_dir), BASE_MODEL)
    known = book(spark, tables_dir, ["duration_months", "credit_amount"]).agg(
        F.collect_set(F.when(F.col("duration_months") > 0, F.col("duration_months"))).alias("terms"),
        F.min("credit_amount").alias("smallest")).first()  # whole months, so few
    refused = scored_book(spark, tables_dir).where((F.col("decision") != APPROVE) & F.col("target_raw").isNull())
    return offers_of(refused, card, sorted(known["terms"]), known["smallest"] or 0.0)


def misjudged_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the base scorecard misjudges the risk of every sizeable group of applications
    that shares up to three codes."""
    return segments_of(scored_book(spark, tables_dir).where("labelled"))


def repair_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair misspelt codes and rescore the applications that they touch. Writes the repaired book,
    each repair, and the misspelt codes that stay; returns PD and decision before and after."""
    out = run_dir(spark, "repair_codes", tables_dir)
    card = load_scorecard(tables.read_scorecards(spark, tables_dir), BASE_MODEL)
    rows = book(spark, tables_dir, tables.read_applications(spark, tables_dir).columns)
    rows = rows.withColumn("misspelt", misspelt_codes(tables.read_code_book(spark, tables_dir)))
    rows = rows.withColumn("pd_before", F.when(F.size("misspelt") > 0, pd_column(card)))
    path = os.path.join(out, "book")
    rows.withColumns({f: repaired_code(f, "misspelt") for f in CATEGORICAL_FEATURES}).write.parquet(path)
    repaired = spark.read.parquet(path)
    codes = repaired.select("application_id", F.inline("misspelt"))
    codes.where("repaired is not null").write.parquet(os.path.join(out, "repairs"))
    codes.where("repaired is null").drop("repaired").write.parquet(os.path.join(out, "unrepaired"))
    n_repaired = F.size(F.filter("misspelt", lambda m: m["repaired"].isNotNull()))
    return repaired.withColumn("n_repaired", n_repaired).where("n_repaired > 0").withColumn(
        "pd_after", pd_column(card)).select(
        "application_id", "n_repaired", "pd_before", "pd_after", decision(F.col("pd_before")).alias("decision_before"),
        decision(F.col("pd_after")).alias("decision_after"))
