"""Shared inputs of the jobs: the book, its labels, the base scorecard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.scoring import DEFAULT_BAND, decision, load_scorecard, pd_column
from riskspark.schema import FEATURE_ORDER
from riskspark.sources import tables
from riskspark.sources.book import latest_versions, training_rows, with_label

BASE_MODEL = "sc_base_l2"

# The portfolio selection used by the portfolio views.
PORTFOLIO_SELECTION = {
    "purpose": ["A40", "A43", "A49"],
    "housing": ["A152"],
    "employment_since": [],
    "checking_status": ["A11", "A12"],
}


def book(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of every application, with only ``columns``."""
    return latest_versions(tables.read_applications(spark, tables_dir), columns)


def labelled_book(spark: SparkSession, tables_dir: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(dict.fromkeys([*(columns or []), "application_id", "target_raw"]))
    return with_label(book(spark, tables_dir, cols))


def training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(book(spark, tables_dir, ["application_id", *FEATURE_ORDER, "target_raw"]))


def scored_book(spark: SparkSession, tables_dir: str, extra: Sequence[str] = (),
                model_id: str = BASE_MODEL, band=DEFAULT_BAND) -> DataFrame:
    """Book rows with labels, ``pd_default`` and ``decision``."""
    card = load_scorecard(tables.read_scorecards(spark, tables_dir), model_id)
    cols = list(dict.fromkeys(["application_id", *extra, *FEATURE_ORDER, "target_raw"]))
    b = with_label(book(spark, tables_dir, cols))
    b = b.withColumn("pd_default", pd_column(card))
    return b.withColumn("decision", decision(b["pd_default"], *band))
