"""Jobs that test models on newer outcomes than they were trained on."""

from __future__ import annotations

import math
import os
from datetime import date
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.scoring import decision, load_scorecard, pd_column
from riskspark.operators import evaluation as E
from riskspark.operators import training as TR
from riskspark.operators.backtest import expanding_windows, fit_windows
from riskspark.operators.cumulative import order_statistics
from riskspark.operators.features import fit_preprocessing
from riskspark.plans.common import BASE_MODEL, labelled_book
from riskspark.plans.ingest import utc_day
from riskspark.plans.modeling import DEFAULT_C, catalog_order
from riskspark.schema import FEATURE_ORDER
from riskspark.sources import tables
from riskspark.sources.registry import ModelRegistry
from riskspark.sources.storage import job_dir, run_dir

RETRAINED = "retrained"


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every quarter but the first with outcomes, the quality on its applications of a model
    trained on all earlier ones; writes the tested predictions."""
    out = run_dir(spark, "walk_forward", tables_dir)
    day = utc_day(F.col("submitted_at"))
    rows = labelled_book(spark, tables_dir, ["submitted_at", *FEATURE_ORDER]).where("labelled").withColumn(
        "period", F.year(day) * 4 + F.quarter(day) - 1)
    # in the order of periods, so that reading one skips the pages of the others
    rows.sortWithinPartitions("period").write.parquet(os.path.join(out, "rows"))
    rows = spark.read.parquet(os.path.join(out, "rows"))
    windows = expanding_windows(rows, "period", order=catalog_order(spark, tables_dir))
    models = fit_windows(rows, "period", windows, DEFAULT_C)
    tested = [rows.where(F.col("period") == period).select(
        "period", "application_id", F.col("default").alias("y_true"),
        pd_column(TR.as_scorecard(model, str(period))).alias("pd_default")) for period, model in models.items()]
    nothing = spark.createDataFrame([], "period int, application_id long, y_true int, pd_default double")
    path = os.path.join(out, "predictions")
    reduce(DataFrame.union, tested, nothing).write.parquet(path)
    quality = E.quality(spark.read.parquet(path), ["period"]).select("period", "roc_auc", "avg_precision", "brier")
    sizes = rows.groupBy("period").agg(F.count("*").alias("n_test"), F.avg("default").alias("default_rate"))
    quarters = spark.createDataFrame(
        [(w.period, date(w.period // 4, w.period % 4 * 3 + 1, 1), w.n) for w in windows], "period int, quarter date, n_train long")
    return quarters.join(sizes, "period").join(quality, "period", "left").select(
        "quarter", "n_train", "n_test", "default_rate", "roc_auc", "avg_precision", "brier")


def is_newest(rows: DataFrame, share: float, time: str, key: str) -> Column:
    """Whether a row is among the last ``ceil(share n)`` by time and then key, which is unique."""
    n = rows.count()
    place = n - math.ceil(Fraction(str(share)) * n)
    if place == n:
        return F.lit(False)

    def at(table: DataFrame, column: str, position: int) -> int:
        counts = table.groupBy(column).agg(F.count("*").alias("n"))
        wanted = table.sparkSession.createDataFrame([(position,)], "pos long")
        return order_statistics(counts, [], column, wanted).first()["value"]

    moment = F.unix_micros(time)
    timed = rows.select(moment.alias("moment"), key)
    first = at(timed, "moment", place)
    earlier = timed.where(F.col("moment") < first).count()
    first_key = at(timed.where(F.col("moment") == first), key, place - earlier)
    return (moment > first) | ((moment == first) & (F.col(key) >= first_key))


def retrain_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain on the older outcomes, put the new model to use if it ranks the newest fifth better
    than the base scorecard, and rescore all pending applications with the model in use."""
    out = run_dir(spark, "retrain", tables_dir)
    book_path = os.path.join(out, "book")
    labelled_book(spark, tables_dir, ["submitted_at", *FEATURE_ORDER]).write.parquet(book_path)
    book = spark.read.parquet(book_path)
    known = book.where("labelled")
    newest = is_newest(known, 0.2, "submitted_at", "application_id")
    train, test = known.where(~newest), known.where(newest)
    base = tables.read_scorecards(spark, tables_dir).where(F.col("model_id") == BASE_MODEL)
    cards, terms, areas = {BASE_MODEL: load_scorecard(base, BASE_MODEL)}, {BASE_MODEL: base}, {}
    if train.select("default").distinct().count() == 2:
        prep = fit_preprocessing(train, order=catalog_order(spark, tables_dir))
        model = TR.fit_logistic(train, prep, DEFAULT_C)
        cards[RETRAINED] = TR.as_scorecard(model, RETRAINED)
        terms[RETRAINED] = TR.model_terms(model, spark, RETRAINED)
        terms[RETRAINED].write.parquet(os.path.join(out, "retrained_model"))
    scores = F.array(*[F.struct(F.lit(m).alias("model_id"), pd_column(card).alias("pd_default")) for m, card in cards.items()])
    path = os.path.join(out, "holdout_metrics")
    E.quality(test.select(F.col("default").alias("y_true"), F.inline(scores)), ["model_id"]).withColumns(
        {"c": F.when(F.col("model_id") == RETRAINED, DEFAULT_C), "penalty": F.when(F.col("model_id") == RETRAINED, "l2")}
    ).write.parquet(path)
    areas = {r.model_id: r.roc_auc for r in spark.read.parquet(path).collect() if r.roc_auc is not None}
    best = RETRAINED if areas.get(RETRAINED, -1.0) > areas.get(BASE_MODEL, 2.0) else BASE_MODEL
    registry = ModelRegistry(spark, os.path.join(job_dir(spark, "models", tables_dir), "registry"))
    card = registry.load(registry.promote(terms[best], best, {"holdout_roc_auc": areas}))
    path = os.path.join(out, "pending")
    pending = book.where("target_raw is null").select("application_id", F.lit(best).alias("model_id"), pd_column(card).alias("pd_default"))
    pending.withColumn("decision", decision(F.col("pd_default"))).write.parquet(path)
    return spark.read.parquet(path)
