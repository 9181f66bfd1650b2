"""Jobs that write tables: artifacts, scored books, reports, parsed lines.

Each writes under the session's shared folder (see ``sources.storage``) in
a stable place per job and input, so a rerun overwrites its own output, and
returns what it wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.scoring import load_scorecard, load_scorecards, pd_column
from riskspark.operators import evaluation as E
from riskspark.operators import features as FT
from riskspark.operators import portfolio as P
from riskspark.operators import profile as R
from riskspark.operators import training as TR
from riskspark.operators import whatif as W
from riskspark.plans.common import BASE_MODEL, PORTFOLIO_SELECTION, book, scored_book
from riskspark.plans.modeling import catalog_order
from riskspark.schema import FEATURE_ORDER, NUMERIC_FEATURES, FeatureSpec
from riskspark.sources import artifacts as A
from riskspark.sources import tables
from riskspark.sources.lines import bad_lines, classify_lines, good_lines
from riskspark.sources.storage import run_dir

MISSING_RUN = "holdout_missing"
BROKEN_MODEL = "broken"


def _distinct(df: DataFrame, col: str) -> list:
    return sorted(r[0] for r in df.select(col).distinct().collect())


# ---------------------------------------------------------------- artifacts


def predictions_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved scores written as one header CSV folder per run and read back
    with a declared schema, plus a run whose folder does not exist."""
    out = os.path.join(run_dir(spark, "predictions_csv", tables_dir), "predictions")
    runs = tables.read_prediction_runs(spark, tables_dir)
    A.write_predictions(runs, out)
    return A.read_predictions(spark, out, _distinct(runs, "run_id") + [MISSING_RUN])


def coefficients_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient tables written as CSV per model and read back; a file
    without the three required columns is rejected."""
    out = os.path.join(run_dir(spark, "coefficients_csv", tables_dir), "coefficients")
    coefs = TR.coefficient_table(tables.read_scorecards(spark, tables_dir))
    A.write_coefficients(coefs, out)
    models = _distinct(coefs, "model_id")
    broken = coefs.where(F.col("model_id") == models[0]).select(
        F.lit(BROKEN_MODEL).alias("model_id"), "feature", F.col("coef").alias("weight"))
    broken.repartition(1).write.mode("overwrite").option("header", True).csv(
        A.partition_path(out, "model_id", BROKEN_MODEL))
    return A.read_coefficients(spark, out, models + [BROKEN_MODEL])


def metrics_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics reports written as sorted-key JSON per run and read back."""
    out = os.path.join(run_dir(spark, "metrics_json", tables_dir), "metrics")
    runs = tables.read_prediction_runs(spark, tables_dir)
    A.write_metrics(E.metrics_report(runs), out)
    back = A.read_metrics(spark, out, _distinct(runs, "run_id") + [MISSING_RUN])
    return back.select("run_id", "n", "default_rate", "roc_auc", "avg_precision", "brier",
                       F.size("roc_curve.thresholds").alias("n_thresholds"),
                       F.col("roc_curve.thresholds")[0].alias("first_threshold"))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored model saved as term tables, loaded back by name and
    checked to score the book identically, all in one scoring pass."""
    out = os.path.join(run_dir(spark, "models", tables_dir), "models")
    terms = tables.read_scorecards(spark, tables_dir)
    A.save_model(terms, out)
    originals = load_scorecards(terms)
    b = book(spark, tables_dir, ["application_id", *FEATURE_ORDER])
    aggs, counts = [F.count(F.lit(1)).alias("n_scored")], []
    for m in sorted(originals):
        loaded = A.load_model(spark, out, m)
        counts.append((m, loaded.count()))
        again = load_scorecard(loaded, m)
        aggs.append(F.count_if(~pd_column(originals[m]).eqNullSafe(pd_column(again))).alias(m))
    stats = b.agg(*aggs).first()
    rows = [(m, n, stats["n_scored"], stats[m]) for m, n in counts]
    return spark.createDataFrame(rows, "model_id string, n_terms bigint, n_scored bigint, n_differ bigint")


# ---------------------------------------------------------------- scoring


def score_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and decide every book row with the base model; write the table."""
    out = os.path.join(run_dir(spark, "score_book", tables_dir), "scored_book")
    s = scored_book(spark, tables_dir, ["branch_code"]).select(
        "application_id", "branch_code", "target_raw", "pd_default", "decision")
    s.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sweep_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if grids from the book's ranges."""
    return W.sweep_grid(book(spark, tables_dir, list(W.SWEEP_FEATURES)))


def what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pending application rescored along each grid."""
    b = book(spark, tables_dir, ["application_id", *FEATURE_ORDER, "target_raw"])
    card = load_scorecard(tables.read_scorecards(spark, tables_dir), BASE_MODEL)
    grid = W.sweep_grid(b)
    return W.what_if(b.where(F.col("target_raw").isNull()), grid, card)


# ---------------------------------------------------------------- intake lines


def _parsed(spark: SparkSession, tables_dir: str) -> str:
    """Classify the intake lines once and write good and bad lines in one
    pass, partitioned by status; returns the folder."""
    out = os.path.join(run_dir(spark, "parse_lines", tables_dir), "lines")
    lines = tables.read_application_lines(spark, tables_dir)
    classified = classify_lines(lines, catalog_order(spark, tables_dir), NUMERIC_FEATURES)
    classified.where(F.col("status") != "blank").write.mode("overwrite").partitionBy("status").parquet(out)
    return out


def _read_status(spark: SparkSession, out: str, status: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("status") == status)


def parse_application_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed applicant rows of the good intake lines (bad ones written aside)."""
    out = _parsed(spark, tables_dir)
    return good_lines(_read_status(spark, out, "good"), catalog_order(spark, tables_dir))


def bad_application_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of the line parser."""
    out = _parsed(spark, tables_dir)
    return bad_lines(_read_status(spark, out, "bad"))


def validate_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book values outside the intake file's observed ranges and codes."""
    order = catalog_order(spark, tables_dir)
    lines = tables.read_application_lines(spark, tables_dir)
    observed = good_lines(classify_lines(lines, order, NUMERIC_FEATURES), order)
    b = book(spark, tables_dir, ["application_id", *FEATURE_ORDER])
    return R.validate_applications(b, observed)


# ---------------------------------------------------------------- reports


def model_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per saved run; curve, calibration, confusion and
    threshold tables and the JSON report are written alongside."""
    out = run_dir(spark, "model_card", tables_dir)
    runs = tables.read_prediction_runs(spark, tables_dir)
    roc = E.roc_curve(runs)
    cal = E.calibration_curve(runs)
    for name, df in [("roc_curve", roc), ("pr_curve", E.pr_curve(runs)), ("calibration_curve", cal),
                     ("confusion_at_thresholds", E.confusion_at_thresholds(runs)),
                     ("threshold_metrics", E.threshold_metrics(runs))]:
        df.write.mode("overwrite").partitionBy("run_id").parquet(os.path.join(out, name))
    A.write_metrics(E.metrics_report(runs), os.path.join(out, "metrics"))
    q = E.quality(runs)
    n_roc = spark.read.parquet(os.path.join(out, "roc_curve")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_roc_points"))
    n_cal = spark.read.parquet(os.path.join(out, "calibration_curve")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_calibration_bins"))
    return (q.join(n_roc, "run_id", "left").join(n_cal, "run_id", "left")
             .select("run_id", "n", "default_rate", "roc_auc", "avg_precision", "brier",
                     F.coalesce("n_roc_points", F.lit(0)).alias("n_roc_points"),
                     F.coalesce("n_calibration_bins", F.lit(0)).alias("n_calibration_bins")))


def portfolio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter the book, score what is left, write default rates by purpose,
    PD and amount histograms and a preview; return the headline figures."""
    out = run_dir(spark, "portfolio_report", tables_dir)
    s = P.filter_portfolio(scored_book(spark, tables_dir), PORTFOLIO_SELECTION)
    path = os.path.join(out, "filtered")
    s.write.mode("overwrite").parquet(path)
    s = spark.read.parquet(path)
    P.default_rate_by(s.where("labelled"), "purpose").write.mode("overwrite").parquet(
        os.path.join(out, "default_rate_by_purpose"))
    P.histogram(s, "pd_default").write.mode("overwrite").parquet(os.path.join(out, "pd_histogram"))
    P.histogram(s, "credit_amount").write.mode("overwrite").parquet(os.path.join(out, "amount_histogram"))
    P.preview(s).select("application_id", "purpose", "credit_amount",
                        F.col("duration_months").cast("double").alias("duration_months"),
                        "pd_default", "decision").write.mode("overwrite").parquet(
        os.path.join(out, "preview"))
    return P.portfolio_kpis(s).select("n", "default_rate", "mean_pd")


# ---------------------------------------------------------------- training


def train_and_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the default model from the intake lines and export its test
    predictions, coefficients, metrics and model tables."""
    out = run_dir(spark, "train_and_export", tables_dir)
    order = catalog_order(spark, tables_dir)
    spec = FeatureSpec(key="applicant_id")
    parsed = good_lines(_read_status(spark, _parsed(spark, tables_dir), "good"), order)
    split = FT.stratified_split(parsed, spec)
    path = os.path.join(out, "split")
    split.write.mode("overwrite").parquet(path)
    split = spark.read.parquet(path)
    train = split.where(F.col("split") == "train").persist()
    test = split.where(F.col("split") == "test")
    res = TR.grid_search(FT.stratified_folds(train, spec), spec, order=order)
    prep = FT.fit_preprocessing(train, spec, order)
    model = TR.fit_logistic(train, prep, res.best_c, res.best_penalty, spec)
    preds = test.select("applicant_id", F.col("default").alias("y_true"), model.pd().alias("pd_default"))
    pred_path = os.path.join(out, "test_predictions")
    preds.write.mode("overwrite").option("header", True).csv(pred_path)
    preds = A.read_csv(spark, pred_path, A.TEST_PREDICTIONS_SCHEMA)
    terms = TR.model_terms(model, spark, "trained")
    A.save_model(terms, os.path.join(out, "model"))
    coefs = TR.coefficient_table(terms)
    A.write_coefficients(coefs, os.path.join(out, "coefficients"))
    report = E.metrics_report(preds.withColumn("run_id", F.lit("trained")))
    best = F.struct(F.lit(res.best_c).alias("c"), F.lit(res.best_penalty).alias("penalty"))
    A.write_metrics(report.withColumn("best_params", best), os.path.join(out, "metrics"))
    res.candidates.write.mode("overwrite").parquet(os.path.join(out, "grid_search"))
    q = E.quality(preds.withColumn("run_id", F.lit("trained"))).first()
    n_train, n_test = train.count(), test.count()
    train.unpersist()
    return spark.createDataFrame(
        [(n_train, n_test, q["default_rate"], res.best_c, res.best_penalty, q["roc_auc"],
          q["avg_precision"], q["brier"])],
        "n_train bigint, n_test bigint, test_default_rate double, best_c double, "
        "best_penalty string, roc_auc double, avg_precision double, brier double")
