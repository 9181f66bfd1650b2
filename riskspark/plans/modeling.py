"""Feature preparation and model fitting jobs over the labelled book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import features as FT
from riskspark.operators import training as TR
from riskspark.operators.profile import broadcast_if_small, code_counts, melt
from riskspark.plans.common import book, training
from riskspark.schema import CATEGORICAL_FEATURES, FEATURE_ORDER, NUMERIC_FEATURES
from riskspark.sources import tables

DEFAULT_C = 0.05


def catalog_order(spark: SparkSession, tables_dir: str) -> list[str]:
    """Feature names in catalog position order (a fixed 21-row table)."""
    cat = tables.read_feature_catalog(spark, tables_dir).where(F.col("role") != "target")
    names = [r["feature"] for r in cat.orderBy("position").select("feature").collect()]
    return names or FEATURE_ORDER


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled book rows as model input."""
    return training(spark, tables_dir)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split with exact class quotas."""
    return FT.stratified_split(training(spark, tables_dir).select("application_id", "default"))


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five stratified folds of near-equal size."""
    return FT.stratified_folds(training(spark, tables_dir).select("application_id", "default"))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median fill of every null numeric value of the training rows."""
    rows = training(spark, tables_dir)
    fills = FT.median_fills(rows)
    nulls = melt(rows, ["application_id"], NUMERIC_FEATURES, "value").where(F.col("value").isNull())
    return nulls.join(F.broadcast(fills), "feature").select("application_id", "feature", F.col("fill").alias("filled"))


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode fill of every null code of the training rows."""
    rows = training(spark, tables_dir)
    fills = FT.mode_fills(rows)
    nulls = melt(rows, ["application_id"], CATEGORICAL_FEATURES, "value").where(F.col("value").isNull())
    return nulls.join(F.broadcast(fills), "feature").select("application_id", "feature", F.col("fill").alias("filled"))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, population sd and scale of each numeric after median filling."""
    rows = training(spark, tables_dir)
    fills = {r["feature"]: r["fill"] for r in FT.median_fills(rows).collect()}
    return FT.standardize_stats(rows, fills)


def fit_preprocessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned preprocessing as a small table."""
    prep = FT.fit_preprocessing(training(spark, tables_dir), order=catalog_order(spark, tables_dir))
    return prep.table(spark)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators of every book row (labelled or pending) under the training
    levels; a null code takes the training mode, unseen codes give none."""
    rows = training(spark, tables_dir)
    fills = FT.mode_fills(rows)
    levels = code_counts(rows).select("feature", "level")
    b = book(spark, tables_dir, ["application_id", *CATEGORICAL_FEATURES])
    long = melt(b, ["application_id"], CATEGORICAL_FEATURES, "code").join(F.broadcast(fills), "feature", "left")
    long = long.withColumn("level", F.coalesce("code", "fill"))
    return long.join(broadcast_if_small(levels), ["feature", "level"], "left_semi").select(
        "application_id", F.concat(F.lit("cat__"), "feature", F.lit("_"), "level").alias("indicator"))


def feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Design-matrix column names in matrix order."""
    prep = FT.fit_preprocessing(training(spark, tables_dir), order=catalog_order(spark, tables_dir))
    return spark.createDataFrame(list(enumerate(prep.names(), start=1)), "position int, name string")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Design matrix of the training rows."""
    rows = training(spark, tables_dir)
    prep = FT.fit_preprocessing(rows, order=catalog_order(spark, tables_dir))
    return FT.assemble(rows, prep)


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    return FT.balanced_weights(training(spark, tables_dir))


def _fit(spark: SparkSession, tables_dir: str, penalty: str) -> DataFrame:
    rows = training(spark, tables_dir).persist()
    prep = FT.fit_preprocessing(rows, order=catalog_order(spark, tables_dir))
    model = TR.fit_logistic(rows, prep, DEFAULT_C, penalty)
    rows.unpersist()
    return spark.createDataFrame(model.terms(), "term string, coef double")


def fit_logistic_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2-penalised weighted logistic model, C = 0.05, intercept penalised."""
    return _fit(spark, tables_dir, "l2")


def fit_logistic_l1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L1-penalised weighted logistic model, C = 0.05, intercept penalised."""
    return _fit(spark, tables_dir, "l1")


def _search(spark: SparkSession, tables_dir: str):
    rows = FT.stratified_folds(training(spark, tables_dir))
    return rows, TR.grid_search(rows, order=catalog_order(spark, tables_dir))


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sd of fold ROC-AUC of 14 candidates over 5 folds."""
    return _search(spark, tables_dir)[1].candidates


def select_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search winner refitted on all training rows."""
    rows, res = _search(spark, tables_dir)
    prep = FT.fit_preprocessing(rows, order=catalog_order(spark, tables_dir))
    model = TR.fit_logistic(rows, prep, res.best_c, res.best_penalty)
    terms = model.terms()
    return spark.createDataFrame(
        [(res.best_c, res.best_penalty, res.best_auc, len(terms), sum(1 for _, b in terms if b != 0.0))],
        "c double, penalty string, mean_auc double, n_terms int, n_nonzero int")


def coefficient_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of every stored model, largest magnitude first."""
    return TR.coefficient_table(tables.read_scorecards(spark, tables_dir))


def top_features(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n most influential coefficients of every stored model."""
    return TR.top_features(TR.coefficient_table(tables.read_scorecards(spark, tables_dir)), n)




# ---------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) stating what some jobs return.

TRAINING_ROWS_SQL = """
WITH book AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY version DESC) AS rn
    FROM credit_applications) WHERE rn = 1)
SELECT application_id, checking_status, CAST(duration_months AS DOUBLE) AS duration_months, credit_history,
       purpose, CAST(credit_amount AS DOUBLE) AS credit_amount, savings_status, employment_since,
       CAST(installment_rate AS DOUBLE) AS installment_rate, personal_status_sex, other_debtors,
       CAST(residence_since AS DOUBLE) AS residence_since, property, CAST(age AS DOUBLE) AS age,
       other_installment_plans, housing, CAST(existing_credits AS DOUBLE) AS existing_credits, job,
       CAST(num_dependents AS DOUBLE) AS num_dependents, telephone, foreign_worker,
       CAST(CASE WHEN target_raw = 2 THEN 1 ELSE 0 END AS INTEGER) AS "default"
FROM book WHERE target_raw IN (1, 2)
"""

BALANCED_WEIGHTS_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
c AS (SELECT "default", COUNT(*) AS n_rows FROM t GROUP BY "default")
SELECT "default", CAST(n_rows AS BIGINT) AS n_rows, (SELECT COUNT(*) FROM t) / (2.0e0 * n_rows) AS weight FROM c
"""

COEFFICIENT_TABLE_SQL = """
SELECT model_id,
       CASE WHEN kind = 'numeric' THEN 'num__' || feature ELSE 'cat__' || feature || '_' || level END AS feature,
       coef, abs(coef) AS abs_coef
FROM scorecards WHERE kind IN ('numeric', 'level')
"""

TOP_FEATURES_SQL = f"""
SELECT model_id, CAST(rank AS INTEGER) AS rank, feature, coef, abs_coef FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY abs_coef DESC, feature) AS rank
  FROM ({COEFFICIENT_TABLE_SQL})) WHERE rank <= 20
"""
