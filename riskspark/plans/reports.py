"""Read-only report jobs over the book, the scorecards and saved scores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.scoring import (
    APPROVE, DECLINE, REVIEW, decision, load_scorecards, pd_column, predicted_class,
)
from riskspark.operators import evaluation as E
from riskspark.operators import portfolio as P
from riskspark.operators import profile as R
from riskspark.plans.common import PORTFOLIO_SELECTION, book, labelled_book, scored_book
from riskspark.plans.ingest import utc_day
from riskspark.schema import CATEGORICAL_FEATURES, FEATURE_ORDER, NUMERIC_FEATURES
from riskspark.sources import tables
from riskspark.sources.storage import run_dir

# ---------------------------------------------------------------- saved scores


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_prediction_runs(spark, tables_dir)


def label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, class counts and default rate of each saved run."""
    return E.label_summary(_runs(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC-AUC of each saved run."""
    return E.roc_auc(_runs(spark, tables_dir))


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-sum average precision of each saved run."""
    return E.average_precision(_runs(spark, tables_dir))


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score of each saved run."""
    return E.brier_score(_runs(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC points of each saved run."""
    return E.roc_curve(_runs(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall points of each saved run."""
    return E.pr_curve(_runs(spark, tables_dir))


def confusion_at_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts at 0.2, 0.35 and 0.5 for each saved run."""
    return E.confusion_at_thresholds(_runs(spark, tables_dir))


def threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and recall at thresholds 0, 0.01, ..., 1."""
    return E.threshold_metrics(_runs(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2x2 confusion table at 0.5 for each saved run."""
    return E.confusion_matrix(_runs(spark, tables_dir))


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-quantile-bin calibration of each saved run."""
    return E.calibration_curve(_runs(spark, tables_dir))


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metrics record per saved run."""
    return E.metrics_report(_runs(spark, tables_dir))


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned ROC-AUC of each saved run, within 1e-3 of the exact value."""
    return E.approx_roc_auc(_runs(spark, tables_dir))


def classify(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Predicted class of every saved score at a threshold."""
    runs = _runs(spark, tables_dir)
    return runs.select("prediction_id", "run_id", "y_true",
                       predicted_class(F.col("pd_default"), threshold).alias("y_pred"))


def segment_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, default rate, mean PD and ROC-AUC per run and branch.

    The hot branch is no problem: counts are partial aggregates and the
    AUC's ordered sums are range-bucketed per (run, branch).
    """
    branches = book(spark, tables_dir, ["application_id", "branch_code"])
    preds = _runs(spark, tables_dir).join(branches, "application_id", "left")
    g = ["run_id", "branch_code"]
    q = E.quality(preds, g)
    mean_pd = E.clean(preds).groupBy(*g).agg(F.avg("pd_default").alias("mean_pd"))
    return (q.where(F.col("n") > 0).join(mean_pd, g, "left")
             .select(*g, "n", "default_rate", "mean_pd", "roc_auc"))


# ---------------------------------------------------------------- the book


def filter_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book rows passing the portfolio selection."""
    cols = ["application_id", *P.PORTFOLIO_FILTER_COLUMNS]
    return P.filter_portfolio(book(spark, tables_dir, cols), PORTFOLIO_SELECTION)


def decode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of every non-null code in the book."""
    b = book(spark, tables_dir, ["application_id", *CATEGORICAL_FEATURES])
    return R.decode_categories(b, tables.read_code_book(spark, tables_dir))


def label_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog labels, help texts and null counts of the book's columns."""
    b = book(spark, tables_dir, [*FEATURE_ORDER, "target_raw"])
    return R.label_features(b, tables.read_feature_catalog(spark, tables_dir))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, exact median and max of each numeric feature."""
    return R.numeric_profile(book(spark, tables_dir, NUMERIC_FEATURES))


def approx_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quantiles of each numeric feature."""
    return R.approx_numeric_profile(book(spark, tables_dir, NUMERIC_FEATURES))


def category_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent code of each categorical feature."""
    return R.category_modes(book(spark, tables_dir, CATEGORICAL_FEATURES))


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes of each categorical feature, ranked, with counts."""
    return R.category_levels(book(spark, tables_dir, CATEGORICAL_FEATURES))


def typical_applicant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medians and modes over the book in one row."""
    return R.typical_applicant(book(spark, tables_dir, FEATURE_ORDER))


def default_rate_by(spark: SparkSession, tables_dir: str, feature: str = "purpose") -> DataFrame:
    """Default rate per level of one feature, highest first."""
    lb = labelled_book(spark, tables_dir, [feature]).where("labelled")
    return P.default_rate_by(lb, feature)


def segment_default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate and share of every level of every categorical feature."""
    lb = labelled_book(spark, tables_dir, CATEGORICAL_FEATURES).where("labelled")
    return P.segment_default_rates(lb)


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of the book's credit amounts."""
    return P.histogram(book(spark, tables_dir, ["credit_amount"]), "credit_amount")


# ---------------------------------------------------------------- scoring


def score_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PD of every book row under every stored model, one scan, no join."""
    cards = load_scorecards(tables.read_scorecards(spark, tables_dir))
    b = book(spark, tables_dir, ["application_id", *FEATURE_ORDER])
    per_model = F.array(*[F.struct(F.lit(m).alias("model_id"), pd_column(c).alias("pd_default"))
                          for m, c in sorted(cards.items())])
    return b.select("application_id", F.inline(per_model)).select(
        "model_id", "application_id", "pd_default")


def decide(spark: SparkSession, tables_dir: str,
           bands=((0.20, 0.35), (0.10, 0.30), (0.30, 0.50))) -> DataFrame:
    """Decision counts for several review bands from one scoring pass."""
    s = scored_book(spark, tables_dir)
    per_band = F.array(*[F.struct(F.lit(float(lo)).alias("low"), F.lit(float(hi)).alias("high"),
                                  decision(F.col("pd_default"), lo, hi).alias("decision"))
                         for lo, hi in bands])
    return (s.select(F.inline(per_band)).where(F.col("decision").isNotNull())
             .groupBy("low", "high", "decision").agg(F.count(F.lit(1)).alias("n")))


def decision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications, labels, defaults and mean PD per decision."""
    return P.decision_counts(scored_book(spark, tables_dir))


def decision_mix_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision mix per branch; map-side combining makes the hot branch cheap."""
    s = scored_book(spark, tables_dir, ["branch_code"])
    return P.decision_counts(s, ["branch_code"])


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the selected portfolio per channel."""
    s = scored_book(spark, tables_dir, ["channel"])
    s = P.filter_portfolio(s, PORTFOLIO_SELECTION)
    return P.portfolio_kpis(s, ["channel"])


def pd_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of the book's PD under the base model."""
    return P.histogram(scored_book(spark, tables_dir), "pd_default")


def portfolio_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 50 book rows by key with PD and decision."""
    s = scored_book(spark, tables_dir)
    return P.preview(s).select("application_id", "purpose", "credit_amount",
                               F.col("duration_months").cast("double").alias("duration_months"),
                               "pd_default", "decision")


def monthly_decision_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift monitor: per UTC submission month of the book, applications,
    observed default rate, mean PD and the share of each decision."""
    s = scored_book(spark, tables_dir, ["submitted_at"])
    month = F.trunc(utc_day(F.col("submitted_at")), "month")
    n = F.count(F.lit(1))
    lab = F.col("labelled")
    return s.groupBy(month.alias("month")).agg(
        n.alias("n"),
        F.avg(F.when(lab, F.col("default").cast("double"))).alias("default_rate"),
        F.avg("pd_default").alias("mean_pd"),
        (F.count_if(F.col("decision") == APPROVE) / n).alias("approve_share"),
        (F.count_if(F.col("decision") == REVIEW) / n).alias("review_share"),
        (F.count_if(F.col("decision") == DECLINE) / n).alias("decline_share"))


def compare_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC-AUC, average precision and Brier score of every stored model on
    the labelled book: one book pass scores all models and writes the scores, which one grouped
    evaluation reads several times."""
    cards = load_scorecards(tables.read_scorecards(spark, tables_dir))
    lb = labelled_book(spark, tables_dir, FEATURE_ORDER).where("labelled")
    per_model = F.array(*[F.struct(F.lit(m).alias("model_id"), pd_column(c).alias("pd_default"))
                          for m, c in sorted(cards.items())])
    path = os.path.join(run_dir(spark, "compare_scorecards", tables_dir), "scores")
    lb.select("default", F.inline(per_model)).write.parquet(path)
    q = E.quality(spark.read.parquet(path), ["model_id"], label="default")
    return q.select("model_id", "n", "default_rate", "roc_auc", "avg_precision", "brier")


# ---------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) stating what some jobs return, over views named
# like the tables; the tests compare the jobs with them.

CLEAN_SCORES_SQL = """
clean AS (SELECT run_id, y_true, pd_default FROM prediction_runs
          WHERE pd_default IS NOT NULL AND NOT isnan(pd_default)),
runs AS (SELECT DISTINCT run_id FROM prediction_runs)"""

BOOK_SQL = """
book AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY version DESC) AS rn
    FROM credit_applications) WHERE rn = 1)"""

LABEL_SUMMARY_SQL = f"""
WITH {CLEAN_SCORES_SQL},
c AS (SELECT run_id, COUNT(*) FILTER (WHERE y_true = 1) AS n_pos,
             COUNT(*) FILTER (WHERE y_true = 0) AS n_neg FROM clean GROUP BY run_id),
x AS (SELECT run_id, COUNT(*) FILTER (WHERE pd_default IS NULL OR isnan(pd_default)) AS n_excluded
      FROM prediction_runs GROUP BY run_id)
SELECT runs.run_id, CAST(COALESCE(n_pos, 0) + COALESCE(n_neg, 0) AS BIGINT) AS n,
       CAST(COALESCE(n_pos, 0) AS BIGINT) AS n_pos, CAST(COALESCE(n_neg, 0) AS BIGINT) AS n_neg,
       n_pos * 1.0e0 / NULLIF(n_pos + n_neg, 0) AS default_rate, CAST(n_excluded AS BIGINT) AS n_excluded
FROM runs LEFT JOIN c USING (run_id) LEFT JOIN x USING (run_id)
"""

BRIER_SCORE_SQL = f"""
WITH {CLEAN_SCORES_SQL}
SELECT runs.run_id, b.brier FROM runs LEFT JOIN
  (SELECT run_id, AVG(pow(pd_default - y_true, 2)) AS brier FROM clean GROUP BY run_id) b USING (run_id)
"""

ROC_AUC_SQL = f"""
WITH {CLEAN_SCORES_SQL},
r AS (SELECT run_id, y_true,
             rank() OVER (PARTITION BY run_id ORDER BY pd_default)
             + (COUNT(*) OVER (PARTITION BY run_id, pd_default) - 1) / 2.0e0 AS avg_rank FROM clean),
s AS (SELECT run_id, SUM(CASE WHEN y_true = 1 THEN avg_rank ELSE 0 END) AS rsum,
             SUM(y_true) * 1.0e0 AS np, (COUNT(*) - SUM(y_true)) * 1.0e0 AS nn FROM r GROUP BY run_id)
SELECT runs.run_id,
       CASE WHEN np > 0 AND nn > 0 THEN (rsum - np * (np + 1) / 2.0e0) / (np * nn) END AS roc_auc
FROM runs LEFT JOIN s USING (run_id)
"""

AVERAGE_PRECISION_SQL = f"""
WITH {CLEAN_SCORES_SQL},
d AS (SELECT run_id, pd_default AS s, SUM(y_true) AS pos, COUNT(*) - SUM(y_true) AS neg
      FROM clean GROUP BY run_id, pd_default),
c AS (SELECT run_id, pos, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp FROM d
      WINDOW w AS (PARTITION BY run_id ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (SELECT run_id, SUM(pos * 1.0e0 * tp / (tp + fp)) AS num, SUM(pos) * 1.0e0 AS np FROM c GROUP BY run_id)
SELECT runs.run_id, CASE WHEN np > 0 THEN num / np ELSE 0.0e0 END AS avg_precision
FROM runs LEFT JOIN a USING (run_id)
"""

CONFUSION_AT_THRESHOLDS_SQL = f"""
WITH {CLEAN_SCORES_SQL},
t AS (SELECT * FROM (VALUES (0.2e0), (0.35e0), (0.5e0)) v(threshold)),
g AS (SELECT runs.run_id, t.threshold,
        CAST(COUNT(c.y_true) FILTER (WHERE c.y_true = 0 AND c.pd_default < t.threshold) AS BIGINT) AS tn,
        CAST(COUNT(c.y_true) FILTER (WHERE c.y_true = 0 AND c.pd_default >= t.threshold) AS BIGINT) AS fp,
        CAST(COUNT(c.y_true) FILTER (WHERE c.y_true = 1 AND c.pd_default < t.threshold) AS BIGINT) AS fn,
        CAST(COUNT(c.y_true) FILTER (WHERE c.y_true = 1 AND c.pd_default >= t.threshold) AS BIGINT) AS tp
      FROM runs CROSS JOIN t LEFT JOIN clean c ON c.run_id = runs.run_id
      GROUP BY runs.run_id, t.threshold)
SELECT *, (tn + tp) * 1.0e0 / NULLIF(tn + fp + fn + tp, 0) AS accuracy FROM g
"""

CONFUSION_MATRIX_SQL = f"""
WITH {CLEAN_SCORES_SQL},
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT runs.run_id, cells.actual, cells.predicted,
       CAST(COUNT(c.y_true) AS BIGINT) AS n
FROM runs CROSS JOIN cells LEFT JOIN clean c
  ON c.run_id = runs.run_id AND c.y_true = cells.actual
 AND (CASE WHEN c.pd_default >= 0.5e0 THEN 1 ELSE 0 END) = cells.predicted
GROUP BY runs.run_id, cells.actual, cells.predicted
"""

CLASSIFY_SQL = """
SELECT prediction_id, run_id, y_true,
       CASE WHEN pd_default IS NULL OR isnan(pd_default) THEN NULL
            WHEN pd_default >= 0.5e0 THEN 1 ELSE 0 END AS y_pred
FROM prediction_runs
"""

NUMERIC_PROFILE_SQL = f"""
WITH {BOOK_SQL},
v AS (UNPIVOT (SELECT CAST(duration_months AS DOUBLE) AS duration_months,
                      CAST(credit_amount AS DOUBLE) AS credit_amount,
                      CAST(installment_rate AS DOUBLE) AS installment_rate,
                      CAST(residence_since AS DOUBLE) AS residence_since, CAST(age AS DOUBLE) AS age,
                      CAST(existing_credits AS DOUBLE) AS existing_credits,
                      CAST(num_dependents AS DOUBLE) AS num_dependents FROM book)
      ON COLUMNS(*) INTO NAME feature VALUE value)
SELECT feature, CAST(COUNT(value) AS BIGINT) AS n, MIN(value) AS min,
       quantile_cont(value, 0.5) AS median, MAX(value) AS max
FROM v GROUP BY feature
"""

CODES_SQL = f"""
WITH {BOOK_SQL},
v AS (UNPIVOT (SELECT checking_status, credit_history, purpose, savings_status, employment_since,
                      personal_status_sex, other_debtors, property, other_installment_plans, housing,
                      job, telephone, foreign_worker FROM book)
      ON COLUMNS(*) INTO NAME feature VALUE level),
counts AS (SELECT feature, level, COUNT(*) AS n FROM v GROUP BY feature, level)"""

CATEGORY_MODES_SQL = f"""
{CODES_SQL}
SELECT feature, level AS mode, CAST(n AS BIGINT) AS n_mode FROM (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, level) AS r FROM counts)
WHERE r = 1
"""

CATEGORY_LEVELS_SQL = f"""
{CODES_SQL}
SELECT feature, level, CAST(row_number() OVER (PARTITION BY feature ORDER BY level) AS INTEGER) AS level_rank,
       CAST(n AS BIGINT) AS n FROM counts
"""

DEFAULT_RATE_BY_SQL = f"""
WITH {BOOK_SQL}
SELECT purpose AS level, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(SUM(CASE WHEN target_raw = 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_defaults,
       SUM(CASE WHEN target_raw = 2 THEN 1 ELSE 0 END) * 1.0e0 / COUNT(*) AS default_rate
FROM book WHERE target_raw IN (1, 2) GROUP BY purpose
"""

FILTER_PORTFOLIO_SQL = f"""
WITH {BOOK_SQL}
SELECT application_id, purpose, housing, employment_since, checking_status FROM book
WHERE purpose IN ('A40', 'A43', 'A49') AND housing IN ('A152') AND checking_status IN ('A11', 'A12')
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH {BOOK_SQL},
v AS (SELECT credit_amount AS v FROM book WHERE credit_amount IS NOT NULL),
r AS (SELECT MIN(v) AS lo0, (MAX(v) - MIN(v)) / 30.0e0 AS w FROM v),
b AS (SELECT CASE WHEN w = 0 THEN 1 ELSE LEAST(30, CAST(FLOOR((v - lo0) / w) AS INTEGER) + 1) END AS bin
      FROM v, r),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT bins.bin, lo0 + (bins.bin - 1) * w AS lo, lo0 + bins.bin * w AS hi,
       CAST((SELECT COUNT(*) FROM b WHERE b.bin = bins.bin) AS BIGINT) AS n
FROM bins, r WHERE lo0 IS NOT NULL
"""

BASE_SCORES_SQL = f"""
WITH {BOOK_SQL},
m AS (SELECT * FROM scorecards WHERE model_id = 'sc_base_l2'),
bnum AS (SELECT application_id,
                 CAST(duration_months AS DOUBLE) AS duration_months, CAST(credit_amount AS DOUBLE) AS credit_amount,
                 CAST(installment_rate AS DOUBLE) AS installment_rate,
                 CAST(residence_since AS DOUBLE) AS residence_since, CAST(age AS DOUBLE) AS age,
                 CAST(existing_credits AS DOUBLE) AS existing_credits,
                 CAST(num_dependents AS DOUBLE) AS num_dependents FROM book),
bcode AS (SELECT application_id, checking_status, credit_history, purpose,
                 savings_status, employment_since, personal_status_sex, other_debtors, property,
                 other_installment_plans, housing, job, telephone, foreign_worker FROM book),
nums AS (SELECT * FROM bnum UNPIVOT INCLUDE NULLS (x FOR feature IN (duration_months, credit_amount,
           installment_rate, residence_since, age, existing_credits, num_dependents))),
codes AS (SELECT * FROM bcode UNPIVOT INCLUDE NULLS (code FOR feature IN (checking_status, credit_history,
           purpose, savings_status, employment_since, personal_status_sex, other_debtors, property,
           other_installment_plans, housing, job, telephone, foreign_worker))),
zn AS (SELECT application_id, SUM(m.coef * ((COALESCE(x, m.fill_value) - m.center) / m.scale)) AS z
       FROM nums JOIN m ON m.kind = 'numeric' AND m.feature = nums.feature GROUP BY application_id),
zc AS (SELECT codes.application_id, SUM(COALESCE(l.coef, 0e0)) AS z
       FROM codes JOIN m f ON f.kind = 'fill' AND f.feature = codes.feature
       LEFT JOIN m l ON l.kind = 'level' AND l.feature = codes.feature AND l.level = COALESCE(codes.code, f.level)
       GROUP BY codes.application_id),
zi AS (SELECT COALESCE(SUM(coef), 0e0) AS z FROM m WHERE kind = 'intercept'),
scored AS (SELECT book.*, 1.0e0 / (1.0e0 + exp(-(zi.z + COALESCE(zn.z, 0e0) + COALESCE(zc.z, 0e0)))) AS pd_default
           FROM book JOIN zi ON TRUE LEFT JOIN zn USING (application_id) LEFT JOIN zc USING (application_id)),
decided AS (SELECT *, CASE WHEN pd_default < 0.2e0 THEN 'Approve' WHEN pd_default < 0.35e0 THEN 'Manual Review'
                           ELSE 'Decline' END AS decision,
                   target_raw IN (1, 2) AS labelled, CASE WHEN target_raw = 2 THEN 1 ELSE 0 END AS dflt
            FROM scored)"""

DECISION_SUMMARY_SQL = f"""
{BASE_SCORES_SQL}
SELECT decision, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(*) FILTER (WHERE labelled) AS BIGINT) AS n_labelled,
       CAST(COUNT(*) FILTER (WHERE labelled AND dflt = 1) AS BIGINT) AS n_defaults,
       COUNT(*) FILTER (WHERE labelled AND dflt = 1) * 1.0e0 / NULLIF(COUNT(*) FILTER (WHERE labelled), 0)
         AS default_rate,
       AVG(pd_default) AS mean_pd
FROM decided GROUP BY decision
"""

DECISION_MIX_BY_BRANCH_SQL = f"""
{BASE_SCORES_SQL}
SELECT branch_code, decision, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(*) FILTER (WHERE labelled) AS BIGINT) AS n_labelled,
       CAST(COUNT(*) FILTER (WHERE labelled AND dflt = 1) AS BIGINT) AS n_defaults,
       COUNT(*) FILTER (WHERE labelled AND dflt = 1) * 1.0e0 / NULLIF(COUNT(*) FILTER (WHERE labelled), 0)
         AS default_rate,
       AVG(pd_default) AS mean_pd
FROM decided GROUP BY branch_code, decision
"""

PORTFOLIO_KPIS_SQL = f"""
{BASE_SCORES_SQL}
SELECT channel, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(*) FILTER (WHERE labelled) AS BIGINT) AS n_labelled,
       AVG(CASE WHEN labelled THEN dflt * 1.0e0 END) AS default_rate, AVG(pd_default) AS mean_pd
FROM decided
WHERE purpose IN ('A40', 'A43', 'A49') AND housing IN ('A152') AND checking_status IN ('A11', 'A12')
GROUP BY channel
"""

MONTHLY_DECISION_MIX_SQL = f"""
{BASE_SCORES_SQL}
SELECT CAST(date_trunc('month', CAST(submitted_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS n,
       AVG(CASE WHEN labelled THEN dflt * 1.0e0 END) AS default_rate, AVG(pd_default) AS mean_pd,
       COUNT(*) FILTER (WHERE decision = 'Approve') * 1.0e0 / COUNT(*) AS approve_share,
       COUNT(*) FILTER (WHERE decision = 'Manual Review') * 1.0e0 / COUNT(*) AS review_share,
       COUNT(*) FILTER (WHERE decision = 'Decline') * 1.0e0 / COUNT(*) AS decline_share
FROM decided GROUP BY 1
"""
