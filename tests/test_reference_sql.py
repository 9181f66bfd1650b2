"""Jobs compared with the plain SQL that states what they return."""

import math
import os

import duckdb
import pandas as pd
import pytest

from riskspark.plans import modeling, reports

TABLES = ["credit_applications", "prediction_runs", "scorecards", "code_book", "feature_catalog"]

CASES = [
    ("label_summary", reports.label_summary, reports.LABEL_SUMMARY_SQL, ["run_id"]),
    ("brier_score", reports.brier_score, reports.BRIER_SCORE_SQL, ["run_id"]),
    ("roc_auc", reports.roc_auc, reports.ROC_AUC_SQL, ["run_id"]),
    ("average_precision", reports.average_precision, reports.AVERAGE_PRECISION_SQL, ["run_id"]),
    ("confusion_at_thresholds", reports.confusion_at_thresholds, reports.CONFUSION_AT_THRESHOLDS_SQL,
     ["run_id", "threshold"]),
    ("confusion_matrix", reports.confusion_matrix, reports.CONFUSION_MATRIX_SQL,
     ["run_id", "actual", "predicted"]),
    ("classify", reports.classify, reports.CLASSIFY_SQL, ["prediction_id"]),
    ("numeric_profile", reports.numeric_profile, reports.NUMERIC_PROFILE_SQL, ["feature"]),
    ("category_modes", reports.category_modes, reports.CATEGORY_MODES_SQL, ["feature"]),
    ("category_levels", reports.category_levels, reports.CATEGORY_LEVELS_SQL, ["feature", "level"]),
    ("default_rate_by", reports.default_rate_by, reports.DEFAULT_RATE_BY_SQL, ["level"]),
    ("filter_portfolio", reports.filter_portfolio, reports.FILTER_PORTFOLIO_SQL, ["application_id"]),
    ("amount_histogram", reports.amount_histogram, reports.AMOUNT_HISTOGRAM_SQL, ["bin"]),
    ("decision_summary", reports.decision_summary, reports.DECISION_SUMMARY_SQL, ["decision"]),
    ("decision_mix_by_branch", reports.decision_mix_by_branch, reports.DECISION_MIX_BY_BRANCH_SQL,
     ["branch_code", "decision"]),
    ("portfolio_kpis", reports.portfolio_kpis, reports.PORTFOLIO_KPIS_SQL, ["channel"]),
    ("monthly_decision_mix", reports.monthly_decision_mix, reports.MONTHLY_DECISION_MIX_SQL, ["month"]),
    ("training_rows", modeling.training_rows, modeling.TRAINING_ROWS_SQL, ["application_id"]),
    ("balanced_weights", modeling.balanced_weights, modeling.BALANCED_WEIGHTS_SQL, ["default"]),
    ("coefficient_table", modeling.coefficient_table, modeling.COEFFICIENT_TABLE_SQL, ["model_id", "feature"]),
    ("top_features", modeling.top_features, modeling.TOP_FEATURES_SQL, ["model_id", "rank"]),
]


# sf0.01, and a small copy of the tables with nulls, repeated rows and keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, folder, name, job, sql, key):
    got = job(spark, folder).toPandas()
    want = duck.execute(sql).df()
    assert sorted(got.columns) == sorted(want.columns)
    assert len(got) == len(want)
    order = key + [c for c in got.columns if c not in key]
    got = got.sort_values(order, na_position="last").reset_index(drop=True)
    want = want[got.columns].sort_values(order, na_position="last").reset_index(drop=True)
    for col in got.columns:
        for a, b in zip(got[col].tolist(), want[col].tolist()):
            a = None if a is pd.NA else a
            b = None if b is pd.NA else b
            if isinstance(a, float) and isinstance(b, int):
                b = float(b)
            if isinstance(b, pd.Timestamp):
                b = b.date()
            assert same(a, b), (name, col, a, b)
