import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskspark.operators import evaluation as E
from riskspark.operators.cumulative import exact_quantiles, running_totals

# Tied and boundary scores: (y_true, pd_default).
TIED = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.6), (0, 0.5), (0, 0.35), (1, 0.2), (0, 0.1)]


@pytest.fixture()
def tied(spark):
    return spark.createDataFrame([("r", y, p) for y, p in TIED],
                                 "run_id string, y_true int, pd_default double")


def brute(pdf):
    """Pairwise AUC, step-sum AP and Brier, straight from the definitions."""
    out = {}
    for run, g in pdf.groupby("run_id"):
        g = g[g.pd_default.notna()]
        y, s = g.y_true.to_numpy(), g.pd_default.to_numpy()
        pos, neg = s[y == 1], s[y == 0]
        auc = None
        if len(pos) and len(neg):
            auc = ((pos[:, None] > neg[None, :]).sum()
                   + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        ap, prev = 0.0, 0
        for v in np.unique(s)[::-1]:
            tp, fp = (pos >= v).sum(), (neg >= v).sum()
            if len(pos):
                ap += (tp - prev) / len(pos) * tp / (tp + fp)
            prev = tp
        out[run] = (auc, ap, float(((s - y) ** 2).mean()) if len(s) else None)
    return out


def test_tied_scores_headline(tied):
    q = E.quality(tied).first()
    assert q["roc_auc"] == pytest.approx(0.71875, abs=1e-12)
    assert q["avg_precision"] == pytest.approx(0.7470238095238095, abs=1e-12)
    assert q["brier"] == pytest.approx(0.2340625, abs=1e-12)


def test_tied_roc_thresholds(tied):
    pts = E.roc_curve(tied).orderBy("point").collect()
    assert [p["threshold"] for p in pts] == [math.inf, 0.9, 0.8, 0.6, 0.35, 0.2, 0.1]
    assert [p["point"] for p in pts] == list(range(7))
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)


def test_tied_confusion(tied):
    rows = {r["threshold"]: (r["tn"], r["fp"], r["fn"], r["tp"])
            for r in E.confusion_at_thresholds(tied).collect()}
    assert rows == {0.2: (1, 3, 0, 4), 0.35: (1, 3, 1, 3), 0.5: (2, 2, 1, 3)}
    cells = {(r["actual"], r["predicted"]): r["n"] for r in E.confusion_matrix(tied).collect()}
    assert cells == {(0, 0): 2, (0, 1): 2, (1, 0): 1, (1, 1): 3}


def test_threshold_one_has_zero_precision_and_recall(tied):
    r = E.threshold_metrics(tied).where(F.col("threshold") == 1.0).first()
    assert (r["precision"], r["recall"], r["tp"], r["fp"]) == (0.0, 0.0, 0, 0)
    assert E.threshold_metrics(tied).count() == 101


def test_tied_calibration_four_bins(tied):
    edges = E.quantile_edges(tied, ["run_id"], 4).first()["edges"]
    assert edges == pytest.approx([0.1, 0.3125, 0.55, 0.8, 0.9], abs=1e-15)
    bins = E.calibration_curve(tied, n_bins=4).orderBy("bin").collect()
    assert [b["n"] for b in bins] == [2, 2, 3, 1]
    assert [b["observed_rate"] for b in bins] == pytest.approx([0.5, 0.0, 2 / 3, 1.0])


def test_pr_curve_has_end_point(tied):
    pts = E.pr_curve(tied).collect()
    assert len(pts) == 8
    end = [p for p in pts if p["threshold"] is None]
    assert len(end) == 1 and (end[0]["precision"], end[0]["recall"]) == (1.0, 0.0)


def test_one_class_and_nan_and_empty_run(spark):
    rows = [("one", 0, 0.3), ("one", 0, 0.7), ("nan", 1, float("nan")), ("nan", 0, None),
            ("mix", 1, 0.9), ("mix", 0, float("nan")), ("mix", 0, 0.1)]
    df = spark.createDataFrame(rows, "run_id string, y_true int, pd_default double")
    q = {r["run_id"]: r for r in E.quality(df).collect()}
    assert q["one"]["roc_auc"] is None and q["one"]["avg_precision"] == 0.0
    assert q["nan"]["n"] == 0 and q["nan"]["default_rate"] is None and q["nan"]["n_excluded"] == 2
    assert q["nan"]["brier"] is None and q["nan"]["roc_auc"] is None
    assert q["mix"]["n"] == 2 and q["mix"]["roc_auc"] == 1.0 and q["mix"]["n_excluded"] == 1
    conf = E.confusion_at_thresholds(df).where("run_id = 'nan'").collect()
    assert all(r["tn"] + r["fp"] + r["fn"] + r["tp"] == 0 for r in conf)


def test_saved_runs_match_brute_force(spark, small):
    runs = spark.read.parquet(f"{small}/prediction_runs.parquet")
    expected = brute(runs.toPandas())
    for r in E.quality(runs).collect():
        auc, ap, brier = expected[r["run_id"]]
        assert (r["roc_auc"] is None) == (auc is None)
        if auc is not None:
            assert r["roc_auc"] == pytest.approx(auc, abs=1e-12)
        assert r["avg_precision"] == pytest.approx(ap, abs=1e-12)
        assert r["brier"] == pytest.approx(brier, abs=1e-12)


def test_results_ignore_partitioning(spark, small):
    runs = spark.read.parquet(f"{small}/prediction_runs.parquet")
    a = {r["run_id"]: r["roc_auc"] for r in E.roc_auc(runs).collect()}
    b = {r["run_id"]: r["roc_auc"] for r in E.roc_auc(runs.repartition(13)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k], abs=1e-12)


def test_approx_auc_within_bound(spark, small):
    runs = spark.read.parquet(f"{small}/prediction_runs.parquet")
    exact = {r["run_id"]: r["roc_auc"] for r in E.roc_auc(runs).collect()}
    for r in E.approx_roc_auc(runs).collect():
        if exact[r["run_id"]] is None:
            assert r["roc_auc_approx"] is None
        else:
            assert abs(r["roc_auc_approx"] - exact[r["run_id"]]) <= 1e-3


def test_roc_is_monotone(spark, small):
    runs = spark.read.parquet(f"{small}/prediction_runs.parquet")
    pdf = E.roc_curve(runs).toPandas().sort_values(["run_id", "point"])
    for _, g in pdf.groupby("run_id"):
        assert (g.fpr.diff().dropna() >= 0).all() and (g.tpr.dropna().diff().dropna() >= 0).all()


def test_running_totals_against_cumsum(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "v": rng.normal(size=500).round(2),
                        "w": rng.integers(1, 5, 500)}).drop_duplicates(["g", "v"])
    df = spark.createDataFrame(pdf)
    out = running_totals(df, ["g"], ["v"], ["w"], descending=True, n_buckets=7).toPandas()
    for _, grp in out.groupby("g"):
        grp = grp.sort_values("v", ascending=False)
        assert (grp["cum_w"].to_numpy() == grp["w"].cumsum().to_numpy()).all()


def test_exact_quantiles_match_numpy(spark):
    vals = [1.0, 2.0, 3.0, 10.0, 10.0, 4.5]
    df = spark.createDataFrame([("a", v) for v in vals] + [("b", None)], "g string, v double")
    qs = [0.0, 0.1, 0.5, 0.75, 1.0]
    got = {r["q"]: r["value"] for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    for q in qs:
        assert got[q] == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)


def test_approx_auc_falls_back_when_bins_are_crowded(spark):
    # Scores crowded into one bin, ordered so that binning alone would give 0.5.
    rows = [("r", 1, 0.5 + i * 1e-9) for i in range(50)] + [("r", 0, 0.5 - i * 1e-9 - 1e-10) for i in range(50)]
    df = spark.createDataFrame(rows, "run_id string, y_true int, pd_default double")
    got = E.approx_roc_auc(df).first()["roc_auc_approx"]
    assert got == pytest.approx(E.roc_auc(df).first()["roc_auc"], abs=1e-3)
    assert got == pytest.approx(1.0)
