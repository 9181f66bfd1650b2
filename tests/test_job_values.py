"""Jobs against plain pandas over the smallest tables."""

import os

import numpy as np
import pandas as pd
import pytest

from riskspark.plans import exports, modeling, reports
from riskspark.plans.common import BASE_MODEL, PORTFOLIO_SELECTION
from riskspark.schema import CATEGORICAL_FEATURES, FEATURE_ORDER, NUMERIC_FEATURES
from riskspark.streaming import feed


@pytest.fixture(scope="module")
def applications(small):
    return pd.read_parquet(os.path.join(small, "credit_applications.parquet"))


@pytest.fixture(scope="module")
def book(applications):
    return applications.sort_values("version").drop_duplicates("application_id", keep="last")


@pytest.fixture(scope="module")
def labelled(book):
    return book[book.target_raw.isin([1, 2])]


@pytest.fixture(scope="module")
def scores(spark, small, book):
    """PD of every application under every model, with its label."""
    found = reports.score_applications(spark, small).toPandas()
    return found.merge(book[["application_id", "target_raw"]], on="application_id")


def modes(rows):
    """The most frequent code of each feature, the smallest of several."""
    return {f: rows[f].mode().min() for f in CATEGORICAL_FEATURES}


def auc(labels, values):
    """Share of (default, no default) pairs in the right order; ties count half."""
    good, bad = values[labels == 0].to_numpy(), values[labels == 1].to_numpy()
    above = bad[:, None] - good
    return ((above > 0).sum() + (above == 0).sum() / 2) / above.size if above.size else None


def test_fills_of_missing_values(spark, small, labelled):
    for job, features, fills in [
            (modeling.impute_median, NUMERIC_FEATURES, labelled[list(NUMERIC_FEATURES)].median()),
            (modeling.impute_mode, CATEGORICAL_FEATURES, modes(labelled))]:
        wanted = {(i, f): fills[f] for f in features for i in labelled.application_id[labelled[f].isna()]}
        assert {(r.application_id, r.feature): r.filled for r in job(spark, small).collect()} == wanted


def test_one_hot_uses_training_levels(spark, small, book, labelled):
    fills, wanted = modes(labelled), set()
    for f in CATEGORICAL_FEATURES:
        codes, levels = book[f].fillna(fills[f]), set(labelled[f].dropna())
        wanted |= {(i, f"cat__{f}_{c}") for i, c in zip(book.application_id, codes) if c in levels}
    rows = modeling.one_hot(spark, small).collect()
    assert len(rows) == len(wanted) and {tuple(r) for r in rows} == wanted


def test_typical_applicant(spark, small, book):
    row, codes = reports.typical_applicant(spark, small).first(), modes(book)
    for f in FEATURE_ORDER:
        assert row[f] == (codes[f] if f in codes else book[f].median()), f


def test_null_counts_of_features(spark, small, book):
    found = {r.feature: r.n_null for r in reports.label_features(spark, small).collect()}
    assert found == {f: book[f].isna().sum() for f in (*FEATURE_ORDER, "target_raw")}


def test_approximate_quantiles_are_near_their_rank(spark, small, book):
    for r in reports.approx_numeric_profile(spark, small).collect():
        values = book[r.feature].dropna()
        assert r.n == len(values)
        assert (values < r.value).sum() - 1 <= r.q * r.n <= (values <= r.value).sum() + 1


def test_preview_has_the_first_applications(spark, small, book, scores):
    rows = reports.portfolio_preview(spark, small).collect()
    assert [r.application_id for r in rows] == sorted(book.application_id)[:50]
    base = scores[scores.model_id == BASE_MODEL].set_index("application_id").pd_default
    for r in rows:
        assert r.pd_default == base[r.application_id]
        assert r.decision == ("Approve" if r.pd_default < 0.2 else "Manual Review" if r.pd_default < 0.35 else "Decline")


def test_scorecards_compared_on_labelled_applications(spark, small, scores):
    known = scores[scores.target_raw.isin([1, 2])]
    rows = {r.model_id: r for r in reports.compare_scorecards(spark, small).collect()}
    assert set(rows) == set(known.model_id)
    for model, part in known.groupby("model_id"):
        default = (part.target_raw == 2).astype(int)
        assert rows[model].n == len(part)
        assert rows[model].roc_auc == pytest.approx(auc(default, part.pd_default))
        assert rows[model].brier == pytest.approx(((part.pd_default - default) ** 2).mean())


def test_quality_of_saved_runs(spark, small, book):
    runs = pd.read_parquet(os.path.join(small, "prediction_runs.parquet")).dropna(subset=["pd_default"])
    cards = {r.run_id: r for r in exports.model_card(spark, small).collect()}
    for run, part in runs.groupby("run_id"):
        assert cards[run].n == len(part) and cards[run].roc_auc == pytest.approx(auc(part.y_true, part.pd_default))
    joined = runs.merge(book[["application_id", "branch_code"]], on="application_id", how="left")
    rows = {(r.run_id, r.branch_code): r for r in reports.segment_model_quality(spark, small).collect()}
    groups = dict(list(joined.groupby(["run_id", "branch_code"])))
    assert {k for k in rows if k[1] is not None} == set(groups)
    for key, part in groups.items():
        assert (rows[key].n, rows[key].mean_pd) == (len(part), pytest.approx(part.pd_default.mean()))
        assert rows[key].roc_auc == pytest.approx(auc(part.y_true, part.pd_default))


def test_report_covers_the_selected_portfolio(spark, small, book, scores):
    chosen = book
    for column, codes in PORTFOLIO_SELECTION.items():
        chosen = chosen[chosen[column].isin(codes)] if codes else chosen
    base = scores[scores.model_id == BASE_MODEL].set_index("application_id").pd_default
    row = exports.portfolio_report(spark, small).first()
    assert (row.n, row.mean_pd) == (len(chosen), pytest.approx(base[chosen.application_id].mean()))


def test_streamed_decisions_cover_every_version(spark, small, applications):
    versions = applications.drop_duplicates(["application_id", "version"])
    found = feed.stream_decision_counts(spark, small).toPandas().groupby("day").n.sum()
    wanted = pd.to_datetime(versions.submitted_at, utc=True).dt.date.value_counts()
    assert found.to_dict() == wanted.to_dict()


def test_trained_model_reports_its_predictions(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(exports, "run_dir", lambda spark, job, source: os.path.join(scratch, job))
    row = exports.train_and_export(spark, small).first()
    out = os.path.join(scratch, "train_and_export")
    written = spark.read.schema(exports.A.TEST_PREDICTIONS_SCHEMA).csv(f"{out}/test_predictions", header=True).toPandas()
    assert len(written) == row.n_test and row.roc_auc == pytest.approx(auc(written.y_true, written.pd_default))
    report = exports.A.read_metrics(spark, f"{out}/metrics", ["trained"]).first()
    assert (report.best_params.c, report.best_params.penalty) == (row.best_c, row.best_penalty)
    card = exports.load_scorecard(exports.A.load_model(spark, f"{out}/model", "trained"), "trained")
    test = spark.read.parquet(f"{out}/split").where("split = 'test'").select(
        "applicant_id", exports.pd_column(card).alias("again")).toPandas()
    both = written.merge(test, on="applicant_id")
    assert len(both) == row.n_test and np.allclose(both.pd_default, both.again, rtol=1e-12)
