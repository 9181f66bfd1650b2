import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.functions.scoring import load_scorecard, pd_column
from riskspark.operators.backtest import expanding_windows, fit_windows
from riskspark.operators.evaluation import quality
from riskspark.operators.features import fit_preprocessing
from riskspark.plans import validation
from riskspark.plans.common import labelled_book
from riskspark.schema import FEATURE_ORDER


@pytest.fixture(scope="module")
def known(spark, small):
    return labelled_book(spark, small, ["submitted_at", *FEATURE_ORDER]).where("labelled").withColumn(
        "period", F.year("submitted_at")).persist()


def test_later_rows_never_change_a_model(known):
    before = fit_windows(known, "period", expanding_windows(known, "period"), 0.05)[2025]
    changed = known.withColumn("credit_amount", F.when(F.col("period") == 2024, F.col("credit_amount")).otherwise(9e9)).withColumn(
        "purpose", F.when(F.col("period") == 2024, F.col("purpose")).otherwise("new code"))
    after = fit_windows(changed, "period", expanding_windows(changed, "period"), 0.05)[2025]
    assert np.allclose(before.coefs, after.coefs, atol=1e-9) and before.prep == after.prep


def test_windows_of_one_class_have_no_model(known):
    good_first = known.where("period > 2024 or default = 0")
    windows = expanding_windows(good_first, "period")
    assert list(fit_windows(good_first, "period", windows, 0.05)) == [2026]
    assert expanding_windows(known.where("period = 2024"), "period") == []


def test_backtest_covers_every_quarter(spark, small, known):
    rows = {r.quarter.isoformat(): r for r in validation.walk_forward_backtest(spark, small).collect()}
    sizes = {str(r[0]): r[1] for r in known.groupBy(F.trunc("submitted_at", "quarter").cast("date")).count().collect()}
    first = min(sizes)
    assert set(rows) == set(sizes) - {first}
    for quarter, r in rows.items():
        assert r.n_test == sizes[quarter] and r.n_train == sum(n for q, n in sizes.items() if q < quarter)
    assert np.mean([r.roc_auc for r in rows.values() if r.roc_auc]) > 0.55


@pytest.mark.parametrize("share", [0.2, 0.5, 1.0, 0.0])
def test_newest_rows_are_cut_exactly(spark, share):
    start, draw = datetime(2025, 1, 1, tzinfo=timezone.utc), random.Random(0)
    made = [(i, start + timedelta(microseconds=draw.randint(0, 4))) for i in range(101)]
    rows = spark.createDataFrame(made, "k long, at timestamp")
    got = {r.k for r in rows.where(validation.is_newest(rows, share, "at", "k")).collect()}
    order = [k for k, _ in sorted(made, key=lambda r: (r[1], r[0]))]
    assert got == set(order[len(order) - int(np.ceil(share * len(order))):])
