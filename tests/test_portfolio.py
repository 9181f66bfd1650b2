import pytest
from pyspark.sql import functions as F

from riskspark.operators import portfolio as P
from riskspark.operators.whatif import sweep_grid


def test_histogram_bins_and_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 30]], "v double")
    h = P.histogram(df, "v").orderBy("bin").collect()
    assert len(h) == 30 and sum(r["n"] for r in h) == 5
    assert h[-1]["n"] == 1 and h[0]["lo"] == 0.0 and h[-1]["hi"] == pytest.approx(30.0)
    same = P.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v").collect()
    assert [r["n"] for r in sorted(same, key=lambda r: r["bin"])][:2] == [2, 0]
    assert all(r["lo"] == 2.0 and r["hi"] == 2.0 for r in same)
    assert P.histogram(spark.createDataFrame([(None,)], "v double"), "v").count() == 0


def test_filter_empty_selection_and_nulls(spark):
    df = spark.createDataFrame([("A40", "A152"), (None, "A152"), ("A41", None)], "purpose string, housing string")
    assert P.filter_portfolio(df, {"purpose": [], "housing": []}).count() == 3
    assert P.filter_portfolio(df, {"purpose": ["A40"], "housing": []}).count() == 1
    assert P.filter_portfolio(df, {"purpose": ["nothing"]}).count() == 0


def test_default_rate_by_keeps_null_group_last_on_ties(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), (None, 1), (None, 0), ("b", 1)], "purpose string, default int")
    rows = P.default_rate_by(df, "purpose").collect()
    assert [(r["level"], r["n"], r["default_rate"]) for r in rows] == [("b", 1, 1.0), ("a", 2, 0.5), (None, 2, 0.5)]


def test_sweep_grid_rounds_half_to_even(spark):
    df = spark.createDataFrame([(4, 250.0, 19), (72, 18424.0, 75)], "duration_months int, credit_amount double, age int")
    grid = {(r["feature"], r["step"]): r["value"] for r in sweep_grid(df).collect()}
    dur = [grid[("duration_months", k)] for k in range(25)]
    assert dur[3] == 12.0 and dur[15] == 46.0 and dur[0] == 4.0 and dur[-1] == 72.0
    amt = [grid[("credit_amount", k)] for k in range(25)]
    assert amt[:4] == [250.0, 1000.0, 1750.0, 2500.0] and amt[-1] == 18400.0
    age = [grid[("age", k)] for k in range(25)]
    assert age[:3] == [19.0, 21.0, 24.0] and age[-2:] == [73.0, 75.0]


def test_segment_shares_sum_to_one(spark):
    df = spark.createDataFrame([("x", "p", 1), ("y", None, 0), ("x", "p", 0)], "housing string, purpose string, default int")
    out = P.segment_default_rates(df, ["housing", "purpose"]).groupBy("feature").agg(F.sum("share").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in out)


def test_what_if_equals_scoring_the_edited_row(spark):
    from riskspark.functions.scoring import load_scorecard, pd_column
    from riskspark.operators.whatif import what_if

    terms = spark.createDataFrame(
        [(1, "m", "intercept", None, None, -1.0, None, None, None),
         (2, "m", "numeric", "age", None, -0.5, 30.0, 35.0, 10.0),
         (3, "m", "numeric", "credit_amount", None, 0.3, 2000.0, 3000.0, 2500.0)],
        "term_id bigint, model_id string, kind string, feature string, level string, "
        "coef double, fill_value double, center double, scale double")
    card = load_scorecard(terms, "m")
    rows = spark.createDataFrame([(1, 40, 1000.0), (2, None, None)], "application_id bigint, age int, credit_amount double")
    grid = spark.createDataFrame([("age", 0, 20.0), ("age", 1, 60.0), ("credit_amount", 0, 500.0)],
                                 "feature string, step int, value double")
    got = {(r["application_id"], r["feature"], r["step"]): r["pd_default"] for r in what_if(rows, grid, card).collect()}
    assert len(got) == 6
    for (app, feat, step), p in got.items():
        value = {("age", 0): 20.0, ("age", 1): 60.0, ("credit_amount", 0): 500.0}[(feat, step)]
        edited = rows.where(F.col("application_id") == app).withColumn(feat, F.lit(value).cast(
            "int" if feat == "age" else "double"))
        want = edited.select(pd_column(card).alias("p")).first()["p"]
        assert p == pytest.approx(want, abs=1e-15)
