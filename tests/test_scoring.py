import math

import pytest
from pyspark.sql import functions as F

from riskspark.functions.scoring import decision, load_scorecard, pd_column, predicted_class

TERMS = [
    (1, "m", "intercept", None, None, -0.5, None, None, None),
    (2, "m", "numeric", "x", None, 0.8, 2.0, 1.0, 4.0),
    (3, "m", "fill", "c", "A1", None, None, None, None),
    (4, "m", "level", "c", "A1", 0.3, None, None, None),
    (5, "m", "level", "c", "A2", -0.2, None, None, None),
]
SCHEMA = ("term_id bigint, model_id string, kind string, feature string, level string, "
          "coef double, fill_value double, center double, scale double")


def expected(x, c):
    xv = 2.0 if x is None else x
    code = "A1" if c is None else c
    z = -0.5 + 0.8 * (xv - 1.0) / 4.0 + {"A1": 0.3, "A2": -0.2}.get(code, 0.0)
    return 1.0 / (1.0 + math.exp(-z))


def test_scorecard_expression(spark):
    card = load_scorecard(spark.createDataFrame(TERMS, SCHEMA), "m")
    # Made-up applications, with a misspelt code ("a1") and nulls.
    rows = [(1, 3.0, "A2"), (2, None, None), (3, 1.0, "a1"), (4, 0.0, "A1 ")]
    df = spark.createDataFrame(rows, "id int, x double, c string")
    got = {r["id"]: r["p"] for r in df.select("id", pd_column(card).alias("p")).collect()}
    for i, x, c in rows:
        assert got[i] == pytest.approx(expected(x, c), abs=1e-15)


def test_missing_model_is_an_error(spark):
    with pytest.raises(KeyError):
        load_scorecard(spark.createDataFrame(TERMS, SCHEMA), "nope")


def test_decision_bounds_take_the_stricter_class(spark):
    vals = [0.1, 0.2, 0.35, 0.5, 0.9, 0.8, 0.6, 0.199999, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    got = [r["d"] for r in df.select(decision(F.col("p")).alias("d")).collect()]
    assert got == ["Approve", "Manual Review", "Decline", "Decline", "Decline", "Decline",
                   "Decline", "Approve", None, None]


def test_classify_uses_at_least_and_rejects_nan(spark):
    df = spark.createDataFrame([(0.5,), (0.49,), (float("nan"),), (None,)], "p double")
    got = [r["y"] for r in df.select(predicted_class(F.col("p"), 0.5).alias("y")).collect()]
    assert got == [1, 0, None, None]


def test_scoring_plan_has_no_shuffle_or_python(spark):
    card = load_scorecard(spark.createDataFrame(TERMS, SCHEMA), "m")
    df = spark.range(100).select(F.col("id").cast("double").alias("x"), F.lit("A2").alias("c"))
    plan = df.select(pd_column(card))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_terms_that_cannot_contribute_add_nothing(spark):
    # Made-up damaged terms: a fill and a level without a feature, a numeric
    # term without a scale and a level without a coefficient.
    damaged = TERMS + [
        (6, "m", "fill", None, "A1", None, None, None, None),
        (7, "m", "level", None, "A2", 5.0, None, None, None),
        (8, "m", "numeric", "y", None, 3.0, 1.0, 0.0, None),
        (9, "m", "level", "c", "A3", None, None, None, None),
    ]
    card = load_scorecard(spark.createDataFrame(damaged, SCHEMA), "m")
    df = spark.createDataFrame([(1, 3.0, "A2", 7.0), (2, None, "A3", None)], "id int, x double, c string, y double")
    got = {r["id"]: r["p"] for r in df.select("id", pd_column(card).alias("p")).collect()}
    assert got[1] == pytest.approx(expected(3.0, "A2"), abs=1e-15)
    assert got[2] == pytest.approx(expected(None, "A3"), abs=1e-15)
