import pytest
from pyspark.sql import functions as F

from riskspark.operators import features as FT
from riskspark.schema import FeatureSpec

SPEC = FeatureSpec(key="id", numeric=("x",), categorical=("c",), label="default")


@pytest.fixture()
def small_rows(spark):
    rows = [(1, 1.0, "b", 0), (2, 2.0, "a", 1), (3, 3.0, "b", 0), (4, 10.0, "a", 1), (5, None, None, 0)]
    return spark.createDataFrame(rows, "id bigint, x double, c string, default int")


def test_fill_values_moments_and_names(spark, small_rows):
    prep = FT.fit_preprocessing(small_rows, SPEC)
    (feat, fill, mean, sd, scale), = prep.numeric
    assert (feat, fill) == ("x", 2.5)
    assert mean == pytest.approx(3.7) and sd ** 2 == pytest.approx(10.36)
    assert prep.fills == {"c": "a"}
    assert prep.names() == ["num__x", "cat__c_a", "cat__c_b"]


def test_unseen_code_gives_all_zero_indicators(spark, small_rows):
    prep = FT.fit_preprocessing(small_rows, SPEC)
    new = spark.createDataFrame([(9, 2.5, "z", 0), (10, None, None, 1)], "id bigint, x double, c string, default int")
    rows = {r["id"]: r["features"] for r in FT.assemble(new, prep, SPEC).collect()}
    assert rows[9][1:] == [0.0, 0.0]
    assert rows[10] == [pytest.approx((2.5 - 3.7) / 10.36 ** 0.5), 1.0, 0.0]


def test_constant_numeric_is_divided_by_one(spark):
    df = spark.createDataFrame([(i, 5.0, "a", i % 2) for i in range(6)], "id bigint, x double, c string, default int")
    (_, _, mean, sd, scale), = FT.fit_preprocessing(df, SPEC).numeric
    assert (mean, sd, scale) == (5.0, 0.0, 1.0)


@pytest.mark.parametrize("n0,n1", [(700, 300), (13199, 5708), (7, 3), (5, 0), (1, 1)])
def test_split_quotas_follow_largest_remainder(n0, n1):
    quotas = FT.split_quotas({0: n0, 1: n1})
    n = n0 + n1
    n_test = -(-n // 5)
    assert sum(quotas.values()) == n - n_test
    for c, nc in {0: n0, 1: n1}.items():
        assert abs(quotas[c] - (n - n_test) * nc / n) < 1
    if (n0, n1) == (700, 300):
        assert quotas == {0: 560, 1: 240}


def test_split_is_exact_and_ignores_partitioning(spark):
    rows = spark.range(0, 2003).select(F.col("id"), (F.col("id") % 3 == 0).cast("int").alias("default"))
    a = FT.stratified_split(rows, SPEC)
    b = FT.stratified_split(rows.repartition(7), SPEC)
    counts = {(r["default"], r["split"]): r["n"] for r in a.groupBy("default", "split").agg(F.count("*").alias("n")).collect()}
    quotas = FT.split_quotas({0: 1335, 1: 668})
    assert counts[(0, "train")] == quotas[0] and counts[(1, "train")] == quotas[1]
    assert a.count() == 2003 and a.select("id").distinct().count() == 2003
    diff = a.select("id", "split").exceptAll(b.select("id", "split")).count()
    assert diff == 0


def test_folds_near_equal_within_and_across_classes(spark):
    rows = spark.range(0, 1003).select(F.col("id"), (F.col("id") % 4 == 0).cast("int").alias("default"))
    folds = FT.stratified_folds(rows, SPEC)
    per = folds.groupBy("default", "fold").count().collect()
    for c in (0, 1):
        sizes = [r["count"] for r in per if r["default"] == c]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    totals = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert max(totals) - min(totals) <= 1


def test_balanced_weights_sum_to_n(spark, small_rows):
    rows = FT.balanced_weights(small_rows, SPEC).collect()
    assert sum(r["n_rows"] * r["weight"] for r in rows) == pytest.approx(5.0)
