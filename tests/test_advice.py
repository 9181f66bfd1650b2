import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from riskspark.functions.scoring import load_scorecard, pd_column
from riskspark.operators.repairs import misspelt_codes, repaired_code
from riskspark.operators.segments import misjudged_segments
from riskspark.plans import advice
from riskspark.plans.common import BASE_MODEL, book, scored_book
from riskspark.schema import CATEGORICAL_FEATURES
from riskspark.sources import tables


def test_counter_offers_equal_a_search_of_all_amounts(spark, small):
    card = load_scorecard(tables.read_scorecards(spark, small), BASE_MODEL)
    known = book(spark, small, ["duration_months", "credit_amount"]).toPandas()
    terms = sorted({int(t) for t in known.duration_months.dropna() if t > 0})
    some = scored_book(spark, small).where("target_raw is null and decision != 'Approve' and application_id % 5 = 0")
    tried = some.where("credit_amount is not null").withColumns({"most": F.col("credit_amount"), "longest": F.col("duration_months")})
    tried = tried.withColumn("duration_months", F.explode(F.array(*map(F.lit, terms)))).where("duration_months <= longest")
    tried = tried.withColumn("credit_amount", F.explode(F.expr(
        "cast(sequence(50, greatest(50, cast(most as int)), 50) as array<double>)")))
    tried = tried.where((F.col("credit_amount") <= F.col("most")) & (F.col("credit_amount") >= float(known.credit_amount.min())))
    best = tried.withColumn("pd", pd_column(card)).where("pd < 0.2").groupBy("application_id", "duration_months").agg(
        F.max("credit_amount").alias("amount"), F.max_by("pd", "credit_amount").alias("pd")).collect()
    by_id = defaultdict(list)
    for r in best:
        by_id[r.application_id].append((r.duration_months, r.amount, r.pd))
    expected = {(i, t): (a, p) for i, offers in by_id.items() for t, a, p in offers
                if not any(u > t and b >= a for u, b, _ in offers)}
    got = {(r.application_id, r.duration_months): (r.credit_amount, r.pd_default)
           for r in advice.counter_offers(spark, small).where("application_id % 5 = 0").collect()}
    assert expected and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], abs=1e-9) for k in got)


def test_segments_equal_a_count_of_all_combinations(spark, small):
    features = CATEGORICAL_FEATURES[:5]
    rows = scored_book(spark, small).where("labelled")
    sums = defaultdict(lambda: [0, 0, 0.0])
    everything = rows.select("default", "pd_default", *features).collect()
    for r in everything:
        parts = sorted((f, r[f]) for f in features if r[f] is not None)
        for size in (1, 2, 3):
            for chosen in combinations(parts, size):
                of = sums[" & ".join(f"{f}={code}" for f, code in chosen)]
                of[0], of[1], of[2] = of[0] + 1, of[1] + r["default"], of[2] + r.pd_default
    overall = sum(r["default"] for r in everything) / sum(r.pd_default for r in everything)
    expected = {s: (n, d, e, d / e / overall) for s, (n, d, e) in sums.items() if 100 * n >= len(everything)}
    got = {r.segment: tuple(r)[1:] for r in misjudged_segments(rows, features).collect()}
    assert got.keys() == expected.keys() and all(got[s] == pytest.approx(expected[s]) for s in got)
    assert misjudged_segments(rows.where("false"), features).count() == 0
    assert {r.risk_ratio for r in misjudged_segments(rows.where("default = 0"), features).collect()} == {None}


def test_codes_are_repaired_when_one_defined_code_fits(spark):
    defined = spark.createDataFrame([("A1", "job"), ("B", "job"), ("b", "job"), ("A2", "housing")], "code string, feature string")
    stored = ["A1", " a1 ", "B", "b ", "A2", None, "", "zz"]
    rows = spark.createDataFrame([(c, "A2") for c in stored], "job string, housing string")
    rows = rows.withColumn("misspelt", misspelt_codes(defined, ["job", "housing"])).withColumn("new", repaired_code("job", "misspelt"))
    found = {r.job: (r.new, len(r.misspelt)) for r in rows.collect()}
    assert found == {"A1": ("A1", 0), " a1 ": ("A1", 1), "B": ("B", 0), "b ": ("b ", 1), "A2": ("A2", 1),
                     None: (None, 0), "": ("", 1), "zz": ("zz", 1)}


def test_repaired_book_needs_no_more_repairs(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    rows = advice.repair_codes(spark, tables_dir)
    path = os.path.dirname(rows.inputFiles()[0])
    again = spark.read.parquet(path).withColumn("left", misspelt_codes(tables.read_code_book(spark, tables_dir)))
    assert rows.count() > 0 and again.count() == book(spark, tables_dir, ["application_id"]).count()
    assert again.where("exists(left, m -> m.repaired is not null)").count() == 0
    repairs = spark.read.parquet(os.path.join(os.path.dirname(path), "repairs"))
    assert repairs.count() == rows.agg(F.sum("n_repaired")).first()[0]


def test_offers_of_a_term_are_compared_without_lists(spark, small):
    plan = advice.counter_offers(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lambdafunction(") == 1  # the terms of an application, not the amounts of each term
