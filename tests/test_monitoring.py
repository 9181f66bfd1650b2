import math
import random
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.functions.scoring import linear_score, load_scorecard, scorecard_from_rows
from riskspark.operators import calibration, reasons, stability
from riskspark.plans import monitoring
from riskspark.sources import tables


def plain_isotonic(pairs):
    """Pool adjacent violators, one row at a time: the fitted value of every score."""
    scores = sorted({s for s, _ in pairs})
    blocks = []
    for s in scores:
        labels = [y for t, y in pairs if t == s]
        blocks.append([[s], len(labels), sum(labels)])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    return [(i, b[0][0], b[0][-1], b[1], b[2], b[2] / b[1]) for i, b in enumerate(blocks, 1)]


@pytest.fixture(scope="module")
def runs():
    draw = random.Random(4)
    made = {"hot": [(draw.random(), 0) for _ in range(3000)], "ties": [(draw.randint(0, 40) / 40, 0) for _ in range(500)],
            "outside": [(draw.uniform(-2, 3), 0) for _ in range(200)]}
    made = {run: [(s, int(draw.random() < 0.2 + s * s / 2)) for s, _ in rows] for run, rows in made.items()}
    return made | {"good": [(0.1, 0), (0.9, 0)], "bad": [(0.5, 1)], "falling": [(i / 50, int(i < 25)) for i in range(50)]}


@pytest.mark.parametrize("ranges", [1, 13])
def test_calibration_equals_plain_pooling(spark, runs, ranges):
    rows = [(run, s, y) for run, pairs in runs.items() for s, y in pairs]
    odd = [("hot", None, 1), ("hot", math.nan, 1), ("unscored", None, 0)]
    preds = spark.createDataFrame(rows + odd, "run_id string, pd_default double, y_true int")
    blocks = calibration.isotonic_blocks(preds, ranges=ranges)
    got = {run: [] for run in runs}
    for r in blocks.orderBy("run_id", "block").collect():
        got[r.run_id].append((r.block, r.lo, r.hi, r.n, r.n_defaults, r.pd_calibrated))
    assert got == {run: plain_isotonic(pairs) for run, pairs in runs.items()}
    fitted = calibration.calibrated(preds, blocks).collect()
    assert len(fitted) == len(rows) + len(odd)
    for r in fitted:
        of = [b[5] for b in got.get(r.run_id, []) if r.pd_default is not None and b[1] <= r.pd_default <= b[2]]
        assert [r.pd_calibrated] == (of or [None])


def test_saved_runs_are_calibrated_whole(spark, small):
    blocks = monitoring.recalibrate_pd(spark, small).toPandas()
    runs = tables.read_prediction_runs(spark, small).where("pd_default is not null and not isnan(pd_default)").toPandas()
    assert blocks.groupby("run_id").n.sum().to_dict() == runs.groupby("run_id").size().to_dict()
    for _, of in blocks.sort_values("block").groupby("run_id"):
        assert (np.diff(of.pd_calibrated) > 0).all() and (of.lo.to_numpy()[1:] > of.hi.to_numpy()[:-1]).all()


def term(kind, feature=None, level=None, coef=None, fill=None, center=None, scale=None, number=[0]):
    number[0] += 1
    return dict(term_id=number[0], kind=kind, feature=feature, level=level, coef=coef, fill_value=fill, center=center, scale=scale)


def test_reasons_rank_what_raises_the_score(spark):
    card = scorecard_from_rows("m", [
        term("intercept", coef=1.0), term("numeric", "x", coef=2.0, fill=1.0, center=0.0, scale=2.0),
        term("numeric", "w", coef=-1.0, fill=0.0, center=5.0, scale=1.0), term("fill", "c", "a"), term("level", "c", "a", 0.5),
        term("level", "c", "b", 2.5), term("fill", "d", "a"), term("level", "d", "b", 2.0)])
    rows = [(1, 3.0, -1.0, "b", "b"), (2, None, None, None, None), (3, 1.0, 0.0, "a", "a"), (4, 0.0, 2.0, "zz", "b")]
    found = reasons.reasons(spark.createDataFrame(rows, "id int, x double, w double, c string, d string"), card, most=3)
    assert [(r.id, r["rank"], r.feature, r.contribution) for r in found.orderBy("id", "rank").collect()] == [
        (1, 1, "c", 2.0), (1, 2, "d", 2.0), (1, 3, "x", 2.0), (4, 1, "d", 2.0)]


def test_contributions_add_up_to_the_score(spark, small):
    card = load_scorecard(tables.read_scorecards(spark, small), "sc_base_l2")
    apps = tables.read_applications(spark, small)
    parts = reasons.contributions(card)
    missing = {f: F.lit(None).cast(apps.schema[f].dataType) for f, _ in parts}
    gap = linear_score(card) - linear_score(card, missing) - sum((gain for _, gain in parts), F.lit(0.0))
    assert apps.agg(F.max(F.abs(gap))).first()[0] < 1e-9
    found = monitoring.explain_decisions(spark, small)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # for the book; scoring and ranking need none
    assert found.where("contribution <= 0 or rank > 4 or decision = 'Approve' or label is null").count() == 0 < found.count()


FEED = "application_id long, version int, received_at timestamp, x int, y double"


def test_stability_of_two_snapshots_worked_out_by_hand(spark):
    cut = datetime(2025, 1, 1, tzinfo=timezone.utc)
    old, new = datetime(2024, 5, 1, tzinfo=timezone.utc), datetime(2025, 5, 1, tzinfo=timezone.utc)
    rows = [(i, 1, old, i, None) for i in range(1, 5)] + [(4, 2, new, 1, None), (5, 1, new, 1, math.nan), (1, 2, new, None, None)]
    feed = spark.createDataFrame(rows + rows[:3] + rows[-2:], FEED)
    found = {r.variable: tuple(r)[1:] for r in stability.stability_index(stability.snapshots(feed, cut, ["x", "y"]), ["x", "y"], 2).collect()}
    # then 1, 2 | 3, 4; now 2, 1, 1 | 3
    assert found["x"] == (4, 4, pytest.approx(0.25 * math.log(0.75 / 0.5) - 0.25 * math.log(0.25 / 0.5)))
    assert found["y"] == (0, 0, None)


def test_stability_of_the_book_is_never_negative(spark, small):
    rows = monitoring.population_stability(spark, small).collect()
    assert len(rows) == 8 and all(r.psi >= 0 and r.n_current >= r.n_baseline > 0 for r in rows)
