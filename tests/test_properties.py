"""Property checks on random inputs: results ignore partitioning, match the
definitions, and keep their invariants."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskspark.operators import evaluation as E

# Scores from a small set, so ties are common; labels 0/1; 1 to 4 runs.
ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 1),
              st.sampled_from([0.05, 0.1, 0.2, 0.35, 0.5, 0.51, 0.8, 0.99])),
    min_size=1, max_size=60)


def brute_auc(ys, ss):
    ys, ss = np.array(ys), np.array(ss)
    pos, neg = ss[ys == 1], ss[ys == 0]
    if not len(pos) or not len(neg):
        return None
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 6))
def test_auc_and_confusion_properties(spark, rows, parts):
    df = spark.createDataFrame(rows, "run_id string, y_true int, pd_default double").repartition(parts)
    got = {r["run_id"]: r for r in E.quality(df).collect()}
    for run in {r[0] for r in rows}:
        ys = [y for g, y, _ in rows if g == run]
        ss = [s for g, _, s in rows if g == run]
        want = brute_auc(ys, ss)
        assert (got[run]["roc_auc"] is None) == (want is None)
        if want is not None:
            assert abs(got[run]["roc_auc"] - want) <= 1e-12
        assert got[run]["n"] == len(ys)
    for r in E.confusion_at_thresholds(df).collect():
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == got[r["run_id"]]["n"]
    pts = sorted(E.roc_curve(df).collect(), key=lambda r: (r["run_id"], r["point"]))
    for a, b in zip(pts, pts[1:]):
        if a["run_id"] == b["run_id"] and a["fpr"] is not None and b["fpr"] is not None:
            assert b["fpr"] >= a["fpr"] and b["point"] == a["point"] + 1
