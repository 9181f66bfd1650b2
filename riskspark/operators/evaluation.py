"""Model evaluation on scored rows: exact ROC, PR, calibration, confusion.

Every function takes a table of (group..., label, score) rows and evaluates
each group alone, over rows whose score is neither null nor NaN. Curves and
areas come from one shared table of steps: per distinct score, high to low,
the positives and negatives at that score and the cumulative true and false
positives. That table is built with range-bucketed running totals, so a hot
group (one run holding most rows) is spread over many tasks, and equal
scores form one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.cumulative import exact_quantiles, running_totals

DEFAULT_THRESHOLDS = (0.2, 0.35, 0.5)


def valid_score(score: str) -> Column:
    return F.col(score).isNotNull() & ~F.isnan(F.col(score))


def clean(preds: DataFrame, score: str = "pd_default") -> DataFrame:
    return preds.where(valid_score(score))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def _summary(preds: DataFrame, group_cols: Sequence[str], label: str, score: str,
             with_brier: bool = False) -> DataFrame:
    ok = valid_score(score)
    g = list(group_cols)
    aggs = [F.count_if(ok & (F.col(label) == 1)).alias("n_pos"),
            F.count_if(ok & (F.col(label) == 0)).alias("n_neg"),
            F.count_if(~ok | F.col(score).isNull()).alias("n_excluded")]
    if with_brier:
        aggs.append(F.avg(F.when(ok, F.pow(F.col(score) - F.col(label), 2))).alias("brier"))
    out = preds.groupBy(*g).agg(*aggs)
    n = F.col("n_pos") + F.col("n_neg")
    return out.select(*g, n.alias("n"), "n_pos", "n_neg",
                      _ratio(F.col("n_pos"), n).alias("default_rate"), "n_excluded",
                      *(["brier"] if with_brier else []))


def label_summary(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
                  label: str = "y_true", score: str = "pd_default") -> DataFrame:
    """n, class counts and default rate per group; rows without a usable score
    are counted in ``n_excluded``. One partial aggregate, no large shuffle."""
    return _summary(preds, group_cols, label, score)


def score_steps(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
                label: str = "y_true", score: str = "pd_default",
                n_buckets: int | None = None) -> DataFrame:
    """Per group and distinct score, high to low: pos, neg (rows at that
    score), tp, fp (rows at or above it) and next_pos, next_neg of the next
    lower score."""
    g = list(group_cols)
    per_score = clean(preds, score).groupBy(*g, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))
    steps = running_totals(per_score, g, ["score"], ["pos", "neg"], descending=True,
                           lead_cols=["pos", "neg"], n_buckets=n_buckets)
    return steps.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")


def _areas(steps: DataFrame, summary: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    g = list(group_cols)
    sums = steps.groupBy(*g).agg(
        F.sum(F.col("neg") * (F.col("tp") - 0.5 * F.col("pos"))).alias("_auc_num"),
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap_num"))
    j = summary.join(sums, g, "left")
    p, n = F.col("n_pos"), F.col("n_neg")
    auc = F.when((p > 0) & (n > 0), F.col("_auc_num") / (p.cast("double") * n.cast("double")))
    ap = F.when(p > 0, F.col("_ap_num") / p.cast("double")).otherwise(F.lit(0.0))
    return j.select(*g, auc.alias("roc_auc"), ap.alias("avg_precision"))


def roc_auc(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
            label: str = "y_true", score: str = "pd_default") -> DataFrame:
    """Exact ROC-AUC per group: pairs ranked right plus half the tied pairs,
    over P N; null with one class only."""
    g = list(group_cols)
    summary = label_summary(preds, g, label, score)
    return _areas(score_steps(preds, g, label, score), summary, g).select(*g, "roc_auc")


def average_precision(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
                      label: str = "y_true", score: str = "pd_default") -> DataFrame:
    """Step-sum average precision per group; 0 when there is no positive."""
    g = list(group_cols)
    summary = label_summary(preds, g, label, score)
    return _areas(score_steps(preds, g, label, score), summary, g).select(*g, "avg_precision")


def brier_score(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
                label: str = "y_true", score: str = "pd_default") -> DataFrame:
    """Mean squared difference between score and label; null with no rows."""
    g = list(group_cols)
    ok = valid_score(score)
    sq = F.when(ok, F.pow(F.col(score) - F.col(label), 2))
    return preds.groupBy(*g).agg(F.avg(sq).alias("brier"))


def quality(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
            label: str = "y_true", score: str = "pd_default") -> DataFrame:
    """Summary, ROC-AUC, average precision and Brier score in one table:
    one aggregate for counts and Brier, one step table for the areas."""
    g = list(group_cols)
    summary = _summary(preds, g, label, score, with_brier=True)
    areas = _areas(score_steps(preds, g, label, score), summary, g)
    return summary.join(areas, g, "left")


def roc_curve(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
              label: str = "y_true", score: str = "pd_default") -> DataFrame:
    """ROC points per group, collinear points dropped, point 0 at +Infinity.

    A distinct score is kept when it is the first or the last, or when its
    step (positives, negatives) differs from the next lower score's.
    """
    g = list(group_cols)
    summary = label_summary(preds, g, label, score)
    steps = score_steps(preds, g, label, score)
    first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    last = F.col("next_pos").isNull()
    turn = (F.col("pos") != F.col("next_pos")) | (F.col("neg") != F.col("next_neg"))
    kept = (steps.where(first | last | turn)
                 .select(*g, "score", "tp", "fp", F.lit(1).alias("_one")))
    numbered = running_totals(kept, g, ["score"], ["_one"], descending=True)
    totals = summary.where(F.col("n") > 0).select(*g, "n_pos", "n_neg")
    pts = numbered.join(totals, g).select(
        *g, F.col("cum__one").cast("int").alias("point"), F.col("score").alias("threshold"),
        _ratio(F.col("fp"), F.col("n_neg")).alias("fpr"),
        _ratio(F.col("tp"), F.col("n_pos")).alias("tpr"))
    origin = totals.select(
        *g, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
        F.when(F.col("n_neg") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("n_pos") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(pts)


def pr_curve(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
             label: str = "y_true", score: str = "pd_default") -> DataFrame:
    """Precision and recall at every distinct score, plus the end point
    (threshold null, precision 1, recall 0)."""
    g = list(group_cols)
    summary = label_summary(preds, g, label, score)
    totals = summary.where(F.col("n") > 0).select(*g, "n_pos")
    steps = score_steps(preds, g, label, score).join(totals, g)
    pts = steps.select(
        *g, F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos")).otherwise(F.lit(1.0)).alias("recall"))
    end = totals.select(*g, F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def confusion_at_thresholds(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
                            thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                            label: str = "y_true", score: str = "pd_default") -> DataFrame:
    """tn, fp, fn, tp and accuracy per group at each threshold (predicted 1
    when score >= t), all in one pass over the rows."""
    g = list(group_cols)
    ok = valid_score(score)
    y1, y0 = F.col(label) == 1, F.col(label) == 0
    aggs = []
    for i, t in enumerate(thresholds):
        hit = F.col(score) >= F.lit(float(t))
        aggs += [F.count_if(ok & y0 & ~hit).alias(f"tn{i}"), F.count_if(ok & y0 & hit).alias(f"fp{i}"),
                 F.count_if(ok & y1 & ~hit).alias(f"fn{i}"), F.count_if(ok & y1 & hit).alias(f"tp{i}")]
    wide = preds.groupBy(*g).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tn{i}").alias("tn"),
                 F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"), F.col(f"tp{i}").alias("tp"))
        for i, t in enumerate(thresholds)])
    long = wide.select(*g, F.inline(rows))
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return long.withColumn("accuracy", _ratio(F.col("tn") + F.col("tp"), n))


def confusion_matrix(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
                     threshold: float = 0.5, label: str = "y_true",
                     score: str = "pd_default") -> DataFrame:
    """Actual by predicted class counts, all four cells always present."""
    g = list(group_cols)
    c = confusion_at_thresholds(preds, g, [threshold], label, score)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")))
    return c.select(*g, F.inline(cells))


def _percent_step(score: Column, steps: int) -> Column:
    """Largest k in [-1, steps] with k / steps <= score (exact comparison)."""
    k0 = F.floor(score * steps)
    k = (F.when(score >= (k0 + 1) / F.lit(float(steps)), k0 + 1)
          .when(score < k0 / F.lit(float(steps)), k0 - 1).otherwise(k0))
    return F.greatest(F.lit(-1), F.least(F.lit(steps), k)).cast("int")


def threshold_metrics(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
                      steps: int = 100, label: str = "y_true",
                      score: str = "pd_default") -> DataFrame:
    """Accuracy, precision and recall at every threshold k / steps, k = 0..steps.

    Each row is counted once under the highest threshold it reaches; a
    suffix sum over that small per-group table gives all thresholds.
    """
    g = list(group_cols)
    summary = label_summary(preds, g, label, score)
    per_k = (clean(preds, score)
             .groupBy(*g, _percent_step(F.col(score), steps).alias("k"))
             .agg(F.count_if(F.col(label) == 1).alias("pos"),
                  F.count_if(F.col(label) == 0).alias("neg")))
    grid = summary.select(*g, "n", "n_pos", "n_neg",
                          F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k"))
    w = Window.partitionBy(*g).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    full = grid.join(per_k, [*g, "k"], "left").fillna(0, ["pos", "neg"])
    cum = full.select(*g, "k", "n", "n_pos", "n_neg",
                      F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"))
    tn = F.col("n_neg") - F.col("fp")
    return cum.select(
        *g, (F.col("k") / F.lit(float(steps))).alias("threshold"),
        F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        _ratio(F.col("tp") + tn, F.col("n")).alias("accuracy"),
        F.coalesce(_ratio(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)).alias("precision"),
        F.coalesce(_ratio(F.col("tp"), F.col("n_pos")), F.lit(0.0)).alias("recall"))


def quantile_edges(preds: DataFrame, group_cols: Sequence[str], n_bins: int,
                   score: str = "pd_default", count_col: str | None = None) -> DataFrame:
    """Per group, the n_bins + 1 interpolated quantile edges as an array. ``count_col`` says
    how many rows each one stands for."""
    g = list(group_cols)
    qs = exact_quantiles(clean(preds, score), g, score, [j / n_bins for j in range(n_bins + 1)],
                         denominator=n_bins, count_col=count_col)
    return qs.groupBy(*g).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("q", "value"))),
                    lambda s: s["value"]).alias("edges"))


def calibration_curve(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
                      n_bins: int = 10, label: str = "y_true",
                      score: str = "pd_default") -> DataFrame:
    """Quantile-binned calibration: mean score and observed rate per bin.

    A row's bin is 1 plus the number of inner edges strictly below its
    score. The edge table holds n_bins + 1 values per group.
    """
    g = list(group_cols)
    edges = quantile_edges(preds, g, n_bins, score)
    inner = F.slice(F.col("edges"), 2, n_bins - 1)
    binned = (clean(preds, score).join(edges, g)
              .withColumn("bin", (F.lit(1) + F.size(F.filter(inner, lambda e: e < F.col(score)))).cast("int")))
    return binned.groupBy(*g, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_pd"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"))


def metrics_report(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
                   thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                   label: str = "y_true", score: str = "pd_default") -> DataFrame:
    """One record per group: headline figures, ROC arrays in point order and
    confusion counts keyed by the threshold written as text."""
    g = list(group_cols)
    q = quality(preds, g, label, score)
    roc = roc_curve(preds, g, label, score).groupBy(*g).agg(
        F.sort_array(F.collect_list(F.struct("point", "fpr", "tpr", "threshold"))).alias("_pts"))
    roc = roc.select(*g, F.struct(
        F.transform("_pts", lambda p: p["fpr"]).alias("fpr"),
        F.transform("_pts", lambda p: p["tpr"]).alias("tpr"),
        F.transform("_pts", lambda p: p["threshold"]).alias("thresholds")).alias("roc_curve"))
    keys = F.create_map(*[x for t in thresholds for x in (F.lit(float(t)), F.lit(repr(float(t))))])
    conf = confusion_at_thresholds(preds, g, thresholds, label, score)
    conf = conf.groupBy(*g).agg(F.map_from_entries(F.collect_list(F.struct(
        F.element_at(keys, F.col("threshold")),
        F.struct("threshold", "tn", "fp", "fn", "tp", "accuracy")))).alias("confusion_at_thresholds"))
    return (q.join(roc, g, "left").join(conf, g, "left")
             .select(*g, "n", "default_rate", "roc_auc", "avg_precision", "brier",
                     "roc_curve", "confusion_at_thresholds"))


def approx_roc_auc(preds: DataFrame, group_cols: Sequence[str] = ("run_id",),
                   n_bins: int = 100_000, max_error: float = 1e-3, label: str = "y_true",
                   score: str = "pd_default") -> DataFrame:
    """ROC-AUC within ``max_error`` of the exact value, from binned scores.

    Scores are binned into ``n_bins`` equal slices of [0, 1] (values outside
    are clamped), so one partial aggregate shrinks any number of rows to at
    most n_bins + 1 per group; pairs within one bin count one half. Counting
    a bin as tied is exact when the bin holds one distinct score and errs by
    at most half its positive-negative pairs otherwise, so each group's
    error bound is known. Groups whose bound exceeds ``max_error`` (scores
    crowded into a few bins) are computed exactly instead.
    """
    g = list(group_cols)
    summary = label_summary(preds, g, label, score)
    b = F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(score))) * n_bins).cast("int")
    per_bin = clean(preds, score).groupBy(*g, b.alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
        (F.min(score) < F.max(score)).alias("_mixed"))
    w = Window.partitionBy(*g).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = per_bin.withColumn("_above", F.coalesce(F.sum("pos").over(w), F.lit(0)))
    num = above.groupBy(*g).agg(
        F.sum(F.col("neg") * (F.col("_above") + 0.5 * F.col("pos"))).alias("_num"),
        F.sum(F.when(F.col("_mixed"), 0.5 * F.col("pos") * F.col("neg")).otherwise(0.0)).alias("_err"))
    p, n = F.col("n_pos"), F.col("n_neg")
    pn = p.cast("double") * n.cast("double")
    approx = summary.join(num, g, "left").select(
        *g, "n", F.when((p > 0) & (n > 0), F.col("_num") / pn).alias("roc_auc_approx"),
        F.when((p > 0) & (n > 0), F.col("_err") / pn).alias("_bound"))
    loose = approx.where(F.col("_bound") > max_error).select(*[F.col(c).alias(f"_{c}") for c in g])
    result = approx.drop("_bound")
    if not loose.isEmpty():
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in g]
        exact = roc_auc(preds.join(loose, same, "left_semi"), g, label, score)
        result = result.alias("a").join(exact.alias("e"), g, "left").select(
            *g, "n", F.coalesce(F.col("e.roc_auc"), F.col("a.roc_auc_approx")).alias("roc_auc_approx"))
    return result
