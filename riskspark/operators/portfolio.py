"""Portfolio views: filters, headline figures, segments and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.profile import melt
from riskspark.schema import CATEGORICAL_FEATURES

PORTFOLIO_FILTER_COLUMNS = ("purpose", "housing", "employment_since", "checking_status")


def selection_predicate(selection: Mapping[str, Sequence[str]]) -> Column:
    """IN within a column, AND across columns; an empty list is no condition.

    A null value never passes a non-empty list. Catalyst pushes the IN lists
    to the Parquet scan.
    """
    conds = [F.col(c).isin(list(v)) for c, v in selection.items() if v]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def filter_portfolio(df: DataFrame, selection: Mapping[str, Sequence[str]]) -> DataFrame:
    return df.where(selection_predicate(selection))


def portfolio_kpis(scored: DataFrame, group_cols: Sequence[str] = (),
                   score: str = "pd_default") -> DataFrame:
    """n, labelled rows, observed default rate (labelled rows only) and mean
    PD, per group or overall. Expects ``labelled`` and ``default`` columns."""
    g = list(group_cols)
    lab = F.col("labelled")
    return scored.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lab).alias("n_labelled"),
        F.avg(F.when(lab, F.col("default").cast("double"))).alias("default_rate"),
        F.avg(score).alias("mean_pd"))


def decision_counts(scored: DataFrame, group_cols: Sequence[str] = (),
                    score: str = "pd_default") -> DataFrame:
    """Per group and decision: n, labelled, defaults, default rate, mean PD."""
    g = list(group_cols) + ["decision"]
    lab = F.col("labelled")
    out = scored.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lab).alias("n_labelled"),
        F.count_if(lab & (F.col("default") == 1)).alias("n_defaults"),
        F.avg(score).alias("mean_pd"))
    rate = F.when(F.col("n_labelled") > 0, F.col("n_defaults") / F.col("n_labelled"))
    return out.select(*g, "n", "n_labelled", "n_defaults", rate.alias("default_rate"), "mean_pd")


def default_rate_by(labelled: DataFrame, feature: str) -> DataFrame:
    """Default rate per level of one feature (null is a level), highest first,
    then level ascending with null last."""
    out = labelled.groupBy(F.col(feature).alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("default") == 1).alias("n_defaults"))
    return (out.withColumn("default_rate", F.col("n_defaults") / F.col("n"))
               .orderBy(F.col("default_rate").desc(), F.col("level").asc_nulls_last()))


def segment_default_rates(labelled: DataFrame,
                          features: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Default rate and share of every level of every feature in one pass."""
    long = melt(labelled, ["default"], features, "level")
    out = long.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("default") == 1).alias("n_defaults"))
    total = F.sum("n").over(Window.partitionBy("feature"))
    return out.select("feature", "level", "n", "n_defaults",
                      (F.col("n_defaults") / F.col("n")).alias("default_rate"),
                      (F.col("n") / total).alias("share"))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, empty bins kept.

    The maximum lands in the last bin; when all values are equal they all
    land in bin 1 and every edge is that value; no values give no rows. The
    range is a two-number aggregate read before binning.
    """
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo0, hi0 = float(stats["lo"]), float(stats["hi"])
    w = (hi0 - lo0) / bins
    if w > 0:
        b = F.least(F.lit(bins), F.floor((F.col("v") - F.lit(lo0)) / F.lit(w)) + 1)
    else:
        b = F.lit(1)
    counts = vals.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
                .select("bin",
                        (F.lit(lo0) + (F.col("bin") - 1) * F.lit(w)).alias("lo"),
                        (F.lit(lo0) + F.col("bin") * F.lit(w)).alias("hi"),
                        F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def preview(df: DataFrame, key: str = "application_id", n: int = 50) -> DataFrame:
    """The first ``n`` rows by key (a top-k, not a full sort)."""
    return df.orderBy(F.col(key).asc()).limit(n)
