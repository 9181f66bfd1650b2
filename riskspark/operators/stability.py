"""How far the distribution of a variable has moved between two snapshots of the book."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.evaluation import quantile_edges
from riskspark.operators.profile import melt
from riskspark.sources.storage import ensure_shared_dir

LEAST_SHARE = 0.0001  # stands for an empty bin's share, whose logarithm has no value


def snapshots(feed: DataFrame, before: datetime, columns: Sequence[str], key: str = "application_id",
              version: str = "version", received: str = "received_at") -> DataFrame:
    """The book as it stood when only rows received ``before`` a moment had come (``baseline``
    is true), and as it stands with all rows: each key's highest version in each. Both come
    from one scan and one shuffle."""
    row = F.struct(*columns)
    early = F.col(received) < F.lit(before)
    both = feed.groupBy(key).agg(
        F.max_by(row, F.when(early, F.col(version))).alias("then"), F.max_by(row, version).alias("now"))
    states = F.array(F.struct(F.lit(True).alias("baseline"), F.col("then").alias("row")),
                     F.struct(F.lit(False).alias("baseline"), F.col("now").alias("row")))
    return both.select(F.inline(states)).where("row is not null").select("baseline", "row.*")


def stability_index(rows: DataFrame, variables: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Population stability index of each variable between the rows with ``baseline`` and those
    without: the sum over ``n_bins`` quantile bins of the baseline of (c - b) ln(c / b), for the
    shares b and c. Nulls and NaN don't count; without values in a snapshot the index is null."""
    ensure_shared_dir(rows.sparkSession)
    values = melt(rows, ["baseline"], variables, "value", "double").where("value is not null and not isnan(value)")
    counts = values.groupBy("feature", "value").agg(
        F.count_if("baseline").alias("then"), F.count_if(~F.col("baseline")).alias("now")).checkpoint()
    edges = quantile_edges(counts.where("then > 0"), ["feature"], n_bins, "value", "then")
    inner = F.slice("edges", 2, n_bins - 1)
    bins = (counts.join(F.broadcast(edges), "feature", "left")  # a row per variable
            .withColumn("bin", F.coalesce(F.size(F.filter(inner, lambda edge: edge < F.col("value"))), F.lit(0)))
            .groupBy("feature", "bin").agg(F.sum("then").alias("then"), F.sum("now").alias("now")))
    listed = F.array_sort(F.collect_list(F.struct("bin", "then", "now")))
    totals = bins.groupBy("feature").agg(F.sum("then").alias("n_baseline"), F.sum("now").alias("n_current"),
                                         listed.alias("bins"))

    def moved(part):
        then, now = (F.when(part[c] == 0, LEAST_SHARE).otherwise(part[c] / F.col(total))
                     for c, total in (("then", "n_baseline"), ("now", "n_current")))
        return (now - then) * F.ln(now / then)

    index = F.aggregate(F.transform("bins", moved), F.lit(0.0), lambda total, part: total + part)
    every = rows.sparkSession.createDataFrame([(v,) for v in variables], "feature string")
    return every.join(totals, "feature", "left").select(
        F.col("feature").alias("variable"), F.coalesce("n_baseline", F.lit(0)).alias("n_baseline"),
        F.coalesce("n_current", F.lit(0)).alias("n_current"),
        F.when((F.col("n_baseline") > 0) & (F.col("n_current") > 0), index).alias("psi"))
