"""What-if sweeps: rescore rows with one feature moved along a grid."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.scoring import Scorecard, pd_column
from riskspark.operators.profile import melt

# Features swept by default, with the multiple their grid values round to.
SWEEP_FEATURES = {"credit_amount": 50.0, "duration_months": 1.0, "age": 1.0}
SWEEP_STEPS = 25
MAX_GRID = 10_000


def sweep_grid(book: DataFrame, features: dict = SWEEP_FEATURES,
               steps: int = SWEEP_STEPS) -> DataFrame:
    """(feature, step, value): lo + k (hi - lo) / (steps - 1), rounded half to
    even to the feature's multiple; lo and hi are the non-null min and max.
    Duplicates are kept and values are not clamped."""
    long = melt(book, [], list(features), "v", "double")
    ranges = long.groupBy("feature").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    mult = F.create_map(*[x for f, m in features.items() for x in (F.lit(f), F.lit(float(m)))])
    k = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")
    grid = ranges.where(F.col("lo").isNotNull()).select("feature", "lo", "hi", k)
    raw = F.col("lo") + (F.col("step") * (F.col("hi") - F.col("lo"))) / F.lit(float(steps - 1))
    m = F.element_at(mult, F.col("feature"))
    value = F.when(m == 1.0, F.bround(raw, 0)).otherwise(F.bround(raw / m, 0) * m)
    return grid.select("feature", F.col("step").cast("int").alias("step"), value.alias("value"))


def what_if(rows: DataFrame, grid: DataFrame, card: Scorecard,
            key: str = "application_id") -> DataFrame:
    """Each row rescored once per grid point with that feature replaced.

    The grid is a few dozen points read to the driver (bounded by
    ``MAX_GRID``) and inlined into each row, so the output grows with rows x
    grid points, as it must, without a join.
    """
    points = grid.orderBy("feature", "step").limit(MAX_GRID + 1).collect()
    if len(points) > MAX_GRID:
        raise ValueError(f"what-if grid larger than {MAX_GRID} points")
    if not points:
        return rows.sparkSession.createDataFrame(
            [], f"{key} bigint, feature string, step int, value double, pd_default double")
    arr = F.array(*[F.struct(F.lit(p["feature"]).alias("feature"), F.lit(int(p["step"])).alias("step"),
                             F.lit(float(p["value"])).alias("value")) for p in points])
    feats = sorted({p["feature"] for p in points})
    expanded = rows.select("*", F.inline(arr).alias("_feature", "_step", "_value"))
    overrides = {f: F.when(F.col("_feature") == f, F.col("_value")).otherwise(F.col(f).cast("double"))
                 for f in feats}
    return expanded.select(key, F.col("_feature").alias("feature"), F.col("_step").alias("step"),
                           F.col("_value").alias("value"), pd_column(card, overrides).alias("pd_default"))
