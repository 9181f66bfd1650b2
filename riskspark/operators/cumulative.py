"""Exact running totals and order statistics without a one-task window.

A window ordered over a whole group puts that group into one task; with one
prediction run holding over half of all rows, that task would hold half the
table. Instead the rows are range-partitioned on (group, order) into buckets
whose bounds Spark samples, each bucket sums its own rows, a small table of
bucket totals gives every bucket its running offset, and a window
partitioned by (group, bucket) finishes the job. Equal order values always
share a bucket, so ties never straddle a bucket edge. The bucketed rows are
checkpointed (a reliable checkpoint in the session's checkpoint folder), so
bucket ids cannot change between the two uses or after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.sources.storage import ensure_shared_dir


def default_buckets(df: DataFrame) -> int:
    """As many buckets as the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ordered(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    descending: bool = False,
    lead_cols: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over the rows of the same group whose
    order key comes before or equals this row's, in the chosen direction.

    Rows must be unique per (group_cols, order_cols). For each ``c`` in
    ``lead_cols`` also add ``next_<c>``, the value of the following row in
    the same order (null after the last row of a group).
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    sum_cols, lead_cols = list(sum_cols), list(lead_cols)
    k = n_buckets or default_buckets(df)
    ensure_shared_dir(df.sparkSession)
    order = _ordered(order_cols, descending)

    # Range bounds are sampled, so the bucket ids must be fixed once: the
    # bucketed rows are checkpointed to the shared checkpoint folder and
    # both the bucket totals and the final window read the same copy.
    ranged = (df.repartitionByRange(k, *[F.col(g) for g in group_cols], *order)
                .withColumn("_bucket", F.spark_partition_id())
                .checkpoint(eager=True))

    # Bucket totals and each bucket's first row: at most k + groups rows.
    first_row = F.struct(*order_cols, *lead_cols)
    first = F.max_by(first_row, F.struct(*[F.col(c) for c in order_cols])) if descending \
        else F.min_by(first_row, F.struct(*[F.col(c) for c in order_cols]))
    totals = ranged.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols], first.alias("_first"))
    wb = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                     F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
        F.lead("_first").over(wb).alias("_next_first"),
    )

    joined = ranged.join(offsets, [*group_cols, "_bucket"], "left")
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select(
        *df.columns,
        *[(F.sum(c).over(running) + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in sum_cols],
        *[F.coalesce(F.lead(c).over(w), F.col(f"_next_first.{c}")).alias(f"next_{c}")
          for c in lead_cols],
    )
    return out


def order_statistics(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: DataFrame,
    count_col: str = "n",
    n_buckets: int | None = None,
) -> DataFrame:
    """Values at wanted 0-based positions of each group's ascending order.

    ``counts`` has one row per (group, distinct value) with its row count;
    ``positions`` has (group..., pos) rows, a few per group. Returns
    (group..., pos, value). The positions table is small by construction
    (a fixed number of positions per group), so it is broadcast.
    """
    group_cols = list(group_cols)
    cum = running_totals(counts, group_cols, [value_col], [count_col],
                         n_buckets=n_buckets).alias("_c")
    pos = positions.alias("_p")
    cond = [F.col(f"_c.{g}") == F.col(f"_p.{g}") for g in group_cols] + [
        F.col("_p.pos") >= F.col(f"_c.cum_{count_col}") - F.col(f"_c.{count_col}"),
        F.col("_p.pos") < F.col(f"_c.cum_{count_col}"),
    ]
    return (cum.join(F.broadcast(pos), cond, "inner")
               .select(*[F.col(f"_p.{g}") for g in group_cols], F.col("_p.pos"),
                       F.col(f"_c.{value_col}").alias("value")))


def exact_quantiles(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Sequence[float],
    n_buckets: int | None = None,
    denominator: int = 1_000_000,
    count_col: str | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles per group, exact (numpy's default).

    For n non-null values sorted ascending, quantile q is the value at
    position q (n - 1), interpolated between its two neighbours. Positions
    are computed in integers, with q taken as a multiple of 1 / denominator,
    so a quantile that falls on a value is that value exactly. ``count_col``
    says how many rows each one stands for (default: itself). Returns
    (group..., q, n, value). Groups with no values are absent.
    """
    group_cols = list(group_cols)
    vals = values.where(F.col(value_col).isNotNull())
    rows = F.sum(count_col) if count_col else F.count(F.lit(1))
    counts = vals.groupBy(*group_cols, value_col).agg(rows.alias("n"))
    sizes = counts.groupBy(*group_cols).agg(F.sum("n").alias("n_total"))
    qs = F.array(*[F.struct(F.lit(float(q)).alias("q"),
                            F.lit(int(round(q * denominator))).cast("long").alias("_qi"))
                   for q in fractions])
    d = F.lit(int(denominator)).cast("long")
    wanted = (sizes.select(*group_cols, "n_total", F.inline(qs))
                   .withColumn("_num", F.col("_qi") * (F.col("n_total") - 1))
                   .withColumn("_lo", F.expr(f"_num div {int(denominator)}"))
                   .withColumn("_rem", F.col("_num") - F.col("_lo") * d)
                   .withColumn("_hi", F.when(F.col("_rem") > 0, F.col("_lo") + 1).otherwise(F.col("_lo")))
                   .withColumn("_frac", F.col("_rem").cast("double") / d.cast("double")))
    positions = (wanted.select(*group_cols, F.col("_lo").alias("pos"))
                 .unionByName(wanted.select(*group_cols, F.col("_hi").alias("pos")))
                 .distinct())
    stats = order_statistics(counts, group_cols, value_col, positions, n_buckets=n_buckets)
    lo = stats.select(*group_cols, F.col("pos").alias("_lo"), F.col("value").alias("_vlo"))
    hi = stats.select(*group_cols, F.col("pos").alias("_hi"), F.col("value").alias("_vhi"))
    res = wanted.join(lo, [*group_cols, "_lo"]).join(hi, [*group_cols, "_hi"])
    value = F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(
        F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
    return res.select(*group_cols, "q", F.col("n_total").alias("n"), value.alias("value"))


def stratified_ranks(
    df: DataFrame,
    class_col: str,
    key_col: str,
    seed: int,
    n_buckets: int | None = None,
) -> DataFrame:
    """1-based rank of each row within its class, in a seeded hash order.

    The order is xxhash64(seed, key) with the key breaking hash ties, so it
    depends only on the rows and the seed, never on partitioning.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key_col))).withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, [class_col], ["_h", key_col], ["_one"], n_buckets=n_buckets)
    return ranked.withColumnRenamed("cum__one", "class_rank").drop("_h", "_one")
