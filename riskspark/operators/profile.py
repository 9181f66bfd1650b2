"""Profiles of the book: ranges, medians, modes, levels, labels, checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.cumulative import exact_quantiles
from riskspark.schema import CATEGORICAL_FEATURES, FEATURE_ORDER, NUMERIC_FEATURES
from riskspark.sources.storage import ensure_shared_dir


def melt(df: DataFrame, ids: Sequence[str], features: Sequence[str], value: str,
         cast: str | None = None) -> DataFrame:
    """Long form (ids..., feature, value): one row per input row and feature."""
    cols = [F.col(f).cast(cast) if cast else F.col(f) for f in features]
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), c.alias(value))
                      for f, c in zip(features, cols)])
    return df.select(*ids, F.inline(pairs))


def broadcast_if_small(table: DataFrame, most: int = 100_000) -> DataFrame:
    """A small table, computed once and sent to every executor, so that a large one joined
    with it isn't shuffled by a few hot keys. Beyond ``most`` rows Spark chooses the join."""
    ensure_shared_dir(table.sparkSession)
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= most else table


def numeric_profile(book: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """n, min, exact interpolated median and max of each numeric feature.

    The median comes from exact order statistics over (feature, value)
    counts, so no feature's values are ever buffered in one task.
    """
    long = melt(book, [], features, "value", "double")
    basic = long.groupBy("feature").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"))
    med = exact_quantiles(long, ["feature"], "value", [0.5]).select(
        "feature", F.col("value").alias("median"))
    return basic.join(med, "feature", "left").select("feature", "n", "min", "median", "max")


def approx_numeric_profile(book: DataFrame, features: Sequence[str] = NUMERIC_FEATURES,
                           quantiles: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from mergeable sketches (rank error n / accuracy).

    Each returned value is one of the feature's values and its rank lies
    within n / accuracy of q n; with the default that is 1e-4 n.
    """
    long = melt(book, [], features, "value", "double")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = long.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", qs, accuracy).alias("_vals"))
    zipped = F.arrays_zip(qs.alias("q"), F.col("_vals").alias("value"))
    return (agg.where(F.col("n") > 0)
               .select("feature", "n", F.inline(zipped))
               .select("feature", "q", "n", "value"))


def code_counts(book: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, level, n) for every non-null code; a partial aggregate
    right after the unpivot keeps the shuffle as small as the code set."""
    long = melt(book, [], features, "level")
    return (long.where(F.col("level").isNotNull())
                .groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n")))


def category_modes(book: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Most frequent non-null code per feature, ties to the smallest code;
    a feature with only nulls gets a null mode and count 0."""
    counts = code_counts(book, features)
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("level").asc())
    top = (counts.withColumn("_r", F.row_number().over(w)).where("_r = 1")
                 .select("feature", F.col("level").alias("mode"), F.col("n").alias("n_mode")))
    names = book.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (names.join(top, "feature", "left")
                 .select("feature", "mode", F.coalesce("n_mode", F.lit(0)).alias("n_mode")))


def category_levels(book: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct codes per feature with their counts and binary-order rank."""
    counts = code_counts(book, features)
    w = Window.partitionBy("feature").orderBy("level")
    return counts.select("feature", "level", F.row_number().over(w).alias("level_rank"), "n")


def typical_applicant(book: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
                      categorical: Sequence[str] = CATEGORICAL_FEATURES,
                      order: Sequence[str] = FEATURE_ORDER) -> DataFrame:
    """One row: the median of each numeric and the mode of each code."""
    med = numeric_profile(book, numeric).select("feature", F.col("median").cast("string").alias("v"))
    mode = category_modes(book, categorical).select("feature", F.col("mode").alias("v"))
    both = med.unionByName(mode)
    cols = []
    for f in order:
        v = F.max(F.when(F.col("feature") == f, F.col("v")))
        cols.append((v.cast("double") if f in numeric else v).alias(f))
    return both.agg(*cols)


def label_features(book: DataFrame, catalog: DataFrame,
                   columns: Sequence[str] = (*FEATURE_ORDER, "target_raw")) -> DataFrame:
    """Null counts of each column with the catalog's role, label and help."""
    counts = book.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = melt(counts, [], columns, "n_null")
    cat = catalog.select("feature", "role", "label", "help")
    return long.join(cat, "feature", "left").select(
        "feature", "role", F.coalesce("label", "feature").alias("label"),
        F.coalesce("help", F.lit("")).alias("help"), "n_null")


def decode_categories(book: DataFrame, code_book: DataFrame,
                      features: Sequence[str] = CATEGORICAL_FEATURES,
                      key: str = "application_id") -> DataFrame:
    """'<meaning> - <code>' for codes the code book lists under that feature,
    the bare code otherwise. Codes match exactly."""
    long = melt(book, [key], features, "code").where(F.col("code").isNotNull())
    cb = code_book.select("feature", "code", "meaning")
    return long.join(cb, ["feature", "code"], "left").select(
        key, "feature", "code",
        F.when(F.col("meaning").isNotNull(), F.concat_ws(" - ", "meaning", "code"))
         .otherwise(F.col("code")).alias("display"))


def _values(df: DataFrame, ids: Sequence[str], numeric: Sequence[str],
            categorical: Sequence[str]) -> DataFrame:
    """Long form (ids..., feature, number, code) of the values that aren't null."""
    pairs = [F.struct(F.lit(f).alias("feature"),
                      (F.col(f) if f in numeric else F.lit(None)).cast("double").alias("number"),
                      (F.col(f) if f not in numeric else F.lit(None)).cast("string").alias("code"))
             for f in (*numeric, *categorical)]
    return df.select(*ids, F.inline(F.array(*pairs))).where("number is not null or code is not null")


def validate_applications(book: DataFrame, observed: DataFrame,
                          numeric: Sequence[str] = NUMERIC_FEATURES,
                          categorical: Sequence[str] = CATEGORICAL_FEATURES,
                          key: str = "application_id") -> DataFrame:
    """Every (application, feature) that leaves the range observed in the
    training file or uses a code it never holds; nulls are never flagged."""
    code = F.coalesce("code", F.lit("")).alias("_code")  # a numeric feature has one row
    seen = _values(observed, [], numeric, categorical).groupBy("feature", code).agg(
        F.min("number").alias("_lo"), F.max("number").alias("_hi"), F.lit(True).alias("_seen"))
    values = _values(book, [key], numeric, categorical).select("*", code)
    reason = (F.when(F.col("code").isNotNull(), F.when(F.col("_seen").isNull(), "unknown_code"))
               .when(F.col("_lo").isNull() | (F.col("number") < F.col("_lo")), "below_min")
               .when(F.col("number") > F.col("_hi"), "above_max"))
    return (values.join(broadcast_if_small(seen), ["feature", "_code"], "left")
                  .select(key, "feature", "number", "code", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))
