"""Feature preparation learned from training rows.

Statistics (median fills, mode fills, centring and scaling, the level set)
are learned from the training rows only and kept as a small ``Preprocessing``
value: the model's front half, stored as a table and applied as one column
expression, so applying it needs no join and no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.operators.cumulative import exact_quantiles, stratified_ranks
from riskspark.operators.profile import category_modes, melt
from riskspark.schema import DEFAULT_SPEC, FeatureSpec

MAX_LEVELS = 100_000
SPLIT_SEED = 42
FOLD_SEED = 7


# ------------------------------------------------------------- sampling


def split_quotas(class_sizes: dict, test_fraction: float = 0.2) -> dict:
    """Training rows per class: the test part has ceil(f n) rows; each class
    gets floor(n_train n_c / n) training rows and any remaining training row
    goes to the class with the largest fractional part."""
    n = sum(class_sizes.values())
    n_test = math.ceil(Fraction(str(test_fraction)) * n)
    n_train = n - n_test
    quotas, fracs = {}, {}
    for c, nc in class_sizes.items():
        exact = Fraction(n_train * nc, n) if n else Fraction(0)
        quotas[c] = math.floor(exact)
        fracs[c] = exact - quotas[c]
    left = n_train - sum(quotas.values())
    for c in sorted(fracs, key=lambda c: (-fracs[c], c))[:left]:
        quotas[c] += 1
    return quotas


def class_sizes(rows: DataFrame, label: str) -> dict:
    return {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                     test_fraction: float = 0.2, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact class quotas.

    Within each class rows are ranked by a seeded hash of the key with
    range-bucketed running counts; the first ``quota`` ranks train. The
    class sizes are a two-row aggregate.
    """
    quotas = split_quotas(class_sizes(rows, spec.label), test_fraction)
    qmap = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = stratified_ranks(rows, spec.label, spec.key, seed)
    return ranked.withColumn(
        "split", F.when(F.col("class_rank") <= F.element_at(qmap, F.col(spec.label)), "train")
                  .otherwise("test")).drop("class_rank")


def stratified_folds(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, k: int = 5,
                     seed: int = FOLD_SEED) -> DataFrame:
    """Add ``fold`` (0..k-1): one round-robin over class 0 then class 1 in
    seeded hash order, so fold sizes differ by at most one within each class
    and overall."""
    sizes = class_sizes(rows, spec.label)
    offsets, acc = {}, 0
    for c in sorted(sizes):
        offsets[c] = acc
        acc += sizes[c]
    omap = F.create_map(*[x for c, o in offsets.items() for x in (F.lit(c), F.lit(o))])
    ranked = stratified_ranks(rows, spec.label, spec.key, seed)
    fold = F.pmod(F.element_at(omap, F.col(spec.label)) + F.col("class_rank") - 1, F.lit(k))
    return ranked.withColumn("fold", fold.cast("int")).drop("class_rank")


def balanced_weights(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per class: n_rows and weight n / (2 n_c); weights sum to n."""
    counts = rows.groupBy(spec.label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(spec.label, "n_rows", (total / (2.0 * F.col("n_rows"))).alias("weight"))


def class_weights(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> dict:
    return balanced(class_sizes(rows, spec.label))


def balanced(sizes: Mapping[int, int]) -> dict:
    """Class weights of classes of these sizes."""
    n = sum(sizes.values())
    return {c: n / (2.0 * nc) for c, nc in sizes.items()}


# ------------------------------------------------------------- statistics


def median_fills(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """(feature, fill): exact median of each numeric feature's non-null values."""
    long = melt(rows, [], list(spec.numeric), "value", "double")
    return exact_quantiles(long, ["feature"], "value", [0.5]).select(
        "feature", F.col("value").alias("fill"))


def mode_fills(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """(feature, fill): most frequent code, ties to the smallest."""
    return category_modes(rows, list(spec.categorical)).select(
        "feature", F.col("mode").alias("fill"))


@dataclass(frozen=True)
class Preprocessing:
    """Fill values, moments and levels learned from training rows."""

    numeric: tuple  # (feature, fill, mean, sd, scale)
    fills: dict  # categorical feature -> fill code
    levels: dict  # categorical feature -> tuple of levels in binary order

    def names(self) -> list[str]:
        out = [f"num__{f}" for f, *_ in self.numeric]
        for feat in self.fills:
            out += [f"cat__{feat}_{lv}" for lv in self.levels.get(feat, ())]
        return out

    def numeric_values(self, overrides: dict | None = None) -> list[Column]:
        overrides = overrides or {}
        out = []
        for feat, fill, mean, _sd, scale in self.numeric:
            x = overrides.get(feat, F.col(feat)).cast("double")
            if fill is not None:
                x = F.coalesce(x, F.lit(float(fill)))
            out.append((x - F.lit(float(mean))) / F.lit(float(scale)))
        return out

    def indicator_values(self) -> list[Column]:
        out = []
        for feat, fill in self.fills.items():
            code = F.coalesce(F.col(feat), F.lit(fill)) if fill is not None else F.col(feat)
            out += [F.when(code == F.lit(lv), 1.0).otherwise(0.0) for lv in self.levels.get(feat, ())]
        return out

    def design(self) -> Column:
        """The design row as array<double>, in ``names()`` order."""
        return F.array(*self.numeric_values(), *self.indicator_values())

    def table(self, spark: SparkSession) -> DataFrame:
        """Rows in the shape of a stored model, without coefficients."""
        rows = [("numeric", f, None, float(fill) if fill is not None else None, float(m), float(s))
                for f, fill, m, _sd, s in self.numeric]
        for feat, fill in self.fills.items():
            rows.append(("fill", feat, fill, None, None, None))
            rows += [("level", feat, lv, None, None, None) for lv in self.levels.get(feat, ())]
        return spark.createDataFrame(
            rows, "kind string, feature string, level string, fill_value double, "
                  "center double, scale double")


def standardize_stats(rows: DataFrame, fills: dict, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """(feature, mean, sd, scale) after median filling; population sd; scale
    is 1 where sd is 0."""
    aggs = []
    for f in spec.numeric:
        x = F.col(f).cast("double")
        if fills.get(f) is not None:
            x = F.coalesce(x, F.lit(float(fills[f])))
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    wide = rows.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"),
                               F.col(f"s_{f}").alias("sd")) for f in spec.numeric])
    return wide.select(F.inline(pairs)).withColumn(
        "scale", F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")))


def part_sizes(rows: DataFrame, part: str, label: str) -> dict[int, Counter]:
    """How many rows of each class every part has."""
    sizes: dict[int, Counter] = {}
    for p, c, n in rows.groupBy(part, label).count().collect():
        sizes.setdefault(p, Counter())[c] = n
    return sizes


def fit_preprocessings(rows: DataFrame, part: str, sizes: Mapping[int, int], known: Mapping[int, Sequence[int]],
                       spec: FeatureSpec = DEFAULT_SPEC, order: Sequence[str] | None = None) -> dict[int, Preprocessing]:
    """Learn medians, modes, moments and levels for each set of parts in ``known``, by its number.

    Values and codes are counted once per part, whose rows ``sizes`` counts, and added up for the sets,
    so the rows are read twice however many sets there are. Only the statistics reach the driver;
    their size is the model's width, checked against ``MAX_LEVELS``. ``order`` gives the feature
    order of the design matrix (default: the spec's).
    """
    order = list(order) if order is not None else spec.features
    sets_of: dict[int, list[int]] = {}
    for number, parts in known.items():
        for p in parts:
            sets_of.setdefault(p, []).append(number)
    if not sets_of:
        return {}
    codes = (melt(rows, [part], spec.categorical, "code").where("code is not null")
             .groupBy(part, "feature", "code").count().limit(MAX_LEVELS * len(sizes) + 1).collect())
    if len({(r["feature"], r["code"]) for r in codes}) > MAX_LEVELS:
        raise ValueError(f"more than {MAX_LEVELS} category levels; not a categorical feature set")

    values = (melt(rows, [part], spec.numeric, "value", "double").where("value is not null")
              .groupBy(part, "feature", "value").agg(F.count("*").alias("n")).persist(StorageLevel.MEMORY_AND_DISK))
    numbers = F.create_map(*[x for p, sets in sets_of.items() for x in (F.lit(p), F.array(*map(F.lit, sets)))])
    counts = values.select(F.explode(F.try_element_at(numbers, F.col(part))).alias("set"), "feature", "value", "n")
    medians = exact_quantiles(counts, ["set", "feature"], "value", [0.5], count_col="n").select(
        "set", "feature", F.col("value").alias("fill"))
    away = F.col("value") - F.col("fill")
    moments = {(r["set"], r["feature"]): r for r in
               counts.join(F.broadcast(medians), ["set", "feature"])  # a row per set and feature
               .groupBy("set", "feature", "fill").agg(
                   F.sum(F.col("n") * away).alias("first"), F.sum(F.col("n") * away * away).alias("second")).collect()}
    values.unpersist()

    learned = {}
    for number, parts in known.items():
        n, numeric, levels = sum(sizes[p] for p in parts), [], {f: Counter() for f in order if f in spec.categorical}
        for f in (f for f in order if f in spec.numeric):
            found = moments.get((number, f))
            shift = found["first"] / n if found else 0.0  # missing values lie at the fill
            sd = max(found["second"] / n - shift * shift, 0.0) ** 0.5 if found else 0.0
            numeric.append((f, found and found["fill"], (found["fill"] if found else 0.0) + shift, sd, sd or 1.0))
        for r in codes:
            if r[part] in parts:
                levels[r["feature"]][r["code"]] += r["count"]
        fills = {f: min(c, key=lambda code: (-c[code], code.encode()), default=None) for f, c in levels.items()}
        learned[number] = Preprocessing(
            tuple(numeric), fills, {f: tuple(sorted(c, key=str.encode)) for f, c in levels.items()})
    return learned


def fit_preprocessing(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                      order: Sequence[str] | None = None) -> Preprocessing:
    """Learn medians, modes, moments and levels from all ``rows``."""
    return fit_preprocessings(rows.withColumn("_part", F.lit(0)), "_part", {0: rows.count()}, {0: [0]}, spec, order)[0]


def assemble(rows: DataFrame, prep: Preprocessing, spec: FeatureSpec = DEFAULT_SPEC,
             keep: Sequence[str] = ()) -> DataFrame:
    """(key, label, keep..., features array<double>) in design order."""
    cols = [spec.key] + ([spec.label] if spec.label in rows.columns else []) + list(keep)
    return rows.select(*cols, prep.design().alias("features"))
