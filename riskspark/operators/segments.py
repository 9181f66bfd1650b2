"""Segments of the book whose default risk a scorecard misjudges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.profile import code_counts
from riskspark.schema import CATEGORICAL_FEATURES
from riskspark.sources.storage import ensure_shared_dir


def misjudged_segments(scored: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES,
                       percent: int = 1) -> DataFrame:
    """Observed over expected defaults, relative to the whole, of every group of rows that
    share one to three codes and are at least ``percent`` of all. Reads ``default`` (0 or 1)
    and ``pd_default``.

    A segment can't be larger than any of its codes, so rarer codes are left out first. That
    leaves at most 100 / ``percent`` codes a feature, and counts that are summed up within each
    task before they are shuffled."""
    ensure_shared_dir(scored.sparkSession)
    features = sorted(features)
    rows = scored.select("default", "pd_default", *features).checkpoint()
    n, defaults, expected = rows.agg(F.count("*"), F.sum("default"), F.sum("pd_default")).first()
    common = code_counts(rows, features).where(F.col("n") * 100 >= n * percent).collect()
    names = sorted((r["feature"], r["level"]) for r in common)
    numbers = {f: [(code, i) for i, (g, code) in enumerate(names, 1) if g == f] for f in features}
    maps = [F.try_element_at(F.create_map(*(F.lit(x) for pair in numbers[f] for x in pair)), F.col(f))
            for f in features if numbers[f]]
    codes = F.array_compact(F.array(*maps)) if maps else F.array().cast("array<int>")
    facts = ["default", "pd_default", "codes"]

    def later(position):
        """No further code (0), or one of those after a position."""
        return F.concat(F.array(F.lit(0)), F.slice("codes", position + 1, F.size("codes")))

    sets = rows.select("default", "pd_default", codes.alias("codes"))
    sets = sets.select(*facts, F.posexplode("codes").alias("i", "a"))
    sets = sets.select(*facts, "i", "a", F.posexplode(later(F.col("i") + 1)).alias("j", "b"))
    third = F.when(F.col("b") > 0, later(F.col("i") + F.col("j") + 1)).otherwise(F.array(F.lit(0)))
    sets = sets.select("default", "pd_default", "a", "b", F.explode(third).alias("c"))
    sums = sets.groupBy("a", "b", "c").agg(
        F.count("*").alias("n"), F.sum("default").cast("long").alias("n_defaults"), F.sum("pd_default").alias("expected"))
    texts = F.array(*(F.lit(f"{f}={code}") for f, code in names)).cast("array<string>")
    parts = F.transform(F.filter(F.array("a", "b", "c"), lambda i: i > 0), lambda i: F.get(texts, i - 1))
    overall = defaults / expected if defaults else None
    return sums.where(F.col("n") * 100 >= n * percent).select(
        F.array_join(parts, " & ").alias("segment"), "n", "n_defaults", "expected",
        (F.col("n_defaults") / F.col("expected") / F.lit(overall).cast("double")).alias("risk_ratio"))
