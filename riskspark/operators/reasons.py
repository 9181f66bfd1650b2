"""Why an application scores as it does: each feature's part in its linear score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.scoring import Scorecard

MOST_REASONS = 4


def contributions(card: Scorecard) -> list[tuple[str, Column]]:
    """Per feature, its term in the linear score less the term that a missing value would
    have. A missing value, and one equal to the fill, contributes exactly 0."""
    parts = []
    for feature, coef, fill, center, scale in card.numeric:
        value = F.col(feature).cast("double")
        usual = center if fill is None else fill
        gain = F.lit(coef) * ((value - center) / F.lit(scale)) - F.lit(coef) * ((F.lit(usual) - center) / F.lit(scale))
        parts.append((feature, F.when(value.isNull() | (value == usual), 0.0).otherwise(gain)))
    for feature, fill in card.fills.items():
        levels = dict(card.levels.get(feature, ()))
        if levels:
            lookup = F.create_map(*[F.lit(x) for level in levels.items() for x in level])
            gain = F.coalesce(F.try_element_at(lookup, F.col(feature)), F.lit(0.0)) - levels.get(fill, 0.0)
            parts.append((feature, F.when(F.col(feature).isNull(), 0.0).otherwise(gain)))
    return parts


def reasons(applications: DataFrame, card: Scorecard, most: int = MOST_REASONS) -> DataFrame:
    """A row for each of the ``most`` features that raise an application's score above what it
    would be without them: all columns, then rank (from 1), feature and contribution. Equal
    contributions rank by feature name. Ranking happens within the row, so nothing is shuffled."""
    parts = F.array(*[F.struct((-gain).alias("less"), F.lit(feature).alias("feature"))
                      for feature, gain in contributions(card)])
    top = F.slice(F.array_sort(F.filter(parts, lambda part: part["less"] < 0)), 1, most)
    return applications.select("*", F.posexplode(top).alias("_place", "_part")).select(
        *applications.columns, (F.col("_place") + 1).cast("int").alias("rank"), "_part.feature",
        (-F.col("_part.less")).alias("contribution"))
