"""Counter-offers: the smaller amounts and shorter terms at which an application would be approved."""

from __future__ import annotations

from dataclasses import replace
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.scoring import APPROVE, DEFAULT_BAND, Scorecard, decision, linear_score

AMOUNT, TERM = "credit_amount", "duration_months"


def counter_offers(applications: DataFrame, card: Scorecard, terms: list[int], smallest: float,
                   band: tuple[float, float] = DEFAULT_BAND, step: int = 50) -> DataFrame:
    """Per application and term of ``terms``, not above the requested one, the largest multiple of
    ``step`` between ``smallest`` and the requested amount that is approved. An offer is left
    out when a longer term offers as much.

    The score is linear in the amount, so the largest amount is solved for, not searched: no row
    is made per amount. The solution's neighbours are tried too, against rounding."""
    fixed = replace(card, numeric=tuple(t for t in card.numeric if t[0] not in (AMOUNT, TERM)))
    moved = {name: replace(card, intercept=0.0, fills={}, numeric=tuple(t for t in card.numeric if t[0] == name))
             for name in (AMOUNT, TERM)}
    offers = applications.where(f"{AMOUNT} < double('infinity') and {TERM} is not null").select(
        "application_id", linear_score(fixed).alias("_fixed"), (F.floor(F.col(AMOUNT) / step) * step).alias("_most"),
        F.explode(F.filter(F.array(*map(F.lit, terms)).cast("array<int>"), lambda t: t <= F.col(TERM))).alias(TERM))
    offers = offers.withColumn("_fixed", F.col("_fixed") + linear_score(moved[TERM]))
    slope = sum(coef / scale for _, coef, _, _, scale in moved[AMOUNT].numeric)
    amounts = [F.col("_most")]
    if slope > 0:
        at_zero = sum(-coef * center / scale for _, coef, _, center, scale in moved[AMOUNT].numeric)
        limit = (F.lit(log(band[0] / (1 - band[0])) - at_zero) - F.col("_fixed")) / slope
        nearest = F.floor(F.greatest(limit, F.lit(0.0)) / step) * step
        amounts = [F.least("_most", nearest + k * step) for k in (1, 0, -1)]

    def pd_at(amount: Column) -> Column:
        return 1 / (1 + F.exp(-(F.col("_fixed") + linear_score(moved[AMOUNT], {AMOUNT: amount}))))

    # the first approved one is the largest; lambdas over arrays would not be compiled
    approved = [F.when((amount >= max(smallest, step)) & (decision(pd_at(amount), *band) == APPROVE), amount.cast("double"))
                for amount in amounts]
    longer = Window.partitionBy("application_id").orderBy(F.desc(TERM)).rowsBetween(Window.unboundedPreceding, -1)
    return (offers.withColumn(AMOUNT, F.coalesce(*approved)).where(f"{AMOUNT} is not null")
            .select("application_id", TERM, AMOUNT, pd_at(F.col(AMOUNT)).alias("pd_default"))
            .withColumn("_longer", F.max(AMOUNT).over(longer))
            .where(f"_longer is null or {AMOUNT} > _longer").drop("_longer"))
