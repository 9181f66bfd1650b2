"""A stored scorecard turned into one column expression.

A model is a small table of terms (intercept, one numeric term per numeric
feature with its fill value, centre and scale, one level term per code, one
fill term per categorical feature). Scoring needs no join and no shuffle:
the terms are read once (their number is bounded and checked) and become a
single expression that Spark compiles into the scan's generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TERMS = 100_000

APPROVE, REVIEW, DECLINE = "Approve", "Manual Review", "Decline"
DEFAULT_BAND = (0.20, 0.35)


@dataclass(frozen=True)
class Scorecard:
    model_id: str
    intercept: float = 0.0
    # (feature, coef, fill_value, center, scale)
    numeric: tuple = ()
    # feature -> fill code
    fills: dict = field(default_factory=dict)
    # feature -> tuple of (level, coef)
    levels: dict = field(default_factory=dict)
    n_terms: int = 0


def _num(v):
    return None if v is None or v != v else float(v)


def scorecard_from_rows(model_id: str, rows) -> Scorecard:
    """Build a scorecard from its term rows. A term that cannot contribute
    (no feature, no coefficient, or no usable centre and scale) adds 0."""
    intercept = 0.0
    numeric, fills, levels = [], {}, {}
    for r in sorted(rows, key=lambda r: r["term_id"] if r["term_id"] is not None else 0):
        kind, feat, coef = r["kind"], r["feature"], _num(r["coef"])
        if kind == "intercept":
            intercept += coef or 0.0
        elif kind == "numeric":
            center, scale = _num(r["center"]), _num(r["scale"])
            if feat is None or not coef or center is None or not scale:
                continue
            numeric.append((feat, coef, _num(r["fill_value"]), center, scale))
        elif kind == "fill" and feat is not None:
            fills[feat] = r["level"]
        elif kind == "level" and feat is not None and r["level"] is not None and coef:
            levels.setdefault(feat, []).append((r["level"], coef))
    for feat, lv in levels.items():
        names = [lvl for lvl, _ in lv]
        if len(names) != len(set(names)):
            raise ValueError(f"model {model_id}: repeated level term for {feat}")
    return Scorecard(model_id, intercept, tuple(numeric), fills,
                     {k: tuple(v) for k, v in levels.items()}, len(rows))


def load_scorecards(terms: DataFrame, model_ids=None) -> dict[str, Scorecard]:
    """Read model terms to the driver (checked to be model-sized)."""
    if model_ids is not None:
        terms = terms.where(F.col("model_id").isin(list(model_ids)))
    rows = terms.limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"more than {MAX_TERMS} model terms; not a scorecard table")
    by_model: dict[str, list] = {}
    for r in rows:
        by_model.setdefault(r["model_id"], []).append(r.asDict())
    if model_ids is not None:
        missing = [m for m in model_ids if m not in by_model]
        if missing:
            raise KeyError(f"no such model: {missing}")
    return {m: scorecard_from_rows(m, rs) for m, rs in by_model.items()}


def load_scorecard(terms: DataFrame, model_id: str) -> Scorecard:
    return load_scorecards(terms, [model_id])[model_id]


def linear_score(card: Scorecard, overrides: dict | None = None) -> Column:
    """z = intercept + numeric terms + the level coefficient of each code.

    A numeric value is taken as double, or the fill value when null, then
    centred and scaled. A null code takes the model's fill code; a code with
    no level term (misspelt or unseen) adds 0. Codes compare exactly.
    ``overrides`` maps a feature to a Column used in place of the stored one.
    """
    overrides = overrides or {}
    z = F.lit(float(card.intercept))
    for feat, coef, fill, center, scale in card.numeric:
        x = overrides.get(feat, F.col(feat)).cast("double")
        if fill is not None:
            x = F.coalesce(x, F.lit(float(fill)))
        z = z + F.lit(coef) * ((x - F.lit(center)) / F.lit(scale))
    for feat, fill in card.fills.items():
        lv = card.levels.get(feat, ())
        if not lv:
            continue
        code = overrides.get(feat, F.col(feat))
        if fill is not None:
            code = F.coalesce(code, F.lit(fill))
        lookup = F.create_map(*[x for level, coef in lv for x in (F.lit(level), F.lit(coef))])
        z = z + F.coalesce(F.try_element_at(lookup, code), F.lit(0.0))
    return z


def pd_column(card: Scorecard, overrides: dict | None = None) -> Column:
    """Probability of default, 1 / (1 + exp(-z))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(card, overrides)))


def score(df: DataFrame, card: Scorecard, output: str = "pd_default") -> DataFrame:
    return df.withColumn(output, pd_column(card))


def decision(pd: Column, low: float = DEFAULT_BAND[0], high: float = DEFAULT_BAND[1]) -> Column:
    """Approve below ``low``, Manual Review below ``high``, else Decline.

    A score on a bound takes the stricter class; null or NaN gives null.
    """
    return (F.when(pd.isNull() | F.isnan(pd), F.lit(None).cast("string"))
             .when(pd < F.lit(float(low)), APPROVE)
             .when(pd < F.lit(float(high)), REVIEW)
             .otherwise(DECLINE))


def predicted_class(pd: Column, threshold: float) -> Column:
    """1 when PD is at least the threshold, else 0; null for a null or NaN PD."""
    return (F.when(pd.isNull() | F.isnan(pd), F.lit(None).cast("int"))
             .when(pd >= F.lit(float(threshold)), 1).otherwise(0))
