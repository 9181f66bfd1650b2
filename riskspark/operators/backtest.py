"""Models on expanding windows: for each period, one trained on all periods before it.

The windows share their work. What preprocessing needs is counted once per period and added
up. Fitting reads one cached design for all windows: its columns hold each value, whether it is
missing, and every code. A window's own columns, filled, centred and scaled by its own
statistics, are a linear map of those, so one pass over the rows gives the sums of every window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.features import Preprocessing, fit_preprocessings, part_sizes
from riskspark.operators.training import LogisticModel, cached, minimise, weighted_sums
from riskspark.schema import DEFAULT_SPEC, FeatureSpec


@dataclass(frozen=True)
class Window:
    """What is known before a period: training rows by class, and the preprocessing."""

    period: int
    sizes: dict[int, int]
    prep: Preprocessing

    @property
    def n(self) -> int:
        return sum(self.sizes.values())


def expanding_windows(rows: DataFrame, period: str, spec: FeatureSpec = DEFAULT_SPEC,
                      order: Sequence[str] | None = None) -> list[Window]:
    """A window for every period but the first, from rows that are read three times however
    many periods there are. ``period`` holds whole numbers."""
    sizes = part_sizes(rows, period, spec.label)
    before = {p: [earlier for earlier in sizes if earlier < p] for p in sorted(sizes)[1:]}
    preps = fit_preprocessings(rows, period, {p: sum(n.values()) for p, n in sizes.items()}, before, spec, order)
    return [Window(p, dict(sum((sizes[earlier] for earlier in before[p]), Counter())), prep) for p, prep in preps.items()]


class SharedDesign:
    """Columns of which those of every window are a linear map: the intercept, each number (0 if
    missing), whether it is missing, and per categorical feature a missing value and each code.
    Numbers are centred and scaled by the first window, which all others contain."""

    def __init__(self, windows: Sequence[Window]) -> None:
        self.numeric = [(f, mean, scale) for f, _, mean, _, scale in windows[0].prep.numeric]
        self.codes = {f: list(dict.fromkeys([None, *(c for w in windows for c in w.prep.levels[f])]))
                      for f in windows[0].prep.fills}
        names = [("intercept", None), *((f, "value") for f, *_ in self.numeric), *((f, "missing") for f, *_ in self.numeric),
                 *((f, code) for f, codes in self.codes.items() for code in codes)]
        self.place = {name: i for i, name in enumerate(names)}

    def rows(self, rows: DataFrame, period: str, label: str) -> DataFrame:
        numbers = [F.coalesce((F.col(f).cast("double") - center) / scale, F.lit(0.0)) for f, center, scale in self.numeric]
        ones = [F.when(F.col(f).isNull(), self.place[f, "missing"]) for f, *_ in self.numeric]
        for f, codes in self.codes.items():
            known = [F.lit(x) for code in codes if code is not None for x in (code, self.place[f, code])]
            found = F.try_element_at(F.create_map(*known), F.col(f)) if known else F.lit(None).cast("int")
            ones.append(F.when(F.col(f).isNull(), self.place[f, None]).otherwise(found))
        return rows.select(F.array(*numbers).alias("num"), F.array_compact(F.array(*ones)).alias("idx"),
                           F.col(label).cast("double").alias("y"), F.col(period).alias("period"))

    def to_window(self, prep: Preprocessing) -> np.ndarray:
        """The map from the shared columns to the window's."""
        rows = [np.zeros(len(self.place)) for _ in range(1 + len(prep.names()))]
        rows[0][0] = 1.0
        for row, (f, fill, mean, _, scale), (_, center, width) in zip(rows[1:], prep.numeric, self.numeric):
            row[0] = (center - mean) / scale
            row[self.place[f, "value"]] = width / scale
            row[self.place[f, "missing"]] = ((mean if fill is None else fill) - center) / scale
        after = iter(rows[1 + len(prep.numeric):])
        for f, fill in prep.fills.items():
            for code in prep.levels[f]:
                row = next(after)
                row[self.place[f, code]] = 1.0
                row[self.place[f, None]] = float(code == fill)
        return np.array(rows)


def fit_windows(rows: DataFrame, period: str, windows: Sequence[Window], c: float, penalty: str = "l2",
                label: str = DEFAULT_SPEC.label) -> dict[int, LogisticModel]:
    """The model of every window whose rows have both classes, by period; each is the one that
    its rows alone give with balanced class weights."""
    windows = [w for w in windows if len(w.sizes) == 2]
    if not windows:
        return {}
    design = SharedDesign(windows)
    maps = [design.to_window(w.prep) for w in windows]
    weights = [(w.period, w.n / (2 * w.sizes[0]), w.n / (2 * w.sizes[1])) for w in windows]
    data = cached(design.rows(rows, period, label), max(w.n for w in windows))

    def evaluate(betas: list[np.ndarray], live: list[int], curved: list[int]):
        def weigh(columns, candidate):
            end, good, bad = weights[live[candidate]]
            return np.where(columns["y"] == 1, bad, good) * (columns["period"] < end)

        loss, slopes, curves = weighted_sums(data, np.stack([b @ maps[j] for b, j in zip(betas, live)]), weigh, curved)
        return (loss, [maps[j] @ g for g, j in zip(slopes, live)],
                {k: maps[live[k]] @ h @ maps[live[k]].T for k, h in curves.items()})

    try:
        fitted = minimise(evaluate, [(c, penalty, len(m)) for m in maps])
    finally:
        data.unpersist()
    return {w.period: LogisticModel(w.prep, float(b[0]), tuple(map(float, b[1:])), c, penalty)
            for w, b in zip(windows, fitted)}
