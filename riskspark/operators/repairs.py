"""Repair of misspelt codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.schema import CATEGORICAL_FEATURES


def plain(code: Column) -> Column:
    """A code without case and outer white space, no-break spaces included."""
    return F.lower(F.regexp_replace(code, r"(?U)^\s+|\s+$", ""))


def misspelt_codes(code_book: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES) -> Column:
    """A row's misspelt codes as an array of (feature, code, repaired). A code is misspelt when the
    code book doesn't define exactly it for its feature. ``repaired`` is the one defined code that
    equals it but for case and outer white space, null where there is none or more than one.
    The code book is a small table and becomes part of the expression."""
    forms = code_book.where("code is not null").groupBy("feature", plain(F.col("code")).alias("form")).agg(
        F.collect_set("code").alias("codes")).collect()
    found = []
    for feature in features:
        own = {r["form"]: r["codes"] for r in forms if r["feature"] == feature}
        single = [F.lit(x) for form, codes in own.items() if len(codes) == 1 for x in (form, codes[0])]
        repaired = F.try_element_at(F.create_map(*single), plain(F.col(feature))) if single else F.lit(None)
        misspelt = F.col(feature).isNotNull() & ~F.col(feature).isin([c for codes in own.values() for c in codes])
        found.append(F.when(misspelt, F.struct(F.lit(feature).alias("feature"), F.col(feature).alias("code"),
                                               repaired.cast("string").alias("repaired"))))
    return F.array_compact(F.array(*found))


def repaired_code(feature: str, misspelt: str) -> Column:
    """The feature's code after the repairs in the column ``misspelt``."""
    own = F.filter(misspelt, lambda m: m["feature"] == feature)
    return F.coalesce(F.get(own, F.lit(0))["repaired"], F.col(feature))
