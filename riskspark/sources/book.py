"""The application book: the current version of every application."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.schema import FEATURE_ORDER, LABEL, NUMERIC_FEATURES


def latest_versions(feed: DataFrame, columns: Sequence[str] | None = None,
                    key: str = "application_id", version: str = "version") -> DataFrame:
    """One row per key: the row with the highest version.

    Rows that share key and version are copies, so any of them will do.
    Selecting ``columns`` first lets Parquet skip the rest (such as the long
    free-text notes). The window is partitioned by the application key, which
    holds at most a handful of rows, so no task sees a hot key; Spark inserts
    a per-key limit before the shuffle.
    """
    cols = list(columns) if columns is not None else list(feed.columns)
    keep = list(dict.fromkeys([key, *cols, version]))
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (feed.select(*keep)
                .withColumn("_rn", F.row_number().over(w))
                .where(F.col("_rn") == 1)
                .select(*cols))


def with_label(book: DataFrame, target: str = "target_raw") -> DataFrame:
    """Add ``labelled`` (outcome known) and ``default`` (1 when target is 2)."""
    return (book.withColumn("labelled", F.col(target).isin(1, 2))
                .withColumn(LABEL, F.when(F.col(target) == 2, 1).otherwise(0)))


def training_rows(book: DataFrame, key: str = "application_id") -> DataFrame:
    """Labelled book rows as model input.

    Numeric features become doubles (null stays null), codes stay exactly as
    stored, ``default`` is 1 for target 2 and 0 for target 1; pending rows
    (no outcome yet) and the raw target are dropped.
    """
    cols = [F.col(key)]
    for name in FEATURE_ORDER:
        c = F.col(name).cast("double") if name in NUMERIC_FEATURES else F.col(name)
        cols.append(c.alias(name))
    return (book.where(F.col("target_raw").isin(1, 2))
                .select(*cols, F.when(F.col("target_raw") == 2, 1).otherwise(0).alias(LABEL)))
