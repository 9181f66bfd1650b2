"""Helpers that the corpus operators share: stored intermediate tables and ranks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.sources.storage import shared_dir

BROADCAST_ROWS = 500_000  # of narrow tables, about 50 MB
SPREAD = 16


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, in the folder that all executors share."""
    return os.path.join(shared_dir(spark), "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written once and read back: later steps neither compute it again
    nor depend on the executors that made it."""
    spark = table.sparkSession
    path = new_folder(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def joined_facts(rows: DataFrame, facts: DataFrame, keys: str | list[str], dealt_by: str | list[str]) -> DataFrame:
    """Rows with the facts about their key, null where there are none. ``facts`` has each key
    once, while most rows may share one. Few facts go to all executors. Of more, those about
    hot keys go to ``SPREAD`` places each, over which ``dealt_by`` deals a hot key's rows."""
    keys, dealt_by = ([c] if isinstance(c, str) else c for c in (keys, dealt_by))
    facts = stored(facts, "facts")
    if facts.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(facts), keys, "left")
    sizes = stored(rows.groupBy(*keys).agg(F.count("*").alias("_n")), "sizes")
    share = (sizes.agg(F.sum("_n")).first()[0] or 0) / (4 * partitions(rows.sparkSession))
    hot = F.broadcast(sizes.where(F.col("_n") > share).withColumn("_n", F.lit(SPREAD)))  # 4 a partition at most
    place = F.pmod(F.xxhash64(*dealt_by), F.coalesce("_n", F.lit(1))).cast("int")
    places = F.explode(F.sequence(F.lit(0), F.coalesce("_n", F.lit(1)) - 1))
    return (rows.join(hot, keys, "left").withColumn("_place", place).drop("_n")
            .join(facts.join(hot, keys, "left").withColumn("_place", places).drop("_n"), [*keys, "_place"], "left")
            .drop("_place"))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_range(table: DataFrame, column: str, parts: int | None = None) -> Column:
    """The number of the range that a row's id falls in. Ranges follow the ids'
    order and hold about equally many rows; null ids are in the first."""
    parts = parts or partitions(table.sparkSession)
    cuts = table.approxQuantile(column, [i / parts for i in range(1, parts)], 0.1 / parts)
    if not cuts:
        return F.lit(0)
    later = F.filter(F.array(*map(F.lit, sorted(set(cuts)))),
                     lambda cut: F.col(column).cast("double") >= cut)
    return F.size(later)


def ranked(table: DataFrame, groups: list[str], bucket: str, order: list[Column],
           name: str) -> DataFrame:
    """Add a gapless 0-based rank within each group, in the order of ``bucket`` and
    then ``order``. Only the rows of one bucket are sorted together, so a group of
    any size spreads over the tasks; the buckets' sizes are summed up apart. Group
    and bucket columns hold no nulls."""
    keys = [*groups, bucket]
    earlier = (Window.partitionBy(*groups or [F.lit(0)]).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    sizes = (table.groupBy(*keys).agg(F.count("*").alias("_rows"))
             .select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (table.withColumn(name, within.cast("long")).join(sizes, keys)
            .withColumn(name, F.col(name) + F.col("_before")).drop("_before"))
