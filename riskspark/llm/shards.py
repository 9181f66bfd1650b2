"""Shards that all have the same mixture of sources and the same number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.tables import documents, partitions, ranked

SHARDS = 40


def interleave(rows: DataFrame, shards: int = SHARDS, stratum: str = "source",
               key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place there, gapless from 0) to every row.

    Rows are shuffled by a seeded hash of their key and ranked within their stratum;
    sorting all rows by that rank as a fraction of the stratum's size interleaves the
    strata in proportion, and equal cuts of that order are the shards. Shard sizes
    differ by one row at most, and a stratum's share by about a row. Rows without a
    stratum form one of their own with the empty one. Rows with the same key are
    placed like others, in any order among themselves. No rows: no shards."""
    parts = partitions(rows.sparkSession)
    total = rows.count()
    if not total:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    mixed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) * F.lit(2.0 ** -53)
    placed = rows.withColumns({"_stratum": F.coalesce(F.col(stratum).cast("string"), F.lit("")),
                               "_mixed": mixed})
    placed = placed.withColumn("_range", F.floor(F.col("_mixed") * parts).cast("int"))
    sizes = placed.groupBy("_stratum").agg(F.count("*").alias("_size"))
    placed = ranked(placed, ["_stratum"], "_range", [F.col("_mixed"), F.col(key)], "_rank")
    placed = placed.join(sizes, "_stratum").withColumn(
        "_fraction", (F.col("_rank") + F.col("_mixed")) / F.col("_size"))
    placed = placed.withColumn("_range", F.floor(F.col("_fraction") * parts).cast("int"))
    placed = ranked(placed, [], "_range", [F.col(c) for c in ("_fraction", "_stratum", key)], "_place")
    shard = F.expr(f"(_place * {shards}) div {total}")
    first = F.expr(f"({total} * shard + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_place") - first)
            .drop("_stratum", "_mixed", "_range", "_rank", "_size", "_fraction", "_place"))


def write_shards(rows: DataFrame, path: str, **options: object) -> None:
    """Write every shard as a folder of its own, its rows in the order of their slots."""
    placed = interleave(rows, **options)
    (placed.repartition(partitions(rows.sparkSession), "shard")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size in bytes and checksum."""
    docs = documents(spark, tables_dir)
    text = F.coalesce(docs.text, F.lit(""))
    sized = docs.select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
