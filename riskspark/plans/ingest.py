"""Ingest the application feed into the book.

``ingest_applications`` rebuilds the book from the whole feed in one job.
``upsert_application_book`` merges the feed in daily batches (by the UTC
date of ``received_at``) into a stored book. The merge keeps, per
application, the row with the highest version; since rows that share key
and version are copies, the merge is associative, commutative and
idempotent, so a replayed or resumed batch can never change the result
(see ``sources.book_store``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.schema import APPLICATION_SCHEMA, CATEGORICAL_FEATURES
from riskspark.sources import tables
from riskspark.sources.book import latest_versions
from riskspark.sources.book_store import VersionedStore
from riskspark.sources.storage import job_dir, run_dir

MAX_CODES = 100_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def code_sets(code_book: DataFrame) -> dict[str, list[str]]:
    """Defined codes per feature (a small dimension table, size-checked)."""
    rows = code_book.select("feature", "code").limit(MAX_CODES + 1).collect()
    if len(rows) > MAX_CODES:
        raise ValueError("code book larger than expected for a dimension table")
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["feature"], []).append(r["code"])
    return out


def bad_code_flags(codes: dict[str, list[str]], features=CATEGORICAL_FEATURES) -> list[Column]:
    """Per feature: true when a non-null code is not defined for it (exact)."""
    flags = []
    for f in features:
        defined = codes.get(f, [])
        bad = F.col(f).isNotNull() & (~F.col(f).isin(defined) if defined else F.lit(True))
        flags.append(bad)
    return flags


def ingest_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the feed strictly, keep each application's highest version, count
    undefined codes, write the book and a quarantine of rows with bad codes."""
    out = run_dir(spark, "ingest", tables_dir)
    feed = tables.read_applications(spark, tables_dir)
    flags = bad_code_flags(code_sets(tables.read_code_book(spark, tables_dir)))
    bad_count = sum((F.when(f, 1).otherwise(0) for f in flags), F.lit(0)).cast("int")
    book = latest_versions(feed).withColumn("bad_codes", bad_count)
    book_path = os.path.join(out, "book")
    book.write.mode("overwrite").parquet(book_path)
    stored = spark.read.parquet(book_path)
    names = F.array_compact(F.array(*[F.when(f, F.lit(c)) for f, c in zip(flags, CATEGORICAL_FEATURES)]))
    (stored.where(F.col("bad_codes") > 0).withColumn("bad_columns", names)
           .write.mode("overwrite").parquet(os.path.join(out, "quarantine")))
    return stored


def upsert_daily(feed: DataFrame, store: VersionedStore) -> DataFrame:
    """Apply the feed's daily batches in date order, one commit each. A commit records how many
    rows of every day are merged, so a restart goes on with the days that are new or have had
    rows delivered since."""
    day = F.coalesce(utc_day(F.col("received_at")).cast("string"), F.lit("undated"))
    rows = {r.day: r["count"] for r in feed.groupBy(day.alias("day")).count().collect()}
    merged = (store.last_commit() or {}).get("rows", {})
    infos = {}
    for name in sorted(d for d in rows if merged.get(d) != rows[d]):
        merged = merged | {name: rows[name]}
        infos[name] = {"last_day": max(merged), "rows": merged}
    batches = feed.withColumn("day", day)
    store.merge_each(batches if len(infos) == len(rows) else batches.where(F.col("day").isin(list(infos))), "day", infos)
    return store.read_or_empty()


def upsert_application_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored book after merging every daily batch of the feed."""
    store = VersionedStore(spark, os.path.join(job_dir(spark, "upsert_book", tables_dir), "book"),
                           APPLICATION_SCHEMA)
    return upsert_daily(tables.read_applications(spark, tables_dir), store)
