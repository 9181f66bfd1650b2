"""The application feed read as a stream, scored, decided and merged.

Each job reads the feed's Parquet files as a file stream with the declared
schema, checkpoints its progress under the session's shared folder and runs
until the files present are consumed (``availableNow``); run again later, it
resumes from the checkpoint and processes only new files. No watermark
drops anything, so late records are always applied.

Exactly-once results come from two places: the file sink's own commit log
(append jobs), and idempotent upserts keyed by (application_id, version)
inside ``foreachBatch`` (book jobs): a micro-batch replayed after a restart
merges to the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.scoring import DEFAULT_BAND, Scorecard, decision, load_scorecard, pd_column
from riskspark.plans.common import BASE_MODEL
from riskspark.plans.ingest import utc_day
from riskspark.schema import APPLICATION_SCHEMA
from riskspark.sources import tables
from riskspark.sources.book_store import VersionedStore
from riskspark.sources.storage import is_file, job_dir

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SCORED_BOOK_SCHEMA = T.StructType([
    T.StructField("application_id", T.LongType()), T.StructField("version", T.IntegerType()),
    T.StructField("pd_default", T.DoubleType()), T.StructField("decision", T.StringType()),
])


def read_feed(spark: SparkSession, path: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The feed as a stream of Parquet files in arrival (file) order. A micro-batch takes files up to
    a size, however many they are: each has costs of its own for every state partition.

    ``path`` is a folder (or glob) that receives feed files; a single file
    is read through its folder with a file-name filter.
    """
    reader = (spark.readStream.schema(APPLICATION_SCHEMA)
                   .option("maxBytesPerTrigger", max_bytes_per_trigger))
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def scored(stream: DataFrame, card: Scorecard, band=DEFAULT_BAND) -> DataFrame:
    s = stream.withColumn("pd_default", pd_column(card))
    return s.withColumn("decision", decision(F.col("pd_default"), *band))


def _run(spark: SparkSession, writer) -> None:
    """Consume what is there. Keys seen are kept on the executors' disks, so memory stays level
    as they grow in number; an older checkpoint goes on with the store that it has."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        q = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def score_stream_to(spark: SparkSession, feed: DataFrame, card: Scorecard, out: str) -> DataFrame:
    """Score each distinct (application_id, version) once; append to a
    Parquet sink whose commit log makes restarts exactly-once."""
    s = scored(feed.dropDuplicates(["application_id", "version"]), card).select(
        "application_id", "version", "received_at", "pd_default", "decision")
    _run(spark, s.writeStream.format("parquet").outputMode("append")
          .option("path", os.path.join(out, "sink"))
          .option("checkpointLocation", os.path.join(out, "checkpoint")))
    return spark.read.schema(s.schema).parquet(os.path.join(out, "sink"))


def upsert_stream_to(spark: SparkSession, feed: DataFrame, store: VersionedStore,
                     checkpoint: str) -> DataFrame:
    """Add every micro-batch to a versioned store. A batch replayed after a
    restart merges again to the same result, and one from a new checkpoint
    adds to the book that is there."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, {"batch_id": batch_id})

    _run(spark, feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return store.read_or_empty()


def counts_stream_to(spark: SparkSession, feed: DataFrame, card: Scorecard, out: str) -> DataFrame:
    """Decisions per UTC submission day, each (application_id, version) once.
    The full, small result table is rewritten at every micro-batch."""
    s = scored(feed.dropDuplicates(["application_id", "version"]), card)
    counts = s.groupBy(utc_day(F.col("submitted_at")).alias("day"), "decision").agg(
        F.count(F.lit(1)).alias("n"))
    path = os.path.join(out, "counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(write)
               .option("checkpointLocation", os.path.join(out, "checkpoint")))
    return spark.read.parquet(path)


def _feed_and_card(spark: SparkSession, tables_dir: str):
    card = load_scorecard(tables.read_scorecards(spark, tables_dir), BASE_MODEL)
    return read_feed(spark, tables.table_path(tables_dir, "credit_applications")), card


def score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows, once per application version, from the streamed feed."""
    feed, card = _feed_and_card(spark, tables_dir)
    return score_stream_to(spark, feed, card, job_dir(spark, "score_stream", tables_dir))


def stream_scored_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A scored book kept at each application's highest version."""
    feed, card = _feed_and_card(spark, tables_dir)
    out = job_dir(spark, "stream_scored_book", tables_dir)
    store = VersionedStore(spark, os.path.join(out, "book"), SCORED_BOOK_SCHEMA)
    return upsert_stream_to(spark, scored(feed, card), store, os.path.join(out, "checkpoint"))


def stream_upsert_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The book kept current from the streamed feed."""
    feed = read_feed(spark, tables.table_path(tables_dir, "credit_applications"))
    out = job_dir(spark, "stream_upsert", tables_dir)
    store = VersionedStore(spark, os.path.join(out, "book"), APPLICATION_SCHEMA)
    return upsert_stream_to(spark, feed, store, os.path.join(out, "checkpoint"))


def stream_decision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions per submission day counted from the streamed feed."""
    feed, card = _feed_and_card(spark, tables_dir)
    return counts_stream_to(spark, feed, card, job_dir(spark, "stream_decision_counts", tables_dir))
