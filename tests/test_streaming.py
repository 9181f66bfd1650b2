import os

from pyspark.sql import functions as F

from riskspark.functions.scoring import decision, load_scorecard, pd_column
from riskspark.schema import APPLICATION_SCHEMA
from riskspark.sources import tables
from riskspark.sources.book import latest_versions
from riskspark.sources.book_store import VersionedStore
from riskspark.streaming import feed as S


def split_feed(spark, small, folder, parts=3):
    """Write the feed as several files, each one a later arrival."""
    apps = tables.read_applications(spark, small)
    with_part = apps.withColumn("_p", F.pmod(F.xxhash64("application_id", "version", "received_at"), F.lit(parts)))
    for p in range(parts):
        with_part.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"in/part{p}"))
    return apps


def staged(folder, upto):
    return [os.path.join(folder, f"in/part{p}") for p in range(upto)]


def copy_into(spark, src_dirs, dest):
    for i, d in enumerate(src_dirs):
        target = os.path.join(dest, f"batch{i}")
        if not os.path.exists(target):
            spark.read.parquet(d).coalesce(1).write.parquet(target)


def test_stream_scoring_survives_restart(spark, small, scratch):
    apps = split_feed(spark, small, scratch)
    card = load_scorecard(tables.read_scorecards(spark, small), "sc_base_l2")
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    copy_into(spark, staged(scratch, 2), landing)
    first = S.score_stream_to(spark, S.read_feed(spark, os.path.join(landing, "*")), card, out).count()
    copy_into(spark, staged(scratch, 3), landing)
    got = S.score_stream_to(spark, S.read_feed(spark, os.path.join(landing, "*")), card, out)
    distinct = apps.dropDuplicates(["application_id", "version"])
    want = distinct.select("application_id", "version", "received_at", pd_column(card).alias("pd_default"))
    want = want.withColumn("decision", decision(F.col("pd_default")))
    assert 0 < first < got.count()
    with open(os.path.join(out, "checkpoint/offsets/0"), encoding="utf-8") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert "RocksDB" not in spark.conf.get(S.STATE_STORE)
    assert got.count() == distinct.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_stream_upsert_equals_batch_book(spark, small, scratch):
    apps = split_feed(spark, small, scratch)
    landing = os.path.join(scratch, "landing")
    store = VersionedStore(spark, os.path.join(scratch, "book"), APPLICATION_SCHEMA)
    ck = os.path.join(scratch, "ck")
    copy_into(spark, staged(scratch, 1), landing)
    S.upsert_stream_to(spark, S.read_feed(spark, os.path.join(landing, "*")), store, ck)
    copy_into(spark, staged(scratch, 3), landing)
    book = S.upsert_stream_to(spark, S.read_feed(spark, os.path.join(landing, "*")), store, ck)
    want = latest_versions(apps)
    assert book.count() == want.count()
    assert book.exceptAll(want.select(*book.columns)).count() == 0


def test_replayed_batch_changes_nothing(spark, small, scratch):
    apps = tables.read_applications(spark, small)
    store = VersionedStore(spark, os.path.join(scratch, "book"), APPLICATION_SCHEMA)
    store.merge(apps, {})
    store.merge(apps, {})
    assert store.read().count() == latest_versions(apps).count()


def test_new_checkpoint_adds_to_the_stored_book(spark, small, scratch):
    apps = split_feed(spark, small, scratch, parts=2)
    store = VersionedStore(spark, os.path.join(scratch, "book"), APPLICATION_SCHEMA)
    for part in range(2):
        stream = S.read_feed(spark, os.path.join(scratch, f"in/part{part}"))
        book = S.upsert_stream_to(spark, stream, store, os.path.join(scratch, f"checkpoint{part}"))
    assert book.count() == latest_versions(apps).count()


def test_small_files_share_a_batch(spark, small, scratch):
    apps = split_feed(spark, small, scratch)
    card = load_scorecard(tables.read_scorecards(spark, small), "sc_base_l2")
    out = os.path.join(scratch, "out")
    counts = S.counts_stream_to(spark, S.read_feed(spark, os.path.join(scratch, "in/*")), card, out)
    assert counts.agg(F.sum("n")).first()[0] == apps.select("application_id", "version").distinct().count()
    batches = [n for n in os.listdir(os.path.join(out, "checkpoint/commits")) if n.isdigit()]
    assert len(batches) < 3
