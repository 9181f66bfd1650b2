import json
import os

import pytest
from pyspark.sql import functions as F

from riskspark.operators import profile as R
from riskspark.plans import ingest
from riskspark.schema import APPLICATION_SCHEMA, CATEGORICAL_FEATURES
from riskspark.sources import commits as commits_module
from riskspark.sources import tables
from riskspark.sources.book import latest_versions
from riskspark.sources.book_store import VersionedStore
from riskspark.sources.storage import names_in, read_text


def test_latest_versions_keeps_highest_version(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, "c"), (3, 3, "d"), (3, 1, "e")]
    df = spark.createDataFrame(rows, "application_id bigint, version int, note string")
    got = sorted((r["application_id"], r["version"], r["note"]) for r in latest_versions(df).collect())
    assert got == [(1, 2, "b"), (2, 1, "c"), (3, 3, "d")]


def test_daily_upsert_resumes_and_equals_the_book(spark, small, scratch):
    feed = tables.read_applications(spark, small)
    store = VersionedStore(spark, os.path.join(scratch, "book"), APPLICATION_SCHEMA)
    days = feed.select(ingest.utc_day(F.col("received_at")).alias("d")).distinct().orderBy("d").collect()
    cut = days[len(days) // 2][0]
    early = feed.where(ingest.utc_day(F.col("received_at")) <= F.lit(cut))
    ingest.upsert_daily(early, store)
    assert store.last_commit()["last_day"] == cut.isoformat()
    book = ingest.upsert_daily(feed, store)
    again = ingest.upsert_daily(feed, store)
    want = latest_versions(feed)
    assert book.count() == want.count() == again.count()
    assert book.exceptAll(want.select(*book.columns)).count() == 0


def commits(store):
    return [json.loads(read_text(store.spark, os.path.join(store.log.folder, name)))
            for name in sorted(names_in(store.spark, store.log.folder)) if name.endswith(".json")]


def test_every_day_is_a_commit_that_writes_its_own_rows_only(spark, small, scratch):
    feed = tables.read_applications(spark, small).where("received_at < timestamp'2024-03-01'")
    store = VersionedStore(spark, os.path.join(scratch, "book"), APPLICATION_SCHEMA)
    ingest.upsert_daily(feed, store)
    rows = {str(r[0]): r[1] for r in feed.groupBy(ingest.utc_day(F.col("received_at"))).count().collect()}
    state, days = {"rows": {}, "batches": []}, []
    for commit in commits(store):
        if commit["batches"]:
            new, = set(commit["rows"]) - set(state["rows"])
            path, = set(commit["batches"]) - set(state["batches"])
            assert spark.read.parquet(os.path.join(store.root, path)).count() == rows[new]
            days.append(new)
        state = commit
    assert days == sorted(rows)


@pytest.mark.parametrize("stop", [1, 5, 9])
def test_a_stopped_run_leaves_whole_days(spark, small, scratch, monkeypatch, stop):
    feed = tables.read_applications(spark, small).where("received_at < timestamp'2024-03-01'")
    store = VersionedStore(spark, os.path.join(scratch, "book"), APPLICATION_SCHEMA)
    plain, calls = commits_module.rename, []

    def failing(*args):
        calls.append(args)
        if len(calls) == stop:
            raise OSError("stopped for the test")
        plain(*args)

    monkeypatch.setattr(commits_module, "rename", failing)
    with pytest.raises(OSError, match="stopped"):
        ingest.upsert_daily(feed, store)
    monkeypatch.undo()
    done = store.last_commit()
    if done:
        so_far = latest_versions(feed.where(ingest.utc_day(F.col("received_at")) <= F.lit(done["last_day"]).cast("date")))
        assert store.read().exceptAll(so_far).count() == 0 and store.read().count() == so_far.count()
    assert len(done["rows"] if done else []) == stop - 1
    assert ingest.upsert_daily(feed, store).exceptAll(latest_versions(feed)).count() == 0


def test_rewriting_grows_with_what_was_added(spark, scratch):
    store = VersionedStore(spark, os.path.join(scratch, "book"), APPLICATION_SCHEMA)
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in APPLICATION_SCHEMA.fields[2:]]
    for batch in range(12):
        rows = spark.range(batch * 500, batch * 500 + 600, 1, 1).select(F.col("id").alias("application_id"), F.lit(batch).alias("version"), *blank)
        store.merge(rows, {})
    bases = {c["base"]: c["base_bytes"] for c in commits(store) if c["base"]}
    assert 2 <= len(bases) <= 5 and store.read().count() == 11 * 500 + 600
    assert store.read().where("version = 3").count() == 500


def test_bad_codes_compare_exactly(spark, small):
    defined = {}
    for r in tables.read_code_book(spark, small).collect():
        defined.setdefault(r["feature"], set()).add(r["code"])
    flags = ingest.bad_code_flags({f: sorted(v) for f, v in defined.items()})
    apps = tables.read_applications(spark, small)
    got = apps.select("application_id", "version", *[F.when(f, 1).otherwise(0).alias(c)
                                                     for f, c in zip(flags, CATEGORICAL_FEATURES)]).toPandas()
    pdf = apps.select("application_id", "version", *CATEGORICAL_FEATURES).toPandas()
    for c in CATEGORICAL_FEATURES:
        want = pdf[c].map(lambda v, c=c: int(v is not None and v not in defined.get(c, set())))
        assert (got[c].to_numpy() == want.to_numpy()).all(), c


def test_decode_and_validate_against_pandas(spark):
    # Made-up book rows with a misspelt code, a code filed under another
    # feature and values outside the reference range.
    book = spark.createDataFrame(
        [(1, "A11", 30.0), (2, "a11", 5.0), (3, "A40", None), (4, None, 99.0)],
        "application_id bigint, checking_status string, age double")
    code_book = spark.createDataFrame(
        [("A11", "checking_status", "overdrawn"), ("A40", "purpose", "car")],
        "code string, feature string, meaning string")
    shown = {r["application_id"]: r["display"] for r in
             R.decode_categories(book, code_book, ["checking_status"]).collect()}
    assert shown == {1: "overdrawn - A11", 2: "a11", 3: "A40"}
    ref = spark.createDataFrame([("A11", 19.0), ("A40", 75.0)], "checking_status string, age double")
    bad = {(r["application_id"], r["feature"]): r["reason"] for r in
           R.validate_applications(book, ref, ["age"], ["checking_status"]).collect()}
    assert bad == {(2, "checking_status"): "unknown_code", (2, "age"): "below_min",
                   (4, "age"): "above_max"}


def test_rows_delivered_later_for_a_merged_day_are_added(spark, small, scratch):
    feed = tables.read_applications(spark, small)
    store = VersionedStore(spark, os.path.join(scratch, "late"), APPLICATION_SCHEMA)
    ingest.upsert_daily(feed.where("application_id % 2 = 0"), store)
    book = ingest.upsert_daily(feed, store)
    assert book.count() == latest_versions(feed).count()
