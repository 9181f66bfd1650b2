"""Near-duplicate documents from bottom-k sketches with one hash function.

A document's sketch is the smallest hashes of its five-word shingles. Inverted lists
of retained values bring together documents that may be alike; their union sketches
estimate how alike, and full shingle sets decide. Copies of a set count once.

The lists are keyed by three retained values in a row: two sets with a Jaccard
similarity of 0.75 share such a run among their 48 smallest values except in about one
case in a million, while unrelated documents with a passage in common rarely do. Small
sets use single values from a prefix that is long enough to miss nothing.

Lists chain unrelated documents together, and the more documents there are, the longer the
chains. So in a large cluster of candidates, documents of the same list are joined only if
their sketches say that they may be alike. One task does so for a whole cluster, which takes each
document once; only clusters too large for that are dealt over tasks by their lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.components import connected_components
from riskspark.llm.tables import documents, stored
from riskspark.llm.words import mix, shingle_sets, text_blocks

PERCENT = 75
RETAINED = 48
SKETCH = 64
BLOCK_SHINGLES = 1_000_000  # of one comparing task
BLOCK_SKETCHES = 20_000  # of one task that compares the documents of lists
CHAINED = 1000  # documents of a cluster that is taken apart by sketches first
BROADCAST_ROWS = 1_000_000  # of (id, cluster, blocks), about 40 bytes each


def _keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of the inverted lists that a sorted shingle set is in."""
    size, keys = len(shingles), []
    if RETAINED <= size:
        runs = np.zeros(RETAINED - 2, np.uint64)
        for k in range(3):
            runs = mix(runs + shingles[k:k + len(runs)])
        keys.append(runs)
    if 0 < size and size * PERCENT < 100 * RETAINED:  # may be like a set too small for runs
        keys.append(mix(shingles[:size - -(-size * PERCENT // 100) + 1] + np.uint64(1)))
    return np.concatenate(keys) if keys else shingles[:0]


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, bounds in text_blocks(batch.column("text")):
            sizes, highs, lows, keys = [], [], [], []
            for shingles in shingle_sets(data, bounds):
                sizes.append(len(shingles))
                highs.append(mix(shingles).sum(dtype=np.uint64))
                lows.append(mix(shingles + np.uint64(7)).sum(dtype=np.uint64))
                keys.append(_keys(shingles).view(np.int64))
            yield pa.record_batch(
                [batch.column("doc_id")[first:last], pa.array(sizes, pa.int64()),
                 pa.array(np.array(highs, np.uint64).view(np.int64)),
                 pa.array(np.array(lows, np.uint64).view(np.int64)),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_high", "set_low", "keys"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, bounds in text_blocks(batch.column("text")):
            sets = [s.tobytes() for s in shingle_sets(data, bounds)]
            yield pa.record_batch(
                [*(c[first:last] for c in batch.columns[:-1]), pa.array(sets, pa.binary())],
                [*batch.schema.names[:-1], "shingles"])


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketches of documents, and which of their cluster's ``parts`` hold their lists."""
    for batch in batches:
        for first, last, data, bounds in text_blocks(batch.column("text")):
            ids, clusters, parts = (batch.column(c)[first:last] for c in ("doc_id", "cluster", "parts"))
            sizes, sketches, places = [], [], []
            for shingles, n in zip(shingle_sets(data, bounds), parts.to_pylist()):
                sizes.append(len(shingles))
                sketches.append(shingles[:SKETCH].tobytes())
                places.append(np.unique(_keys(shingles) % np.uint64(n)).astype(np.int32))
            yield pa.record_batch(
                [ids, clusters, parts, pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()),
                 pa.array(places, pa.list_(pa.int32()))],
                ["doc_id", "cluster", "parts", "n_shingles", "sketch", "places"])


def _listed_together(keys: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function that gives, for a set, those without a component that share one of these ``keys``
    with it, in order. Lists forget sets that have a component, so large groups are not gone through again."""
    owners = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    _, lists, sizes = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    shared = sizes[lists] > 1
    owners, lists = owners[shared], (np.cumsum(sizes > 1) - 1)[lists[shared]]
    members = np.split(owners[np.argsort(lists, kind="stable")], np.cumsum(sizes[sizes > 1])[:-1])
    lists_of = np.split(lists, np.searchsorted(owners, np.arange(1, len(keys))))

    def together(number: int, component: np.ndarray) -> np.ndarray:
        found = [owners[:0]]
        for k in lists_of[number].tolist():
            members[k] = members[k][component[members[k]] < 0]
            found.append(members[k])
        return np.unique(np.concatenate(found))

    return together


def _components(sizes: np.ndarray, sketches: np.ndarray, top: int, linked: Callable | None = None,
                together: Callable | None = None) -> np.ndarray:
    """For sets in the order of their sizes: a set of each one's component, where two are linked
    if their sketches, filled up with ``top``, say that they may be alike, and ``linked``
    confirms it. Each component is searched from set to set; only sets not reached yet are compared,
    and of these only what ``together`` gives."""
    last = np.where(sizes > SKETCH, sketches[:, -1], top)
    marked = np.zeros(top + 1, bool)
    component = np.full(len(sizes), -1)
    open_ = np.arange(len(sizes))
    while len(open_):
        root, queue = open_[0], [open_[0]]
        component[root] = root
        open_ = open_[1:]
        while queue and len(open_):
            pivot = queue.pop()
            own = sketches[pivot, :sizes[pivot]]
            others = together(pivot, component) if together else open_
            others = others[slice(np.searchsorted(sizes[others], sizes[pivot] * PERCENT / 100),
                                  np.searchsorted(sizes[others], sizes[pivot] * 100 / PERCENT, side="right"))]
            if not len(others):
                continue
            marked[own] = True
            # the union's sketch ends where the shorter of the two sketches does
            limit = np.minimum(last[others], last[pivot])
            theirs = sketches[others]
            within = (theirs <= limit[:, None]) & (theirs < top)
            common = (marked[theirs] & within).sum(1)
            marked[own] = False
            union = np.searchsorted(own, limit, side="right") + within.sum(1) - common
            others = others[common >= union * PERCENT / 100 - 2.2 * np.sqrt(union)]
            if linked and len(others):
                others = linked(pivot, others)
            if len(others):
                component[others] = root
                queue.extend(others.tolist())
                open_ = open_[component[open_] < 0]
    return component


def _first_members(component: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The first set of each one's component, before the sets were brought into ``order``."""
    first = np.full(len(order), len(order))
    np.minimum.at(first, component, order)
    result = np.empty(len(order), np.int64)
    result[order] = first[component]
    return result


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For sorted shingle sets: the first set of each one's component, where two sets
    are linked if their Jaccard similarity is 0.75 or more."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.cumsum(sizes)
    values, ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    sketches = np.full((len(sets), SKETCH), len(values))  # value ranks keep the hashes' order
    for row, (end, size) in enumerate(zip(ends.tolist(), sizes.tolist())):
        sketches[row, :size] = ids[end - size:end][:SKETCH]
    marked = np.zeros(len(values), bool)

    def linked(pivot: int, others: np.ndarray) -> np.ndarray:
        own = ids[ends[pivot] - sizes[pivot]:ends[pivot]]
        marked[own] = True
        lengths = sizes[others]
        begins = np.cumsum(lengths) - lengths
        at = np.repeat(ends[others] - lengths - begins, lengths) + np.arange(lengths.sum())
        common = np.add.reduceat(marked[ids[at]].astype(np.int64), begins)
        marked[own] = False
        return others[100 * common >= PERCENT * (lengths + sizes[pivot] - common)]

    return _first_members(_components(sizes, sketches, len(values), linked), order)


def link_sketches(sizes: np.ndarray, sketches: list[np.ndarray], keys: list[np.ndarray]) -> np.ndarray:
    """For the smallest values of sets of these sizes: the first set of each one's component,
    where two sets are linked if they share a key and may be alike."""
    order = np.argsort(sizes, kind="stable")
    values, ids = np.unique(np.concatenate([sketches[i] for i in order]), return_inverse=True)
    filled = np.full((len(order), SKETCH), len(values))
    filled[np.arange(SKETCH) < np.minimum(sizes[order], SKETCH)[:, None]] = ids
    together = _listed_together([keys[i] for i in order])
    return _first_members(_components(sizes[order], filled, len(values), together=together), order)


def _linked(group: pa.Table) -> pa.Table:
    group = group.combine_chunks().sort_by("doc_id")
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")]
    doc_ids = group.column("doc_id").to_numpy()
    roots = doc_ids[link_sets(sets)]
    return pa.table({"a": doc_ids[roots != doc_ids], "b": roots[roots != doc_ids]})


def _maybe_linked(group: pa.Table) -> pa.Table:
    group = group.combine_chunks()
    sketches = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("sketch")]
    doc_ids = group.column("doc_id").to_numpy()
    parts, part = (np.uint64(group.column(c)[0].as_py()) for c in ("parts", "part"))
    keys = [k[k % parts == part] for k in map(_keys, sketches)]  # a sketch has all values that keys are made of
    roots = doc_ids[link_sketches(group.column("n_shingles").to_numpy(), sketches, keys)]
    return pa.table({"a": doc_ids[roots != doc_ids], "b": roots[roots != doc_ids]})


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Rows dealt over their group's ``blocks``, once for each pair of blocks ``low`` and ``high``."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))))
    return (rows.withColumn("block", block).withColumn("other", other)
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "block", "other"))


def _clusters(links: DataFrame) -> DataFrame:
    """(doc_id, cluster) of all documents with a link."""
    found = connected_components(links)
    return found.union(found.select("component", "component").distinct()).toDF("doc_id", "cluster")


def _taken_apart(docs: DataFrame, chained: DataFrame) -> DataFrame:
    """The clusters that remain of ``chained`` ones, given with their sizes ``n``, if documents of
    the same list are joined only where their sketches say that they may be alike."""
    parts = F.when(F.col("n") <= BLOCK_SKETCHES, 1).otherwise(F.ceil(RETAINED * F.col("n") / BLOCK_SKETCHES))
    rows = docs.join(chained.withColumn("parts", parts.cast("int")), "doc_id").select("doc_id", "cluster", "parts", "text")
    sketches = stored(rows.mapInArrow(
        _dealt, "doc_id long, cluster long, parts int, n_shingles long, sketch binary, places array<int>"), "sketches")
    dealt = sketches.withColumn("part", F.explode("places")).drop("places")
    sizes = dealt.groupBy("cluster", "part").agg(F.ceil(F.count("*") / BLOCK_SKETCHES).cast("int").alias("blocks"))
    return _clusters(_in_blocks(dealt.join(F.broadcast(sizes), ["cluster", "part"]))
                     .groupBy("cluster", "part", "low", "high").applyInArrow(_maybe_linked, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles (the size of its set), component_id (the smallest
    doc_id reachable over links, its own included) and kept (whether that is its own).

    Null, empty and white-space texts have no shingles and link with nothing. Ids are
    unique; rows without one come back unlinked, and kept. A cluster of candidates
    too large for one task is compared block by block."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(
        _sketched, "doc_id long, n_shingles long, set_high long, set_low long, keys array<long>"),
        "sketches")
    copies = ["set_high", "set_low"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy(*copies).agg(F.min("doc_id").alias("first_id"))
    alone = filled.join(first, [*copies]).where("doc_id = first_id")
    lists = alone.select("doc_id", F.explode("keys").alias("key"))
    heads = (lists.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n"))
             .where("n > 1"))
    candidates = lists.join(heads, "key").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    clusters = _clusters(candidates)
    large = clusters.groupBy("cluster").agg(F.count("*").alias("n")).where(F.col("n") > CHAINED)
    chained = stored(clusters.join(large, "cluster"), "chained")
    if not chained.isEmpty():
        clusters = clusters.join(chained, "doc_id", "left_anti").union(_taken_apart(docs, chained))

    members = clusters.join(sketches.select("doc_id", "n_shingles"), "doc_id")
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = stored(members.join(sizes, "cluster").select(
        F.col("doc_id").alias("member"), "cluster", "blocks"), "members")
    small = F.broadcast(members) if members.count() <= BROADCAST_ROWS else members
    sets = docs.join(small, docs.doc_id == small.member).select("doc_id", "cluster", "blocks", "text")
    sets = sets.mapInArrow(_shingled, "doc_id long, cluster long, blocks int, shingles binary")
    links = _in_blocks(sets).groupBy("cluster", "low", "high").applyInArrow(_linked, "a long, b long")
    found = connected_components(links).withColumnRenamed("node", "first_id")

    classes = first.join(found, "first_id", "left").select(
        *copies, F.coalesce("component", "first_id").alias("found"))
    component = F.when(F.col("n_shingles") > 0, F.col("found"))
    return (sketches.drop("keys").join(classes, copies, "left")
            .withColumn("component_id", F.coalesce(component, F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The same rows and columns with one document left of each component."""
    found = stored(near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_copy")), "copies")
    few = F.broadcast(found) if found.count() <= BROADCAST_ROWS else found
    return docs.join(few, docs.doc_id == found["_copy"], "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(documents(spark, tables_dir))
