"""Quality classifier by Bradley-Terry ranking.

Every labelled good document is paired with every bad one; logistic loss on the
differences of their features gives a score that ranks documents. The pairs are never made:
their sums follow from the sums of each class in narrow ranges of scores. The score quantile
at the share of bad documents is the threshold, and scores are moved so that it lies at
``THRESHOLD``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.tables import documents
from riskspark.llm.words import WHITE, mix, span_hashes, text_blocks, word_bounds
from riskspark.operators.cumulative import order_statistics

THRESHOLD = 0.3
PENALTY = 1e-3
WIDTH = 0.25  # of a range of scores, whose documents count with their mean score
RANGES = 81  # around the mean score; the outermost are open

_CLASSES = [np.isin(np.arange(256), list(members)) for members in (
    range(65, 91), range(97, 123), range(48, 58), b"#*$%&|<>", b"!?", b".,;:", b"\n", range(128, 256))]


def features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of figures per text: shares of character classes, word lengths, and how much
    is said twice. A text without words has zeros."""
    count = len(bounds) - 1
    starts, ends = word_bounds(data, bounds)
    text_of = np.searchsorted(bounds, starts, side="right") - 1
    words = span_hashes(data, starts, ends, between=WHITE)
    n_words = np.bincount(text_of, minlength=count)
    some = np.maximum(n_words, 1)
    length = np.bincount(text_of, ends - starts, count)
    columns = [np.diff(np.append(0, np.cumsum(of))[bounds]) / np.maximum(length, 1)
               for of in (members[data] for members in _CLASSES)]
    for size in (1, 3):
        windows = words[:len(words) - size + 1].copy()
        for k in range(1, size):
            windows = mix(windows) + words[k:k + len(windows)]
        of = text_of[:len(windows)]
        inside = of == text_of[size - 1:]
        keys = mix(windows[inside] ^ mix(of[inside].astype(np.uint64) + np.uint64(1)))
        first = np.unique(keys, return_index=True)[1]
        distinct = np.bincount(of[inside][first], minlength=count)
        total = np.maximum(np.bincount(of[inside], minlength=count), 1)
        columns.append(np.where(distinct > 0, 1 - distinct / total, 0))
    columns += [length / some / 10, np.bincount(text_of, ends - starts == 1, count) / some,
                np.log1p(n_words) / 10]
    return np.stack(columns, axis=1)


@dataclass
class Ranking:
    """Feature weights, and the score that divides good from bad."""

    weights: np.ndarray
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher for better texts; ``THRESHOLD`` at the dividing score."""
        moved = rows @ self.weights - self.threshold + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(moved, -500, 500)))


def _total(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of what ``measure`` makes of each batch of labels and features, added up in the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += measure(batch.column("quality").to_numpy() == 1,
                                 batch.column("row").flatten().to_numpy().reshape(batch.num_rows, -1))
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["part"])

    return rows.mapInArrow(run, "part binary").rdd.map(lambda r: np.frombuffer(bytes(r["part"]))).treeAggregate(
        np.zeros(size), lambda a, b: a + b, lambda a, b: a + b)


def fit_ranking(rows: DataFrame) -> Ranking:
    """Learn from all rows of ``quality`` (1 or 0) and features (``row``). Without both labels
    nothing can be ranked: every text then scores the threshold."""
    width = len(_CLASSES) + 5
    sums = _total(rows, lambda good, x: np.concatenate([[good.sum(), (~good).sum()], x.sum(0), (x * x).sum(0)]), 2 + 2 * width)
    n_good, n_bad = int(sums[0]), int(sums[1])
    if not n_good or not n_bad:
        return Ranking(np.zeros(width), 0.0)
    mean, square = sums[2:].reshape(2, width) / (n_good + n_bad)
    spread = np.sqrt(np.where(square - mean * mean > 1e-12 * square, square - mean * mean, 1.0))
    weights = np.zeros(width)
    for _ in range(30):  # Newton steps
        def by_score(good: np.ndarray, x: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            x = (x - mean) / spread
            place = np.clip(np.rint(x @ weights / WIDTH), -(RANGES // 2), RANGES // 2).astype(int) + RANGES // 2 + RANGES * good
            columns = np.column_stack([np.ones(len(x)), x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)])
            return np.concatenate([np.bincount(place, column, 2 * RANGES) for column in columns.T])

        found = _total(rows, by_score, 2 * RANGES * (1 + width + width * width)).reshape(-1, 2, RANGES)
        (n_b, n_g), (x_b, x_g) = found[0], found[1:1 + width].transpose(1, 2, 0)
        squares_b, squares_g = found[1 + width:].transpose(1, 2, 0)
        score_b, score_g = (x @ weights / np.maximum(n, 1) for x, n in ((x_b, n_b), (x_g, n_g)))
        lost = 1 / (1 + np.exp(np.clip(score_g[:, None] - score_b, -500, 500)))
        bent, pairs = lost * (1 - lost), n_good * n_bad
        slope = (x_g.T @ (lost @ n_b) - x_b.T @ (n_g @ lost)) / pairs - PENALTY * weights
        across = x_g.T @ bent @ x_b
        bend = (((bent @ n_b) @ squares_g + (n_g @ bent) @ squares_b).reshape(width, width) - across - across.T) / pairs
        step = np.linalg.solve(bend + PENALTY * np.eye(width), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    weights = weights / spread

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("row").flatten().to_numpy().reshape(batch.num_rows, len(weights))
            yield pa.record_batch([pa.array(x @ weights)], ["score"])

    counts = rows.mapInArrow(scores, "score double").groupBy("score").agg(F.count("*").alias("n"))
    middle = rows.sparkSession.createDataFrame([(n_bad - 1,), (n_bad,)], "pos long")
    return Ranking(weights, sum(r["value"] for r in order_statistics(counts, [], "score", middle).collect()) / 2)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: every fifth, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on all labelled documents (``quality`` 1 or 0) that aren't held out. Their features
    stay in the executors; only sums reach the driver."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col("quality").cast("int"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch.column("text")):
                yield pa.record_batch([batch.column("doc_id")[first:last],
                                       pa.array(list(features(data, bounds)))], ["doc_id", "row"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (docs.select("doc_id", "text").where(~held_out(F.col("doc_id")))
             .mapInArrow(rows, f"doc_id {kind}, row array<double>")
             .join(known, "doc_id").select("quality", "row").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return fit_ranking(found)
    finally:
        found.unpersist()


def scored(docs: DataFrame, ranking: Ranking, with_text: bool = False) -> DataFrame:
    """Add ``score`` and ``predicted`` (1: good) to every document, judged by its whole text
    alone (null: empty)."""
    docs = docs.drop("score", "predicted")
    names = [c for c in docs.columns if with_text or c != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch.column("text")):
                yield pa.record_batch([*(batch.column(c)[first:last] for c in names),
                                       pa.array(ranking.scores(features(data, bounds)))],
                                      [*names, "score"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema]
    return (docs.mapInArrow(rows, ", ".join([*kinds, "score double"]))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the table of labels."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    return scored(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
