"""Isotonic calibration: the best non-decreasing map from score to observed rate.

The map is a row of blocks, each with the observed rate of its scores. Neighbours whose
rates don't rise are pooled, in any order: the result is the same. So ranges of scores pool
their rows side by side, however many rows one run has, and a last pass pools the few
blocks that are left of each run. Rates are compared in whole numbers, without rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.operators.cumulative import default_buckets
from riskspark.operators.evaluation import clean
from riskspark.operators.profile import broadcast_if_small

BINS = 1000  # slices of [0, 1] that bring scores and blocks together
BLOCK_SCHEMA = "run string, block int, lo double, hi double, n long, n_defaults long"


def pool(blocks: list[list], lo: float, hi: float, n: int, defaults: int) -> None:
    """Add scores above all blocks, and pool from there while the rates don't rise."""
    while blocks and blocks[-1][3] * n >= defaults * blocks[-1][2]:
        lo, _, more, their_defaults = blocks.pop()
        n, defaults = n + more, defaults + their_defaults
    blocks.append([lo, hi, n, defaults])


def _pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each run in a partition sorted by run and score."""
    def batch(run: str, blocks: list[list]) -> pa.RecordBatch:
        lo, hi, n, defaults = zip(*blocks)
        return pa.record_batch(
            [pa.array([run] * len(blocks), pa.string()), pa.array(range(1, len(blocks) + 1), pa.int32()), pa.array(lo, pa.float64()),
             pa.array(hi, pa.float64()), pa.array(n, pa.int64()), pa.array(defaults, pa.int64())],
            ["run", "block", "lo", "hi", "n", "n_defaults"])

    current, blocks = None, []
    for rows in batches:
        for run, *scores in zip(*(rows.column(c).to_pylist() for c in ("run", "lo", "hi", "n", "n_defaults"))):
            if blocks and run != current:
                yield batch(current, blocks)
                blocks = []
            current = run
            pool(blocks, *scores)
    if blocks:
        yield batch(current, blocks)


def isotonic_blocks(preds: DataFrame, run: str = "run_id", label: str = "y_true", score: str = "pd_default",
                    ranges: int | None = None) -> DataFrame:
    """Per run and block, from the lowest scores to the highest: block, lo, hi, n, n_defaults and
    pd_calibrated, which rises from block to block. It minimises the squared distance to the
    labels among all non-decreasing maps. Null and NaN scores are left out."""
    parts = ranges or default_buckets(preds)
    scores = clean(preds, score).groupBy(F.col(run).alias("run"), F.col(score).alias("lo")).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("n_defaults")).withColumn("hi", F.col("lo"))
    pooled = (scores.repartitionByRange(parts, "run", "lo").sortWithinPartitions("run", "lo")
              .mapInArrow(_pooled, BLOCK_SCHEMA))
    blocks = pooled.repartition(parts, "run").sortWithinPartitions("run", "lo").mapInArrow(_pooled, BLOCK_SCHEMA)
    return blocks.withColumnRenamed("run", run).withColumn("pd_calibrated", F.col("n_defaults") / F.col("n"))


def _bin(score: Column) -> Column:
    return F.greatest(F.lit(-1), F.least(F.lit(BINS), F.floor(score * BINS))).cast("int")


def calibrated(preds: DataFrame, blocks: DataFrame, run: str = "run_id", score: str = "pd_default") -> DataFrame:
    """Add ``pd_calibrated`` from the run's blocks to predictions whose scores the blocks were
    learned from; others, and null or NaN scores, get null."""
    spans = broadcast_if_small(blocks.select(
        F.col(run).alias("_run"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), "pd_calibrated",
        F.explode(F.sequence(_bin(F.col("lo")), _bin(F.col("hi")))).alias("_bin")))
    inside = ((F.col(run) == F.col("_run")) & (_bin(F.col(score)) == F.col("_bin"))
              & F.col(score).between(F.col("_lo"), F.col("_hi")))
    return preds.join(spans, inside, "left").select(*preds.columns, "pd_calibrated")
