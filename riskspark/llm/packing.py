"""Best-fit packing of tokenised documents into sequences of a fixed length.

Pieces of one length are interchangeable, and there are at most as many lengths as a
sequence has tokens. So the sweeps that match documents to gaps run over counts per
length, however large the corpus is, and the pieces then find their places by rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.encoding import BLOCK_BYTES, default_vocabulary, encoder
from riskspark.llm.tables import documents, partitions, ranked, stored
from riskspark.llm.words import text_blocks

CAPACITY = 2048
END_OF_DOCUMENT = 0


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                 end_id: int = END_OF_DOCUMENT, with_ids: bool = False) -> DataFrame:
    """Encode whole texts (null: empty) with an end id each, and cut those longer than
    a sequence into full pieces, the remainder coming first. Per piece: doc_id, its
    number, start in the document, length and the ids' checksum. ``with_ids`` adds the ids
    themselves, as little-endian unsigned 32-bit integers."""
    vocabulary = vocabulary or default_vocabulary()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    schema += ", ids binary" if with_ids else ""
    names = [c.split()[0] for c in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, bounds in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids, at = encoder(vocabulary).encode_block(data, bounds)
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                sizes = np.diff(at) + 1
                parts = -(-sizes // capacity)
                text = np.repeat(np.arange(len(sizes)), parts)
                number = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
                head = (sizes - (parts - 1) * capacity)[text]  # the tokens of a text's first piece
                length = np.where(number > 0, capacity, head)
                ends = np.cumsum(length)
                columns = [batch.column("doc_id").take(pa.array(row + text)), pa.array(number.astype(np.int32)),
                           pa.array(np.where(number > 0, head + (number - 1) * capacity, 0)), pa.array(length),
                           pa.array([zlib.crc32(ids[end - size:end]) for end, size in zip(ends.tolist(), length.tolist())],
                                    pa.int64())]
                if with_ids:
                    offsets = np.append(0, 4 * ends).astype(np.int32)
                    columns.append(pa.Array.from_buffers(
                        pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]))
                yield pa.record_batch(columns, names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def match_lengths(counts: dict[int, int], capacity: int = CAPACITY
                  ) -> list[tuple[int, int, int, int, int]]:
    """Match lengths to gaps, longest first: each sweep gives pieces of one length the
    smallest gaps that hold them, as many at once as there are, updates those gaps and
    repeats; what is left opens new sequences. Returns runs of pieces: length, first
    rank, rank after the last, first sequence, offset."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of (first sequence, count)
    sizes: list[int] = []
    runs, sequences = [], 0

    def release(size: int, first: int, count: int) -> None:
        if size and count:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                opened = -(-left // (capacity // length))
                release(capacity, sequences, opened)
                sequences += opened
                continue
            gap = sizes[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            used = min(count, left)
            runs.append((length, rank, rank + used, first, capacity - gap))
            release(gap, first + used, count - used)
            release(gap - length, first, used)
            rank, left = rank + used, left - used
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, piece and length (1 to
    ``capacity``). Sequences overlap nowhere and have no gaps before their end. Pieces
    must come from a stored table, since they are read twice."""
    spark = pieces.sparkSession
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = match_lengths(counts, capacity)
    places = spark.createDataFrame(
        runs or [(0, 0, 0, 0, 0)],
        "length long, _first long, _end long, _sequence long, offset long")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(partitions(spark))).cast("int")
    ranks = ranked(pieces.withColumn("_part", part), ["length"], "_part",
                   [F.col("doc_id"), F.col("piece")], "_rank")
    fits = ((ranks.length == places.length) & (ranks["_rank"] >= places["_first"])
            & (ranks["_rank"] < places["_end"]))
    return (ranks.join(F.broadcast(places), fits).drop(places.length)  # many pieces are full, of one length
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Encode and pack documents; the pieces come with their token ids, which are moved once,
    when all places are known."""
    pieces = stored(token_pieces(docs, with_ids=True).withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    places = pack(pieces.select("_row", "doc_id", "piece", "length"))
    return pieces.join(places.select("_row", "sequence_id", "offset"), "_row").drop("_row")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that carry their ids."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.select("sequence_id", joined.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    return pack(stored(token_pieces(documents(spark, tables_dir)), "token-pieces"))
