"""Token ids of documents in compressed binary files with random access.

Each file holds a run of documents in ascending id order: one zstandard frame per
document, then an index of ids, token counts and frame offsets, then a footer. All
frames share one dictionary, trained on serialized id arrays; the footer names it by
hash. A file counts once the manifest lists it, so lost or repeated tasks leave at
most unused files behind.
"""

from __future__ import annotations

import hashlib
import io
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.llm.encoding import default_vocabulary, encoder
from riskspark.llm.tables import documents, id_range, new_folder, partitions

END_OF_DOCUMENT = 2
DICTIONARY_DOCUMENTS = 2000
DICTIONARY_BYTES = 64 << 10
SAMPLE_TOKENS = 4096
MAGIC = b"TOKENS01"
INDEX = np.dtype([("doc_id", "<i8"), ("tokens", "<u4"), ("offset", "<u8")])
FOOTER = np.dtype([("index_at", "<u8"), ("documents", "<u8"), ("id_bytes", "<u4"),
                   ("dictionary", "S64"), ("magic", "S8")])
NO_ID = -(1 << 63)


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def dictionary_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.dictionary"


@lru_cache(4)
def _dictionary(folder: str, name: str) -> zstandard.ZstdCompressionDict | None:
    files, path = _open(dictionary_path(folder, name))
    with files.open_input_stream(path) as stored:
        data = stored.read()
    if hashlib.sha256(data).hexdigest() != name:
        raise ValueError(f"damaged dictionary {path}")
    return zstandard.ZstdCompressionDict(data) if data else None


def dictionary_sample(docs: DataFrame) -> DataFrame:
    """About ``DICTIONARY_DOCUMENTS`` texts from the whole table; all texts of a small one."""
    share = DICTIONARY_DOCUMENTS / max(docs.count(), 1)
    return docs.select("text").sample(share, seed=0) if share < 1 else docs.select("text")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from serialized id arrays; few samples are used as they are."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


class TokenFile:
    """Reads single documents of one file without reading the others."""

    def __init__(self, path: str) -> None:
        files, name = _open(path)
        self._file = files.open_input_file(name)
        size = self._file.size()
        self._file.seek(size - FOOTER.itemsize)
        footer = np.frombuffer(self._file.read(), FOOTER)[0]
        if footer["magic"] != MAGIC:
            raise ValueError(f"{path} is no token file")
        self._file.seek(int(footer["index_at"]))
        self.index = np.frombuffer(
            self._file.read(int(footer["documents"]) * INDEX.itemsize), INDEX)
        self._ends = np.append(self.index["offset"][1:], footer["index_at"]).astype(np.int64)
        self._ids = np.dtype(f"<u{footer['id_bytes']}")
        shared = _dictionary(os.path.dirname(path), footer["dictionary"].decode())
        self._frames = zstandard.ZstdDecompressor(**{"dict_data": shared} if shared else {})

    def at(self, position: int) -> np.ndarray:
        """The ids of the document at a position of the index."""
        begin = int(self.index["offset"][position])
        self._file.seek(begin)
        frame = self._file.read(int(self._ends[position]) - begin)
        return np.frombuffer(self._frames.decompress(frame), self._ids).astype("<u4")

    def ids(self, doc_id: int) -> np.ndarray:
        """The ids of a document, by its id."""
        position = int(np.searchsorted(self.index["doc_id"], doc_id))
        if position == len(self.index) or self.index["doc_id"][position] != doc_id:
            raise KeyError(doc_id)
        return self.at(position)

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None,
                      end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode every whole text (null: empty), append ``end_id`` to each, and write the
    files to a new shared folder. Returns the manifest: per file its path, number in
    id order, documents and tokens. Rows without doc_id come first, with a
    reserved id; repeated ids are kept, in any order. An empty table has no files."""
    spark = docs.sparkSession
    vocabulary = vocabulary or default_vocabulary()
    width = 2 if encoder(vocabulary).size <= 1 << 16 else 4
    kind = np.dtype(f"<u{width}")
    sample = dictionary_sample(docs)

    def serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [ids[:SAMPLE_TOKENS].astype(kind).tobytes()
                     for ids in encoder(vocabulary).encode(batch.column(0))]
            yield pa.record_batch([pa.array(texts, pa.binary())], ["ids"])

    trained = train_dictionary(
        [bytes(r.ids) for r in sample.mapInArrow(serialized, "ids binary").collect()])
    name = hashlib.sha256(trained).hexdigest()
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    with files.open_output_stream(dictionary_path(path, name)) as out:
        out.write(trained)

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _dictionary(folder, name)
        frames = zstandard.ZstdCompressor(level=3, write_dict_id=False,
                                          **{"dict_data": shared} if shared else {})
        for batch in batches:
            sizes, data = [], []
            for ids in encoder(vocabulary).encode(batch.column("text")):
                sizes.append(len(ids) + 1)
                data.append(frames.compress(np.append(ids, end_id).astype(kind).tobytes()))
            yield pa.record_batch([
                batch.column("range"), batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(data, pa.binary())], ["range", "doc_id", "tokens", "frame"])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for part, doc_id, tokens, frame in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None or writer.part != part:
                    if writer:
                        yield writer.close()
                    writer = _Writer(folder, part, name, width)
                writer.add(doc_id, tokens, frame)
        if writer:
            yield writer.close()

    frames = docs.select(id_range(docs, "doc_id").alias("range"), "doc_id", "text").mapInArrow(
        compressed, "range int, doc_id long, tokens long, frame binary")
    manifest = (frames.repartition(partitions(spark), "range")
                .sortWithinPartitions("range", "doc_id")
                .mapInArrow(written, "part int, file string, documents long, tokens long"))
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


class _Writer:
    """One token file in the making, under a name of its own."""

    def __init__(self, folder: str, part: int, dictionary: str, width: int) -> None:
        self.part, self._dictionary, self._width = part, dictionary, width
        self.path = f"{folder}/{part:06d}-{os.urandom(8).hex()}.tokens"
        files, path = _open(self.path)
        self._out = files.open_output_stream(path)
        self._index = io.BytesIO()
        self._at = self._documents = self._tokens = 0

    def add(self, doc_id: int | None, tokens: int, frame: bytes) -> None:
        entry = (NO_ID if doc_id is None else doc_id, tokens, self._at)
        self._index.write(np.array([entry], INDEX).tobytes())
        self._out.write(frame)
        self._at += len(frame)
        self._documents += 1
        self._tokens += tokens

    def close(self) -> pa.RecordBatch:
        self._out.write(self._index.getvalue())
        self._out.write(np.array(
            [(self._at, self._documents, self._width, self._dictionary, MAGIC)], FOOTER).tobytes())
        self._out.close()
        return pa.record_batch(
            [pa.array([self.part], pa.int32()), pa.array([self.path]),
             pa.array([self._documents], pa.int64()), pa.array([self._tokens], pa.int64())],
            ["part", "file", "documents", "tokens"])


def read_token_files(manifest: DataFrame, with_ids: bool = False) -> DataFrame:
    """Every document of the files: doc_id, ``start`` (the ids of all documents before
    it), n_tokens, the checksum of its ids, and the ids themselves if asked for."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    listed = manifest.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(path)
                for first in range(0, len(file.index), 1000):
                    part = file.index[first:first + 1000]
                    sizes = part["tokens"].astype(np.int64)
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    ids = [file.at(first + i) for i in range(len(part))]
                    columns = [
                        pa.array(part["doc_id"].astype(np.int64), mask=part["doc_id"] == NO_ID),
                        pa.array(starts), pa.array(sizes),
                        pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64())]
                    if with_ids:
                        columns.append(pa.array(ids, pa.list_(pa.int64())))
                    yield pa.record_batch(columns, names)
                file.close()

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema += ", ids array<long>" if with_ids else ""
    names = [c.split()[0] for c in schema.split(", ")]
    return (listed.repartition(partitions(manifest.sparkSession), "file")
            .mapInArrow(read, schema))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    folder = new_folder(spark, "token-files")
    return read_token_files(write_token_files(documents(spark, tables_dir), folder))
