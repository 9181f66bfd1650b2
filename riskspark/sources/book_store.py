"""A stored table kept current by upserts on (key, version).

Each commit adds a batch as a table of its own and names it in the log, so it writes no more than
the batch holds. Reading merges: per key, the row with the highest version among the base
table and the batches since. Rows that share key and version are copies, so the order of
batches doesn't matter and a replayed one changes nothing. When the batches have outgrown
the base, they are merged into a new one; as it doubles each time, all that rewriting
together is in proportion to what was added.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.sources.book import latest_versions
from riskspark.sources.commits import CommitLog
from riskspark.sources.storage import folder_bytes


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 key: str = "application_id", version: str = "version"):
        self.spark, self.root, self.schema = spark, root, schema
        self.key, self.version = key, version
        self.log = CommitLog(spark, os.path.join(root, "log"))

    def last_commit(self) -> dict | None:
        return self.log.last()

    def read(self) -> DataFrame | None:
        """The current rows; None before the first commit."""
        commit = self.last_commit()
        if commit is None:
            return None
        folders = [*([commit["base"]] if commit["base"] else []), *commit["batches"]]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*(os.path.join(self.root, f) for f in folders))
        return latest_versions(rows, self.schema.names, self.key, self.version) if commit["batches"] else rows

    def read_or_empty(self) -> DataFrame:
        book = self.read()
        return book if book is not None else self.spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame, kind: str, **options: str) -> str:
        """Store rows in a new folder, and return its name."""
        name = f"{kind}-{uuid.uuid4().hex}"
        rows.write.parquet(os.path.join(self.root, name), **options)
        return name

    def _bytes(self, folder: str) -> int:
        return folder_bytes(self.spark, os.path.join(self.root, folder))

    def _commit(self, batches: dict[str, int], info: dict, last: dict | None) -> dict:
        """Add stored batches, given with their bytes, to the state."""
        state = last or {"base": None, "base_bytes": 0, "batches": [], "batch_bytes": 0}
        return self.log.add({**state, **info, "batches": [*state["batches"], *batches],
                             "batch_bytes": state["batch_bytes"] + sum(batches.values())}, last)

    def merge(self, incoming: DataFrame, info: dict) -> None:
        """Upsert one batch in one commit, which also records ``info``."""
        batch = self._write(incoming.select(*self.schema.names), "batch")
        self._compact(self._commit({batch: self._bytes(batch)}, info, self.last_commit()))

    def merge_each(self, incoming: DataFrame, by: str, infos: dict[str, dict]) -> None:
        """Upsert many batches with one commit each, in the order of ``infos``, which has what to
        record for every value of the text column ``by``. One job writes them all; a large batch spreads over
        files, small ones share tasks. Batches not committed when a run stops are written
        again by the next one."""
        if not infos:
            return
        rows = incoming.select(*self.schema.names, F.col(by).alias("batch")).repartitionByRange("batch", self.key)
        folder, last = self._write(rows, "batches", partitionBy="batch"), self.last_commit()
        share = self._bytes(folder) // len(infos)
        for batch, info in infos.items():
            last = self._commit({f"{folder}/batch={batch}": share}, info, last)
        self._compact(last)

    def _compact(self, last: dict) -> None:
        """Merge the batches into a new base once they are larger than the old one."""
        if last["batch_bytes"] <= last["base_bytes"]:
            return
        base = self._write(self.read(), "base")
        self.log.add({**last, "base": base, "base_bytes": self._bytes(base), "batches": [], "batch_bytes": 0}, last)
