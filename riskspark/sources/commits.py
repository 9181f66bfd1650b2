"""A log of numbered commit records: small files that each describe the whole state.

A record is written under another name first and then renamed, so readers see it whole or
not at all, and the last one is current whenever a writer stops.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession

from riskspark.sources.storage import names_in, read_text, rename, write_text


class CommitLog:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def last(self) -> dict | None:
        """The current record; None before the first."""
        names = [n for n in names_in(self.spark, self.folder) if n.endswith(".json")]
        return json.loads(read_text(self.spark, os.path.join(self.folder, max(names)))) if names else None

    def add(self, record: dict, after: dict | None) -> dict:
        """Make ``record`` current, as the successor of the record ``after`` (None: the first).
        Fails if another writer was quicker."""
        number = (after or {}).get("number", 0) + 1
        record = {**record, "number": number}
        path = os.path.join(self.folder, f"{number:012d}.json")
        write_text(self.spark, f"{path}.new", json.dumps(record))
        rename(self.spark, f"{path}.new", path)
        return record
