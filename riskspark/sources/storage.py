"""Where jobs keep their written tables.

Jobs write under the shared folder the session names as its checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), so
every executor sees the same files and a lost executor loses nothing.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same in every session
    with that setting, so that jobs resume after a restart. A folder given only
    to ``SparkContext.setCheckpointDir`` counts too. A local session (one machine,
    as in tests) without either gets a scratch folder of its own; on a cluster
    that is an error, since executors would not share it."""
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskspark-checkpoints-"))
    # Spark adds a folder with a new random name in every session
    return os.path.dirname(sc.getCheckpointDir())


def ensure_shared_dir(spark: SparkSession) -> str:
    """The shared folder; Spark's own checkpoints go there too."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable folder for one job over one input, where it resumes."""
    parts = [shared_dir(spark), "riskspark", job]
    if source is not None:
        parts.append(hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12])
    return os.path.join(*parts)


def run_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A folder for one run of a job: its result stays readable whatever runs later."""
    return os.path.join(job_dir(spark, job, source), f"run-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so any shared store works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p)]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


def rename(spark: SparkSession, path: str, new: str) -> None:
    """Give a file a name that isn't in use yet, in one step."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"{path} cannot be renamed to {new}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file through Hadoop's file system (overwrite)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isFile()
