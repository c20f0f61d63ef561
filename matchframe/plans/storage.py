"""Where jobs write their tables, and how they cut lineage.

Written tables go below the shared folder the cluster names in
``spark.checkpoint.dir`` (see :func:`matchframe.session.checkpoint_root`),
in a sub-folder per input root, so runs over different inputs never mix.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchframe.session import checkpoint_root


def work_root(spark: SparkSession, root: str) -> str:
    """Folder for the tables a job derives from the input tables under ``root``."""
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/matchframe/{digest}"


def new_run_path(path: str) -> str:
    """A fresh ``run=<time>-<id>`` folder name below ``path``; nothing is ever overwritten."""
    return f"{path}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def persist_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet run below ``path`` and read that run back.

    Each call writes its own ``run=<time>-<id>`` folder, so a DataFrame read
    from an earlier run stays valid while a later run is written, and
    :func:`latest_run` finds the newest complete one.  The read-back table has
    no lineage to the documents, so later jobs, and task retries after a lost
    executor, start from the written files.
    """
    run = new_run_path(path)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(run)
    return df.sparkSession.read.parquet(run)


def _finished_runs(spark: SparkSession, path: str) -> list[str]:
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/run=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def latest_run(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete run written by :func:`persist_table` below ``path``."""
    if not (runs := _finished_runs(spark, path)):
        raise FileNotFoundError(f"no complete run below {path}")
    return spark.read.parquet(runs[-1])


def input_version(spark: SparkSession, path: str) -> str:
    """A short digest of the files below ``path``: their names, sizes and times of change."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    seen = []
    while files.hasNext():
        status = files.next()
        seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode("utf-8")).hexdigest()[:16]


def input_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def persisted_or_built(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The newest complete run below ``path``, or what ``build`` returns, written as the first."""
    return latest_run(spark, path) if _finished_runs(spark, path) else persist_table(build(), path)


class StepTables:
    """Tables that a job writes again at each of its steps, below a folder of its own.

    Each is read back from its files, so lineage stays short and a lost executor
    repeats one step at most.  A version is removed once two later ones exist.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.folder, self.steps = spark, new_run_path(path), {}

    def __call__(self, df: DataFrame, label: str = "table") -> DataFrame:
        step = self.steps[label] = self.steps.get(label, -1) + 1
        df.write.mode("error").parquet(f"{self.folder}/{label}-{step}")
        if step > 1:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{label}-{step - 2}")
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{label}-{step}")
