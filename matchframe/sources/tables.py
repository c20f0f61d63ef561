"""Parquet tables as a downloader lands them.

Each table lives at ``<root>/<name>.parquet``.  Only the path is fixed here;
columns are selected by the operators, so Parquet column and nested-field
pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.schemas import TABLE_SCHEMAS

KINDS = {"match": "match_docs", "timeline": "match_timelines"}
"""Document kind and the table its files land in."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def load_narrowed(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Read one landed table with a declared subset of its (nested) fields."""
    return spark.read.schema(schema).parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, root: str, name: str, max_files: int | None = None, schema: str | None = None
) -> DataFrame:
    """Read one landed table as a file stream with its declared (or a narrowed) schema.

    A table stored as a folder of files is streamed file by file as files
    arrive; a table stored as a single file is picked out of ``root`` by name.
    """
    reader = spark.readStream.schema(schema or TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def load_landings(spark: SparkSession, root: str, name: str, roster: bool = False) -> DataFrame:
    """A document table narrowed to what landing checks read.

    Columns are ``file_path``, ``landed_at`` and the two document parts cut
    down to one field each (plus the roster when ``roster`` is set).  A
    document part is NULL exactly when the whole part is NULL: Parquet keeps
    a struct's nullness in every one of its leaves, so the narrowed read
    gives the same validity test as the full documents while reading a
    sliver of them.  (Spark prunes nested fields by the fields a query
    projects, and a NULL test of a whole struct projects none, so without
    this narrowing such a test reads every field of every document.)
    """
    metadata = "matchId: STRING" + (", participants: ARRAY<STRING>" if roster else "")
    schema = f"file_path STRING, landed_at TIMESTAMP_NTZ, metadata STRUCT<{metadata}>, info STRUCT<gameId: BIGINT>"
    return spark.read.schema(schema).parquet(table_path(root, name))


def landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Both document tables as one table of (kind, file_path, landed_at, valid).

    Read through :func:`load_landings`, so the scan never touches the
    document bodies.
    """
    parts = []
    for kind, name in KINDS.items():
        df = load_landings(spark, root, name)
        parts.append(
            df.select(
                F.lit(kind).alias("kind"),
                "file_path",
                "landed_at",
                (F.col("metadata").isNotNull() & F.col("info").isNotNull()).alias("valid"),
            )
        )
    return parts[0].unionByName(parts[1])
