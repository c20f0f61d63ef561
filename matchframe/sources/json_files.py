"""Raw JSON document folders, read into the shape of the landed tables.

A downloader that saves documents as files keeps one folder per player below
a save folder::

    <save>/<player>/<player>.json              the player's profile
    <save>/<player>/match_<id>.json            a match document
    <save>/<player>/match_<id>_timeline.json   a timeline document

:func:`landed_json_tables` reads such a tree with one whole-file scan
(every file is one document) and returns the same tables a landing job
writes: ``match_docs`` and ``match_timelines`` with ``file_path``
(``<save folder name>/<player>/<file>``), ``landed_at`` (the file's
modification time), ``metadata`` and ``info``, and ``summoner_profiles``.
Documents are parsed with the declared schemas.  A file that is not valid
JSON, holds ``null`` or ``{}``, or has a field of the wrong type keeps its
row with NULL ``metadata`` and ``info``, so the rejects job lists it and the
other files load.  Files whose names start with ``_`` or ``.`` are hidden
from Spark's file sources and are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.paths import file_name, folder_from_path
from matchframe.schemas import MATCH_DOCUMENT, PROFILE_DOCUMENT, TIMELINE_DOCUMENT

CORRUPT = "_corrupt_record"
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _qualified_parent(spark: SparkSession, root: str) -> str:
    """The fully qualified folder holding ``root``, as Spark writes file paths."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).getParent().toString().rstrip("/") + "/"


def _decoded(uri: Column) -> Column:
    """A file URI with its escapes decoded; a literal '+' stays a '+'."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def file_kind(path: str) -> Column:
    """'profile' for ``<player>/<player>.json``, 'timeline' for ``*_timeline.json``, else 'match'."""
    name = file_name(F.col(path))
    profile = name == F.concat(folder_from_path(F.col(path)), F.lit(".json"))
    return F.when(profile, "profile").when(F.endswith(name, F.lit("_timeline.json")), "timeline").otherwise("match")


def listed_json_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` file below ``root`` as it is now; what reads this table lists the folder no second time."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").load(root)


SMALL_FILES = {"spark.sql.files.openCostInBytes": str(128 << 10), "spark.sql.sources.ignoreDataLocality": "true"}
"""Session settings for folders of small files: a task takes hundreds of them, and they are listed without block places.

Opening a file counts as much as reading 4 MB by default, so that a task would take some thirty documents.
"""


def json_file_times(listed: DataFrame, root: str) -> DataFrame:
    """file_path, landed_at and micros (the same time since the epoch) of :func:`listed_json_files`; reads no file."""
    time = F.col("_metadata.file_modification_time")
    return listed.select(_relative(listed.sparkSession, root, F.col("_metadata.file_path")), time.cast("timestamp_ntz").alias("landed_at"), F.unix_micros(time).alias("micros"))


def _relative(spark: SparkSession, root: str, uri: Column) -> Column:
    """``file_path`` of a file: its place below the parent of ``root``."""
    prefix, path = _decoded(F.lit(_qualified_parent(spark, root))), _decoded(uri)
    rel = F.when(F.startswith(path, prefix), F.substring(path, F.length(prefix) + 1, 1 << 30))
    return F.coalesce(rel, path).alias("file_path")


def read_json_files(listed: DataFrame, root: str, since_micros: int | None = None) -> DataFrame:
    """Every file of :func:`listed_json_files` as (kind, file_path, landed_at, body).

    With ``since_micros``, files written before that time are not opened.
    """
    files = listed
    if since_micros is not None:
        files = files.where(F.col("_metadata.file_modification_time") >= F.timestamp_micros(F.lit(since_micros)))
    with_path = files.select(
        F.col("content").cast("string").alias("body"),
        _relative(listed.sparkSession, root, F.col("_metadata.file_path")),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )
    return with_path.select(file_kind("file_path").alias("kind"), "file_path", "landed_at", "body")


def _documents(files: DataFrame, kind: str, schema: str) -> DataFrame:
    parsed = files.filter(F.col("kind") == kind).select(
        "file_path",
        "landed_at",
        F.from_json("body", f"{schema}, {CORRUPT} STRING", PARSE_OPTIONS).alias("d"),
    )
    ok = F.col(f"d.{CORRUPT}").isNull() & F.col("d.metadata").isNotNull() & F.col("d.info").isNotNull()
    return parsed.select(
        "file_path",
        "landed_at",
        F.when(ok, F.col("d.metadata")).alias("metadata"),
        F.when(ok, F.col("d.info")).alias("info"),
    )


def landed_json_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The landed tables of a JSON document folder: documents and profiles."""
    return parsed_tables(read_json_files(listed_json_files(spark, root), root))


def parsed_tables(files: DataFrame) -> dict[str, DataFrame]:
    """The landed tables of files from :func:`read_json_files`."""
    profiles = files.filter(F.col("kind") == "profile").select(
        folder_from_path(F.col("file_path")).alias("folder_name"),
        "landed_at",
        F.from_json("body", f"{PROFILE_DOCUMENT}, {CORRUPT} STRING", PARSE_OPTIONS).alias("p"),
    )
    good = F.col(f"p.{CORRUPT}").isNull() & F.col("p.puuid").isNotNull()
    return {
        "match_docs": _documents(files, "match", MATCH_DOCUMENT),
        "match_timelines": _documents(files, "timeline", TIMELINE_DOCUMENT),
        "summoner_profiles": profiles.filter(good).select(
            "folder_name",
            "p.id",
            "p.accountId",
            "p.puuid",
            "p.name",
            "p.profileIconId",
            "p.revisionDate",
            "p.summonerLevel",
            F.col("landed_at").alias("fetched_at"),
        ),
    }
