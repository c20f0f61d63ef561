"""The document store: append-only Parquet tables that reruns and restarts leave unchanged.

Layout below a store folder:

``landings``
    One row per valid landed row: kind, match_id, file_path, landed_at and
    the row's source identity (source file, its modification time and row
    index).  The store's view of a document (kept copy and copy count) is an
    aggregate over the newest version of each source file in this log.
``rejects``
    One row per unreadable landed row, with the same source identity.
``match_documents`` / ``timeline_documents``
    The payload of each stored document, written once per match id: a later
    landing replaces it only when a download is forced.

Every write first anti-joins on the identity it adds (source row for the
logs, match id for documents), so running the same input again adds nothing
twice.  Tables are read with a declared schema: whatever a stopped write left
behind, temporary files or a part of its finished ones, is either skipped or
completed by the next run.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.paths import is_valid_document, match_id_from_path
from matchframe.operators.documents import KEEP_ORDER, keep_first_copy, newest_first, only_matches
from matchframe.schemas import MATCH_DOCUMENT, TIMELINE_DOCUMENT

KIND_TABLES = {"match": "match_docs", "timeline": "match_timelines"}


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` before the first finished write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def with_source_identity(landed: DataFrame) -> DataFrame:
    """Add the landed row's identity: its source file, that file's version, and row index in it."""
    return landed.withColumns(
        {
            "src_file": F.col("_metadata.file_path"),
            "src_modified": F.col("_metadata.file_modification_time"),
            "src_row": F.col("_metadata.row_index"),
        }
    )


SOURCE_ROW = ["src_file", "src_modified", "src_row"]
LANDINGS = (
    "kind STRING, match_id STRING, file_path STRING, landed_at TIMESTAMP_NTZ, "
    "src_file STRING, src_modified TIMESTAMP, src_row BIGINT"
)
REJECTS = LANDINGS


def newest_versions(log: DataFrame) -> DataFrame:
    """The rows of a log that come from the newest version of their source file."""
    newest = log.groupBy("src_file").agg(F.max("src_modified").alias("src_modified"))
    return log.join(newest, ["src_file", "src_modified"], "left_semi")


def _whole() -> dict[str, Column]:
    """A document's two parts, as they landed."""
    return {"metadata": F.col("metadata"), "info": F.col("info")}


def _append_new(df: DataFrame, path: str, key: list[str], schema: str) -> None:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` does not hold yet."""
    spark = df.sparkSession
    existing = read_or_empty(spark, path, schema).select(*key)
    df.join(existing, key, "left_anti").write.mode("append").parquet(path)


def ingest_landed(kind: str, landed: DataFrame, store: str, landings: DataFrame | None = None) -> None:
    """Add one batch of landed rows of one kind to the store.

    ``landed`` rows carry ``src_file`` and ``src_row``
    (:func:`with_source_identity`).  Valid rows go to the landings log and,
    for match ids not stored yet, their earliest copy goes to the documents
    table; unreadable rows go to the rejects log.  ``landings``, when given,
    is the same rows read narrowed to path, time and validity
    (:func:`matchframe.sources.load_landings`); the two logs are built from
    it, so only the documents table reads document bodies.
    """
    spark = landed.sparkSession
    keyed = (landings if landings is not None else landed).withColumn(
        "match_id", match_id_from_path("file_path")
    ).withColumn("kind", F.lit(kind))
    ident = ["kind", "match_id", "file_path", "landed_at", *SOURCE_ROW]
    valid = keyed.filter(is_valid_document())
    doc_path = f"{store}/{kind}_documents"
    stored = read_or_empty(spark, doc_path, "match_id STRING")
    docs = keep_first_copy(only_matches(landed, stored, keep=False), _whole()).drop("copies")
    docs.write.mode("append").parquet(doc_path)
    _append_new(valid.select(*ident), f"{store}/landings", SOURCE_ROW, LANDINGS)
    _append_new(keyed.filter(~is_valid_document()).select(*ident), f"{store}/rejects", SOURCE_ROW, REJECTS)


def store_view(spark: SparkSession, store: str) -> DataFrame:
    """One row per stored document: kind, match_id, kept copy and number of copies."""
    landings = newest_versions(read_or_empty(spark, f"{store}/landings", LANDINGS))
    kept = F.min_by(F.struct("file_path", "landed_at"), F.struct(*[F.col(c) for c in KEEP_ORDER]))
    return (
        landings.groupBy("kind", "match_id")
        .agg(kept.alias("k"), F.count(F.lit(1)).alias("copies"))
        .select("kind", "match_id", "k.file_path", "k.landed_at", "copies")
    )


def rejects_view(spark: SparkSession, store: str) -> DataFrame:
    """Every rejected landed row, and whether the store holds a valid copy of it."""
    rejects = newest_versions(read_or_empty(spark, f"{store}/rejects", REJECTS))
    held = store_view(spark, store).select("kind", "match_id", F.lit(True).alias("has_valid_copy"))
    return rejects.join(held, ["kind", "match_id"], "left").select(
        "kind",
        "file_path",
        "landed_at",
        "match_id",
        F.coalesce(F.col("has_valid_copy"), F.lit(False)).alias("has_valid_copy"),
    )


DOCUMENTS = {
    "match": f"match_id STRING, file_path STRING, landed_at TIMESTAMP_NTZ, {MATCH_DOCUMENT}, ingest_seq BIGINT",
    "timeline": f"match_id STRING, file_path STRING, landed_at TIMESTAMP_NTZ, {TIMELINE_DOCUMENT}, ingest_seq BIGINT",
}


def store_wanted(kind: str, wanted: DataFrame, landed: DataFrame, store: str) -> None:
    """Store documents of one kind: match ids of ``wanted`` that are not stored yet, and the newest copy where ``force`` is true.

    The table is append-only with an ``ingest_seq`` per run, and readers take
    the row with the greatest one per match id (:func:`current_documents`).
    """
    path = f"{store}/{kind}_documents"
    stored = read_or_empty(landed.sparkSession, path, "match_id STRING").distinct()
    forced = F.coalesce(F.col("force"), F.lit(False))
    todo = wanted.where(forced).union(wanted.where(~forced).join(stored, "match_id", "left_anti"))
    todo = todo.select(F.col("match_id").alias("_match_id"), forced.alias("_force"))
    rows = landed.withColumn("_match_id", match_id_from_path("file_path")).join(todo, "_match_id")
    kept = keep_first_copy(rows, _whole(), order=newest_first(F.col("_force"))).drop("copies")
    kept.withColumn("ingest_seq", F.lit(time.time_ns())).write.mode("append").parquet(path)


def store_selected_documents(
    selected: DataFrame, match_docs: DataFrame, match_timelines: DataFrame, store: str
) -> None:
    """Store the documents a download run selected; replace stored ones only under force.

    ``selected`` is the output of select_matches_to_ingest.  Without force the
    earliest valid copy is stored, and stays; with it, the newest one.
    """
    wanted = selected.groupBy("match_id").agg(F.max(F.col("overwrite")).alias("force"))
    for kind, landed in (("match", match_docs), ("timeline", match_timelines)):
        store_wanted(kind, wanted, landed, store)


def current_documents(spark: SparkSession, store: str, kind: str) -> DataFrame:
    """The stored documents of one kind as readers see them: latest ingest per match id."""
    docs = read_or_empty(spark, f"{store}/{kind}_documents", DOCUMENTS[kind])
    latest = F.max_by(F.struct(*[c for c in docs.columns if c != "match_id"]), F.coalesce("ingest_seq", F.lit(0)))
    return docs.groupBy("match_id").agg(latest.alias("d")).select("match_id", "d.*")


def _as_text(kind: str) -> Column:
    """A document as text that does not depend on the order of map entries."""
    frames = lambda frame: frame.withField("participantFrames", F.array_sort(F.map_entries(frame["participantFrames"])))
    info = F.col("info") if kind == "match" else F.when(F.col("info").isNotNull(), F.col("info").withField("frames", F.transform("info.frames", frames)))
    return F.to_json(F.struct("metadata", info.alias("info")), {"ignoreNullFields": "false"})


def document_changes(kind: str, wanted: DataFrame, landed: DataFrame) -> DataFrame:
    """How the newest valid copy of each wanted document differs from the earliest.

    Returns kind, match_id, stored_at, newest_at and changed: whether the
    newest landed later, and the copies of these two times are not all equal.
    """
    valid = only_matches(landed, wanted).where(is_valid_document())
    digest = valid.select(match_id_from_path("file_path").alias("match_id"), "landed_at", F.sha2(_as_text(kind), 256).alias("digest"))
    times = digest.groupBy("match_id", "landed_at").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    copy = F.struct("landed_at", "low", "high")
    ends = times.groupBy("match_id").agg(F.min(copy).alias("first"), F.max(copy).alias("last"))
    alike = (F.col("first.low") == F.col("last.high")) & (F.col("first.high") == F.col("last.low"))
    later = F.col("last.landed_at") > F.col("first.landed_at")
    return ends.select(F.lit(kind).alias("kind"), "match_id", F.col("first.landed_at").alias("stored_at"), F.col("last.landed_at").alias("newest_at"), (later & ~alike).alias("changed"))
