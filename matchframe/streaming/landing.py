"""Streaming over landed files: document store upkeep and first-landing tables.

Both jobs read a landed table as a file stream with its declared schema and
handle each micro-batch in ``foreachBatch``, so a batch can use joins and
aggregates against what earlier batches stored.  No watermark is set: a file
landing weeks late is still processed, never dropped.

Exactly-once results come from two mechanisms together.  The stream's
checkpoint records which files were consumed, so a restart resumes after the
last committed batch.  A batch that was running when the job stopped is
replayed with the same batch id, and every write of a batch is idempotent:
the document store anti-joins on source-row identity, and first-landing
tables write each attempt of a batch to a folder of its own, of which only
finished ones are read and a replay adds none.  Nothing is overwritten or
deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchframe.operators import store


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_documents_stream(
    stream: DataFrame, kind: str, store_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a stream adding landed files of one kind to the document store.

    ``stream`` is a streaming read of a landed table.  Valid files land in
    the store unless a valid copy is stored already (a later copy only adds to
    the copy count); unreadable files go to the rejects log.
    """
    rows = store.with_source_identity(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.ingest_landed(kind, batch, store_path)

    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _finished_batches(spark: SparkSession, path: str, batch_id: int | str = "*") -> list[str]:
    """Folders below ``path`` that hold a finished write of a batch."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id={batch_id}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All finished batches below ``path``, with their ``batch_id``."""
    schema = f"{schema}, batch_id BIGINT"
    if not (folders := _finished_batches(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).drop("attempt")


def _write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows unless an earlier attempt finished doing so."""
    if not _finished_batches(df.sparkSession, path, batch_id):
        df.write.parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


MATCHES = "match_id STRING, landed_at TIMESTAMP_NTZ, file_path STRING"


def first_landing_stream(
    stream: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
    derive: Callable[[DataFrame], DataFrame],
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that derives rows from the earliest valid landing of each match.

    ``keep`` turns a batch of landed rows into one kept copy per match id
    (with ``match_id``, ``landed_at`` and ``file_path``); ``derive`` turns kept
    copies into output rows.  A copy is only handled if it landed before those
    of earlier batches, so files may arrive in any order.  Output rows go to
    ``out/rows`` and the handled copies to ``out/matches``;
    :func:`first_landing_rows` reads the rows of each match's earliest copy.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = keep(batch).persist()
        try:
            # The seen table is only probed against the batch's ids (the small
            # side), never shuffled, however long the history grows.
            seen = _read_batches(spark, f"{out}/matches", MATCHES).filter(F.col("batch_id") < batch_id)
            order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in ("landed_at", "file_path")])
            handled = seen.alias("s").join(kept.select("match_id", "landed_at", "file_path").alias("k"), "match_id")
            handled = handled.filter(order("s") <= order("k")).select("match_id").distinct()
            fresh = kept.join(handled, "match_id", "left_anti")
            _write_batch_once(derive(fresh), f"{out}/rows", batch_id)
            _write_batch_once(fresh.select("match_id", "landed_at", "file_path"), f"{out}/matches", batch_id)
        finally:
            kept.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def first_landing_rows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """What a first-landing stream has derived so far from the earliest copy of each match."""
    matches = _read_batches(spark, f"{out}/matches", MATCHES)
    earliest = matches.groupBy("match_id").agg(F.min_by("batch_id", F.struct("landed_at", "file_path")).alias("batch_id"))
    return _read_batches(spark, f"{out}/rows", schema).join(earliest, ["match_id", "batch_id"], "left_semi").drop("batch_id")


def run(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish, re-raising its failure."""
    _run(query)
