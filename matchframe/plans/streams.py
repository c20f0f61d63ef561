"""Streaming jobs: each consumes what has landed since its last run, then reports.

The checkpoints and output tables live below the job's work folder (see
:func:`matchframe.plans.storage.work_root`), so a second run over the same
landed tables resumes from the checkpoint and returns the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import farming as fm
from matchframe.operators import series as ser
from matchframe.operators import store
from matchframe.operators.documents import kept_matches
from matchframe.operators.flatten import flatten_participants, frame_metrics
from matchframe.plans.inputs import kept_snapshots, spread_matches
from matchframe.plans.storage import work_root
from matchframe.schemas import ANALYSIS_TIMELINES
from matchframe.sources.tables import KINDS, stream_table
from matchframe.streaming import landing

FARMING_ROWS = (
    "match_id string, participant_id int, puuid string, cs_per_minute double, advice string, "
    "gap_7 double, gap_9 double, gap_10 double"
)
SERIES_ROWS = (
    "match_id string, participant_id int, frame_idx int, cs bigint, gold bigint, kills bigint, "
    "assists bigint, deaths bigint, damage_done bigint, damage_received bigint"
)


def streaming_document_ingest(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Keep the document store current as match and timeline files land."""
    base = f"{work_root(spark, root)}/streams/document_ingest"
    for kind, table in KINDS.items():
        query = landing.ingest_documents_stream(
            stream_table(spark, root, table, max_files), kind, f"{base}/store", f"{base}/checkpoint/{kind}"
        )
        landing.run(query)
    return store.store_view(spark, f"{base}/store")


def streaming_farming_report(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Keep the farming report current as match files land, each match counted once."""
    base = f"{work_root(spark, root)}/streams/farming_report"
    query = landing.first_landing_stream(
        stream_table(spark, root, "match_docs", max_files),
        keep=kept_matches,
        derive=lambda kept: fm.farming_report(flatten_participants(kept)),
        out=f"{base}/out",
        checkpoint=f"{base}/checkpoint",
    )
    landing.run(query)
    return landing.first_landing_rows(spark, f"{base}/out", FARMING_ROWS)


def streaming_series_refresh(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Keep the per-frame metric series current as timeline files land."""
    base = f"{work_root(spark, root)}/streams/series_refresh"
    query = landing.first_landing_stream(
        stream_table(spark, root, "match_timelines", max_files, schema=ANALYSIS_TIMELINES),
        keep=kept_snapshots,
        derive=lambda kept: ser.cumulative_series(frame_metrics(spread_matches(spark, root, kept))),
        out=f"{base}/out",
        checkpoint=f"{base}/checkpoint",
    )
    landing.run(query)
    return landing.first_landing_rows(spark, f"{base}/out", SERIES_ROWS)
