"""Jobs over landed files: clean document tables, rejects and landing checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import documents as docs
from matchframe.operators import flatten
from matchframe.plans.inputs import (
    analysis_timelines,
    match_docs,
    match_landings,
    timeline_counts,
    timeline_landings,
)
from matchframe.sources.tables import landed_documents

DOCUMENT_STORE = "store"
"""The document store's folder below a job's work folder."""


def _kept(spark: SparkSession, root: str, *parts: str) -> DataFrame:
    """Kept timeline copies carrying only the named frame parts."""
    return docs.kept_timelines(analysis_timelines(spark, root), docs.timeline_fields(*parts))


def load_matches(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per stored match with its game header."""
    return docs.load_matches(match_docs(spark, root))


def load_timelines(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per stored timeline with frame and event counts."""
    return docs.load_timelines(timeline_counts(spark, root))


def pair_match_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each stored match and whether its timeline is stored."""
    return docs.pair_match_timeline(match_landings(spark, root), timeline_landings(spark, root))


def orphan_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Timelines whose match document never landed readable."""
    return docs.orphan_timelines(match_landings(spark, root), timeline_landings(spark, root))


def shared_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches stored in more than one player's folder."""
    return docs.shared_matches(match_landings(spark, root))


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Paths landed more than once: plain repeats and re-downloads."""
    return docs.duplicate_landings(landed_documents(spark, root))


def late_files(spark: SparkSession, root: str, max_delay_days: float = 7.0) -> DataFrame:
    """Files that landed more than ``max_delay_days`` after their game ended."""
    return docs.late_files(match_docs(spark, root), landed_documents(spark, root), max_delay_days)


def roster_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Whether each match and its timeline list the same players in order."""
    return docs.roster_mismatch(match_docs(spark, root), timeline_landings(spark, root, roster=True))


def minute_axis_check(spark: SparkSession, root: str) -> DataFrame:
    """Frame count against the count the game's duration implies."""
    return docs.minute_axis_check(match_docs(spark, root), timeline_counts(spark, root))


def flatten_participants(spark: SparkSession, root: str) -> DataFrame:
    """One row per participant of every stored match."""
    return flatten.flatten_participants(docs.kept_matches(match_docs(spark, root)))


def flatten_frames(spark: SparkSession, root: str) -> DataFrame:
    """One row per participant snapshot of every frame of every stored timeline."""
    return flatten.flatten_frames(_kept(spark, root, docs.SNAPSHOTS))


def flatten_kill_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per champion kill of every stored timeline."""
    return flatten.flatten_kill_events(_kept(spark, root, docs.EVENTS))


def flatten_damage(spark: SparkSession, root: str) -> DataFrame:
    """One row per damage entry of every champion kill."""
    kills = flatten.flatten_kill_events(_kept(spark, root, docs.EVENTS), keep_lists=True)
    return flatten.flatten_damage(kills)


def missing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Frames lacking the snapshot of some rostered participant."""
    return flatten.missing_snapshots(_kept(spark, root, docs.SNAPSHOTS))


def kill_event_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per timeline, counts of kill events whose fields need care."""
    return flatten.kill_event_anomalies(_kept(spark, root, docs.EVENTS))


def quarantine_corrupt_files(spark: SparkSession, root: str) -> DataFrame:
    """Every unreadable landed file, written as the rejects table."""
    from matchframe.plans.storage import persist_table, work_root

    rejects = docs.quarantine(landed_documents(spark, root))
    return persist_table(rejects, f"{work_root(spark, root)}/rejects")


def document_store(spark: SparkSession, root: str) -> DataFrame:
    """Land both document tables into the deduplicated document store.

    Each run adds only what the store lacks, so rerunning, or rerunning
    after a stop, leaves the store as one run would.
    """
    from matchframe.operators import store
    from matchframe.plans.storage import work_root
    from matchframe.sources.tables import KINDS, load_landings, load_table

    path = f"{work_root(spark, root)}/{DOCUMENT_STORE}"
    for kind, table in KINDS.items():
        landed = store.with_source_identity(load_table(spark, root, table))
        landings = store.with_source_identity(load_landings(spark, root, table))
        store.ingest_landed(kind, landed, path, landings)
    return store.store_view(spark, path)
