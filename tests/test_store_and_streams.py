"""The document store and the streaming jobs: reruns, restarts and late files.

Each test lands tables in its own folder of the test run's scratch space;
the stores and checkpoints go below the session's checkpoint folder.
"""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchframe.plans import documents, farming, series, streams


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_document_store_rerun_adds_nothing(spark, data_dir):
    root = str(data_dir / "odd")
    first = _rows(documents.document_store(spark, root))
    second = _rows(documents.document_store(spark, root))
    assert first == second
    keys = Counter((k, m) for (k, m, *_rest) in first.elements())
    assert max(keys.values()) == 1


@pytest.fixture(params=["sf0.001", "odd"])
def landing_root(spark, data_dir, scratch, request):
    """A landed-tables folder whose document tables are folders that grow.

    The odd tables hold matches whose copies differ, so the streams must keep
    the same (earliest) copy as the batch jobs.
    """
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", request.node.name)
    root = scratch / f"landing-{safe}"
    src = str(data_dir / request.param)
    for name in ("match_docs", "match_timelines"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        cut = df.select(F.percentile_approx("landed_at", 0.5)).first()[0]
        df.filter(F.col("landed_at") <= cut).write.parquet(str(root / f"{name}.parquet"))
    return src, str(root)


def _land_rest(spark, src, root):
    for name in ("match_docs", "match_timelines"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        cut = spark.read.parquet(f"{root}/{name}.parquet").select(F.max("landed_at")).first()[0]
        df.filter(F.col("landed_at") > cut).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_streaming_farming_report_counts_each_match_once(spark, landing_root):
    src, root = landing_root
    streams.streaming_farming_report(spark, root, max_files=1)
    _land_rest(spark, src, root)
    got = _rows(streams.streaming_farming_report(spark, root, max_files=1))
    again = _rows(streams.streaming_farming_report(spark, root))
    assert got == again
    want = _rows(farming.farming_report(spark, src))
    assert got == want


def test_streaming_series_refresh_after_restart(spark, landing_root):
    src, root = landing_root
    streams.streaming_series_refresh(spark, root)
    _land_rest(spark, src, root)
    got = _rows(streams.streaming_series_refresh(spark, root))
    want = _rows(series.cumulative_series(spark, src))
    assert got == want


def test_streaming_document_ingest_matches_the_batch_store(spark, landing_root):
    src, root = landing_root
    streams.streaming_document_ingest(spark, root)
    _land_rest(spark, src, root)
    got = _rows(streams.streaming_document_ingest(spark, root))
    want = _rows(documents.document_store(spark, src))
    assert got == want


def test_stored_documents_change_only_under_force(spark, scratch):
    import builders as b
    from matchframe.operators.store import current_documents, store_selected_documents

    store = str(scratch / "forced-store")
    players = [b.participant("pa", 10, 0)]
    selected_cols = "request_id bigint, rank int, list_pos int, match_id string, has_timeline boolean, overwrite boolean"
    no_timelines = b.match_timelines(spark, [])

    def run(duration, force):
        docs = b.match_docs(spark, [b.match_row("data/pa/match_F1.json", "F1", ["pa"], players, duration)])
        selected = spark.createDataFrame([(1, 1, 0, "F1", False, force)], selected_cols)
        store_selected_documents(selected, docs, no_timelines, store)
        return [r.info.gameDuration for r in current_documents(spark, store, "match").collect()]

    assert run(600, False) == [600]
    assert run(900, False) == [600]  # a changed payload does not replace the stored one
    assert run(900, True) == [900]  # unless the download is forced


def test_a_forced_download_stores_the_newest_copy_and_others_the_earliest(spark, scratch):
    from datetime import timedelta

    import builders as b
    from matchframe.operators.store import current_documents, store_selected_documents

    players = [b.participant("pa", 10, 0)]
    times = [(600, 1), (700, 0), (900, 3), (800, 2)]
    rows = [b.match_row("data/pa/match_F1.json", "F1", ["pa"], players, duration, landed=b.T0 + timedelta(days=day)) for duration, day in times]
    rows += [b.match_row("data/pb/match_F1.json", "F1", ["pa"], players, 901, landed=b.T0 + timedelta(days=3)), b.broken_row("data/pa/match_F1.json", landed=b.T0 + timedelta(days=9))]
    cols = "request_id bigint, rank int, list_pos int, match_id string, has_timeline boolean, overwrite boolean"

    def run(store, *forced):
        selected = spark.createDataFrame([(i, 1, 0, "F1", False, force) for i, force in enumerate(forced)], cols)
        store_selected_documents(selected, b.match_docs(spark, rows), b.match_timelines(spark, []), str(scratch / store))
        return [r.info.gameDuration for r in current_documents(spark, str(scratch / store), "match").collect()]

    assert run("newest", False) == [700]
    assert run("newest", False, True) == [900] and run("newest", True) == [900]
    assert run("newest", False) == [900]
    assert run("newest-at-once", True) == [900]


def test_changes_of_stored_documents(spark):
    from datetime import timedelta

    import builders as b
    from matchframe.operators.store import document_changes

    at = lambda day: b.T0 + timedelta(days=day)
    one, two = b.snapshot(1, 5, 6), b.snapshot(2, 7, 8)
    row = lambda match, snapshots, day: b.timeline_row(f"data/p/match_{match}_timeline.json", match, ["p"], [b.frame(0, snapshots, None)], landed=at(day))
    rows = [
        row("same", {"1": one, "2": two}, 0), row("same", {"2": two, "1": one}, 2),
        row("other", {"1": one}, 0), row("other", {"1": one}, 1), row("other", {"1": two}, 2),
        row("once", {"1": one}, 0), row("once", {"1": two}, 0),
        row("not wanted", {"1": one}, 0),
    ]
    wanted = spark.createDataFrame([("same",), ("other",), ("once",), ("absent",)], "match_id string")
    found = {r.match_id: (r.stored_at, r.newest_at, r.changed) for r in document_changes("timeline", wanted, b.match_timelines(spark, rows)).collect()}
    assert found == {"same": (at(0), at(2), False), "other": (at(0), at(2), True), "once": (at(0), at(0), False)}


def test_store_rejects_and_latest_runs(spark, data_dir):
    from matchframe.operators.documents import quarantine
    from matchframe.operators.store import rejects_view
    from matchframe.plans.storage import latest_run, persist_table, work_root
    from matchframe.sources.tables import landed_documents

    root = str(data_dir / "odd")
    documents.document_store(spark, root)
    store = f"{work_root(spark, root)}/store"
    got = _rows(rejects_view(spark, store))
    want = _rows(quarantine(landed_documents(spark, root)))
    assert got == want and sum(got.values()) > 0

    base = f"{work_root(spark, root)}/latest-check"
    persist_table(spark.range(3), base)
    newest = persist_table(spark.range(5), base)
    assert sorted(r.id for r in latest_run(spark, base).collect()) == sorted(r.id for r in newest.collect())


def _leave_temporary(folder):
    """What a write leaves that was stopped before its first task finished."""
    (folder / "_temporary" / "0").mkdir(parents=True)


def _work(spark, root):
    from pathlib import Path

    from matchframe.plans.storage import work_root

    return Path(work_root(spark, root).removeprefix("file:"))


def test_document_store_after_a_stopped_first_write(spark, landing_root):
    src, root = landing_root
    for table in ("match_documents", "timeline_documents", "landings", "rejects"):
        _leave_temporary(_work(spark, root) / "store" / table)
    _land_rest(spark, src, root)
    assert _rows(documents.document_store(spark, root)) == _rows(documents.document_store(spark, src))


def test_document_store_after_its_input_was_rewritten(spark, data_dir, scratch):
    root = scratch / "rewritten"
    whole = spark.read.parquet(str(data_dir / "sf0.001" / "match_docs.parquet")).toArrow()
    timelines = spark.read.parquet(str(data_dir / "sf0.001" / "match_timelines.parquet"))
    import pyarrow.parquet as pq

    root.mkdir()
    timelines.write.parquet(str(root / "match_timelines.parquet"))
    pq.write_table(whole.slice(0, whole.num_rows // 2), root / "match_docs.parquet")
    documents.document_store(spark, str(root)).count()
    pq.write_table(whole.take(list(range(whole.num_rows))[::-1]), root / "match_docs.parquet")
    spark.catalog.refreshByPath(str(root / "match_docs.parquet"))
    got = _rows(documents.document_store(spark, str(root)))
    assert got == _rows(documents.document_store(spark, str(data_dir / "sf0.001")))


def test_streams_after_a_stopped_first_batch_and_files_out_of_order(spark, data_dir, scratch):
    root, src = scratch / "late-first", str(data_dir / "odd")
    for name in ("match_docs", "match_timelines"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        cut = df.select(F.percentile_approx("landed_at", 0.5)).first()[0]
        df.filter(F.col("landed_at") > cut).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    base = _work(spark, str(root)) / "streams"
    for job in ("farming_report", "series_refresh"):
        for table in ("rows", "matches"):
            _leave_temporary(base / job / "out" / table / "batch_id=0" / "attempt=stopped")
    # A finished file without the marker of a finished write: its rows must not count.
    stray = spark.createDataFrame([("stray", 1)], "match_id string, participant_id int")
    stray.write.parquet(str(base / "farming_report/out/rows/batch_id=0/attempt=cut"))
    (base / "farming_report/out/rows/batch_id=0/attempt=cut/_SUCCESS").unlink()
    streams.streaming_farming_report(spark, str(root), max_files=1)
    streams.streaming_series_refresh(spark, str(root), max_files=1)
    for name in ("match_docs", "match_timelines"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        cut = df.select(F.percentile_approx("landed_at", 0.5)).first()[0]
        df.filter(F.col("landed_at") <= cut).write.mode("append").parquet(str(root / f"{name}.parquet"))
    assert _rows(streams.streaming_farming_report(spark, str(root), max_files=1)) == _rows(farming.farming_report(spark, src))
    assert _rows(streams.streaming_series_refresh(spark, str(root), max_files=1)) == _rows(series.cumulative_series(spark, src))


def test_two_stale_pages_of_one_fetch_report_their_own_losses(spark):
    from datetime import datetime

    from matchframe.operators.players import stale_history_pages

    old, new = datetime(2024, 1, 1), datetime(2024, 1, 2)
    pages = [("p", 0, old, ["a", "b", "c"]), ("p", 0, old, ["a", "d"]), ("p", 0, new, ["a", "e"])]
    found = stale_history_pages(spark.createDataFrame(pages, "puuid string, start int, fetched_at timestamp_ntz, match_ids array<string>"))
    assert sorted((r["n_ids"], r["n_dropped"]) for r in found.collect()) == [(2, 1), (3, 2)]
