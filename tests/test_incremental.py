"""Streams and the resumable ingest end where a full rebuild would.

The landing is rebuilt in a scratch folder with one file per ingest run, so
files can arrive in batches, late, or twice.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from panelforge.plans import ingest, jobs
from panelforge.plans.landing import Landing
from panelforge.schemas import BAR_COLUMNS
from panelforge.sources import bars, profiles
from panelforge.sources.tables import TableStore
from panelforge.streaming.current import StreamTables
from tests.helpers import rows

STATIC = ("watchlist", "macro_downloads", "ingest_runs", "sector_fixes", "sector_quotas")


def _runs(table):
    return sorted(set(table.column("run_id").to_pylist()))


def make_landing(src: str, runs_wanted=None, relanded=None) -> str:
    """Copy a landing, splitting bars and profiles into one file per run."""
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in STATIC:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    add_runs(src, dst, runs_wanted, relanded)
    return dst


def add_runs(src: str, dst: str, runs_wanted=None, relanded=None) -> None:
    for name in ("price_bars", "asset_profiles"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        for i, run in enumerate(_runs(table)):
            if runs_wanted is not None and run not in runs_wanted:
                continue
            part = table.filter(pc.equal(table.column("run_id"), run))
            pq.write_table(part, os.path.join(folder, f"run-{run}.parquet"))
            if relanded and run in relanded:
                pq.write_table(part, os.path.join(folder, f"run-{run}-again.parquet"))


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_bar_and_profile_streams_equal_batch_merge(spark, src):
    all_runs = _runs(pq.read_table(os.path.join(src, "price_bars.parquet")))
    landing = make_landing(src, runs_wanted=set(all_runs[::2]), relanded={all_runs[0]})
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = StreamTables(spark, landing, root=root)
    tables.run_bars(max_files_per_trigger=1)
    # Later runs land after a restart: the stream resumes from its checkpoint.
    add_runs(src, landing, runs_wanted=set(all_runs[1::2]), relanded={all_runs[-1]})
    got = StreamTables(spark, landing, root=root).run_bars(max_files_per_trigger=2)
    expected = bars.bars_latest_version(spark.read.parquet(os.path.join(src, "price_bars.parquet")))
    assert rows(got) == rows(expected.select(*BAR_COLUMNS))
    # A rerun with nothing new leaves the table unchanged.
    again = StreamTables(spark, landing, root=root).run_bars()
    assert rows(again) == rows(got)
    prof = StreamTables(spark, landing, root=root).run_profiles(max_files_per_trigger=1)
    expected_prof = profiles.profile_defaults(spark.read.parquet(os.path.join(src, "asset_profiles.parquet")))
    assert rows(prof) == rows(expected_prof)


def test_current_bars_merge_new_files_only(spark, src):
    all_runs = _runs(pq.read_table(os.path.join(src, "price_bars.parquet")))
    landing = make_landing(src, runs_wanted=set(all_runs[1:]))
    jobs.bars_latest_version(spark, landing)
    add_runs(src, landing, runs_wanted={all_runs[0]})
    got = jobs.bars_latest_version(spark, landing)
    expected = bars.bars_latest_version(spark.read.parquet(os.path.join(src, "price_bars.parquet")))
    assert rows(got) == rows(expected.select(*BAR_COLUMNS))
    # With nothing new, the same files stay in place.
    assert sorted(jobs.bars_latest_version(spark, landing).inputFiles()) == sorted(got.inputFiles())


def test_panel_stream_equals_full_ingest(spark, src):
    all_runs = _runs(pq.read_table(os.path.join(src, "price_bars.parquet")))
    landing = make_landing(src, runs_wanted=set(all_runs[:2]))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    StreamTables(spark, landing, root=root).run_panel(max_files_per_trigger=1)
    add_runs(src, landing, runs_wanted=set(all_runs[2:]))
    got = StreamTables(spark, landing, root=root).run_panel(max_files_per_trigger=3)
    assert rows(got) == rows(Landing(spark, src).panel())


def test_resume_after_new_runs_and_interruption(spark, src):
    all_runs = _runs(pq.read_table(os.path.join(src, "price_bars.parquet")))
    landing = make_landing(src, runs_wanted=set(all_runs[:-2]))
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = ingest.run_ingest_resume(Landing(spark, landing), store)
    assert rows(first) == rows(Landing(spark, landing).panel())
    add_runs(src, landing, runs_wanted=set(all_runs[-2:]))
    full = rows(Landing(spark, src).panel())
    # An attempt that wrote part of the new panel but stopped before committing its state.
    partial = ingest.BucketedTable(spark, store.path("panel_raw"), 16)
    stale = partial.with_bucket(Landing(spark, src).panel()).where("bucket = 0").checkpoint(eager=True)
    partial.replace_buckets(stale, [0])
    got = ingest.run_ingest_resume(Landing(spark, landing), store)
    assert rows(got) == full
    assert rows(ingest.run_ingest_resume(Landing(spark, landing), store)) == full


def test_bar_stream_recovers_from_a_stopped_batch(spark, src):
    all_runs = _runs(pq.read_table(os.path.join(src, "price_bars.parquet")))
    landing = make_landing(src, runs_wanted=set(all_runs[:2]))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = StreamTables(spark, landing, root=root)
    tables.run_bars(max_files_per_trigger=1)
    last = tables.store.read("_progress/bars_current-applying").first()["batch_id"]
    add_runs(src, landing, runs_wanted=set(all_runs[2:]))
    # Simulated stop: the next batch recorded its id and emptied the buckets it
    # had started to replace, then the process ended before the batch committed.
    tables.store.replace(spark.createDataFrame([(last + 1,)], "batch_id bigint"), "_progress/bars_current-applying")
    next_file = spark.read.parquet(os.path.join(landing, "price_bars.parquet", f"run-{all_runs[2]}.parquet"))
    buckets = sorted(r["bucket"] for r in tables.bars.with_bucket(next_file).select("bucket").distinct().collect())
    before = tables.bars.read().count()
    tables.bars.replace_buckets(tables.bars.read().limit(0).checkpoint(eager=True), buckets)
    assert tables.bars.read().count() < before
    got = StreamTables(spark, landing, root=root).run_bars(max_files_per_trigger=1)
    expected = bars.bars_latest_version(spark.read.parquet(os.path.join(src, "price_bars.parquet")))
    assert rows(got) == rows(expected.select(*BAR_COLUMNS))


def test_stored_panel_is_reused_only_while_current(spark, src):
    all_runs = _runs(pq.read_table(os.path.join(src, "price_bars.parquet")))
    landing = make_landing(src, runs_wanted=set(all_runs[:-1]))
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert ingest.current_panel(Landing(spark, landing), store) is None
    ingest.run_ingest(Landing(spark, landing), store, csv_name=None)
    stored = ingest.current_panel(Landing(spark, landing), store)
    assert stored is not None and rows(stored) == rows(Landing(spark, landing).panel())
    # Another build window is another panel.
    other = Landing(spark, landing, end=Landing(spark, landing).end.replace(year=2020))
    assert ingest.current_panel(other, store) is None
    add_runs(src, landing, runs_wanted={all_runs[-1]})
    assert ingest.current_panel(Landing(spark, landing), store) is None
