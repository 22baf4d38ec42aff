"""A run that appends sessions leaves the same panel and screen as a full rebuild, without reading older rows.

The landing is made up for the test: a few tickers, two macro series, and files that land one after another.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from panelforge.operators import screening, timeseries
from panelforge.plans import ingest, totals
from panelforge.plans.landing import Landing
from panelforge.schemas import LANDING, PANEL
from panelforge.sources import landing as landed
from panelforge.sources.tables import BucketedTable, TableStore
from tests.helpers import rows

START = dt.datetime(2024, 1, 1)


class Folder:
    """A landing whose files are written one by one."""

    def __init__(self, spark, path):
        self.spark, self.path, self.run = spark, str(path), 0

    def add(self, table: str, found: list[dict]) -> None:
        kind = LANDING[table]
        frame = self.spark.createDataFrame([tuple(r.get(c) for c in kind.names) for r in found], kind)
        frame.coalesce(1).write.mode("append").parquet(f"{self.path}/{table}.parquet")

    def bars(self, days: dict[str, list[int]], close: float = 1.0) -> None:
        self.run += 1
        at = START + dt.timedelta(days=400 + self.run)
        self.add("price_bars", [
            dict(ticker=t, bar_ts=START + dt.timedelta(days=d), tz="America/New_York", close=close + d, volume=None if d % 5 == 4 else 100 + d, run_id=self.run, fetched_at=at)
            for t, ds in days.items() for d in ds
        ])

    def profiles(self, sizes: dict[str, int]) -> None:
        self.run += 1
        at = START + dt.timedelta(days=400 + self.run)
        self.add("asset_profiles", [dict(ticker=t, run_id=self.run, fetched_at=at, payload=json.dumps({"sector": "Tech", "marketCap": v})) for t, v in sizes.items()])


@pytest.fixture()
def folder(spark, tmp_path, data_dir):
    made = Folder(spark, tmp_path / "landing")
    spark.read.parquet(os.path.join(data_dir, "sf0.001", "macro_downloads.parquet")).write.parquet(f"{made.path}/macro_downloads.parquet")
    made.add("watchlist", [dict(ticker=t) for t in ("A", "B", "C", "D")])
    made.add("sector_fixes", [dict(ticker="B", sector="Food")])
    made.bars({"A": [0, 1, 2], "B": [0, 1, 2], "C": [1, 2], "X": [0]})
    made.profiles({"A": 10, "B": 20, "C": 30, "D": 40})
    return made


def resumed(spark, folder, store):
    """The panel after a resume; it and its totals must equal a full rebuild."""
    got = ingest.run_ingest_resume(Landing(spark, folder.path), store, n_buckets=64)
    full = Landing(spark, folder.path).panel().checkpoint()
    assert rows(got) == rows(full)
    assert rows(store.read("panel_raw_totals")) == rows(totals.ticker_totals(full))
    return got


def test_later_sessions_are_appended(spark, folder, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "tables"))
    before = set(resumed(spark, folder, store).inputFiles())
    for days in ([3, 4, 9], [10, 40]):
        folder.bars({"A": days, "B": days, "X": days})
        with monkeypatch.context() as patched:
            read = landed.read_landing

            def no_old_bars(spark, path, name):
                assert name != "price_bars"
                return read(spark, path, name)

            patched.setattr(landed, "read_landing", no_old_bars)
            after = set(ingest.run_ingest_resume(Landing(spark, folder.path), store, n_buckets=64).inputFiles())
        assert before < after
        before = after
        resumed(spark, folder, store)


def test_restated_tickers_are_computed_anew(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    resumed(spark, folder, store)
    # B restates a session and gains one, A only gains one, D comes in with earlier sessions.
    folder.bars({"A": [3, 5], "B": [2, 3], "D": [0, 1]}, close=7.0)
    resumed(spark, folder, store)
    # New sizes change all of a ticker's rows, also together with new sessions.
    folder.profiles({"A": 11, "B": 20})
    folder.bars({"A": [6], "B": [6], "C": [6]})
    resumed(spark, folder, store)


def test_fill_continues_from_carried_values(spark):
    day = lambda n: dt.date(2024, 1, n)
    row = lambda t, d, a, b: (day(d), t, "Tech", 1.0, 5, 0.0, 9, a, b)
    old = [row("A", 1, 1.0, None), row("A", 2, None, 7.0), row("B", 1, None, None)]
    new = [row("A", 3, None, None), row("A", 4, 2.0, None), row("A", 5, None, None), row("B", 3, None, None), row("B", 4, 3.0, None)]
    frame = lambda found: spark.createDataFrame(found, PANEL)
    carried = totals.ticker_totals(timeseries.forward_fill(frame(old)))
    whole = timeseries.forward_fill(frame(old + new)).where("trade_date > '2024-01-02'")
    assert rows(timeseries.continue_fill(frame(new), carried)) == rows(whole)


def test_metrics_of_totals_equal_those_of_rows(spark):
    row = lambda t, d, sector, volume, aum: (dt.date(2024, 1, d), t, sector, 1.0, volume, 0.0, aum, 1.0, 1.0)
    panel = spark.createDataFrame([row("A", 1, "Tech", 5, 9), row("A", 2, "Tech", None, 9), row("A", 3, "Tech", 8, 9), row("B", 1, None, None, None)], PANEL)
    assert rows(screening.metrics_of_totals(totals.ticker_totals(panel))) == rows(screening.ticker_metrics(panel))
    assert screening.metrics_of_totals(totals.ticker_totals(panel.limit(0))).isEmpty()


def test_appended_rows_go_with_their_bucket(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), n_buckets=2)
    frame = lambda *v: spark.createDataFrame([(f"T{x}", x, x % 2) for x in v], "ticker string, v int, bucket int")
    values = lambda df: sorted(r.v for r in df.collect())
    table.replace_all(frame(0, 1))
    assert table.append(frame(2, 3)) == 2 and table.append(frame(5)) == 1 and table.append(frame()) == 0
    assert values(table.read()) == [0, 1, 2, 3, 5] and values(table.read_buckets([1])) == [1, 3, 5] and table.n_appended() == 2
    table.replace_buckets(frame(7), [1])
    assert values(table.read()) == [0, 2, 7] and table.n_appended() == 1
    table.append(frame(9, 4))
    assert values(table.read()) == [0, 2, 4, 7, 9]
