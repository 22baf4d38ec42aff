"""Guards that must stop a job, and the accuracy of the cheap landing monitor."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from panelforge.plans import ingest, jobs
from panelforge.plans.landing import Landing
from panelforge.sources import landing as landing_src
from panelforge.sources import macro
from panelforge.sources.tables import TableStore


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_landing_estimates_within_five_percent(spark, data_dir, dataset):
    path = os.path.join(data_dir, dataset)
    est = {r.tz: r for r in jobs.landing_counts_approx(spark, path).collect()}
    bars = Landing(spark, path).price_bars
    exact = bars.groupBy("tz").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("ticker").alias("t"),
        F.count_distinct("ticker", "bar_ts").alias("s"),
    )
    for r in exact.collect():
        e = est[r.tz]
        assert e.n_rows == r.n
        assert abs(e.n_tickers_est - r.t) <= 0.05 * r.t
        assert abs(e.n_sessions_est - r.s) <= 0.05 * r.s


def test_missing_seed_table_fails(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(AnalysisException):
        landing_src.watchlist_scan(spark, empty).collect()


def _copy_landing(src: str) -> str:
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(src):
        shutil.copy(os.path.join(src, name), os.path.join(dst, name))
    return dst


def test_ingest_fails_without_usable_macro_series(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    dst = _copy_landing(src)
    table = pq.read_table(os.path.join(src, "macro_downloads.parquet"))
    # Made-up outage for the test: every UK index download answered 503.
    is_uk = pc.equal(table.column("series_id"), "UKCPIM")
    status = pc.if_else(is_uk, pa.scalar(503, pa.int32()), table.column("http_status"))
    broken = table.set_column(table.schema.get_field_index("http_status"), "http_status", status)
    out = os.path.join(dst, "macro_downloads.parquet")
    os.remove(out)
    pq.write_table(broken, out)
    with pytest.raises(macro.MissingSeriesError, match="UKCPIM"):
        ingest.run_ingest(Landing(spark, dst), TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))


def test_ingest_fails_when_no_seeded_ticker_is_ok(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    dst = _copy_landing(src)
    out = os.path.join(dst, "watchlist.parquet")
    os.remove(out)
    # Made-up seed list naming symbols that were never landed.
    pq.write_table(pa.table({"ticker": ["NOPE1", "NOPE2"]}), out)
    with pytest.raises(ingest.NoTickerIngestedError):
        ingest.run_ingest(Landing(spark, dst), TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    with pytest.raises(ingest.NoTickerIngestedError):
        jobs.ingest_status(spark, dst)
