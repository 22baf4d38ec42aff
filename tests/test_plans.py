"""Physical-plan checks: pushdown, pruning, top-k limits, and no Python in the hot path."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest

from panelforge.operators import screening
from panelforge.plans import jobs
from panelforge.plans.landing import Landing

PURE_JOBS = [
    n
    for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_")
    and n not in {"ingest_panel", "ingest_panel_local", "ingest_panel_no_lookahead", "bars_latest_version",
                  "bars_quarantine", "clean_panel_build", "universe_rows", "universe_assets",
                  "universe_asset_history", "panel_csv_export", "ingest_status", "sector_rank_rows",
                  "sector_rank_assets"}
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_window_filter_and_pruning_reach_the_scan(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(land.history_in_window)
    assert "PushedFilters: [IsNotNull(bar_ts), GreaterThanOrEqual(bar_ts," in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "bar_ts" in line][0]
    assert "open" not in scan and "high" not in scan and "dividends" not in scan


def test_top_k_selection_limits_before_the_shuffle(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(screening.universe_rows(land.eligible_rows(), land.sector_quotas))
    assert "WindowGroupLimit" in text


def test_macro_table_is_broadcast(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "sf0.001"))
    assert "BroadcastHashJoin" in plan_text(land.joined)


def test_checked_broadcast_only_below_the_limit(spark):
    from panelforge.operators.sizing import checked_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    hinted = big.join(checked_broadcast(small, max_rows=10), "k")
    assert "BroadcastHashJoin" in plan_text(hinted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = big.join(checked_broadcast(small, max_rows=9), "k")
        assert "BroadcastHashJoin" not in plan_text(plain)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
