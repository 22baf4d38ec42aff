"""Hand-worked cases of the rebalance reports and of landings read late or anew. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from panelforge.operators import audit
from panelforge.plans import jobs, rebalance
from panelforge.plans.landing import Landing
from panelforge.policy import ScreenPolicy
from panelforge.schemas import MACRO_RESPONSES, PANEL, PROVIDER_RESPONSES
from panelforge.sources.profiles import parse_payload
from panelforge.sources.tables import TableStore
from panelforge.streaming.current import landing_stream
from tests.helpers import norm


def test_gaps_skip_weekends_and_holidays(spark):
    # Friday 1 March 2024 to Wednesday 13 March; Monday 4 is a holiday, Saturday 9 has a stray bar.
    days = ["2024-03-01", "2024-03-05", "2024-03-07", "2024-03-09", "2024-03-13"]
    bars = spark.createDataFrame([("A", d, "X") for d in days], "ticker string, bar_ts string, tz string")
    bars = bars.withColumn("bar_ts", F.col("bar_ts").cast("timestamp_ntz"))
    holidays = spark.createDataFrame([("X", dt.date(2024, 3, 4)), ("X", dt.date(2024, 3, 4)), ("Y", dt.date(2024, 3, 6))], "tz string, holiday_date date")
    got = [tuple(r) for r in rebalance.gap_report(bars, holidays).orderBy("first_missing").collect()]
    day = lambda n: dt.date(2024, 3, n)
    assert got == [("A", day(6), day(6), 1), ("A", day(8), day(12), 3)]


def test_returns_never_bridge_a_month(spark):
    rows = [("A", dt.date(2024, 1, 30), 10.0), ("A", dt.date(2024, 1, 31), 20.0), ("A", dt.date(2024, 2, 1), 25.0), ("A", dt.date(2024, 4, 1), 30.0), ("A", dt.date(2024, 4, 2), None)]
    got = rebalance.monthly_returns(spark.createDataFrame(rows, "ticker string, trade_date date, adj_close double")).orderBy("month").collect()
    assert [(r.month.month, r.month_close, r.monthly_return) for r in got] == [(1, 20.0, None), (2, 25.0, 0.25), (4, 30.0, None)]


def test_covariance_over_common_months(spark):
    rows = [("A", 1, 0.1), ("A", 2, 0.3), ("A", 3, None), ("B", 1, 0.2), ("B", 2, 0.6), ("B", 3, 0.9), ("C", 3, 0.1)]
    got = rebalance.return_covariance(spark.createDataFrame(rows, "ticker string, month int, monthly_return double")).collect()
    pairs = {(r.ticker_a, r.ticker_b): (r.n_months, r.covariance, r.correlation) for r in got}
    assert set(pairs) == {("A", "A"), ("A", "B"), ("B", "B")}
    assert pairs["A", "B"] == (2, pytest.approx(0.04), pytest.approx(1.0))


def test_turnover_swaps_with_the_selections(spark):
    kind = "ticker string, market string, sector string, aum bigint"
    old, new = spark.createDataFrame([("A", "US", "s", 1), ("B", "US", "s", 2)], kind), spark.createDataFrame([("B", "US", "t", 3), ("C", "UK", "s", 4)], kind)
    assert {(r.ticker, r.change) for r in rebalance.turnover(old, new).collect()} == {("A", "left"), ("C", "entered")}
    assert {(r.ticker, r.change) for r in rebalance.turnover(new, old).collect()} == {("A", "entered"), ("C", "left")}
    assert rebalance.turnover(old, old).isEmpty()


def test_turnover_of_equal_cutoffs_is_empty(spark, data_dir):
    cutoff = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
    assert jobs.universe_turnover(spark, os.path.join(data_dir, "sf0.01"), cutoff, cutoff).isEmpty()


def test_rebalance_takes_good_answers_only(spark, data_dir, tmp_path):
    landing = os.path.join(data_dir, "sf0.1")
    before = {r.ticker: tuple(r) for r in jobs.universe_assets(spark, landing).collect()}
    none, store = spark.createDataFrame([], MACRO_RESPONSES), TableStore(spark, str(tmp_path))
    run = lambda answers: {r.ticker: tuple(r) for r in rebalance.run_rebalance(Landing(spark, landing), store, spark.createDataFrame(answers, PROVIDER_RESPONSES), none).collect()}
    assert before and run([]) == before
    larger, same, failed = [r for r in before.values() if r[2] == "US"][:3]
    # Made-up answers: one good and repeated, one cut off, one refused.
    profile = lambda r: json.dumps({"sector": r[1], "marketCap": 9 * 10**15})
    now = dt.datetime(2027, 1, 9)
    good = (1, 10**6, larger[0], "profile", now, 200, profile(larger))
    answers = [good, good, (2, 10**6, same[0], "profile", now, 200, profile(same)[:-1]), (3, 10**6, failed[0], "profile", now, 503, profile(failed))]
    after = run(answers)
    assert after[larger[0]][4:6] == (9 * 10**15, 1)
    assert [after[r[0]][4] for r in (same, failed)] == [same[4], failed[4]]
    assert run(answers) == after and store.read("fetched/asset_profiles").count() == 1


def test_stream_takes_files_of_any_age(spark, tmp_path):
    bars = spark.createDataFrame([("A", 1), ("B", 2)], "ticker string, run_id bigint")
    for run, age in ((1, 30), (2, 0)):
        path = str(tmp_path / f"price_bars.parquet-{run}")
        bars.where(F.col("run_id") == run).coalesce(1).write.parquet(path)
        then = dt.datetime.now().timestamp() - age * 86400
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (then, then))
    folder = tmp_path / "landing" / "price_bars.parquet"
    folder.mkdir(parents=True)
    for run in (1, 2):
        for part in (tmp_path / f"price_bars.parquet-{run}").glob("part-*"):
            os.link(part, folder / f"{run}-{part.name}")
    stream = landing_stream(spark, str(tmp_path / "landing"), "price_bars", 1).select("ticker")
    out = str(tmp_path / "out")
    stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start(out).awaitTermination()
    assert {r.ticker for r in spark.read.parquet(out).collect()} == {"A", "B"}


@pytest.mark.parametrize("payload, valid", [
    ('{"a": 1}', True), ('\n{"a": 1}\n', True), ("{'a': 1}", False), ('{"a": NaN}', False), ('{"a": 1}{"b": 2}', False),
    ('{"a": 1} x', False), ('{"a": 1', False), ("[1]", False), ("null", False), ("  ", False), (None, False), ("{}", True),
])
def test_profile_is_one_json_object(spark, payload, valid):
    row = spark.createDataFrame([(payload,)], "payload string").select(parse_payload("payload").alias("p")).first()
    assert row.p.valid is valid


def test_csv_export_keeps_texts(spark, tmp_path):
    store, kind = TableStore(spark, str(tmp_path)), "ticker string, sector string"
    rows = [("A", " Tech "), ("B", ""), ("C", None), ("D", 'two\nlines, "quoted"')]
    store.export_csv(spark.createDataFrame(rows, kind), "csv", ["ticker"])
    assert sorted(tuple(r) for r in store.read_csv("csv", kind).collect()) == rows


def test_table_of_a_stopped_write_is_built(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    os.makedirs(tmp_path / "panel_clean" / "_temporary")
    assert store.create_if_absent(spark.range(3), "panel_clean").count() == 3
    assert store.create_if_absent(spark.range(5), "panel_clean").count() == 3


def test_estimates_hold_for_few_symbols(spark):
    bars = spark.range(300 * 15).selectExpr("concat('z', id % 300) tz", "concat('t', id) ticker", "timestamp_ntz '2024-01-01 00:00:00' bar_ts")
    worst = audit.landing_counts_approx(bars).agg(F.max(F.abs(F.col("n_tickers_est") - 15)), F.max(F.abs(F.col("n_sessions_est") - 15))).first()
    assert max(worst) <= 0.05 * 15


def test_selection_by_month_ignores_later_rows(spark):
    # B overtakes A once it has three days; A has no row in March and stays eligible until then.
    days = {"A": ["2024-01-02", "2024-01-03", "2024-01-04", "2024-02-01"], "B": ["2024-01-31", "2024-02-01", "2024-03-01"]}
    rows = [(t, "Tech", 10 + (t == "B"), 5, dt.date.fromisoformat(d)) for t, dates in days.items() for d in dates]
    clean = spark.createDataFrame(rows, "ticker string, sector string, aum long, volume long, trade_date date")
    quotas = spark.createDataFrame([("US", "Tech", 1)], "market string, sector string, quota int")
    policy = ScreenPolicy(min_days=3, min_avg_volume=5, us_min_aum=1)
    got = rebalance.selection_by_month(clean, quotas, policy).orderBy("month_end").collect()
    assert [(r.month_end.isoformat(), r.ticker) for r in got] == [("2024-01-31", "A"), ("2024-02-29", "A"), ("2024-03-31", "B")]


def test_last_month_is_the_current_selection(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.1")
    by_month, current = jobs.universe_by_month(spark, landing).collect(), jobs.universe_assets(spark, landing).collect()
    last = max(r.month_end for r in by_month)
    assert current and {tuple(r)[1:] for r in by_month if r.month_end == last} == {tuple(r) for r in current}


def test_backtest_holds_what_was_selected_before(spark):
    """Returns made up for the test; ticker C has none in March, and nothing is priced in April."""
    day = dt.date
    chosen = [(day(2024, 1, 31), "A"), (day(2024, 1, 31), "B"), (day(2024, 2, 29), "A"), (day(2024, 2, 29), "C"), (day(2024, 3, 31), "C"), (day(2024, 5, 31), "A")]
    returns = [("A", day(2024, 1, 1), 9.0), ("A", day(2024, 2, 1), 0.1), ("B", day(2024, 2, 1), 0.3), ("A", day(2024, 3, 1), -0.5), ("B", day(2024, 5, 1), None)]
    got = rebalance.backtest(spark.createDataFrame(chosen, "month_end date, ticker string"), spark.createDataFrame(returns, "ticker string, month date, monthly_return double"))
    assert [tuple(norm(x) for x in r) for r in got.orderBy("month").collect()] == [
        (day(2024, 2, 1), 2, 2, 0.2, 1.2, 0.0), (day(2024, 3, 1), 2, 1, -0.5, 0.6, -0.5), (day(2024, 4, 1), 1, 0, None, 0.6, -0.5)
    ]


def test_exclusion_report_names_every_step(spark):
    """A panel made up for the test, with a screen of two days."""
    policy = ScreenPolicy(min_days=2, us_min_aum=100, uk_min_aum=10, min_avg_volume=5)
    assets = {
        "short": ("Tech", 200, 9, 1), "small": ("Tech", 99, 9, 2), "unsized": ("Tech", None, 9, 2), "dry": ("Tech", 200, 4, 2), "fund": ("ETF", None, None, 2),
        "noslot": ("Food", 200, 9, 2), "nosector": (None, 200, 9, 2), "second": ("Tech", 200, 9, 2), "first": ("Tech", 300, 9, 2), "uk.l": ("Tech", 10, 5, 3),
    }
    days = [(dt.date(2024, 1, 1 + k), t, sector, 1.0, volume, 0.0, aum, 1.0, 1.0) for t, (sector, aum, volume, n) in assets.items() for k in range(n)]
    quotas = spark.createDataFrame([("US", "Tech", 1), ("US", "ETF", 1), ("UK", "Tech", 1)], "market string, sector string, quota int")
    status = [(t, "ok", 1) for t in [*assets, "early"]] + [("gone", "empty", 0), ("bad", "error", 3)]
    report = rebalance.exclusion_report(spark.createDataFrame(status, "ticker string, status string, n_bars long"), spark.createDataFrame(days, PANEL), quotas, policy)
    assert {r.ticker: r.outcome for r in report.collect()} == {
        "gone": "no_bars", "bad": "bad_profile", "early": "no_macro", "short": "short_history", "small": "too_small", "unsized": "too_small", "dry": "illiquid",
        "noslot": "no_slots", "nosector": "no_slots", "second": "outranked", "first": "selected", "fund": "selected", "uk.l": "selected",
    }
