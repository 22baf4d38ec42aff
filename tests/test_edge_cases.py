"""Hand-worked cases for the semantics that are easy to get wrong.

All symbols, prices and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelforge import schemas
from panelforge.functions import columns
from panelforge.operators import audit, enrich, screening, timeseries
from panelforge.plans.landing import ingest_status
from panelforge.policy import ScreenPolicy
from panelforge.sources import bars, macro, profiles
from panelforge.sources.tables import TableStore

D = dt.date
TS = dt.datetime
PANEL_DDL = (
    "trade_date date, ticker string, sector string, adj_close double, volume bigint, "
    "div_yield double, aum bigint, us_inflation_exp double, uk_cpi double"
)


def panel_rows(spark, rows):
    return spark.createDataFrame(rows, PANEL_DDL)


def test_fills_stay_in_ticker_and_drop_unmatched(spark):
    days = [D(2024, 1, d) for d in range(1, 6)]
    x = [None, 2.0, None, 3.0, None]
    rows = [(d, "X", "S", 1.0, 1, 0.0, 1, v, None) for d, v in zip(days, x)]
    rows += [(d, "Y", "S", 1.0, 1, 0.0, 1, None, None) for d in days]
    df = panel_rows(spark, rows)
    ff = timeseries.forward_fill(df)
    got = [r.us_inflation_exp for r in ff.where("ticker = 'X'").orderBy("trade_date").collect()]
    assert got == [None, 2.0, 2.0, 3.0, 3.0]
    bf = timeseries.backward_fill(ff)
    got = [r.us_inflation_exp for r in bf.where("ticker = 'X'").orderBy("trade_date").collect()]
    assert got == [2.0, 2.0, 2.0, 3.0, 3.0]
    kept = timeseries.drop_missing_macro(bf)
    assert {r.ticker for r in kept.collect()} == {"X"}
    assert kept.count() == 5
    # Idempotence of the forward fill.
    assert sorted(timeseries.forward_fill(ff).collect()) == sorted(ff.collect())


def test_lag_exact_join_and_asof_differ(spark):
    months = [D(2024, m, 1) for m in (4, 5, 6, 7)]
    long_rows = [("UKCPIM", d, v) for d, v in zip(months, [100.0, 101.0, 102.0, 103.0])]
    bar_days = [D(2024, 4, 30), D(2024, 5, 1), D(2024, 6, 3), D(2024, 7, 1)]
    long_rows += [("BEI10Y", d, 2.0) for d in bar_days]
    macro_long = spark.createDataFrame(long_rows, "series_id string, obs_date date, value double")
    lagged = timeseries.publication_lag(macro_long)
    uk = [r.value for r in lagged.where("series_id = 'UKCPIM'").orderBy("obs_date").collect()]
    assert uk == [None, 100.0, 101.0, 102.0]
    wide = timeseries.macro_align(lagged)
    panel = panel_rows(spark, [(d, "T", "S", 1.0, 1, 0.0, 1, None, None) for d in bar_days])
    joined = timeseries.macro_left_join(panel.drop("us_inflation_exp", "uk_cpi"), wide)
    got = [r.uk_cpi for r in joined.orderBy("trade_date").collect()]
    assert got == [None, 100.0, None, 102.0]
    filled = timeseries.backward_fill(timeseries.forward_fill(joined))
    assert [r.uk_cpi for r in filled.orderBy("trade_date").collect()] == [100.0, 100.0, 100.0, 102.0]
    asof = timeseries.macro_asof_attach(panel, wide)
    assert [r.uk_cpi for r in asof.orderBy("trade_date").collect()] == [None, 100.0, 101.0, 102.0]


def test_asof_after_last_and_before_first_observation(spark):
    wide = spark.createDataFrame(
        [(D(2024, 1, 10), 1.0, None), (D(2024, 1, 12), None, 5.0)],
        "obs_date date, us_inflation_exp double, uk_cpi double",
    )
    days = [D(2024, 1, 9), D(2024, 1, 11), D(2024, 3, 1)]
    panel = panel_rows(spark, [(d, "T", "S", 1.0, 1, 0.0, 1, None, None) for d in days])
    got = [(r.us_inflation_exp, r.uk_cpi) for r in timeseries.macro_asof_attach(panel, wide).orderBy("trade_date").collect()]
    assert got == [(None, None), (1.0, None), (1.0, 5.0)]


def test_session_dates_by_zone(spark):
    df = spark.createDataFrame(
        [(TS(2024, 7, 1), "Europe/London"), (TS(2024, 1, 8), "Europe/London"), (TS(2024, 7, 1), "America/New_York")],
        "bar_ts timestamp_ntz, tz string",
    )
    out = df.select(columns.utc_session_date().alias("u"), columns.local_session_date().alias("l")).collect()
    assert [r.u for r in out] == [D(2024, 6, 30), D(2024, 1, 8), D(2024, 7, 1)]
    assert [r.l for r in out] == [D(2024, 7, 1), D(2024, 1, 8), D(2024, 7, 1)]


def test_uk_suffix_against_console_pattern(spark):
    tickers = ["AAA.L", "BB.l", "QQL", "ZLZ", "LZZ"]
    df = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    out = df.select(
        "ticker",
        columns.is_uk_suffix().alias("suffix"),
        columns.regex_contains(F.col("ticker"), audit.CONSOLE_UK_PATTERN).alias("regex"),
    ).collect()
    assert {r.ticker for r in out if r.suffix} == {"AAA.L", "BB.l"}
    assert {r.ticker for r in out if r.regex} == {"AAA.L", "QQL", "ZLZ"}
    split = audit.market_split(df, "regex").first()
    assert (split.n_uk, split.n_other) == (3, 2)
    split = audit.market_split(df, "suffix").first()
    assert (split.n_uk, split.n_other) == (2, 3)


def test_numbers_coerce_to_null(spark):
    df = spark.createDataFrame([("1.5",), (".",), ("",), ("NaN",), (" 2 ",)], "t string")
    assert [r.v for r in df.select(columns.numeric_coerce("t").alias("v")).collect()] == [1.5, None, None, None, 2.0]


def _downloads(spark, rows):
    return spark.createDataFrame(rows, schemas.MACRO_DOWNLOADS)


def test_macro_headers_crlf_blank_lines_and_choice(spark):
    t0 = TS(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "A", t0, 200, "X, date\r\n1.5,2024-01-01\r\n\r\n.,2024-01-02\r\n"),
        (2, "B", t0, 200, " observation_date ,B\n2024-01-01,7\n2024-01-01,8\n"),
        (3, "B", TS(2026, 2, 1, tzinfo=dt.timezone.utc), 503, "<html>down</html>"),
        (4, "B", TS(2026, 3, 1, tzinfo=dt.timezone.utc), 200, ""),
        (5, "C", t0, 200, "DATE,C\n"),
    ]
    dl = _downloads(spark, rows)
    got = {(r.series_id, r.obs_date, r.value) for r in macro.macro_series_scan(dl).collect()}
    assert got == {("A", D(2024, 1, 1), 1.5), ("A", D(2024, 1, 2), None), ("B", D(2024, 1, 1), 8.0)}
    check = {r.series_id: r for r in macro.macro_download_check(dl).collect()}
    assert (check["B"].n_downloads, check["B"].n_usable, check["B"].chosen_download_id) == (3, 1, 2)
    assert (check["A"].n_obs, check["A"].n_missing, check["A"].ok) == (2, 1, True)
    assert (check["C"].n_usable, check["C"].chosen_download_id, check["C"].n_obs, check["C"].ok) == (0, None, 0, False)
    with pytest.raises(macro.MissingSeriesError, match="C"):
        macro.require_series(check_df := macro.macro_download_check(dl), ["A", "C"])
    macro.require_series(check_df, ["A", "B"])


def test_macro_bad_date_fails(spark):
    dl = _downloads(spark, [(1, "A", TS(2026, 1, 1, tzinfo=dt.timezone.utc), 200, "date,A\n2024-13-45,1\n")])
    with pytest.raises(Exception, match="unparseable date"):
        macro.macro_series_scan(dl).collect()


def _profiles(spark, payloads):
    t = TS(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(f"T{i}", 1, t, p) for i, p in enumerate(payloads)], schemas.ASSET_PROFILES)


def test_profile_parsing(spark):
    payloads = [
        '{"a": 1, "a": 2, "b": null, "c": "caf\\u00e9", "d": {"e": [1, 2]}, "g": true}',
        '{"a": 1, "b": "x',
        "[1, 2]",
        '{"a": 1} trailing',
        '{"c": "café"}',
    ]
    out = {r.ticker: r for r in profiles.asset_profile_scan(_profiles(spark, payloads)).collect()}
    assert out["T0"].valid and out["T0"].attrs == {"a": "2", "b": None, "c": "café", "d": '{"e":[1,2]}', "g": "true"}
    assert [out[t].valid for t in ("T1", "T2", "T3")] == [False, False, False]
    assert out["T1"].attrs is None
    assert out["T4"].attrs == {"c": "café"}


def test_size_and_sector_defaults_apply_to_absent_keys_only(spark):
    payloads = [
        "{}",
        '{"marketCap": 5}',
        '{"totalAssets": 7, "marketCap": 5}',
        '{"totalAssets": null, "marketCap": 5, "sector": null, "dividendYield": null}',
        '{"marketCap": 12.9}',
        '{"marketCap": 5',
    ]
    out = {r.ticker: r for r in profiles.profile_defaults(_profiles(spark, payloads)).collect()}
    assert [out[f"T{i}"].aum for i in range(5)] == [0, 5, 7, None, 12]
    assert (out["T0"].sector, out["T0"].div_yield) == ("Unknown", 0.0)
    assert (out["T3"].sector, out["T3"].div_yield) == (None, None)
    assert (out["T5"].profile_ok, out["T5"].sector, out["T5"].aum) == (False, None, None)


def test_latest_profile_wins_even_if_invalid(spark):
    rows = [
        ("T", 1, TS(2026, 1, 1, tzinfo=dt.timezone.utc), '{"sector": "Energy"}'),
        ("T", 2, TS(2026, 1, 2, tzinfo=dt.timezone.utc), '{"sector": "Ener'),
        ("U", 3, TS(2026, 1, 1, tzinfo=dt.timezone.utc), '{"sector": "A"}'),
        ("U", 4, TS(2026, 1, 1, tzinfo=dt.timezone.utc), '{"sector": "B"}'),
    ]
    out = {r.ticker: r for r in profiles.profile_defaults(spark.createDataFrame(rows, schemas.ASSET_PROFILES)).collect()}
    assert (out["T"].profile_ok, out["T"].sector) == (False, None)
    assert out["U"].sector == "B"


def _bar(ticker, day, run, fetched, close=1.0, volume=10, tz="America/New_York", ts=None):
    return (ticker, ts or TS(2024, 1, day), tz, 1.0, 1.0, 1.0, close, volume, 0.0, 0.0, run,
            TS(2026, 1, fetched, tzinfo=dt.timezone.utc))


def test_latest_bar_version_and_relanding(spark):
    rows = [
        _bar("A", 2, 1, 1, close=1.0),
        _bar("A", 2, 2, 3, close=float("nan")),
        _bar("A", 2, 3, 2, close=3.0),
        _bar("A", 3, 5, 1, close=5.0),
        _bar("A", 3, 6, 1, close=6.0),
    ]
    df = spark.createDataFrame(rows, schemas.PRICE_BARS)
    latest = {r.bar_ts.day: r for r in bars.bars_latest_version(df).collect()}
    assert (latest[2].run_id, latest[2].close) == (2, None)
    assert (latest[3].run_id, latest[3].close) == (6, 6.0)
    twice = bars.bars_latest_version(df.unionByName(df))
    assert sorted(twice.collect()) == sorted(bars.bars_latest_version(df).collect())


def test_quarantine_first_reason(spark):
    rows = [
        _bar("A", 2, 1, 1, close=None, volume=None, tz="Asia/Tokyo"),
        _bar("B", 2, 1, 1, close=1.0, volume=None, tz="Asia/Tokyo"),
        _bar("C", 2, 1, 1, tz="Asia/Tokyo", ts=TS(2024, 1, 2, 9, 30)),
        _bar("D", 2, 1, 1, ts=TS(2024, 1, 2, 9, 30)),
        _bar("E", 2, 1, 1),
        _bar("F", 2, 1, 1, close=float("nan")),
    ]
    nan_open = list(_bar("G", 2, 1, 1, close=float("nan")))
    nan_open[3] = float("nan")
    rows.append(tuple(nan_open))
    got = {r.ticker: r for r in bars.bars_quarantine(spark.createDataFrame(rows, schemas.PRICE_BARS)).collect()}
    out = {t: r.reason for t, r in got.items()}
    assert out == {"A": "missing_close", "B": "missing_volume", "C": "bad_zone", "D": "not_midnight",
                   "F": "missing_close", "G": "missing_close"}
    # Rows are copied as landed; only a NaN close is reported as NULL.
    assert got["G"].close is None and math.isnan(got["G"].open)


def test_seed_matching_is_exact(spark):
    latest = bars.bars_latest_version(spark.createDataFrame([_bar("XYZ.L", 2, 1, 1), _bar("ABC", 2, 1, 1)], schemas.PRICE_BARS))
    seed = spark.createDataFrame([("XYZ.l",), ("ABC",), ("ABC",), (" ABC",)], "ticker string")
    assert [r.ticker for r in bars.price_history_scan(latest, seed).collect()] == ["ABC"]


def test_ingest_status_classes(spark):
    seed = spark.createDataFrame([("OK",), ("EMPTY",), ("BAD",), ("NOPROF",), ("OK",)], "ticker string")
    hist = spark.createDataFrame(
        [("OK", TS(2024, 1, 2)), ("BAD", TS(2024, 1, 2)), ("NOPROF", TS(2024, 1, 2))], "ticker string, bar_ts timestamp_ntz"
    )
    prof = spark.createDataFrame([("OK", True), ("BAD", False), ("EMPTY", True)], "ticker string, profile_ok boolean")
    out = {r.ticker: (r.status, r.n_bars) for r in ingest_status(seed, hist, prof).collect()}
    assert out == {"OK": ("ok", 1), "EMPTY": ("empty", 0), "BAD": ("error", 1), "NOPROF": ("error", 1)}


def test_sector_override_wins_and_smallest_listed_sector(spark):
    panel = panel_rows(spark, [(D(2024, 1, 2), "A", "Energy", 1.0, 1, 0.0, 1, 1.0, None),
                               (D(2024, 1, 2), "B", None, 1.0, 1, 0.0, 1, 1.0, None),
                               (D(2024, 1, 2), "C", "Energy", 1.0, 1, 0.0, 1, 1.0, None)])
    fixes = spark.createDataFrame([("A", "ETF"), ("A", "ETF"), ("B", "Zeta"), ("B", "Alpha"), ("c", "ETF")], "ticker string, sector string")
    out = {r.ticker: r.sector for r in enrich.sector_override(panel, fixes).collect()}
    assert out == {"A": "ETF", "B": "Alpha", "C": "Energy"}


POLICY = ScreenPolicy(min_days=3)


def _screen_df(spark, rows):
    return spark.createDataFrame(rows, "ticker string, sector string, size bigint, avg_volume double, n_days bigint")


def test_screen_bounds_are_inclusive(spark):
    p = ScreenPolicy()
    rows = [
        ("US1", "Energy", 15_000_000_000, 250_000.0, 2300),
        ("US2", "Energy", 14_999_999_999, 250_000.0, 2300),
        ("US3", "Energy", 15_000_000_000, 249_999.9, 2300),
        ("US4", "Energy", 15_000_000_000, 250_000.0, 2299),
        ("ETF1", "ETF", None, 0.0, 2300),
        ("ETF2", "ETF", None, 0.0, 2299),
        ("USN", None, 10**12, 1e7, 5000),
        ("UKN.L", None, 10**12, 1e7, 5000),
    ]
    df = _screen_df(spark, rows).withColumn("ok", screening.screen_passes("size", policy=p))
    assert {r.ticker for r in df.collect() if r.ok} == {"US1", "ETF1", "UKN.L"}


def _clean(spark, spec):
    """spec: (ticker, sector, aum, n_rows, volume)."""
    rows = []
    for ticker, sector, aum, n, vol in spec:
        for i in range(n):
            rows.append((D(2024, 1, 1) + dt.timedelta(days=i), ticker, sector, 1.0, vol, 0.0, aum, 1.0, None))
    return panel_rows(spark, rows)


def test_rank_grain_rows_versus_assets(spark):
    clean = _clean(spark, [("A", "Energy", 30 * 10**9, 3, 10**6), ("B", "Energy", 20 * 10**9, 3, 10**6),
                           ("C", "Energy", 16 * 10**9, 3, 10**6)])
    quotas = spark.createDataFrame([("US", "Energy", 2)], schemas.SECTOR_QUOTAS)
    eligible = screening.eligibility_filter(clean, POLICY)
    rows = screening.universe_rows(eligible, quotas).collect()
    assert {r.ticker for r in rows} == {"A"} and sorted(r.sector_rank for r in rows) == [1, 2]
    assets = screening.sector_quota_select(eligible, quotas).collect()
    assert {(r.ticker, r.sector_rank, r.quota) for r in assets} == {("A", 1, 2), ("B", 2, 2)}


def test_missing_quota_null_sector_and_etf_rows(spark):
    clean = _clean(spark, [("T.L", "Technology", 10**10, 3, 10**6), ("N.L", None, 10**10, 3, 10**6),
                           ("E", "ETF", None, 3, 0), ("F.L", "ETF", 10**9, 3, 0)])
    quotas = spark.createDataFrame([("US", "ETF", 20), ("UK", "ETF", 20), ("UK", "Energy", 1)], schemas.SECTOR_QUOTAS)
    eligible = screening.eligibility_filter(clean, POLICY)
    assert {r.ticker for r in eligible.collect()} == {"T.L", "N.L", "E", "F.L"}
    picked = {r.ticker: r.market for r in screening.sector_quota_select(eligible, quotas).collect()}
    assert picked == {"E": "US", "F.L": "UK"}
    report = {r.segment: (r.n_total, r.n_passing) for r in
              screening.quality_report(screening.eligible_tickers(screening.ticker_metrics(clean), POLICY)).collect()}
    assert report == {"UK": (2, 2), "ETF": (2, 2)}


def test_varying_size_counts_in_report_but_filter_keeps_large_rows(spark):
    a = _clean(spark, [("V", "Energy", 10 * 10**9, 2, 10**6)])
    b = _clean(spark, [("V", "Energy", 20 * 10**9, 2, 10**6)]).withColumn("trade_date", F.date_add("trade_date", 10))
    clean = a.unionByName(b)
    report = screening.eligible_tickers(screening.ticker_metrics(clean), POLICY).first()
    assert report.passes
    kept = screening.eligibility_filter(clean, POLICY).collect()
    assert {r.aum for r in kept} == {20 * 10**9} and len(kept) == 2


def test_set_difference_is_distinct_and_null_safe(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("B",), (None,)], "ticker string")
    right = spark.createDataFrame([("b",), (None,)], "ticker string")
    assert sorted(r.ticker for r in audit.seed_not_ingested(left, right).collect()) == ["B", "a"]


def test_write_modes(spark, scratch):
    store = TableStore(spark, f"{scratch}/modes")
    one = spark.range(1)
    five = spark.range(5)
    assert store.create_if_absent(one, "t").count() == 1
    assert store.create_if_absent(five, "t").count() == 1
    assert store.replace(five, "t").count() == 5
