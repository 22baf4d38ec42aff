"""Training data, forecasts and weights, held against plain computations. All prices and returns are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from panelforge.plans import jobs, model

HISTORY = "ticker string, trade_date date, sector string, adj_close double, volume bigint"
MACRO = "obs_date date, us_inflation_exp double, uk_cpi double"


def month(k: int) -> dt.date:
    return dt.date(2010 + k // 12, 1 + k % 12, 1)


def test_training_rows_by_hand(spark):
    # Ticker A has fifteen months in a row, the last with a row without a close; ticker B misses a month.
    closes = [1.0 + k for k in range(15)]
    rows = [("A", month(k).replace(day=20), "Tech", c, 10 * k) for k, c in enumerate(closes)]
    rows += [("A", month(14).replace(day=21), "Tech", None, 1000), ("B", month(0), None, 0.0, None), ("B", month(1), None, 5.0, None), ("B", month(3), None, 6.0, 7)]
    macro = [(month(1).replace(day=28), 2.0, None), (month(3), None, 100.0), (month(40), 9.0, 900.0)]
    got = {(r.ticker, r.month): r for r in model.training_set(spark.createDataFrame(rows, HISTORY), spark.createDataFrame(macro, MACRO)).collect()}
    assert len(got) == 18
    changes = np.diff(closes) / closes[:-1]
    last = got["A", month(14)]
    assert last.return_1m == pytest.approx(15 / 14 - 1) and last.return_12m == pytest.approx(15 / 3 - 1)
    assert last.volatility_12m == pytest.approx(np.std(changes[-12:], ddof=1))
    assert (last.avg_volume, last.us_inflation_exp, last.uk_cpi, last.next_return) == (570.0, 2.0, 100.0, None)
    assert got["A", month(11)].volatility_12m is None and got["A", month(12)].volatility_12m is not None
    assert (got["A", month(0)].us_inflation_exp, got["A", month(1)].us_inflation_exp, got["A", month(1)].uk_cpi) == (None, 2.0, None)
    # No return on a close of 0, and none across the missing month.
    assert [(got["B", month(k)].return_1m, got["B", month(k)].next_return) for k in (0, 1, 3)] == [(None, None)] * 3


def training(spark, returns: np.ndarray):
    """Training rows of made-up returns by ticker and month."""
    n, months = returns.shape
    rows = [
        (f"T{i}", month(k), f"S{i % 5}", float(returns[i, k]), None, None, 1000.0 + i, 2.0 + 0.01 * k, 100.0 + k, float(returns[i, k + 1]) if k + 1 < months else None)
        for i in range(n) for k in range(months)
    ]
    kind = "ticker string, month date, sector string, return_1m double, return_12m double, volatility_12m double, avg_volume double, us_inflation_exp double, uk_cpi double, next_return double"
    return spark.createDataFrame(rows, kind)


def error_ratio(rows, returns, first: int) -> float:
    """Squared error of the forecasts against that of forecasting the earlier mean."""
    known = [r for r in rows if r.next_return is not None]
    mean = returns[:, 1:first + 1].mean()
    return sum((r.predicted_return - r.next_return) ** 2 for r in known) / sum((mean - r.next_return) ** 2 for r in known)


@pytest.mark.parametrize("n, months", [(40, 40), (150, 12), (8, 150)])
@pytest.mark.parametrize("shared", [0.0, 0.05])
def test_random_returns_are_not_overfitted(spark, n, months, shared):
    rng = np.random.default_rng(n)
    returns = rng.normal(0.005, 0.05, (n, months)) + shared * rng.normal(size=months)
    first = months - months // 5
    got = model.forecast_returns(training(spark, returns), month(first)).collect()
    assert len(got) == n * (months - first)
    assert all(np.isfinite(r.predicted_return) for r in got)
    assert error_ratio(got, returns, first) <= 1.1


@pytest.mark.parametrize("n, months", [(40, 40), (150, 12), (8, 150)])
def test_reversals_are_learned(spark, n, months):
    returns = np.random.default_rng(1).normal(0, 0.05, (n, 1)) * (-1.0) ** np.arange(months)
    first = months - 4
    assert error_ratio(model.forecast_returns(training(spark, returns), month(first)).collect(), returns, first) <= 0.05


def test_forecasts_ignore_later_months(spark):
    returns = np.random.default_rng(2).normal(0, 0.05, (30, 30))
    rows = lambda r: {(x.ticker, x.month): x.predicted_return for x in model.forecast_returns(training(spark, r), month(20)).collect()}
    full, cut = rows(returns), rows(returns[:, :25])
    assert cut and all(full[key] == pytest.approx(value, abs=1e-12) for key, value in cut.items())


def test_nothing_to_learn_from(spark):
    one = training(spark, np.array([[0.1, 0.2]]))
    assert [r.predicted_return for r in model.forecast_returns(one, month(0)).orderBy("month").collect()] == [None, pytest.approx(0.2)]
    assert model.forecast_returns(one.limit(0), month(0)).collect() == []


def test_least_variance_is_proven():
    rng = np.random.default_rng(3)
    for n, months in ((1, 5), (2, 9), (60, 24), (200, 150)):
        table = rng.normal(size=(months, n)) * rng.lognormal(0, 2, n)
        products = table.T @ table
        w = model.least_variance(products)
        equal = products.mean()
        slope = products @ w
        assert w.min() >= 0 and w.sum() == pytest.approx(1, abs=1e-9)
        # The variance is convex, so no portfolio lies below its tangent.
        assert 2 * (w @ slope - slope.min()) <= 1e-3 * equal
    assert model.least_variance(np.diag([1.0, 4.0])) == pytest.approx([0.8, 0.2], abs=0.02)
    assert model.least_variance(np.zeros((3, 3))).sum() == pytest.approx(1)


def test_weights_leave_out_single_returns(spark):
    rows = [("A", 1, 0.1), ("A", 2, 0.3), ("B", 1, 0.0), ("B", 2, 0.0), ("B", 3, None), ("C", 1, 0.4), ("C", 2, None)]
    returns = spark.createDataFrame(rows, "ticker string, month int, monthly_return double")
    got = {r.ticker: r for r in model.portfolio_weights(returns).collect()}
    assert set(got) == {"A", "B"} and got["B"].weight == pytest.approx(1, abs=0.02)
    assert got["A"].volatility == pytest.approx(np.std([0.1, 0.3], ddof=1))
    assert model.portfolio_weights(returns.limit(0)).collect() == []


def test_jobs_on_landed_tables(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.1")
    rows, returns = jobs.model_training_set(spark, landing), jobs.universe_monthly_returns(spark, landing)
    assert rows.columns == model.TRAINING_COLUMNS and rows.count() == returns.count() > 0
    forecasts = jobs.return_forecast(spark, landing).collect()
    assert forecasts and all(np.isfinite(r.predicted_return) for r in forecasts)
    assert sum(r.weight for r in jobs.portfolio_weights(spark, landing).collect()) == pytest.approx(1, abs=1e-6)
