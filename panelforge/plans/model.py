"""What the universe is selected for: training data, a return forecast and portfolio weights.

The selection has at most as many tickers as there are quota slots, and a ticker has one row a month. So a month's rows fit
into one task, and figures for each month or ticker fit on the driver, however large the landing is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.sizing import checked_broadcast
from panelforge.operators.timeseries import macro_calendar
from panelforge.plans.rebalance import monthly_returns
from panelforge.schemas import MACRO_COLUMNS

TRAINING_COLUMNS = ["ticker", "month", "sector", "return_1m", "return_12m", "volatility_12m", "avg_volume", *MACRO_COLUMNS, "next_return"]

#: Sectors share this many indicator features by hash.
SECTOR_FEATURES = 16
#: Ridge penalties that are tried, in units of standardised features.
PENALTIES = (1.0, 10.0, 100.0, 1000.0)
#: Number of latest months whose forecasts decide between the candidates.
JUDGED_MONTHS = 24


def training_set(history: DataFrame, macro_wide: DataFrame) -> DataFrame:
    """One row per ticker and month with a close: what was known at the month's end, and the next month's return.

    Windows count in calendar months, so a gap never stands for a month. A figure is NULL where a value that it needs
    is missing: ``volatility_12m`` needs all twelve returns. Sizes and dividend yields are left out, since
    the panel has only their current values.
    """
    traded = history.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(F.avg("volume").alias("avg_volume"), F.max("sector").alias("sector"))
    rows = monthly_returns(history).join(traded, ["ticker", "month"])
    months = Window.partitionBy("ticker").orderBy(F.year("month") * 12 + F.month("month"))
    year_ago, year, following = months.rangeBetween(-12, -12), months.rangeBetween(-11, 0), months.rangeBetween(1, 1)
    base = F.first("month_close").over(year_ago)
    rows = rows.withColumns({
        "return_12m": F.when(base != 0, F.col("month_close") / base - 1),
        "volatility_12m": F.when(F.count("monthly_return").over(year) == 12, F.stddev_samp("monthly_return").over(year)),
        "next_return": F.first("monthly_return").over(following),
    }).withColumnRenamed("monthly_return", "return_1m")
    last_day = macro_wide.agg(F.max("obs_date")).scalar()
    calendar = checked_broadcast(macro_calendar(macro_wide).withColumnRenamed("obs_date", "known"))
    return rows.withColumn("known", F.least(F.last_day("month"), last_day)).join(calendar, "known", "left").select(*TRAINING_COLUMNS)


def _features() -> tuple[list[Column], int]:
    """Numbers that describe a training row, and how many of them differ between the assets of a month.

    Missing values count as 0 with an indicator. Returns are cut at 100% so that one wrong price can't decide the fit.
    """

    def bounded(c: str) -> Column:
        return F.greatest(F.least(F.col(c), F.lit(1.0)), F.lit(-1.0))

    own = {"return_1m": bounded("return_1m"), "return_12m": bounded("return_12m"), "volatility_12m": bounded("volatility_12m"), "avg_volume": F.log1p(F.greatest("avg_volume", F.lit(0.0)))}
    curved = [bounded("return_1m") ** 2, F.abs(bounded("return_1m")), bounded("return_12m") ** 2]
    sector = F.pmod(F.xxhash64("sector"), F.lit(SECTOR_FEATURES))
    of_asset = [*own.values(), *curved, *(F.col(c).isNull().cast("double") for c in own), *((sector == k).cast("double") for k in range(SECTOR_FEATURES))]
    of_month = [*(F.col(c) for c in MACRO_COLUMNS), *(F.col(c).isNull().cast("double") for c in MACRO_COLUMNS)]
    return [F.coalesce(f, F.lit(0.0)) for f in of_asset + of_month], len(of_asset)


def _products(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of products between 1, the features and the next return over one month's rows."""
    rows = rows.sort_values("ticker")
    table = np.column_stack([np.ones(len(rows)), np.stack(rows["features"]), rows["target"]])
    return pd.DataFrame({"month": [rows["month"].iloc[0]], "products": [(table.T @ table).ravel()]})


def _ridge(products: np.ndarray, n_features: int, penalty: float) -> np.ndarray:
    """Intercept and coefficients of a ridge regression on the first ``n_features``, from sums of products."""
    n, size = products[0, 0], len(products) - 2
    mean = products[0] / n
    spread = products / n - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))[1:n_features + 1]
    varies = np.flatnonzero(scale > 1e-6 * (1 + np.abs(mean[1:n_features + 1])))
    out = np.zeros(size + 1)
    if len(varies):
        at, scale = varies + 1, scale[varies]
        slopes = np.linalg.solve(spread[np.ix_(at, at)] / np.outer(scale, scale) + np.eye(len(at)) * penalty / n, spread[at, -1] / scale)
        out[at] = slopes / scale
    out[0] = mean[-1] - out[1:] @ mean[1:-1]
    return out


def _fits(months: list[tuple[dt.date, np.ndarray]], wanted: list[dt.date], n_own: int) -> Iterator[tuple[dt.date, list[float]]]:
    """For each wanted month the coefficients learned from the months before it.

    Candidates are the plain mean and ridge regressions with and without the features that all assets of a month share. Each
    month's rows first test the candidates fitted before it; the one with the least squared error of late is used.
    """
    size = len(months[0][1]) - 2 if months else 0
    candidates = [(0, 1.0), *((n, p) for n in (n_own, size) for p in PENALTIES)]
    known, errors = dict(months), []
    total = np.zeros((size + 2, size + 2))
    for month in sorted({*known, *wanted}):
        fits = [_ridge(total, *c) for c in candidates] if total[0, 0] else []
        if fits and month in wanted:
            best = int(np.argmin(np.sum(errors[-JUDGED_MONTHS:], axis=0))) if errors else 0
            yield month, fits[best].tolist()
        if month in known:
            if fits:
                residual = [np.append(-f, 1.0) for f in fits]
                errors.append([r @ known[month] @ r for r in residual])
            total = total + known[month]


def forecast_returns(training: DataFrame, first_month: dt.date) -> DataFrame:
    """``ticker, month, predicted_return, next_return`` for the months from ``first_month`` on.

    A month's forecast has learned from the rows of earlier months alone. It is NULL where none of these has a next return.
    Spark sums up the products of each month's features; fitting and testing a model on any span of months needs only these sums.
    """
    spark = training.sparkSession
    features, n_own = _features()
    rows = training.withColumn("features", F.array(*features))
    target = F.greatest(F.least("next_return", F.lit(1.0)), F.lit(-1.0))
    learned = rows.where(F.col("next_return").isNotNull()).select("ticker", "month", "features", target.alias("target"))
    sums = learned.groupBy("month").applyInPandas(_products, "month date, products array<double>").collect()
    size = len(features) + 2
    months = [(r.month, np.reshape(r.products, (size, size))) for r in sums]
    asked = rows.where(F.col("month") >= F.lit(first_month))
    wanted = [r.month for r in asked.select("month").distinct().collect()]
    fits = spark.createDataFrame(list(_fits(months, wanted, n_own)), "month date, fit array<double>")
    terms = F.zip_with(F.concat(F.array(F.lit(1.0)), "features"), "fit", lambda x, b: x * b)
    predicted = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    return asked.join(checked_broadcast(fits), "month", "left").select("ticker", "month", predicted.alias("predicted_return"), "next_return")


def least_variance(products: np.ndarray, tolerance: float = 1e-4) -> np.ndarray:
    """Weights of at least 0 that sum to 1 and make ``w @ products @ w`` least.

    Moves weight from the asset that adds most to the variance to the one that adds least. Stops when the variance is
    proven to exceed the least one by at most ``tolerance`` times the variance of equal weights.
    """
    n = len(products)
    weights = np.full(n, 1 / n)
    slope = products @ weights
    allowed = tolerance * (weights @ slope)
    while 2 * (weights @ slope - slope.min()) > allowed:
        to, source = int(slope.argmin()), int(np.where(weights > 0, slope, -np.inf).argmax())
        curve = products[to, to] + products[source, source] - 2 * products[to, source]
        step = weights[source]
        if curve > 0:
            step = min(step, (slope[source] - slope[to]) / curve)
        weights[source] = 0.0 if step == weights[source] else weights[source] - step
        weights[to] += step
        slope += step * (products[to] - products[source])
    return weights / weights.sum()


def portfolio_weights(returns: DataFrame) -> DataFrame:
    """``ticker, weight, volatility``: the portfolio without short positions whose monthly return varies least.

    Tickers with fewer than two returns are left out. In a month without a return a ticker counts as at its mean.
    """
    of_ticker = Window.partitionBy("ticker")
    known = returns.where(F.col("monthly_return").isNotNull()).withColumns({
        "n": F.count(F.lit(1)).over(of_ticker), "mean": F.avg("monthly_return").over(of_ticker), "volatility": F.stddev_samp("monthly_return").over(of_ticker),
    }).where("n > 1")
    deviation = (F.col("monthly_return") - F.col("mean")) / F.sqrt(F.col("n") - 1)
    rows = known.select("ticker", "month", "volatility", deviation.alias("deviation")).toPandas()
    kind = "ticker string, weight double, volatility double"
    if rows.empty:
        return returns.sparkSession.createDataFrame([], kind)
    table = rows.pivot(index="month", columns="ticker", values="deviation").fillna(0.0)
    volatility = rows.groupby("ticker")["volatility"].first()
    weights = least_variance(table.to_numpy().T @ table.to_numpy())
    found = [(t, float(w), float(volatility[t])) for t, w in zip(table.columns, weights)]
    return returns.sparkSession.createDataFrame(found, kind)
