"""The monthly rebalance and what it needs around the selection: turnover, returns, risk and gaps."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import market_of, segment_of
from panelforge.operators import audit, screening, timeseries
from panelforge.operators.ranking import top_k_within_groups
from panelforge.plans import universe
from panelforge.plans.ingest import build_filled, check_macro
from panelforge.plans.landing import Landing
from panelforge.policy import DEFAULT_POLICY, ETF_SECTOR, ScreenPolicy
from panelforge.schemas import PANEL_COLUMNS
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources import responses
from panelforge.sources.macro import MissingSeriesError
from panelforge.sources.tables import TableStore


def run_rebalance(land: Landing, store: TableStore, provider_answers: DataFrame, macro_answers: DataFrame) -> DataFrame:
    """Land the recorded answers, rebuild the panel and its clean layer with them, and select the universe.

    The landing's own files stay as they are: what the answers land is stored in ``store`` and read
    beside them. Every table is replaced, so a second run over the same answers changes nothing. Fails before
    replacing the panel when a macro series is missing or no seeded ticker is ok.
    ``audit_report`` and ``quality_report`` are stored too.
    """
    fetched = {
        "price_bars": responses.land_histories(provider_answers, land.watchlist),
        "asset_profiles": responses.land_profiles(provider_answers, land.watchlist),
        "macro_downloads": responses.land_macro(macro_answers),
    }
    land = replace(land, fetched={name: store.replace(rows, f"fetched/{name}") for name, rows in fetched.items()})
    check_macro(land)
    panel = timeseries.drop_missing_macro(build_filled(land), land.policy.required_macro).select(*PANEL_COLUMNS)
    land.raw_panel_input = panel = store.replace(panel, "panel_raw")
    clean = universe.refresh_clean(land, store)
    findings = audit.audit_report(
        audit.seed_not_ingested(land.watchlist, panel),
        audit.ingested_not_seeded(land.price_bars, land.watchlist),
        audit.unknown_sector_tickers(panel),
    )
    store.replace(findings, "audit_report")
    store.replace(screening.quality_report(screening.eligible_tickers(screening.ticker_metrics(clean), land.policy)), "quality_report")
    return universe.run_universe_assets(land, store, clean)


def selection_at(spark: SparkSession, landing_dir: str, cutoff: dt.datetime) -> DataFrame:
    """The selection by asset as it was at ``cutoff`` (with a time zone), from what was fetched by then.

    Empty where the ingest would have failed for want of a macro series.
    """
    land = Landing(spark, landing_dir, end=cutoff.astimezone(dt.timezone.utc).date(), fetched_until=cutoff)
    selected = screening.sector_quota_select(land.eligible_rows(), land.sector_quotas)
    try:
        check_macro(land)
    except MissingSeriesError:
        return selected.limit(0)
    return selected


def turnover(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Tickers in exactly one of two selections: 'entered' if in the current one, else 'left'."""
    keep = ["ticker", "market", "sector", "aum"]
    both = previous.select(*keep, F.lit("left").alias("change")).unionByName(
        current.select(*keep, F.lit("entered").alias("change"))
    )
    once = both.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("change", "market", "sector", "aum")]
    )
    return once.where("n = 1").drop("n")


def selection_by_month(clean: DataFrame, sector_quotas: DataFrame, policy: ScreenPolicy = DEFAULT_POLICY) -> DataFrame:
    """The selection by asset as of each month end in which the panel has rows, from the rows dated up to it.

    Sector and size are a ticker's current ones in every month. The panel shrinks to one row per
    ticker and month before its history is summed up; only the list of calendar months reaches the driver.
    """
    dated = clean.withColumn("month_end", F.last_day("trade_date"))
    months = F.array(*[F.lit(r.month_end) for r in dated.select("month_end").distinct().orderBy("month_end").collect()])
    monthly = dated.groupBy("ticker", "sector", "aum", "month_end").agg(
        F.count(F.lit(1)).alias("n"), F.sum("volume").alias("traded"), F.count("volume").alias("n_traded")
    )
    by_month = Window.partitionBy("ticker").orderBy("month_end")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    known = monthly.select(
        "ticker", "sector", "aum", F.col("month_end").alias("since"), F.lead("month_end").over(by_month).alias("until"),
        F.sum("n").over(so_far).alias("n_days"), (F.sum("traded").over(so_far) / F.sum("n_traded").over(so_far)).alias("avg_volume"),
    ).where(screening.screen_passes("aum", policy=policy))
    # A ticker without rows in a month is judged on its earlier history.
    valid = F.filter(months.cast("array<date>"), lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    assets = known.select(F.explode(valid).alias("month_end"), "ticker", "sector", segment_of().alias("segment"), market_of().alias("market"), "aum")
    quotas = screening.quota_table(sector_quotas)
    order = [F.desc_nulls_last("aum"), F.asc("ticker")]
    top = top_k_within_groups(assets, ["month_end", "sector", "market"], order, screening.max_quota(quotas), "sector_rank")
    return screening.apply_quotas(top, quotas).select("month_end", "ticker", "sector", "segment", "market", "aum", "sector_rank", "quota")


def monthly_returns(history: DataFrame) -> DataFrame:
    """Last close of each ticker and calendar month, and its change on the month just before.

    The return is NULL without a close in the month before or where that is 0.
    """
    priced = history.where(F.col("adj_close").isNotNull())
    closes = priced.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.max_by("adj_close", "trade_date").alias("month_close")
    )
    before = Window.partitionBy("ticker").orderBy("month")
    adjacent = F.lag("month").over(before) == F.add_months("month", -1)
    last = F.when(adjacent, F.lag("month_close").over(before))
    change = F.when(last != 0, F.col("month_close") / last - 1)
    return closes.select("ticker", "month", "month_close", change.alias("monthly_return"))


def backtest(selections: DataFrame, returns: DataFrame) -> DataFrame:
    """``month, n_held, n_priced, portfolio_return, value, drawdown``: what each month's selection earned in the month after it.

    ``selections`` has the selected tickers of each month end and ``returns`` the monthly returns of all tickers. Tickers are
    held in equal parts; those without a return are left out of the mean, and a month without any leaves the value as it is. Months
    after the last one with returns are left out. There is one row a month, so the running figures take a single small task.
    """
    held = selections.select("ticker", F.trunc(F.add_months("month_end", 1), "month").alias("month"))
    last = returns.agg(F.max("month")).scalar()
    months = held.join(returns, ["ticker", "month"], "left").where(F.col("month") <= last).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_held"), F.count("monthly_return").alias("n_priced"), F.avg("monthly_return").alias("portfolio_return")
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    valued = months.withColumn("value", F.product(1 + F.coalesce("portfolio_return", F.lit(0.0))).over(so_far))
    return valued.withColumn("drawdown", F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(so_far)) - 1)


def exclusion_report(status: DataFrame, clean: DataFrame, sector_quotas: DataFrame, policy: ScreenPolicy = DEFAULT_POLICY) -> DataFrame:
    """Where each seeded ticker left the selection: ``ticker, outcome, market, sector, aum, avg_volume, n_days``.

    ``outcome`` is the first step that it failed, in the order of the ingest, the screen and the slots, or 'selected'. The panel is
    summed up once to a row per ticker, which serves the screen, the selection and the report.
    """
    facts = clean.groupBy("ticker", "sector").agg(F.max("aum").alias("aum"), F.avg("volume").alias("avg_volume"), F.count(F.lit(1)).alias("n_days"))
    ensure_checkpoint_dir(clean.sparkSession)
    facts = facts.checkpoint()
    assets = facts.where(screening.screen_passes("aum", policy=policy)).select("ticker", "sector", segment_of().alias("segment"), market_of().alias("market"), "aum")
    selected = screening.select_assets(assets, sector_quotas).select("ticker", F.lit(True).alias("selected"))
    slots = screening.quota_table(sector_quotas).select("market", "sector", F.lit(True).alias("has_slots"))
    seeds = status.withColumn("market", market_of()).join(facts, "ticker", "left").join(selected, "ticker", "left").join(slots, ["market", "sector"], "left")
    least = F.when(F.col("market") == "UK", policy.uk_min_aum).otherwise(policy.us_min_aum)
    fund = F.coalesce(F.col("sector") == ETF_SECTOR, F.lit(False))
    outcome = (
        F.when(F.col("status") == "empty", "no_bars")
        .when(F.col("status") == "error", "bad_profile")
        .when(F.col("n_days").isNull(), "no_macro")
        .when(F.col("n_days") < policy.min_days, "short_history")
        .when(~fund & ~F.coalesce(F.col("aum") >= least, F.lit(False)), "too_small")
        .when(~fund & ~F.coalesce(F.col("avg_volume") >= policy.min_avg_volume, F.lit(False)), "illiquid")
        .when(F.col("has_slots").isNull(), "no_slots")
        .when(F.col("selected").isNull(), "outranked")
        .otherwise("selected")
    )
    return seeds.select("ticker", outcome.alias("outcome"), "market", "sector", "aum", "avg_volume", "n_days")


def return_covariance(returns: DataFrame) -> DataFrame:
    """Sample covariance and correlation of the returns of each pair of tickers over their common months.

    The selection has at most as many tickers as there are quota slots, which bounds the pairs.
    """
    known = returns.where(F.col("monthly_return").isNotNull())
    a = known.select("month", F.col("ticker").alias("ticker_a"), F.col("monthly_return").alias("a"))
    b = known.select("month", F.col("ticker").alias("ticker_b"), F.col("monthly_return").alias("b"))
    pairs = a.join(b, "month").where("ticker_a <= ticker_b").groupBy("ticker_a", "ticker_b").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.covar_samp("a", "b").alias("covariance"),
        (F.stddev_samp("a") * F.stddev_samp("b")).alias("spread"),
    )
    return pairs.where("n_months > 1").select(
        "ticker_a", "ticker_b", "n_months", "covariance",
        F.when(F.col("spread") > 0, F.col("covariance") / F.col("spread")).alias("correlation"),
    )


def gap_report(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Runs of missing sessions between the bars of each ticker: ``ticker, first_missing, last_missing, n_sessions``.

    Sessions are the weekdays without a holiday in the zone of the ticker's latest
    bar. Between two bars that follow each other, all sessions are missing, so only pairs of bars more
    than a day apart are looked at. A bar on a closed day doesn't end a run of missing sessions.
    """
    zones = history.groupBy("ticker").agg(F.max_by("tz", "bar_ts").alias("tz"))
    closed = holidays.groupBy("tz").agg(F.collect_set("holiday_date").alias("closed"))
    days = history.select("ticker", F.to_date("bar_ts").alias("day")).distinct()
    days = days.join(zones.join(closed, "tz", "left"), "ticker")
    closed_days = F.coalesce("closed", F.array().cast("array<date>"))
    open_day = (F.weekday("day") < 5) & ~F.array_contains(closed_days, F.col("day"))
    edge = Window.partitionBy("ticker")
    days = days.withColumns({"first": F.min("day").over(edge), "last": F.max("day").over(edge)})
    days = days.where(open_day | (F.col("day") == F.col("first")) | (F.col("day") == F.col("last")))
    later = F.lead("day").over(edge.orderBy("day"))
    gaps = days.withColumn("next", later).where(F.datediff("next", "day") > 1)
    between = F.sequence(F.date_add("day", 1), F.date_sub("next", 1))
    missing = F.filter(between, lambda d: (F.weekday(d) < 5) & ~F.array_contains(closed_days, d))
    return gaps.withColumn("missing", missing).where(F.size("missing") > 0).select(
        "ticker",
        F.element_at("missing", 1).alias("first_missing"),
        F.element_at("missing", -1).alias("last_missing"),
        F.size("missing").cast("bigint").alias("n_sessions"),
    )
