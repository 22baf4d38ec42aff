"""Universe screen: per-ticker statistics, eligibility, ranking and sector quotas.

The screen keeps a symbol when it meets the size, liquidity and history bounds
of its segment; the selection then fills per-market sector slots with the
largest screened symbols. Thresholds come from a ``ScreenPolicy`` and slots
from the ``sector_quotas`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import is_uk_suffix, market_of, segment_of
from panelforge.operators.ranking import rank_within_groups, top_k_within_groups
from panelforge.operators.sizing import checked_broadcast
from panelforge.policy import DEFAULT_POLICY, ETF_SECTOR, ScreenPolicy
from panelforge.schemas import PANEL_COLUMNS


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def screen_passes(
    size: str | Column,
    avg_volume: str | Column = "avg_volume",
    n_days: str | Column = "n_days",
    ticker: str | Column = "ticker",
    sector: str | Column = "sector",
    policy: ScreenPolicy = DEFAULT_POLICY,
) -> Column:
    """True when any segment rule holds; a comparison with NULL fails.

    ETF: sector is 'ETF' with enough history. US: no '.L' suffix, a non-NULL
    sector other than 'ETF', and the US size, volume and history bounds. UK: a
    '.L' suffix and the UK bounds, with no sector test.
    """
    sec, sz, vol, days = (_as_col(c) for c in (sector, size, avg_volume, n_days))
    uk = is_uk_suffix(ticker)
    history = days >= F.lit(policy.min_days)
    liquid = vol >= F.lit(float(policy.min_avg_volume))
    etf_rule = (sec == F.lit(ETF_SECTOR)) & history
    us_rule = (
        ~uk
        & sec.isNotNull()
        & (sec != F.lit(ETF_SECTOR))
        & (sz >= F.lit(policy.us_min_aum))
        & liquid
        & history
    )
    uk_rule = uk & (sz >= F.lit(policy.uk_min_aum)) & liquid & history
    return F.coalesce(etf_rule | us_rule | uk_rule, F.lit(False))


def ticker_history_stats(clean: DataFrame) -> DataFrame:
    """Per ticker: mean of non-NULL volumes and number of rows (NULL volumes included)."""
    return clean.groupBy("ticker").agg(
        F.avg("volume").alias("avg_volume"), F.count(F.lit(1)).alias("n_days")
    )


def ticker_metrics(clean: DataFrame) -> DataFrame:
    """Per (ticker, sector), a NULL sector being its own group: largest size, mean volume, rows."""
    return clean.groupBy("ticker", "sector").agg(
        F.max("aum").alias("max_aum"),
        F.avg("volume").alias("avg_volume"),
        F.count(F.lit(1)).alias("n_days"),
    )


def metrics_of_totals(totals: DataFrame, by: tuple[str, ...] = ("ticker", "sector")) -> DataFrame:
    """``ticker_metrics`` from stored totals (a row per ticker) in place of the panel's daily rows."""
    n_traded = F.sum("n_traded")
    return totals.groupBy(*by).agg(
        F.max("aum").alias("max_aum"),
        F.when(n_traded > 0, F.sum("traded") / F.nullif(n_traded, F.lit(0))).alias("avg_volume"),
        F.sum("n_days").alias("n_days"),
    )


def stats_join_back(clean: DataFrame) -> DataFrame:
    """Every clean row with its ticker's ``avg_volume`` and ``n_days``.

    Equal to joining ``ticker_history_stats`` back on ticker, but computed with
    a window over ticker: one shuffle of the panel instead of an aggregate plus
    a join. A ticker holds at most one row per trading day, so each window
    partition stays small.
    """
    w = Window.partitionBy("ticker")
    return clean.select(
        *PANEL_COLUMNS,
        F.avg("volume").over(w).alias("avg_volume"),
        F.count(F.lit(1)).over(w).alias("n_days"),
    )


def eligibility_filter(clean: DataFrame, policy: ScreenPolicy = DEFAULT_POLICY) -> DataFrame:
    """Clean daily rows passing the screen of their segment, judged on the row's own size."""
    with_stats = stats_join_back(clean)
    return with_stats.where(screen_passes("aum", policy=policy)).select(*PANEL_COLUMNS)


def segment_label(clean: DataFrame) -> DataFrame:
    """One row per distinct (ticker, sector) with its segment: ETF, UK or US."""
    return clean.select("ticker", "sector").distinct().withColumn("segment", segment_of())


def eligible_tickers(metrics: DataFrame, policy: ScreenPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per (ticker, sector): the screen's inputs, the segment and whether it passes on ``max_aum``."""
    return metrics.select(
        "ticker",
        "sector",
        segment_of().alias("segment"),
        "max_aum",
        "avg_volume",
        "n_days",
        screen_passes("max_aum", policy=policy).alias("passes"),
    )


def quality_report(eligible: DataFrame) -> DataFrame:
    """Per segment with at least one symbol: symbols counted and those passing."""
    return eligible.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count(F.when(F.col("passes"), 1)).alias("n_passing"),
    )


# Ranking order of the selection: larger size first, NULL size last; ticker and
# date break ties so that every run picks the same rows.
def _row_order() -> list[Column]:
    return [F.desc_nulls_last("aum"), F.asc("ticker"), F.asc("trade_date")]


def _asset_order() -> list[Column]:
    return [F.desc_nulls_last("aum"), F.asc("ticker")]


def sector_rank_rows(eligible_rows: DataFrame) -> DataFrame:
    """Number screened daily rows 1..n within (sector, market) by descending size."""
    keyed = eligible_rows.withColumn("_uk", is_uk_suffix())
    ranked = rank_within_groups(keyed, ["sector", "_uk"], _row_order(), "sector_rank")
    return ranked.select(*PANEL_COLUMNS, "sector_rank")


def screened_assets(eligible_rows: DataFrame) -> DataFrame:
    """One row per screened (ticker, sector) with its largest eligible size, market and segment."""
    per_ticker = eligible_rows.groupBy("ticker", "sector").agg(F.max("aum").alias("aum"))
    return per_ticker.select(
        "ticker",
        "sector",
        segment_of().alias("segment"),
        market_of().alias("market"),
        "aum",
    )


def sector_rank_assets(eligible_rows: DataFrame) -> DataFrame:
    """Number screened tickers 1..n within (sector, market) by descending size."""
    return rank_within_groups(screened_assets(eligible_rows), ["sector", "market"], _asset_order(), "sector_rank")


def quota_table(sector_quotas: DataFrame) -> DataFrame:
    """Distinct quota rows; repeated rows count once."""
    return sector_quotas.select("market", "sector", "quota").distinct()


def max_quota(quotas: DataFrame) -> int:
    """Largest slot count; the quota table is a small policy table, so this is a tiny collect."""
    row = quotas.agg(F.max("quota").alias("k")).collect()[0]
    return int(row["k"] or 0)


def apply_quotas(ranked: DataFrame, quotas: DataFrame) -> DataFrame:
    """Keep ranked rows within their (market, sector) slot count and add ``quota``.

    Sectors without a quota row and NULL sectors are dropped, and unused slots
    are not given to other sectors. The quota table is a fixed policy table of
    a few dozen rows, so it is broadcast (after a size check).
    """
    q = checked_broadcast(quotas.select("market", "sector", "quota"))
    return ranked.join(q, on=["market", "sector"], how="inner").where(
        F.col("sector_rank") <= F.col("quota")
    )


def select_assets(assets: DataFrame, sector_quotas: DataFrame) -> DataFrame:
    """Fill each (market, sector) slot count with the largest screened assets.

    Only ranks up to the largest quota can be selected, so the ranking is a
    top-k per (sector, market); ranks agree with ``sector_rank_assets``.
    """
    quotas = quota_table(sector_quotas)
    k = max_quota(quotas)
    top = top_k_within_groups(assets, ["sector", "market"], _asset_order(), k, "sector_rank")
    top = top.withColumn("sector_rank", F.col("sector_rank").cast("int"))
    return apply_quotas(top, quotas).select(
        "ticker", "sector", "segment", "market", "aum", "sector_rank", "quota"
    )


def sector_quota_select(eligible_rows: DataFrame, sector_quotas: DataFrame) -> DataFrame:
    """The selection by asset: top-ranked screened tickers filling each sector's slots."""
    return select_assets(screened_assets(eligible_rows), sector_quotas)


def universe_rows(eligible_rows: DataFrame, sector_quotas: DataFrame) -> DataFrame:
    """The selection by daily row: top rows by size per (market, sector) slot count.

    All days of a ticker share one size, so a partition's largest ticker
    usually fills its slots with its own days.
    """
    quotas = quota_table(sector_quotas)
    k = max_quota(quotas)
    keyed = eligible_rows.withColumn("market", market_of())
    top = top_k_within_groups(keyed, ["sector", "market"], _row_order(), k, "sector_rank")
    top = top.withColumn("sector_rank", F.col("sector_rank").cast("int"))
    return apply_quotas(top, quotas).select(*PANEL_COLUMNS, "sector_rank")


def universe_segment_counts(
    sector_quotas: DataFrame, ranked_assets: DataFrame, selected: DataFrame
) -> DataFrame:
    """Per quota slot (market, sector): the quota, tickers ranked there and tickers selected."""
    quotas = quota_table(sector_quotas)
    n_ranked = ranked_assets.groupBy("market", "sector").agg(F.count(F.lit(1)).alias("n_ranked"))
    n_selected = selected.groupBy("market", "sector").agg(F.count(F.lit(1)).alias("n_selected"))
    return (
        quotas.join(n_ranked, ["market", "sector"], "left")
        .join(n_selected, ["market", "sector"], "left")
        .select(
            "market",
            "sector",
            "quota",
            F.coalesce("n_ranked", F.lit(0)).cast("bigint").alias("n_ranked"),
            F.coalesce("n_selected", F.lit(0)).cast("bigint").alias("n_selected"),
        )
    )


def universe_asset_history(clean: DataFrame, selected: DataFrame) -> DataFrame:
    """Every clean row (all dates) of a selected ticker, with its market and rank.

    The selection holds at most the sum of the quotas (a few hundred rows), so
    it is broadcast to the panel scan (after a size check).
    """
    sel = checked_broadcast(selected.select("ticker", "market", "sector_rank"))
    return clean.join(sel, on="ticker", how="inner").select(*PANEL_COLUMNS, "market", "sector_rank")
