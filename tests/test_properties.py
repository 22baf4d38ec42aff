"""Laws the operators must keep, checked against brute-force versions."""

from __future__ import annotations

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelforge.operators import ranking, screening, timeseries
from panelforge.plans.landing import Landing
from panelforge.sources import bars
from tests.helpers import rows


def _random_groups(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    groups = ["a", "b", None]
    data = [(rnd.choice(groups), rnd.choice([True, False]), rnd.choice([None, *range(40)]), i) for i in range(n)]
    return spark.createDataFrame(data, "g string, flag boolean, v int, id int")


def test_rank_within_groups_equals_plain_window(spark):
    df = _random_groups(spark)
    order = [F.desc_nulls_last("v"), F.asc("id")]
    got = ranking.rank_within_groups(df, ["g", "flag"], order, "r", num_partitions=5)
    w = Window.partitionBy("g", "flag").orderBy(*order)
    expected = df.withColumn("r", F.row_number().over(w))
    assert rows(got) == rows(expected)


def test_rank_is_independent_of_input_partitioning(spark):
    df = _random_groups(spark)
    order = [F.desc_nulls_last("v"), F.asc("id")]
    a = ranking.rank_within_groups(df.repartition(7), ["g"], order, "r", num_partitions=3)
    b = ranking.rank_within_groups(df.coalesce(1), ["g"], order, "r", num_partitions=11)
    assert rows(a) == rows(b)


def test_top_k_agrees_with_full_rank(spark):
    df = _random_groups(spark)
    order = [F.desc_nulls_last("v"), F.asc("id")]
    full = ranking.rank_within_groups(df, ["g", "flag"], order, "r").where("r <= 4")
    top = ranking.top_k_within_groups(df, ["g", "flag"], order, 4, "r").withColumn("r", F.col("r").cast("int"))
    assert rows(top) == rows(full)


def test_latest_version_ignores_partitioning_and_repeats(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "odd"))
    a = bars.bars_latest_version(land.price_bars)
    b = bars.bars_latest_version(land.price_bars.repartition(13).unionByName(land.price_bars.limit(500)))
    assert rows(a) == rows(b)
    assert a.count() == a.select("ticker", "bar_ts").distinct().count()


def test_panel_laws(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "sf0.01"))
    joined = land.joined
    assert joined.count() == land.attached.count()
    panel = land.panel()
    assert panel.count() == panel.select("ticker", "trade_date").distinct().count()
    assert panel.where("us_inflation_exp IS NULL").count() == 0
    ff = timeseries.forward_fill(joined)
    assert rows(timeseries.forward_fill(ff)) == rows(ff)
    # Fills never cross tickers: a ticker filled alone equals its slice of the whole fill.
    one = joined.select("ticker").first()["ticker"]
    alone = timeseries.backward_fill(timeseries.forward_fill(joined.where(F.col("ticker") == one)))
    assert rows(alone) == rows(land.backward_filled.where(F.col("ticker") == one))


def test_no_lookahead_uses_only_past_values(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "sf0.01"))
    pit = land.panel(lookahead=False)
    asof = timeseries.macro_asof_attach(land.joined, land.macro_wide)
    # Every forward-filled value equals a value observed on or before that row's date.
    bad = pit.alias("p").join(asof.alias("a"), ["ticker", "trade_date"]).where(
        "p.us_inflation_exp IS NOT NULL AND a.us_inflation_exp IS NULL"
    )
    assert bad.count() == 0


def test_quota_laws(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "sf0.1"))
    eligible = land.eligible_rows()
    quotas = screening.quota_table(land.sector_quotas)
    selected = screening.sector_quota_select(eligible, land.sector_quotas)
    ranked = screening.sector_rank_assets(eligible)
    n_ranked = ranked.groupBy("market", "sector").count().withColumnRenamed("count", "n_ranked")
    n_sel = selected.groupBy("market", "sector").count().withColumnRenamed("count", "n_sel")
    check = quotas.join(n_ranked, ["market", "sector"], "left").join(n_sel, ["market", "sector"], "left").fillna(0)
    for r in check.collect():
        assert r.n_sel == min(r.quota, r.n_ranked)
    # No dropped ticker of a quota partition is larger than a kept one.
    kept_min = selected.groupBy("market", "sector").agg(F.min("aum").alias("lo"))
    dropped = ranked.join(selected.select("ticker"), "ticker", "left_anti").join(kept_min, ["market", "sector"])
    assert dropped.where("aum > lo").count() == 0
    rows_sel = screening.universe_rows(eligible, land.sector_quotas).withColumn("market", F.expr("CASE WHEN lower(ticker) LIKE '%.l' THEN 'UK' ELSE 'US' END"))
    per = rows_sel.groupBy("market", "sector").count()
    elig = eligible.withColumn("market", F.expr("CASE WHEN lower(ticker) LIKE '%.l' THEN 'UK' ELSE 'US' END")).groupBy("market", "sector").agg(F.count(F.lit(1)).alias("n"))
    for r in quotas.join(elig, ["market", "sector"], "left").join(per, ["market", "sector"], "left").fillna(0).collect():
        assert r["count"] == min(r.quota, r.n)


def test_input_partitioning_changes_no_result(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    plain = Landing(spark, path)
    shuffled = Landing(spark, path)
    shuffled.__dict__["price_bars"] = plain.table("price_bars").repartition(11, "run_id")
    assert rows(shuffled.panel()) == rows(plain.panel())
    a = screening.sector_quota_select(shuffled.eligible_rows(), shuffled.sector_quotas)
    b = screening.sector_quota_select(plain.eligible_rows(), plain.sector_quotas)
    assert rows(a) == rows(b)
