"""Recorded answers against a plain reading of their JSON."""

from __future__ import annotations

import datetime as dt
import json
import os
from zoneinfo import ZoneInfo

from panelforge.plans import jobs
from panelforge.sources.landing import read_landing


def test_histories_equal_a_plain_reading(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.001")
    seeds = {r.ticker for r in read_landing(spark, landing, "watchlist").collect()}
    expected = {}
    for r in read_landing(spark, landing, "provider_responses").where("kind = 'history' and http_status = 200").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        for at, second in enumerate(body["timestamp"] if r.ticker in seeds else []):
            local = dt.datetime.fromtimestamp(second, ZoneInfo(body["timezone"])).replace(tzinfo=None)
            events = [body[k].get(str(second), 0) for k in ("dividends", "splits")]
            expected[r.response_id, r.ticker, local] = (r.run_id, r.fetched_at, body["close"][at], body["volume"][at], *events)
    got = jobs.fetch_price_histories(spark, landing).collect()
    rows = [(r.ticker, r.bar_ts, r.run_id, r.fetched_at, r.close, r.volume, r.dividends, r.stock_splits) for r in got]
    assert rows and sorted(map(repr, rows)) == sorted(repr((k[1], k[2], *v[:4], *map(float, v[4:]))) for k, v in expected.items())


def test_macro_answers_land_once(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.001")
    answers = read_landing(spark, landing, "macro_responses").where("series_id in ('BEI10Y', 'UKCPIM') and http_status is not null")
    got = jobs.fetch_macro_series(spark, landing)
    assert got.count() == answers.select("response_id").distinct().count() > 0
