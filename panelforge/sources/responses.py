"""Recorded answers of the data services, turned into the rows that a fetch run lands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.policy import REQUIRED_SERIES
from panelforge.schemas import ASSET_PROFILES, MACRO_DOWNLOADS, PRICE_BARS
from panelforge.sources.profiles import parse_payload

PRICES = ("open", "high", "low", "close")
HISTORY_TYPE = (
    "array<struct<timezone: string, timestamp: array<bigint>, open: array<double>, high: array<double>, low: array<double>, "
    "close: array<double>, volume: array<bigint>, dividends: map<string,double>, splits: map<string,double>>>"
)


def land_histories(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Bars of every good history answer for a seeded symbol, in the columns of ``price_bars``.

    Failed, missing and truncated answers land nothing. A session repeated in one answer keeps its last
    position; answers to a repeated request all land, and the latest fetch wins later.
    """
    good = responses.where("kind = 'history' and http_status = 200").join(watchlist.select("ticker").distinct(), "ticker", "left_semi")
    # As the only element of an array, a truncated object parses to NULL.
    parsed = good.withColumn("h", F.get(F.from_json(F.concat(F.lit("["), "body", F.lit("]")), HISTORY_TYPE), F.lit(0)))
    keys = ["response_id", "ticker", "run_id", "fetched_at", "tz", "second"]
    sessions = parsed.select(*keys[:4], F.col("h.timezone").alias("tz"), "h", F.posexplode("h.timestamp").alias("at", "second"))
    event = {"dividends": "dividends", "stock_splits": "splits"}
    bar = F.struct(
        *[F.get(f"h.{c}", "at").alias(c) for c in (*PRICES, "volume")],
        *[F.coalesce(F.try_element_at(f"h.{kind}", F.col("second").cast("string")), F.lit(0.0)).alias(c) for c, kind in event.items()],
    )
    last = sessions.select(*keys, "at", bar.alias("bar")).groupBy(*keys).agg(F.max_by("bar", "at").alias("bar"))
    utc = F.expr("timestamp_ntz '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, second)")
    return last.withColumn("bar_ts", F.convert_timezone(F.lit("UTC"), "tz", utc)).select("*", "bar.*").select(PRICE_BARS.fieldNames())


def land_profiles(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every good profile answer for a seeded symbol, once, in the columns of ``asset_profiles``.

    An answer that isn't one whole JSON object lands nothing, so the symbol keeps its earlier profile.
    """
    good = responses.where("kind = 'profile' and http_status = 200").where(parse_payload("body")["valid"])
    seeded = good.join(watchlist.select("ticker").distinct(), "ticker", "left_semi")
    return seeded.withColumnRenamed("body", "payload").select(ASSET_PROFILES.fieldNames()).distinct()


def land_macro(responses: DataFrame) -> DataFrame:
    """Every answer about a series of the panel, once, in the columns of ``macro_downloads``.

    Error pages and empty bodies land too, as the scan of the downloads judges them; requests without an answer don't.
    """
    answered = responses.where(F.col("series_id").isin(*REQUIRED_SERIES) & F.col("http_status").isNotNull())
    return answered.withColumnRenamed("response_id", "download_id").select(MACRO_DOWNLOADS.fieldNames()).distinct()
