"""Macro series downloads: choice of the usable download and parsing of its CSV body.

Each download holds the statistics service's CSV answer as text: a header line,
then ``date,value`` lines (or ``value,date`` when the header says so). Header
names vary in case and spacing and lines may end in CRLF. Parsing is done with
Spark's array and string functions, so the body never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import date_parse, numeric_coerce
from panelforge.policy import REQUIRED_SERIES

DATE_FORMAT = "yyyy-MM-dd"


def download_layout(downloads: DataFrame) -> DataFrame:
    """Per download: its non-blank lines, header positions and whether it is usable.

    A download is usable when its HTTP status is 200 and its body has a header
    and at least one data line. The date column is the one named DATE (after
    trimming and upper-casing), else the first; the value column is the first
    other column.
    """
    lines = F.transform(F.split(F.col("body"), "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    nonblank = F.filter(lines, lambda l: F.trim(l) != F.lit(""))
    header = F.transform(F.split(F.col("lines")[0], ","), lambda h: F.upper(F.trim(h)))
    date_pos = F.array_position(F.col("header"), F.lit("DATE")).cast("int")
    with_lines = downloads.withColumn("lines", nonblank)
    return (
        with_lines.withColumn("header", F.when(F.size("lines") > 0, header))
        .withColumn("date_idx", F.when(date_pos > 0, date_pos).otherwise(F.lit(1)))
        .withColumn("value_idx", F.when(F.col("date_idx") == 1, F.lit(2)).otherwise(F.lit(1)))
        .withColumn("n_lines", F.size("lines"))
        .withColumn("usable", (F.col("http_status") == 200) & (F.col("n_lines") >= 2))
    )


def chosen_downloads(layout: DataFrame) -> DataFrame:
    """The usable download with the latest fetch per series (larger id on a tie).

    The downloads table holds a handful of vintages per series and does not
    grow with the market data, so a window per series is small.
    """
    w = Window.partitionBy("series_id").orderBy(F.desc("fetched_at"), F.desc("download_id"))
    return (
        layout.where("usable")
        .withColumn("pick", F.row_number().over(w))
        .where(F.col("pick") == 1)
        .drop("pick")
    )


def observation_lines(chosen: DataFrame) -> DataFrame:
    """One row per data line of each chosen body, with its parsed date and value.

    An unparseable date fails the job, naming the series and the text.
    """
    exploded = chosen.select(
        "series_id",
        "download_id",
        "date_idx",
        "value_idx",
        F.posexplode(F.slice("lines", 2, F.col("n_lines"))).alias("line_no", "line"),
    )
    fields = F.split(F.col("line"), ",")
    date_text = F.trim(F.get(fields, F.col("date_idx") - 1))
    value_text = F.get(fields, F.col("value_idx") - 1)
    what = F.concat(F.lit("macro series "), F.col("series_id"))
    obs_date = date_parse(date_text, DATE_FORMAT, what)
    return exploded.select(
        "series_id",
        "download_id",
        "line_no",
        obs_date.alias("obs_date"),
        numeric_coerce(value_text).alias("value"),
    )


def macro_series_scan(downloads: DataFrame) -> DataFrame:
    """Dated numeric observations of every series from its latest usable download.

    A date repeated in a body keeps its last line. Series without a usable
    download give no rows.
    """
    obs = observation_lines(chosen_downloads(download_layout(downloads)))
    last = obs.groupBy("series_id", "obs_date").agg(
        F.max(F.struct("line_no", "value")).alias("last")
    )
    return last.select("series_id", "obs_date", F.col("last.value").alias("value"))


def macro_download_check(downloads: DataFrame) -> DataFrame:
    """Per series: downloads landed, usable ones, the chosen one and its completeness."""
    layout = download_layout(downloads)
    counts = layout.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_downloads"),
        F.count(F.when(F.col("usable"), 1)).alias("n_usable"),
    )
    chosen = chosen_downloads(layout)
    obs = (
        observation_lines(chosen)
        .groupBy("series_id")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("n_missing"),
        )
    )
    picked = chosen.select(
        "series_id",
        F.col("download_id").alias("chosen_download_id"),
        F.col("fetched_at").alias("chosen_fetched_at"),
    )
    return (
        counts.join(picked, "series_id", "left")
        .join(obs, "series_id", "left")
        .select(
            "series_id",
            "n_downloads",
            "n_usable",
            "chosen_download_id",
            "chosen_fetched_at",
            F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
            F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
            (F.col("n_usable") > 0).alias("ok"),
        )
    )


class MissingSeriesError(RuntimeError):
    """Raised when a series the ingest needs has no usable download."""


def require_series(check: DataFrame, required: Iterable[str] = REQUIRED_SERIES) -> None:
    """Fail the ingest, naming the series, when a required series is not usable.

    The check table has one row per series, so collecting it is cheap.
    """
    required = list(required)
    ok = {
        r["series_id"]
        for r in check.where(F.col("series_id").isin(required) & F.col("ok"))
        .select("series_id")
        .collect()
    }
    missing = [s for s in required if s not in ok]
    if missing:
        raise MissingSeriesError(f"no usable download for macro series: {', '.join(missing)}")
