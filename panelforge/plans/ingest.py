"""The ingest job: build, check and store the raw daily panel.

Order of work:

1. Fail early, naming the series, when a required macro series has no usable
   download.
2. Build the filled panel and checkpoint it into the session's checkpoint
   folder. The checkpoint cuts the lineage, so the guard, the table write, the
   CSV export and the summaries read the panel once instead of recomputing
   the whole ingest, and a lost executor only costs its own tasks.
3. Fail when no seeded ticker is ok (the filled panel holds exactly the rows
   of ok tickers, so it is empty exactly then).
4. Replace table ``panel_raw`` (or ``panel_raw_pit`` without look-ahead),
   export the CSV files, and report the row, ticker and market counts.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelforge import __version__
from panelforge.operators import audit, timeseries
from panelforge.plans.landing import Landing
from panelforge.plans.totals import appended_sessions, merge_totals, ticker_totals
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources import macro
from panelforge.sources.bars import date_range_filter
from panelforge.sources.landing import landed_files, read_files
from panelforge.sources.tables import BucketedTable, TableStore, read_pointer
from panelforge.schemas import PANEL_COLUMNS

log = logging.getLogger(__name__)


class NoTickerIngestedError(RuntimeError):
    """Raised when no seeded ticker has bars in the window and a usable profile."""


@dataclass
class IngestResult:
    panel: DataFrame
    csv_path: str | None
    n_rows: int
    n_tickers: int
    n_uk_console: int
    n_other_console: int


def check_macro(land: Landing) -> None:
    macro.require_series(macro.macro_download_check(land.downloads))


def build_filled(land: Landing, lookahead: bool = True) -> DataFrame:
    """The panel after the fills, checkpointed; raises when no seeded ticker is ok."""
    ensure_checkpoint_dir(land.spark)
    filled = land.backward_filled if lookahead else land.forward_filled
    filled = filled.checkpoint(eager=True)
    if filled.isEmpty():
        raise NoTickerIngestedError("no seeded ticker has bars in the window and a usable profile")
    return filled


def run_ingest(
    land: Landing,
    store: TableStore,
    lookahead: bool = True,
    table: str | None = None,
    csv_name: str | None = "panel_csv",
    n_buckets: int = 16,
) -> IngestResult:
    """Build and store the raw panel; see the module docstring for the steps."""
    check_macro(land)
    filled = build_filled(land, lookahead)
    panel = timeseries.drop_missing_macro(filled, land.policy.required_macro).select(*PANEL_COLUMNS)
    table = table or ("panel_raw" if lookahead else "panel_raw_pit")
    panel_table = BucketedTable(land.spark, store.path(table), n_buckets)
    n_rows = panel_table.replace_all(panel_table.with_bucket(panel))
    stored = panel_table.read().select(*PANEL_COLUMNS)
    totals = store.replace(ticker_totals(stored), f"{table}_totals")
    commit_state(land, store, table, n_buckets)
    csv_path = store.export_csv(stored, csv_name, ["ticker", "trade_date"]) if csv_name else None
    split = audit.market_split(totals, match="regex").first()
    n_tickers = split["n_uk"] + split["n_other"]
    log.info(
        "ingest %s: %d rows, %d tickers, console market split %d UK / %d other",
        table,
        n_rows,
        n_tickers,
        split["n_uk"],
        split["n_other"],
    )
    return IngestResult(
        panel=stored,
        csv_path=csv_path,
        n_rows=n_rows,
        n_tickers=n_tickers,
        n_uk_console=split["n_uk"],
        n_other_console=split["n_other"],
    )


#: A bucket with more appended folders is written anew, so that its files stay few.
MOST_APPENDED = 30

#: Landed tables whose files a stored panel depends on; the others are small and compared by content.
_FILED = ("price_bars", "asset_profiles")


def landing_state(land: Landing) -> DataFrame:
    """What a stored panel reflects, as rows (kind, value, n).

    * ``file``: the version of each landed file of bars or profiles, from the file listing, so no bar is read;
    * ``download``: one row per chosen macro download;
    * ``watchlist``: a hash and the count of the distinct seed values;
    * ``end``: the exclusive end of the history window, in days since 1970;
    * ``params``: a hash of the library release (a new one may compute the panel differently) and of the
      other build parameters (start, date mode, lags, required macro columns, which fetches count).
    """
    nothing = F.lit(None).cast("bigint").alias("n")
    bars_files, profile_files = (landed_files(land.spark, land.landing_dir, name) for name in _FILED)
    files = bars_files.unionByName(profile_files).select(F.lit("file").alias("kind"), F.col("version").alias("value"), nothing)
    chosen = macro.macro_download_check(land.downloads).where(F.col("chosen_download_id").isNotNull())
    downloads = chosen.select(
        F.lit("download").alias("kind"), F.col("chosen_download_id").alias("value"), F.lit(None).cast("bigint").alias("n")
    )
    seeds = land.watchlist.select(F.xxhash64("ticker").alias("h")).distinct()
    seed_hash = seeds.agg(
        F.lit("watchlist").alias("kind"),
        F.coalesce(F.bit_xor("h"), F.lit(0)).cast("bigint").alias("value"),
        F.count(F.lit(1)).alias("n"),
    )
    params = "|".join(
        [
            __version__,
            str(land.start),
            land.mode,
            repr(sorted(land.lags.items())),
            repr(tuple(land.policy.required_macro)),
            repr((land.fetched_until, sorted(land.fetched))),
        ]
    )
    build = seed_hash.select(
        F.lit("params").alias("kind"), F.xxhash64(F.lit(params)).alias("value"), F.lit(None).cast("bigint").alias("n")
    )
    end = seed_hash.select(
        F.lit("end").alias("kind"), F.unix_date(F.lit(land.end)).cast("bigint").alias("value"), F.lit(None).cast("bigint").alias("n")
    )
    return files.unionByName(downloads).unionByName(seed_hash).unionByName(build).unionByName(end)


def commit_state(land: Landing, store: TableStore, table: str, n_buckets: int, state: DataFrame | None = None) -> None:
    """Record what the just-written ``table`` reflects, with its published version and number of buckets.

    Written after the table, so a stop in between leaves the old state, which
    no longer matches and makes the next run redo the work.
    """
    state = landing_state(land) if state is None else state
    version = read_pointer(land.spark, store.path(table)).version
    stamp = land.spark.createDataFrame([("panel", int(n_buckets), int(version))], "kind string, value bigint, n bigint")
    store.replace(state.unionByName(stamp), f"{table}_state")


def _window_moved(land: Landing, stored: DataFrame, new_files: list[str]) -> bool:
    """Whether a recorded file has a bar between the recorded end of the window and the current one.

    The end moves every day; as long as no bar lies in between, the panel is the same.
    """
    end = stored.where(F.col("kind") == "end").first()
    if end is None:
        return True
    then = dt.date(1970, 1, 1) + dt.timedelta(days=end["value"])
    if then == land.end:
        return False
    recorded = land.price_bars.where(~F.col("_metadata.file_name").isin(new_files))
    return not date_range_filter(recorded, min(then, land.end), max(then, land.end)).isEmpty()


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _stored_state(store: TableStore, table: str) -> tuple[DataFrame, Row] | None:
    """The recorded state of a table and its stamp; None unless it describes the version that is published."""
    pointer = read_pointer(store.spark, store.path(table))
    if pointer is None or not store.exists(f"{table}_state"):
        return None
    state = store.read(f"{table}_state")
    stamp = state.where(F.col("kind") == "panel").first()
    return (state, stamp) if stamp["n"] == pointer.version else None


def current_panel(land: Landing, store: TableStore, table: str = "panel_raw") -> DataFrame | None:
    """The stored raw panel when its recorded state matches the landing, else None.

    Lets reports and selections read the stored layer instead of deriving the
    panel again from every landed bar; checking costs a listing of the landed files and the small macro and seed tables.
    """
    found = _stored_state(store, table)
    if found is None:
        return None
    recorded = ~F.col("kind").isin("panel", "end")
    if not _same_rows(found[0].where(recorded), landing_state(land).where(recorded)) or _window_moved(land, found[0], []):
        return None
    return store.read(table).select(*PANEL_COLUMNS)


def current_totals(land: Landing, store: TableStore, table: str = "panel_raw") -> DataFrame:
    """Totals per ticker of the raw panel: the stored ones while they match the landing, else derived from it."""
    if current_panel(land, store, table) is None:
        return ticker_totals(land.panel())
    return store.read(f"{table}_totals")


def run_ingest_resume(land: Landing, store: TableStore, table: str = "panel_raw", n_buckets: int = 16) -> DataFrame:
    """Bring ``panel_raw`` up to date with the landing, redoing only what changed.

    The state table, written after the panel, records the files and downloads that the stored panel reflects. On a
    restart:

    * no state for the stored panel, a changed seed list, a changed macro download, a new library
      release, another number of buckets or other build parameters, or landed files that changed or went away: full ingest
      (a macro change can move every ticker's values);
    * nothing new: the table is left unchanged;
    * new files: tickers that only gained sessions get these appended, filled from their last known values, and no
      older bar or panel row is read for them. The others can have earlier sessions restated or filled anew, so their
      hash buckets are recomputed from the whole landing and replaced; tickers that stop being ok
      disappear with their bucket's rewrite. The totals per ticker follow in the same way.

    An attempt that stopped before publishing left the panel as it was, and one that stopped before
    committing its state is redone, so the result equals a full rebuild whatever point the attempt reached.
    """
    found, spark = _stored_state(store, table), land.spark
    if found is None or found[1]["value"] != n_buckets:
        return run_ingest(land, store, table=table, csv_name=None, n_buckets=n_buckets).panel
    check_macro(land)
    ensure_checkpoint_dir(spark)
    stored, current = found[0], landing_state(land).checkpoint(eager=True)
    context, is_file = ~F.col("kind").isin("file", "end", "panel"), F.col("kind") == "file"
    known = stored.where(is_file).select(F.col("value").alias("version"))
    new = {name: landed_files(spark, land.landing_dir, name).join(known, "version", "left_anti").collect() for name in _FILED}
    if (
        not stored.where(is_file).join(current.where(is_file), "value", "left_anti").isEmpty()
        or not _same_rows(current.where(context), stored.where(context))
        or _window_moved(land, stored, [r.file_name for r in new["price_bars"]])
    ):
        return run_ingest(land, store, table=table, csv_name=None, n_buckets=n_buckets).panel
    panel_table = BucketedTable(spark, store.path(table), n_buckets)
    if any(new.values()):
        fetched = {name: read_files(spark, name, [r.path for r in files]) for name, files in new.items() if files}
        restated = reduce(DataFrame.unionByName, [rows.select("ticker") for rows in fetched.values()])
        totals, appended = store.read(f"{table}_totals"), None
        if "price_bars" in fetched and not land.fetched and land.fetched_until is None and panel_table.n_appended() < MOST_APPENDED:
            appended, restated = appended_sessions(land, totals, fetched["price_bars"], restated)
        buckets = sorted(r["bucket"] for r in panel_table.with_bucket(restated).select("bucket").distinct().collect())
        kept = panel_table.with_bucket(totals).where(~F.col("bucket").isin(buckets)).drop("bucket")
        if appended is not None:
            appended = panel_table.with_bucket(appended).where(~F.col("bucket").isin(buckets)).checkpoint(eager=True)
            panel_table.append(appended)
            kept = merge_totals(kept.unionByName(ticker_totals(appended)))
        if buckets:
            panel_table.replace_buckets(panel_table.with_bucket(land.panel().select(*PANEL_COLUMNS)), buckets)
            kept = kept.unionByName(ticker_totals(panel_table.read_buckets(buckets)))
        store.replace(kept, f"{table}_totals")
        commit_state(land, store, table, n_buckets, state=current)
    return panel_table.read().select(*PANEL_COLUMNS)
