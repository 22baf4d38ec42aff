"""Current-bars, current-profiles and panel tables maintained from landing streams.

Landed files are read with Spark's file stream source, so the stream's
checkpoint (kept beside the maintained tables) records which files each
micro-batch took; after a restart no file is lost or applied twice. Each micro-batch is merged into a table partitioned
by a hash bucket of the symbol (``BucketedTable``): only the buckets the batch
touches are read, merged and replaced. The merge keeps the latest fetch per
key, so it is idempotent and order-free: a late or repeated file never
replaces a version fetched later, and replaying a batch changes nothing.

The merged buckets are checkpointed (reliable checkpoint in the shared
checkpoint folder) before they replace the old ones, so a write never reads
the files it overwrites and a lost executor only costs its own tasks. Each
handler records the batch id it is applying; a batch that comes back after a
stopped attempt (same id) rebuilds its buckets from all landed files rather
than from stored buckets that the stopped attempt may have half replaced.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import __version__
from panelforge.plans.landing import Landing
from panelforge.schemas import BAR_COLUMNS, LANDING, PANEL_COLUMNS
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources import bars, macro, profiles
from panelforge.sources.tables import BucketedTable, TableStore

log = logging.getLogger(__name__)

PROFILE_TABLE_COLUMNS = ["ticker", "run_id", "fetched_at", "payload", "profile_ok", "sector", "div_yield", "aum"]


def landing_stream(spark: SparkSession, landing_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of files, with its fixed schema.

    The glob matches a landed table stored as one file or as a folder of files.
    Files of any age are taken: Spark would otherwise skip those over a week
    older than the newest, and with them runs landed late. For that, the stream's
    progress remembers the name of every file it has read.
    """
    reader = spark.readStream.schema(LANDING[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet*")


def _buckets_of(df: DataFrame, table: BucketedTable) -> list[int]:
    return sorted(r["bucket"] for r in table.with_bucket(df.select("ticker")).select("bucket").distinct().collect())


def upsert_bars(batch: DataFrame, table: BucketedTable, rebuild_from: DataFrame | None = None) -> list[int]:
    """Merge landed bar rows into the current-bars table; returns the touched buckets.

    With ``rebuild_from`` (all landed bars), the touched buckets are rebuilt
    from it instead of from their stored rows, which may be incomplete.
    """
    buckets = _buckets_of(batch, table)
    if not buckets:
        return []
    rows = batch.select(*BAR_COLUMNS)
    if rebuild_from is not None:
        base = table.with_bucket(rebuild_from.select(*BAR_COLUMNS)).where(F.col("bucket").isin(buckets))
        rows = rows.unionByName(base.select(*BAR_COLUMNS))
    elif table.exists():
        rows = rows.unionByName(table.read_buckets(buckets).select(*BAR_COLUMNS))
    merged = table.with_bucket(bars.bars_latest_version(rows)).checkpoint(eager=True)
    table.replace_buckets(merged, buckets)
    return buckets


def upsert_profiles(batch: DataFrame, table: BucketedTable, rebuild_from: DataFrame | None = None) -> list[int]:
    """Merge landed profile rows into the current-profiles table; returns the touched buckets.

    With ``rebuild_from`` (all landed profiles), the touched buckets are
    rebuilt from it instead of from their stored rows.
    """
    buckets = _buckets_of(batch, table)
    if not buckets:
        return []
    rows = batch.select("ticker", "run_id", "fetched_at", "payload")
    if rebuild_from is not None:
        base = table.with_bucket(rebuild_from.select("ticker", "run_id", "fetched_at", "payload"))
        rows = rows.unionByName(base.where(F.col("bucket").isin(buckets)).drop("bucket"))
    elif table.exists():
        rows = rows.unionByName(table.read_buckets(buckets).select("ticker", "run_id", "fetched_at", "payload"))
    latest = profiles.latest_profile_rows(rows)
    attrs = profiles.attributes_of_payloads(latest.select("ticker", "payload"))
    merged = table.with_bucket(latest.join(attrs, "ticker").select(*PROFILE_TABLE_COLUMNS)).checkpoint(eager=True)
    table.replace_buckets(merged, buckets)
    return buckets


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class StreamTables:
    """Tables maintained by the landing streams of one landing zone."""

    def __init__(self, spark: SparkSession, landing_dir: str, root: str | None = None, n_buckets: int = 16):
        self.spark = spark
        self.landing_dir = landing_dir
        store = TableStore.for_landing(spark, landing_dir, root)
        self.store = TableStore(spark, store.path("stream"))
        self.bars = BucketedTable(spark, self.store.path("bars_current"), n_buckets)
        self.profiles = BucketedTable(spark, self.store.path("profiles_current"), n_buckets)
        self.panel = BucketedTable(spark, self.store.path("panel_raw"), n_buckets)
        ensure_checkpoint_dir(spark)

    def _replayed(self, query: str, batch_id: int) -> bool:
        """Record that ``batch_id`` is being applied; True if it was recorded before.

        A micro-batch is run again with the same id only when an earlier
        attempt did not finish, so its bucket rewrites may be partial.
        """
        name = f"_progress/{query}-applying"
        before = self.store.read(name).first()["batch_id"] if self.store.exists(name) else None
        self.store.replace(self.spark.createDataFrame([(int(batch_id),)], "batch_id bigint"), name)
        return before == batch_id

    def _landed(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDING[name]).parquet(f"{self.landing_dir.rstrip('/')}/{name}.parquet*")

    def checkpoint(self, query: str) -> str:
        """Stream progress, kept beside the tables it describes so the two never disagree."""
        return self.store.path(f"_progress/{query}")

    # Current bars --------------------------------------------------------
    def run_bars(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Bring the current-bars table up to date with every landed bar file."""

        def handle(batch: DataFrame, batch_id: int) -> None:
            rebuild = self._landed("price_bars") if self._replayed("bars_current", batch_id) else None
            touched = upsert_bars(batch, self.bars, rebuild)
            log.info("bars batch %d touched %d buckets", batch_id, len(touched))

        stream = landing_stream(self.spark, self.landing_dir, "price_bars", max_files_per_trigger)
        _run(stream, handle, self.checkpoint("bars_current"))
        return self.bars.read().select(*BAR_COLUMNS)

    # Current profiles ----------------------------------------------------
    def run_profiles(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Bring the current-profiles table up to date with every landed profile file."""

        def handle(batch: DataFrame, batch_id: int) -> None:
            rebuild = self._landed("asset_profiles") if self._replayed("profiles_current", batch_id) else None
            touched = upsert_profiles(batch, self.profiles, rebuild)
            log.info("profiles batch %d touched %d buckets", batch_id, len(touched))

        stream = landing_stream(self.spark, self.landing_dir, "asset_profiles", max_files_per_trigger)
        _run(stream, handle, self.checkpoint("profiles_current"))
        return self.profiles.read().select("ticker", "profile_ok", "sector", "div_yield", "aum")

    # Panel ---------------------------------------------------------------
    def _context_fingerprint(self, land: Landing) -> str:
        """Fingerprint of what the panel depends on besides the streams: the seed list,
        the chosen macro downloads and the library release."""
        seeds = land.watchlist.select(F.xxhash64("ticker").alias("h")).distinct()
        seed_row = seeds.agg(F.bit_xor("h").alias("s"), F.count(F.lit(1)).alias("n")).first()
        chosen = macro.macro_download_check(land.downloads).select(
            F.xxhash64("series_id", "chosen_download_id").alias("h")
        )
        macro_row = chosen.agg(F.bit_xor("h").alias("s"), F.count(F.lit(1)).alias("n")).first()
        return f"{__version__}:{seed_row['s']}:{seed_row['n']}:{macro_row['s']}:{macro_row['n']}"

    def refresh_panel(self, buckets: list[int] | None) -> None:
        """Recompute the panel rows of every ticker in ``buckets`` (all buckets when None)."""
        all_buckets = list(range(self.panel.n_buckets))
        land = Landing(self.spark, self.landing_dir)
        fingerprint = self._context_fingerprint(land)
        state_name = "panel_state"
        if not self.store.exists(state_name) or self.store.read(state_name).first()["fingerprint"] != fingerprint:
            buckets = all_buckets
        if buckets is None:
            buckets = all_buckets
        if not buckets:
            return
        cur_bars = self.bars.read_buckets(buckets).select(*BAR_COLUMNS) if self.bars.exists() else None
        cur_prof = self.profiles.read_buckets(buckets) if self.profiles.exists() else None
        if cur_bars is None or cur_prof is None:
            return
        land = Landing(
            self.spark,
            self.landing_dir,
            latest_bars_input=cur_bars,
            profiles_input=cur_prof.select("ticker", "profile_ok", "sector", "div_yield", "aum"),
        )
        rows = self.panel.with_bucket(land.panel().select(*PANEL_COLUMNS)).checkpoint(eager=True)
        self.panel.replace_buckets(rows, buckets)
        self.store.replace(self.spark.createDataFrame([(fingerprint,)], "fingerprint string"), state_name)

    def run_panel(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Keep the panel current as bars and profiles land (both landings read as streams)."""
        bar_cols = [F.col(c) for c in BAR_COLUMNS]
        bar_stream = landing_stream(self.spark, self.landing_dir, "price_bars", max_files_per_trigger).select(
            F.lit("bar").alias("kind"), *bar_cols, F.lit(None).cast("string").alias("payload")
        )
        prof_stream = landing_stream(self.spark, self.landing_dir, "asset_profiles", max_files_per_trigger)
        prof_stream = prof_stream.select(
            F.lit("profile").alias("kind"),
            *[
                F.col(c) if c in ("ticker", "run_id", "fetched_at") else F.lit(None).cast(LANDING["price_bars"][c].dataType).alias(c)
                for c in BAR_COLUMNS
            ],
            F.col("payload"),
        )

        def handle(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                replayed = self._replayed("panel_raw", batch_id)
                bar_base = self._landed("price_bars") if replayed else None
                prof_base = self._landed("asset_profiles") if replayed else None
                touched = set(upsert_bars(batch.where(F.col("kind") == "bar"), self.bars, bar_base))
                touched |= set(upsert_profiles(batch.where(F.col("kind") == "profile"), self.profiles, prof_base))
                self.refresh_panel(sorted(touched))
                log.info("panel batch %d refreshed %d buckets", batch_id, len(touched))
            finally:
                batch.unpersist()

        _run(bar_stream.unionByName(prof_stream), handle, self.checkpoint("panel_raw"))
        # Seed list or macro downloads may have changed without any new file.
        self.refresh_panel([])
        return self.panel.read().select(*PANEL_COLUMNS)
