"""Stored layers and the CSV export round-trip."""

from __future__ import annotations

import glob
import os

from panelforge.plans.landing import Landing
from panelforge.schemas import PANEL_COLUMNS
from panelforge.sources.tables import TableStore
from tests.helpers import rows


def test_csv_export_round_trip_and_order(spark, data_dir, scratch):
    land = Landing(spark, os.path.join(data_dir, "sf0.01"))
    store = TableStore(spark, os.path.join(scratch, "csv"))
    panel = land.panel()
    path = store.export_csv(panel, "panel_csv", ["ticker", "trade_date"])
    back = store.read_csv("panel_csv")
    assert rows(back) == rows(panel)
    keys = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part) as fh:
            lines = fh.read().splitlines()
        assert lines[0] == ",".join(PANEL_COLUMNS)
        keys += [(line.split(",")[1], line.split(",")[0]) for line in lines[1:]]
    assert keys == sorted(keys)
    assert len(keys) == panel.count()


def test_ingest_job_replaces_and_clean_layer_is_kept(spark, data_dir, scratch):
    from panelforge.plans import ingest, universe

    small = os.path.join(data_dir, "sf0.001")
    land = Landing(spark, small)
    store = TableStore(spark, os.path.join(scratch, "layers"))
    raw = ingest.run_ingest(land, store, csv_name=None).panel
    assert rows(raw) == rows(Landing(spark, small).panel())
    first = universe.build_clean(land, store)
    assert first.count() == raw.count()
    # The clean layer already exists, so it is left as it is even when the raw layer differs.
    assert universe.build_clean(land, store, raw=raw.limit(3)).count() == first.count()
    # A raw layer overwritten outside the ingest no longer counts as current.
    store.replace(raw.limit(3), "panel_raw")
    assert ingest.current_panel(land, store) is None


def test_bucket_replacement_keeps_others_and_empties_vacated(spark, scratch):
    from pyspark.sql import functions as F

    from panelforge.sources.tables import BucketedTable

    table = BucketedTable(spark, os.path.join(scratch, "buckets"), n_buckets=4)
    names = [f"S{i}" for i in range(40)]
    base = table.with_bucket(spark.createDataFrame([(n, 1) for n in names], "ticker string, v int"))
    table.replace_all(base)
    by_bucket = {}
    for r in base.collect():
        by_bucket.setdefault(r.bucket, []).append(r.ticker)
    b_new, b_vacated = sorted(by_bucket)[:2]
    # Bucket b_new gets new values; bucket b_vacated loses all its symbols.
    update = base.where(F.col("bucket") == b_new).withColumn("v", F.lit(2))
    table.replace_buckets(update, [b_new, b_vacated])
    got = {r.ticker: r.v for r in table.read().collect()}
    assert all(got[t] == 2 for t in by_bucket[b_new])
    assert not any(t in got for t in by_bucket[b_vacated])
    others = [t for b, ts in by_bucket.items() if b not in (b_new, b_vacated) for t in ts]
    assert all(got[t] == 1 for t in others)
