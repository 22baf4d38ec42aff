"""Stored tables change as a whole or not at all, and unchanged landings are recognised by their files."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelforge.functions.columns import numeric_coerce
from panelforge.plans import ingest, jobs
from panelforge.plans.landing import Landing
from panelforge.sources import landing, profiles
from panelforge.sources.tables import BucketedTable, TableStore
from tests.helpers import rows
from tests.test_incremental import _runs, add_runs, make_landing, pq


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def broken(df):
    """The same rows, but the job that writes them fails at the last one."""
    last = df.count() - 1
    fail = F.when(F.col("v") == last, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("v"))
    return df.withColumn("v", fail.cast("long"))


def test_a_stopped_write_leaves_the_table_readable(spark, store):
    frame = lambda n: spark.range(n).select(F.concat(F.lit("S"), "id").alias("ticker"), F.col("id").alias("v"))
    for n in (5, 7, 9):
        store.replace(frame(n), "t")
    with pytest.raises(PySparkException, match="stopped midway"):
        store.replace(broken(frame(50)), "t")
    assert store.read("t").count() == 9
    with pytest.raises(PySparkException, match="stopped midway"):
        store.create_if_absent(broken(frame(50)), "new")
    assert not store.exists("new")
    assert store.create_if_absent(frame(3), "new").count() == 3

    table = BucketedTable(spark, store.path("b"), n_buckets=4)
    assert table.replace_all(table.with_bucket(frame(40))) == 40
    before = rows(table.read())
    with pytest.raises(PySparkException, match="stopped midway"):
        table.replace_buckets(broken(table.with_bucket(frame(80))), [0, 1, 2])
    assert rows(table.read()) == before
    # The published version may be read by the job that replaces it, as often as needed.
    for _ in range(3):
        table.replace_buckets(table.read().withColumn("v", F.col("v") + 1), [0, 3])
    assert {(r.bucket in (0, 3), r.v - int(r.ticker[1:])) for r in table.read().collect()} == {(True, 3), (False, 0)}


def test_a_table_can_lose_all_rows(spark, store):
    table = BucketedTable(spark, store.path("b"), n_buckets=2)
    table.replace_all(table.with_bucket(spark.createDataFrame([("A", 1)], "ticker string, v long")))
    assert table.replace_buckets(table.read().limit(0), [0, 1]) == 0
    assert table.exists() and table.read().columns == ["ticker", "v", "bucket"] and table.read().isEmpty()


def test_an_unchanged_landing_is_known_without_reading_bars(spark, data_dir, store, monkeypatch):
    src = os.path.join(data_dir, "sf0.001")
    panel = ingest.run_ingest(Landing(spark, src), store, csv_name=None).panel
    read = landing.read_landing

    def no_bars(spark, folder, name):
        assert name not in ("price_bars", "asset_profiles")
        return read(spark, folder, name)

    monkeypatch.setattr(landing, "read_landing", no_bars)
    land = Landing(spark, src)
    assert rows(ingest.current_panel(land, store)) == rows(panel)
    assert sorted(ingest.run_ingest_resume(land, store).inputFiles()) == sorted(ingest.current_panel(land, store).inputFiles())


def test_resume_rewrites_only_touched_buckets_and_notices_lost_files(spark, data_dir, store):
    src = os.path.join(data_dir, "sf0.001")
    runs = _runs(pq.read_table(os.path.join(src, "price_bars.parquet")))
    folder = make_landing(src, runs_wanted=set(runs[:-1]))
    before = set(ingest.run_ingest_resume(Landing(spark, folder), store, n_buckets=64).inputFiles())
    add_runs(src, folder, runs_wanted={runs[-1]})
    resumed = ingest.run_ingest_resume(Landing(spark, folder), store, n_buckets=64)
    assert rows(resumed) == rows(Landing(spark, folder).panel())
    assert before & set(resumed.inputFiles())
    # Without the files of a run, the panel is what the others give.
    fewer = make_landing(src, runs_wanted=set(runs[1:]))
    for name in ("price_bars", "asset_profiles"):
        os.replace(os.path.join(folder, f"{name}.parquet"), os.path.join(folder, f"{name}-kept"))
        os.replace(os.path.join(fewer, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    assert rows(ingest.run_ingest_resume(Landing(spark, folder), store, n_buckets=64)) == rows(Landing(spark, folder).panel())


def test_only_numbers_are_numbers(spark):
    texts = {"1.5": 1.5, " -2 ": -2.0, ".5": 0.5, "3.": 3.0, "1e3": 1000.0, "5d": None, "1f": None, "Infinity": None, "1e999": None, "NaN": None, ".": None, "": None, "0x1": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", numeric_coerce("t").alias("v"))
    assert {r.t: r.v for r in got.collect()} == texts


def test_profile_numbers_keep_their_text_and_sizes_are_cut(spark):
    """Payloads made up for the test."""
    payload = r'{"a": 1.50, "b":1e10,"c":-0.10, "s":"x 1.50 \" 2.0", "t":"[1.0", "n":{"k":[1,"2.0"]}, "z":null, "ok":true, "a": 2.00}'
    sizes = {"12.99999999999": 12, "12.99999999999999999999999": 12, "-3.9": -3, "1.25e3": 1250, "15000000000": 15000000000, '"7.9"': 7, '"x"': None}
    parsed = spark.createDataFrame([(payload,)], "payload string").select(profiles.parse_payload().alias("p")).first().p
    assert parsed.attrs == {"a": "2.00", "b": "1e10", "c": "-0.10", "s": 'x 1.50 " 2.0', "t": "[1.0", "n": '{"k":[1,"2.0"]}', "z": None, "ok": "true"}
    made = spark.createDataFrame([(k, f'{{"marketCap": {k}}}') for k in sizes], "ticker string, payload string")
    assert {r.ticker: r.aum for r in profiles.attributes_of_payloads(made).collect()} == sizes


def test_padded_texts_are_quoted_in_the_export(spark, store):
    texts = [" Tech ", "Tech\t", "", None, "a,b", 'q"', "l\nm", "plain text", " x"]
    kind = "n int, text string, v double"
    made = spark.createDataFrame([(k, t, 0.5 if t else None) for k, t in enumerate(texts)], kind)
    path = store.export_csv(made.coalesce(1), "csv", ["n"])
    lines = "".join(open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(f"{path}/part-*"))).replace("n,text,v\n", "")
    assert lines == '0," Tech ",0.5\n1,"Tech\t",0.5\n2,"",\n3,,\n4,"a,b",0.5\n5,"q""",0.5\n6,"l\nm",0.5\n7,plain text,0.5\n8," x",0.5\n'
    assert [r.text for r in store.read_csv("csv", kind).orderBy("n").collect()] == texts


def test_current_bars_are_merged_by_bucket(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    runs = _runs(pq.read_table(os.path.join(src, "price_bars.parquet")))
    folder = make_landing(src, runs_wanted=set(runs[:1]))
    jobs.bars_latest_version(spark, folder)
    add_runs(src, folder, runs_wanted=set(runs[1:]))
    assert rows(jobs.bars_latest_version(spark, folder)) == rows(jobs.bars_latest_version(spark, src))
