"""Scans of the landing zone.

A landing zone is a folder holding one Parquet dataset per landed table
(``<landing_dir>/<name>.parquet``), written by the fetch runs. Every scan uses
the fixed schema of ``panelforge.schemas`` so that Catalyst can prune columns
and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.schemas import LANDING


def landing_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema. A missing table is an error."""
    if name not in LANDING:
        raise ValueError(f"unknown landed table {name!r}")
    return spark.read.schema(LANDING[name]).parquet(landing_path(landing_dir, name))


def landed_files(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """``path, file_name, version`` of each file of a landed table, from the file listing alone.

    ``version`` is a hash of the path, size and modification time, so a file that grows or is replaced has another one.
    """
    files = spark.read.format("binaryFile").load(landing_path(landing_dir, name)).select("path", "length", "modificationTime")
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"), F.xxhash64("path", "length", "modificationTime").alias("version"))


def read_files(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Rows of some files of a landed table."""
    return spark.read.schema(LANDING[name]).parquet(*paths)


def watchlist_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The seed list as typed: every row kept, no trimming, case and repeats kept.

    Fails at analysis time when the table is missing.
    """
    return read_landing(spark, landing_dir, "watchlist").select("ticker")
