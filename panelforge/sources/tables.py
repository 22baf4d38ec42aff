"""Stored layers: Parquet tables under one root folder, plus the CSV export.

A table is a folder ``<root>/<name>``. The root is an argument; by
default it is a folder under the session's ``spark.sql.warehouse.dir``, which
on a cluster names shared storage. Writes go through Spark's own writers, so
the write is as parallel as the data.

New contents never overwrite those in use. They are written beside them, and then one small
pointer file names the folders that count. A write that stops midway leaves the table as it was, and a job
may read the table that it replaces. Each part of a table has two folders that take turns, so what the last write replaced stays
readable until the next one; one job at a time may write a table.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelforge.schemas import PANEL

#: Stands for an empty text while a CSV export is read, to tell it from a missing value.
_EMPTY_TEXT = "\u0001"

CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}
#: Texts that a CSV field must quote: empty ones, padded ones, and those with a comma, a quote or a line end.
_QUOTED_TEXT = r'(?U)\A\z|\A\s|\s\z|[",\r\n]'


def landing_tag(landing_dir: str) -> str:
    """Stable folder name for the tables derived from one landing zone."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", landing_dir.rstrip("/").rsplit("/", 1)[-1]) or "landing"
    digest = hashlib.sha1(landing_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def default_root(spark: SparkSession, landing_dir: str) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/panelforge/{landing_tag(landing_dir)}"


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds Parquet files."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


@dataclass
class Pointer:
    """What a table consists of: its schema and the folder of each part, relative to the table's own."""

    version: int = 0
    schema: str = ""
    parts: dict[str, str] = field(default_factory=dict)


_POINTER_COLUMNS = "version long, schema string, parts map<string, string>"


def read_pointer(spark: SparkSession, path: str) -> Pointer | None:
    """The latest pointer of the table at ``path``; None if nothing was ever published there."""
    try:
        last = spark.read.schema(_POINTER_COLUMNS).json(f"{path}/_published").orderBy(F.desc("version")).first()
    except AnalysisException:
        return None
    return Pointer(last.version, last.schema, last.parts or {}) if last else None


def publish(spark: SparkSession, path: str, pointer: Pointer) -> None:
    """Make ``pointer`` the current one. A pointer is one new file, which appears as a whole or not at all."""
    row = spark.createDataFrame([(pointer.version, pointer.schema, pointer.parts)], _POINTER_COLUMNS)
    row.coalesce(1).write.mode("append").json(f"{path}/_published")


def read_parts(spark: SparkSession, path: str, pointer: Pointer, names: list[str] | None = None) -> DataFrame:
    """Rows of a table, or of some of its parts."""
    schema = StructType.fromJson(json.loads(pointer.schema))
    folders = [f"{path}/{pointer.parts[n]}" for n in (pointer.parts if names is None else names) if n in pointer.parts]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(schema.names)


class TableStore:
    """Named Parquet tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_landing(cls, spark: SparkSession, landing_dir: str, root: str | None = None) -> "TableStore":
        return cls(spark, root or default_root(spark, landing_dir))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        pointer = read_pointer(self.spark, self.path(name))
        if pointer is None:
            raise FileNotFoundError(f"no table {self.path(name)}")
        return read_parts(self.spark, self.path(name), pointer)

    def exists(self, name: str) -> bool:
        return read_pointer(self.spark, self.path(name)) is not None

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Rebuild a table; returns the stored rows. ``df`` may read the table itself."""
        path = self.path(name)
        before = read_pointer(self.spark, path) or Pointer()
        folder = "copy=b" if before.parts.get("all") == "copy=a" else "copy=a"
        df.write.mode("overwrite").parquet(f"{path}/{folder}")
        after = Pointer(before.version + 1, df.schema.json(), {"all": folder})
        publish(self.spark, path, after)
        return read_parts(self.spark, path, after)

    def create_if_absent(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise ``df`` only when the table does not exist; returns the stored rows.

        An existing table is left as it is, even when stale. What a stopped
        first write left behind is no table and is replaced.
        """
        return self.read(name) if self.exists(name) else self.replace(df, name)

    def export_csv(self, df: DataFrame, name: str, order_by: list[str]) -> str:
        """Write ``df`` as CSV files with a header, lines ordered by ``order_by``.

        A global sort range-partitions the rows, so part files are written in
        parallel and their lines, read in part order, follow ``order_by``.
        Each part starts with the header line. Earlier output is replaced. Missing values are
        empty fields, and empty or padded texts are quoted, which Spark's CSV writer can't do; so lines are put together here.
        """
        path = self.path(name)

        def csv_field(c: str, kind: str) -> Column:
            if kind != "string":
                return F.coalesce(F.col(c).cast("string"), F.lit(""))
            quoted = F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))
            return F.when(F.col(c).isNull(), "").when(F.col(c).rlike(_QUOTED_TEXT), quoted).otherwise(F.col(c))

        line = F.concat_ws(",", *(csv_field(c, kind) for c, kind in df.dtypes))
        # The lower 33 bits of the id count the rows of a partition, which becomes one file.
        first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
        lines = df.orderBy(*order_by).select(F.when(first, F.concat(F.lit(",".join(df.columns) + "\n"), line)).otherwise(line))
        lines.write.mode("overwrite").text(path)
        return path

    def read_csv(self, name: str, schema=PANEL) -> DataFrame:
        """The exported rows; texts may hold line ends, and empty ones differ from missing ones."""
        reader = self.spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", emptyValue=_EMPTY_TEXT)
        rows = reader.csv(self.path(name))
        texts = [c for c, kind in rows.dtypes if kind == "string"]
        return rows.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def bucket_of(ticker: str = "ticker", n_buckets: int = 16):
    """Hash bucket of a symbol: the unit in which incremental jobs replace a table."""
    return F.pmod(F.xxhash64(F.col(ticker)), F.lit(n_buckets)).cast("int")


def _bucket_of_part(name: str) -> int:
    """Bucket of a part, which is named ``<bucket>`` or, if it was appended, ``<bucket>+<number>``."""
    return int(name.partition("+")[0])


class BucketedTable:
    """A Parquet table partitioned by ``bucket`` = hash(ticker) mod ``n_buckets``.

    Incremental jobs rewrite only the buckets a change touches; every other bucket's files stay
    untouched. All buckets of a write are published at once. Readers of some buckets read only those.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.n_buckets = n_buckets

    def exists(self) -> bool:
        return read_pointer(self.spark, self.path) is not None

    def read(self) -> DataFrame:
        return read_parts(self.spark, self.path, read_pointer(self.spark, self.path))

    def read_buckets(self, buckets: list[int]) -> DataFrame:
        pointer = read_pointer(self.spark, self.path)
        return read_parts(self.spark, self.path, pointer, [p for p in pointer.parts if _bucket_of_part(p) in buckets])

    def n_appended(self) -> int:
        """How many appended folders the fullest bucket has."""
        return max([int(p.partition("+")[2] or 0) for p in read_pointer(self.spark, self.path).parts], default=0)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", bucket_of("ticker", self.n_buckets))

    def replace_all(self, df: DataFrame) -> int:
        """Rewrite the whole table from ``df`` (which carries ``bucket``); returns the rows written, counted on the way."""
        return self._replace(df, list(range(self.n_buckets)), keep={})

    def replace_buckets(self, df: DataFrame, buckets: list[int]) -> int:
        """Replace exactly ``buckets`` with the rows of ``df`` (which carries ``bucket``).

        ``df`` may read this table. Buckets without rows are left out, so rows that should disappear do.
        Returns the rows written.
        """
        before = read_pointer(self.spark, self.path) or Pointer()
        kept = {p: f for p, f in before.parts.items() if _bucket_of_part(p) not in buckets}
        return self._replace(df, buckets, keep=kept)

    def append(self, df: DataFrame) -> int:
        """Add the rows of ``df`` (which carries ``bucket``) to their buckets, whose stored files are neither read nor written.

        They go to a folder of their own until their bucket is replaced. Returns the rows written.
        """
        before, k = read_pointer(self.spark, self.path), self.n_appended() + 1
        n_rows, buckets = self._write(df, F.lit(f"added{k}"))
        parts = before.parts | {f"{b}+{k}": f"slot=added{k}/bucket={b}" for b in buckets}
        publish(self.spark, self.path, Pointer(before.version + 1, before.schema, parts))
        return n_rows

    def _replace(self, df: DataFrame, buckets: list[int], keep: dict[str, str]) -> int:
        before = read_pointer(self.spark, self.path) or Pointer()
        wanted = [int(b) for b in buckets]
        in_a = [b for b in wanted if before.parts.get(str(b), "").startswith("slot=a/")]
        slot = F.when(F.col("bucket").isin(in_a), "b").otherwise("a") if in_a else F.lit("a")
        n_rows, filled = self._write(df.where(F.col("bucket").isin(wanted)), slot)
        parts = keep | {str(b): f"slot={'b' if b in in_a else 'a'}/bucket={b}" for b in filled}
        publish(self.spark, self.path, Pointer(before.version + 1, df.schema.json(), parts))
        return n_rows

    def _write(self, df: DataFrame, slot: Column) -> tuple[int, list[int]]:
        """Write rows to the given slot of their buckets; returns their number and the buckets that have any."""
        written = Observation()
        rows = df.withColumn("slot", slot).observe(written, F.count(F.lit(1)).alias("n_rows"), F.collect_set("bucket").alias("buckets"))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("slot", "bucket").parquet(self.path)
        return written.get["n_rows"], written.get["buckets"]
