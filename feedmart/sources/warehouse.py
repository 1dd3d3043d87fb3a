"""Reading the given tables, and a warehouse of plain Parquet tables that jobs write.

A warehouse table is a folder ``<root>/<table>`` of Parquet files, in one of
three layouts:

* tables that only grow are partitioned by ``load``, one partition a write.
  Writing a load again replaces it, so a retried micro-batch leaves one copy;
* tables in PARTS, of which some rows change, are partitioned by what a row's
  key or day falls into. A merge reads and rewrites only the parts it touches;
* marts and other tables that are always made whole are written in one piece.

A table may go on from an existing Parquet table elsewhere (its *base*), which
is read in place and never changed. A table has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.schemas import TABLES

#: Tables of which single parts are rewritten: the key of their rows, and the part that a row belongs to.
#: Story ids rise with time, so a poll's stories lie in the last few ranges of ids.
PARTS = {
    "hn_stories_raw": ("hn_id", "hn_id div 100000"),
    "mart_combined_activity_by_day": ("activity_date", "date_format(activity_date, 'yyyy-MM-dd')"),
    "live_trending_repos": ("hour", "date_format(hour, 'yyyy-MM-dd')"),
    "github_repos_raw": ("repo_id", "pmod(xxhash64(repo_id), 64)"),
    "github_commits": ("sha", "pmod(xxhash64(sha), 64)"),
}


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class _Fs:
    """The Hadoop file system of a path, so that paths on cluster storage can be looked at."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(path)))

    def is_folder(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs.getFileStatus(self._path_cls(path)).isDirectory())


def stream_input(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """The folder and file pattern to stream ``<root>/<name>.parquet`` from, be it a file or a folder of part files."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    return (path, "*.parquet") if _Fs(spark, path).is_folder(path) else (root, f"{name}.parquet")


class Warehouse:
    """Parquet tables under ``root`` that can be appended to, merged into and replaced."""

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)
        self.bases = dict(bases or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return name in self.bases or self._fs.exists(self.path(name))

    def has_load(self, name: str, load: str) -> bool:
        """Whether the load was written to its end."""
        return self._fs.exists(f"{self.path(name)}/load={load}/_SUCCESS")

    # -- reading
    def partitioned(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The table's own files, with their partition columns ``load`` and ``part`` (NULL where it has none)."""
        schema = StructType([*(schema or TABLES[name]).fields]).add("load", "string").add("part", "string")
        return self.spark.read.schema(schema).parquet(self.path(name))

    def table(self, name: str, schema: StructType | None = None, without: str | None = None) -> DataFrame:
        """The table's current rows, none if it doesn't exist.

        ``without`` leaves one load out, so that a retried write can read
        exactly the state it started from.
        """
        schema, parts = schema or TABLES[name], []
        own = self._fs.exists(self.path(name))
        if name in self.bases and not (own and name in PARTS):  # the first merge takes the base over
            parts.append(self.spark.read.schema(schema).parquet(self.bases[name]))
        if own:
            rows = self.partitioned(name, schema)
            if without is not None:
                rows = rows.where(~F.col("load").eqNullSafe(without))
            parts.append(rows.select(*schema.names))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    # -- writing
    def append(self, name: str, rows: DataFrame, load: str | None = None) -> None:
        """Add rows as one load. A load that is there already is written anew."""
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/load={load or uuid.uuid4().hex}")

    def merge(self, name: str, rows: DataFrame) -> None:
        """Put ``rows``, one per key, in the place of the rows with their keys, or add them.

        Only the parts that ``rows`` fall into are read and written. ``rows`` may read the table.
        """
        key, part = PARTS[name]
        rows = rows.checkpoint()
        if self._fs.exists(self.path(name)):
            touched = [r[0] for r in rows.select(F.expr(part).cast("string")).distinct().collect()]
            stored = self.partitioned(name).where(F.col("part").isin(touched)).drop("load", "part")
        else:
            stored = self.table(name)
        self.replace_parts(name, stored.join(rows.select(key), key, "left_anti").unionByName(rows))

    def replace_parts(self, name: str, rows: DataFrame) -> None:
        """Replace each part that ``rows`` fall into by these rows; files of other parts stay as they are."""
        # a part is one range of keys or one day, so that its rows fit a task
        parted = rows.withColumn("part", F.expr(PARTS[name][1]).cast("string")).repartition("part")
        parted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write a table that is always made whole. ``rows`` can't read the table itself."""
        rows.write.mode("overwrite").parquet(self.path(name))

    def seed(self, name: str, rows: DataFrame) -> None:
        """Create the table with initial rows unless it exists already."""
        if not self.exists(name):
            if name in PARTS:
                self.replace_parts(name, rows)
            else:
                rows.write.parquet(f"{self.path(name)}/load=first")

    def ensure(self, name: str) -> None:
        """Create the table empty when missing."""
        self.seed(name, self.spark.createDataFrame([], TABLES[name]))
