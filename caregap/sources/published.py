"""Publishing a set of tables so that readers see either the old set or the complete new one.

Each build writes all of its tables into a new version folder ``<root>/<version>/<table>`` and, only
after every write has committed, a ``_COMPLETE`` marker in that folder. Readers take the greatest
version holding the marker, so a build that stops part-way is never visible, and a rerun publishes a
new version instead of rewriting files in place. Older versions stay until the operator's retention
job removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def new_version() -> str:
    """Version names sort by creation time; the random suffix keeps concurrent builds apart."""
    return dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class Version:
    """A new version in the making: tables are written and can be read back at once; readers see them after ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/{new_version()}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def publish(self) -> str:
        fs, _, jvm = _fs(self.spark, self.path)
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{MARKER}"), False).close()
        return self.path


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write every table into one new version folder, then mark the version complete."""
    version = Version(spark, root)
    for name, df in tables.items():
        version.write(name, df)
    return version.publish()


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder under ``root``, or None."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return None
    complete = [st.getPath() for st in fs.listStatus(p)
                if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER))]
    if not complete:
        return None
    return max(complete, key=lambda q: q.getName()).toString()


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return spark.read.parquet(f"{version}/{name}")
