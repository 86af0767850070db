"""Intermediate tables in the session's shared folder.

Writing a step's result and reading it back cuts its lineage: a lost executor then costs only the running step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caregap.session import new_run_dir


class Scratch:
    """Tables of one run of a job, in a fresh folder of its own. ``drop`` removes one that is no longer read."""

    def __init__(self, spark, name: str):
        self.spark, self.folder, self.count = spark, new_run_dir(spark, name), 0
        self.paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(kept)] = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(kept)))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
