"""Spark session settings and the shared folder jobs write to.

Jobs that materialize results (mart tables, audit logs, snapshots, stream checkpoints) write under
the cluster's shared checkpoint folder, read from the session (``spark.checkpoint.dir``); the
caller sets it when the cluster does not.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "caregap",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and skew-join handling turned on."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**SESSION_CONFIG, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured (``spark.checkpoint.dir``, a folder every executor reaches). Only a
    local-mode session without one gets a fresh folder of its own, since there driver and executors
    share one machine.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) before running "
                               "jobs that write results")
        d = tempfile.mkdtemp(prefix="caregap-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "caregap", *parts)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the shared checkpoint folder."""
    return shared_dir(spark, name, uuid.uuid4().hex)
