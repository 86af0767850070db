"""Streaming ingestion of the audit log into a parsed, deduplicated events table with per-measure stats.

Lines arrive in (log_file, line_no) order in any batching. A streaming aggregation keeps the first event of each audit_id in
Spark's state store, so a batch looks up the ids of its own lines only, however long the log has grown, and a retried write
is recognized whenever it arrives. No event is dropped for lateness, because no watermark bounds the state.

An event is new in the batch that saw its id first. Each batch writes its new events and their per-measure partial
statistics to partitions of its own with dynamic partition overwrite. A batch replayed after a failure has the same state
and time, and rewrites exactly these partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregap.functions.columns import pct
from caregap.operators import abstraction
from caregap.session import checkpoint_root
from caregap.sources.tables import SCHEMAS

BATCH = "_batch"


def first_events(lines: DataFrame) -> DataFrame:
    """Streamed log lines to (audit_id, event, new): the first event of each id so far, and whether this batch saw the id first.

    ``current_timestamp`` is the start of the batch on a stream, the same for all its rows and when it is replayed.
    """
    events = abstraction.read_audit(lines).filter(F.col("audit_id").isNotNull())
    event = F.struct(*(c for c in events.columns if c != "audit_id"))
    seen = events.select("audit_id", event.alias("event"), F.current_timestamp().alias("at")).groupBy("audit_id").agg(
        F.min("event").alias("event"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    return seen.select("audit_id", "event", (F.col("first_at") == F.col("last_at")).alias("new"))


def partial_stats(events: DataFrame) -> DataFrame:
    """Mergeable per-measure sums of a set of events (counts, exact confidence sum, latest time)."""
    conf = F.col("confidence_score")
    exact, large = abstraction.confidence_sums(conf)
    return events.groupBy("measure_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("has_care_gap")).alias("gaps"),
        exact.alias("conf_sum"), large.alias("conf_large"),
        F.count_if(conf.isNotNull() & (conf < 0.6)).alias("low"),
        F.max("abstracted_at").alias("last_at"))


def stats_from_partials(partials: DataFrame) -> DataFrame:
    g = partials.groupBy("measure_name").agg(
        F.sum("total").alias("total_abstractions"), F.sum("gaps").alias("gaps_identified"),
        F.sum("conf_sum").alias("_conf"), F.sum("conf_large").alias("_large"), F.sum("low").alias("low_confidence_flags"),
        F.max("last_at").alias("last_abstracted_at"))
    return g.select(
        "measure_name", F.col("total_abstractions").cast("long"), F.col("gaps_identified").cast("long"),
        pct(F.col("gaps_identified"), F.col("total_abstractions")).alias("gap_rate_pct"),
        abstraction.mean_confidence(F.col("_conf"), F.col("_large"), F.col("total_abstractions")).alias("avg_confidence_score"),
        F.col("low_confidence_flags").cast("long"), "last_abstracted_at")


class AuditIngest:
    """Paths of one ingestion: ``<root>/events``, ``<root>/stats_partials``, ``<root>/checkpoint``."""

    def __init__(self, root: str):
        self.root = root
        self.events_dir = os.path.join(root, "events")
        self.partials_dir = os.path.join(root, "stats_partials")
        self.checkpoint_dir = os.path.join(root, "checkpoint")

    def store(self, firsts: DataFrame, batch_id: int) -> None:
        """Store the events that are new in a batch, and their statistics."""
        spark = firsts.sparkSession
        self._write(firsts.filter("new").select("audit_id", "event.*"), self.events_dir, batch_id)
        written = self._events(spark).filter(F.col(BATCH) == batch_id)
        self._write(partial_stats(written), self.partials_dir, batch_id)

    def start(self, lines_stream: DataFrame, available_now: bool = True):
        checkpoint_root(lines_stream.sparkSession)
        w = (first_events(lines_stream).writeStream.outputMode("update").foreachBatch(self.store)
             .option("checkpointLocation", self.checkpoint_dir))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start()

    def _write(self, rows: DataFrame, path: str, batch_id: int) -> None:
        (rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))

    def _events(self, spark: SparkSession) -> DataFrame:
        columns = abstraction.read_audit(spark.createDataFrame([], SCHEMAS["audit_lines"])).schema
        return spark.read.schema(columns.add(BATCH, "long")).parquet(self.events_dir)

    def events(self, spark: SparkSession) -> DataFrame:
        return self._events(spark).drop(BATCH)

    def stats(self, spark: SparkSession) -> DataFrame:
        columns = partial_stats(self.events(spark)).schema
        return stats_from_partials(spark.read.schema(columns).parquet(self.partials_dir))
