"""Audit-log stream: restarts and replays leave one event per audit id and the batch statistics."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from caregap.operators import abstraction
from caregap.sources.tables import SCHEMAS, read_table
from caregap.streaming.audit import AuditIngest


def row_key(r):
    return repr(tuple(r))


def _write_slices(lines, folder, start, stop, n):
    ranked = lines.repartitionByRange(n, "log_file", "line_no").withColumn("_s", F.spark_partition_id())
    for i in range(start, stop):
        ranked.filter(F.col("_s") == i).drop("_s").write.parquet(os.path.join(folder, f"batch-{i:04d}"))


def test_audit_stream_restart(spark, sf01, tmp_path):
    lines = read_table(spark, sf01, "audit_lines")
    src = str(tmp_path / "in")
    ingest = AuditIngest(str(tmp_path / "ingest"))

    def run():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(
            os.path.join(src, "batch-*", "*.parquet"))
        ingest.start(stream).awaitTermination()

    _write_slices(lines, src, 0, 3, 6)
    run()
    _write_slices(lines, src, 3, 6, 6)
    run()
    run()  # nothing new: the result must not change
    events = ingest.events(spark)
    want = abstraction.first_per_audit_id(abstraction.read_audit(lines).filter(F.col("audit_id").isNotNull()))
    assert sorted(events.select(*want.columns).collect(), key=row_key) == sorted(want.collect(), key=row_key)
    assert events.select("audit_id").distinct().count() == events.count()
    stats = {r.measure_name: r for r in ingest.stats(spark).collect()}
    for m, r in stats.items():
        batch = abstraction.audit_stats_agg(want.filter(F.col("measure_name").eqNullSafe(m))).first()
        assert tuple(r)[1:] == tuple(batch), m


def log_line(audit_id, measure, confidence):
    """A made-up line of the log."""
    return json.dumps({"audit_id": audit_id, "measure_name": measure, "abstraction_result": {"confidence_score": confidence}})


def test_retried_lines_in_any_batch_count_once(spark, tmp_path):
    src, ingest = str(tmp_path / "in"), AuditIngest(str(tmp_path / "ingest"))
    batches = [["", "[]"], [log_line("a", "m", 0.5), log_line("a", "m", 0.9), log_line(None, "m", 1.0)],
               [log_line("b", "m", 1.0), log_line("a", "other", 0.1)], [log_line("b", "m", 0.0)]]
    os.makedirs(src)
    number = 0
    for batch in batches:
        stream = spark.readStream.schema(SCHEMAS["audit_lines"]).option("recursiveFileLookup", True).parquet(src)
        rows = [("log", number + i, line) for i, line in enumerate(batch)]
        spark.createDataFrame(rows, SCHEMAS["audit_lines"]).coalesce(1).write.parquet(os.path.join(src, str(number)))
        number += len(batch)
        ingest.start(stream).awaitTermination()
        if number == 2:
            assert ingest.events(spark).count() == 0 and ingest.stats(spark).count() == 0
    assert sorted((r.audit_id, r.line_no, r.confidence_score) for r in ingest.events(spark).collect()) == [("a", 2, 0.5), ("b", 5, 1.0)]
    assert [(r.measure_name, r.total_abstractions, r.avg_confidence_score) for r in ingest.stats(spark).collect()] == [("m", 2, 0.75)]
