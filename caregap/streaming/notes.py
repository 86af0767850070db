"""Note abstraction that never pays for the same note twice, as a batch job and as a Structured Streaming job.

Both run the same step on a set of notes, in groups of some thousand notes. For each group

1. the notes are recorded as claimed for the run,
2. they are sent to the model (``mapInPandas``) and the replies are stored.

Then stored replies whose audit event is not yet in the log become events appended to the audit log.

Each record is one Spark write that appears only when it commits. After a stop, claimed notes are not sent again: those
whose reply was lost are logged as failed calls, so every note still gets one event. At most the group in progress
is lost. A stream replays an unfinished micro-batch through the same step, so replays are harmless. Within a group, Spark
repeats the tasks of a lost executor, and those tasks call the model again for their notes.

One job at a time may work on a run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregap.functions.abstraction_json import ABSTRACTION_COLUMNS
from caregap.operators import abstraction
from caregap.session import checkpoint_root, new_run_dir
from caregap.sources import files

#: Notes whose replies are committed together; a stop loses the replies of one such group at most.
NOTES_AT_ONCE = 10_000

REPLY = "reply_text string, error string, called_at timestamp"

EVENT_COLUMNS = ("note_id", "audit_id", "patient_id", "condition", "measure_name", *ABSTRACTION_COLUMNS,
                 "model_used", "abstracted_at", "note_length_chars", "error")


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _stored(prompts: DataFrame, path: str, run_id: str, keys: tuple[str, ...], columns: str = "") -> DataFrame:
    """The run's rows of a stored table; the schema is declared since a first write that stopped leaves a folder without files."""
    spark, types = prompts.sparkSession, dict(prompts.dtypes)
    schema = ", ".join(["run_id string", *(f"{k} {types[k]}" for k in keys), *([columns] if columns else [])])
    fs, p = _path(spark, path)
    rows = spark.read.schema(schema).parquet(path) if fs.exists(p) else spark.createDataFrame([], schema)
    return rows.filter(F.col("run_id") == run_id).drop("run_id")


def call_once(prompts: DataFrame, model: Callable[[str], str], calls_dir: str, run_id: str, concurrency: int = 1,
              notes_at_once: int = NOTES_AT_ONCE, keys: tuple[str, ...] = ("note_id",)) -> DataFrame:
    """Send every prompt that the run has not claimed yet to the model, one committed group after another.

    ``keys`` name a prompt. Returns the run's stored replies: the keys, reply_text, error and called_at.
    """
    spark = prompts.sparkSession
    claims, replies = f"{calls_dir}/claims", f"{calls_dir}/replies"

    def add(rows: DataFrame, path: str) -> None:
        rows.select(F.lit(run_id).alias("run_id"), "*").write.mode("append").partitionBy("run_id").parquet(path)

    def stored() -> DataFrame:
        return _stored(prompts, replies, run_id, keys, REPLY)

    claimed = _stored(prompts, claims, run_id, keys)
    lost = claimed.join(stored(), list(keys), "left_anti").select(
        *keys, F.lit(None).cast("string").alias("reply_text"),
        F.lit("stopped before the reply was stored").alias("error"), F.current_timestamp().alias("called_at")).checkpoint()
    if not lost.isEmpty():
        add(lost, replies)

    pending = prompts.select(*keys, "prompt").join(claimed, list(keys), "left_anti")
    groups = -(-pending.count() // notes_at_once)
    if not groups:
        return stored()
    # Written once by group, so that each group reads its own notes only.
    waiting = new_run_dir(spark, "waiting_notes")
    fs, folder = _path(spark, waiting)
    try:
        (pending.withColumn("group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int"))
         .repartition("group").write.partitionBy("group").parquet(waiting))
        schema = pending.schema
        for group in range(groups):
            if not fs.exists(_path(spark, f"{waiting}/group={group}")[1]):
                continue
            part = spark.read.schema(schema).parquet(f"{waiting}/group={group}")
            add(part.select(*keys).coalesce(1), claims)
            spread = part.repartition(spark.sparkContext.defaultParallelism, *keys)
            with abstraction.arrow_batch_rows(spark):
                add(abstraction.call_model(spread, model, concurrency, keys), replies)
    finally:
        fs.delete(folder, True)
    return stored()


def logged_audit_ids(spark: SparkSession, log_dir: str) -> DataFrame:
    lines = files.audit_log_lines(spark, log_dir)
    return abstraction.read_audit(lines).select("audit_id").filter(F.col("audit_id").isNotNull()).distinct()


def log_new_events(events: DataFrame, log_dir: str) -> None:
    """Append the events whose audit_id is not in the log yet."""
    new = events.join(logged_audit_ids(events.sparkSession, log_dir), "audit_id", "left_anti")
    files.append_audit(abstraction.audit_event_struct(new), log_dir)


def abstract_and_log(notes: DataFrame, model: Callable[[str], str], log_dir: str, calls_dir: str, run_id: str,
                     model_name: str, condition: str = "heart_failure", measure_name: str = "HF_GDMT_GAP",
                     concurrency: int = 1, notes_at_once: int = NOTES_AT_ONCE) -> None:
    """One idempotent step: call the model for notes the run has not claimed, log events not yet logged."""
    spark = notes.sparkSession
    checkpoint_root(spark)
    notes = notes.dropDuplicates(["note_id"])
    prompts = abstraction.build_prompts(notes, condition, measure_name)
    run_calls = call_once(prompts, model, calls_dir, run_id, concurrency, notes_at_once)
    mine = run_calls.join(notes.select("note_id"), "note_id", "left_semi")
    parsed = abstraction.abstract_replies(prompts, mine)
    events = (parsed.join(abstraction.note_lengths(notes), "note_id", "left")
              .select("note_id", abstraction.audit_id(run_id, F.col("note_id")).alias("audit_id"), "patient_id",
                      F.lit(condition).alias("condition"), F.lit(measure_name).alias("measure_name"),
                      *ABSTRACTION_COLUMNS, F.lit(model_name).alias("model_used"),
                      F.col("called_at").alias("abstracted_at"),
                      F.coalesce("note_length_chars", F.lit(0)).cast("int").alias("note_length_chars"), "error"))
    log_new_events(events, log_dir)


def run_events(notes: DataFrame, log_dir: str, run_id: str) -> DataFrame:
    """The logged events of ``run_id`` for ``notes``, one per note_id, in the event column order."""
    spark = notes.sparkSession
    keys = notes.select("note_id").distinct().select(
        "note_id", abstraction.audit_id(run_id, F.col("note_id")).alias("audit_id"))
    events = abstraction.first_per_audit_id(abstraction.read_audit(files.audit_log_lines(spark, log_dir)))
    return keys.join(events.drop("log_file", "line_no"), "audit_id", "inner").select(*EVENT_COLUMNS)


def abstract_notes_batch(notes: DataFrame, model: Callable[[str], str], log_dir: str, calls_dir: str,
                         run_id: str, model_name: str, condition: str = "heart_failure",
                         measure_name: str = "HF_GDMT_GAP", concurrency: int = 1,
                         notes_at_once: int = NOTES_AT_ONCE) -> DataFrame:
    """Abstract every note once for ``run_id`` and return the run's events; safe to rerun after a stop."""
    abstract_and_log(notes, model, log_dir, calls_dir, run_id, model_name, condition, measure_name, concurrency,
                     notes_at_once)
    return run_events(notes, log_dir, run_id)


def start_note_stream(notes_stream: DataFrame, model: Callable[[str], str], log_dir: str, calls_dir: str,
                      checkpoint_dir: str, run_id: str, model_name: str, condition: str = "heart_failure",
                      measure_name: str = "HF_GDMT_GAP", available_now: bool = True, concurrency: int = 1):
    """Start a streaming query that abstracts arriving notes exactly once per note_id across restarts."""

    def step(batch: DataFrame, batch_id: int) -> None:
        abstract_and_log(batch, model, log_dir, calls_dir, run_id, model_name, condition, measure_name,
                         concurrency)

    w = notes_stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
