"""Clinical-note abstraction with a caller-supplied model, and the audit trail of every inference.

The model is any Python function from prompt text to reply text; it is called from ``mapInPandas``
once per note, with the notes spread over the cluster's tasks. The raw replies are written to the
shared checkpoint folder before anything reads them, so later actions never call the model again.
Parsing, auditing and reporting are built-in column expressions.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregap.functions.abstraction_json import (
    ABSTRACTION_COLUMNS, abstraction_fields, allow_repeated_keys, as_int, as_string, field, is_object, parse_object, unfence,
)
from caregap.functions.columns import decimal_mean_half_up, empty_if_null, pct, trim_ws, utc_instant

API_ERROR_REASON = "API error"
PARSE_ERROR_REASON = "Parse error — model returned non-JSON"
PARSE_ERROR = "JSON parse error"

AUDIT_KEYS = ("audit_id", "patient_id", "condition", "measure_name", "abstraction_result", "model_used",
              "abstracted_at", "note_length_chars", "error")


def prompt_text(condition: str | Column, measure_name: str | Column) -> Column:
    """The model message of a note; a NULL patient id or note becomes the empty string."""
    return F.concat(
        F.lit("Patient ID: "), empty_if_null("patient_id"), F.lit("\nCondition: "), F.lit(condition),
        F.lit("\nQuality Measure: "), F.lit(measure_name), F.lit("\n\nClinical Note:\n"),
        empty_if_null("clinical_note"))


def build_prompts(notes: DataFrame, condition: str = "heart_failure",
                  measure_name: str = "HF_GDMT_GAP") -> DataFrame:
    return notes.select("note_id", empty_if_null("patient_id").alias("patient_id"),
                        prompt_text(condition, measure_name).alias("prompt"))


REPLY_OBJECT = "_reply_object"


def with_reply_object(df: DataFrame, reply_col: str = "reply_text") -> DataFrame:
    """Add the parsed reply object as its own column, so the JSON is parsed once per row rather than once
    per field (the optimizer keeps a costly expression used many times in its own projection)."""
    allow_repeated_keys(df.sparkSession)
    return df.withColumn(REPLY_OBJECT, parse_object(unfence(F.col(reply_col))))


def parsed_reply(reply_text: Column, error: Column) -> list[Column]:
    """``parse_status``, the thirteen abstraction columns and ``error`` from a reply and its error.

    Expects the ``with_reply_object`` column. A NULL reply is an API failure; a reply that is no JSON
    object (after unwrapping a code fence) is a parse failure. Both give a fallback record with NULL
    flags and confidence 0.
    """
    obj = F.col(REPLY_OBJECT)
    status = (F.when(reply_text.isNull(), F.lit("api_error"))
              .when(obj.isNotNull(), F.lit("ok")).otherwise(F.lit("parse_error")))
    fields = abstraction_fields(obj)
    fallback = {
        "confidence_score": F.lit(0.0),
        "gap_reason": F.when(reply_text.isNull(), F.lit(API_ERROR_REASON)).otherwise(F.lit(PARSE_ERROR_REASON)),
        "evidence_quote": F.lit(""),
        "abstractor_notes": F.when(reply_text.isNull(), F.concat(F.lit("Error: "), error))
        .otherwise(F.lit(PARSE_ERROR)),
    }
    out = [status.alias("parse_status")]
    for name, c in zip(ABSTRACTION_COLUMNS, fields):
        if name in fallback:
            out.append(F.when(status == "ok", c).otherwise(fallback[name]).alias(name))
        else:
            out.append(c.alias(name))
    out.append(F.when(status == "parse_error", F.lit(PARSE_ERROR)).otherwise(error).alias("error"))
    return out


def parse_abstractions(replies: DataFrame) -> DataFrame:
    """One parsed record per model reply, failures included."""
    return with_reply_object(replies).select("reply_id", "note_id", "patient_id", "condition", "measure_name",
                                             *parsed_reply(F.col("reply_text"), F.col("error")))


def _register_model(model: Callable) -> None:
    """Ship the model's module to Python workers by value, so workers need not import it."""
    from pyspark import cloudpickle

    mod = sys.modules.get(getattr(model, "__module__", "") or "")
    if mod is None or mod.__name__ in ("__main__", "builtins") or mod.__name__.startswith("pyspark"):
        return
    try:
        cloudpickle.register_pickle_by_value(mod)
    except (ValueError, TypeError):
        pass


# Notes can be tens of kilobytes; a few hundred per Arrow batch keeps a Python worker's batch small.
MODEL_BATCH_ROWS = 256


@contextmanager
def arrow_batch_rows(spark, rows: int = MODEL_BATCH_ROWS):
    """Run the enclosed (eager) actions with at most ``rows`` rows per Arrow batch, then restore the
    session's setting."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


REPLY_FIELDS = [T.StructField("reply_text", T.StringType()), T.StructField("error", T.StringType()),
                T.StructField("called_at", T.TimestampType())]


def call_model(prompts: DataFrame, model: Callable[[str], str], concurrency: int = 1,
               keys: tuple[str, ...] = ("note_id",)) -> DataFrame:
    """The ``keys`` columns with ``reply_text``, ``error`` and ``called_at``: one model call per prompt row.

    Runs in ``mapInPandas`` over Arrow batches; an exception from the model becomes a row with a NULL
    reply and the error text. With ``concurrency`` above 1 each task keeps that many calls in flight
    (model calls mostly wait on the network). The caller must materialize the result before reading it
    twice.
    """
    _register_model(model)

    def calls(batches):
        import datetime as _dt
        from concurrent.futures import ThreadPoolExecutor

        import pandas as pd

        def one(prompt):
            try:
                reply = model(prompt)
                result = (None if reply is None else str(reply), None)
            except Exception as exc:  # the model may raise anything; every failure is logged
                result = (None, str(exc) or type(exc).__name__)
            return result + (_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),)

        pool = ThreadPoolExecutor(concurrency) if concurrency > 1 else None
        try:
            for pdf in batches:
                prompts_ = list(pdf["prompt"])
                results = list(pool.map(one, prompts_)) if pool else [one(p) for p in prompts_]
                yield pd.DataFrame({**{k: pdf[k] for k in keys},
                                    "reply_text": [r[0] for r in results], "error": [r[1] for r in results],
                                    "called_at": pd.to_datetime([r[2] for r in results])})
        finally:
            if pool:
                pool.shutdown()

    schema = T.StructType([prompts.schema[k] for k in keys] + REPLY_FIELDS)
    return prompts.select(*keys, "prompt").mapInPandas(calls, schema)


def abstract_replies(prompts: DataFrame, calls: DataFrame, keys: tuple[str, ...] = ("note_id",)) -> DataFrame:
    """Join stored model calls back to their prompts and parse them."""
    about = prompts.drop("prompt")
    j = with_reply_object(about.join(calls, list(keys), "inner"))
    return j.select(*about.columns, "reply_text", *parsed_reply(F.col("reply_text"), F.col("error")),
                    "called_at")


def abstract_notes(notes: DataFrame, model: Callable[[str], str], condition: str = "heart_failure",
                   measure_name: str = "HF_GDMT_GAP", partitions: int | None = None,
                   concurrency: int = 1) -> DataFrame:
    """Call the model once per note and return the parsed abstraction of each reply.

    The calls are checkpointed (written to the shared checkpoint folder) right away, so any number of
    later actions reuse the stored replies instead of calling the model again. ``partitions`` spreads
    the calls over that many tasks and ``concurrency`` keeps that many calls in flight per task (model
    calls wait on the network).
    """
    from caregap.session import checkpoint_root

    spark = notes.sparkSession
    checkpoint_root(spark)
    prompts = build_prompts(notes.dropDuplicates(["note_id"]), condition, measure_name)
    if partitions:
        prompts = prompts.repartition(partitions, "note_id")
    with arrow_batch_rows(spark):
        calls = call_model(prompts, model, concurrency).checkpoint(eager=True)
    return abstract_replies(prompts, calls).drop("called_at")


def audit_id(run_id: str | Column, *key: Column) -> Column:
    """A stable text id from the run id and the key of a reply, note or group of replies (SHA-256, hex)."""
    rid = F.lit(run_id) if isinstance(run_id, str) else run_id
    return F.sha2(F.concat_ws("\u001f", rid, *(k.cast("string") for k in key)), 256)


def note_lengths(notes: DataFrame) -> DataFrame:
    """``(note_id, note_length_chars)``: Unicode code points of each note, 0 when NULL."""
    return notes.select("note_id", F.coalesce(F.length("clinical_note"), F.lit(0)).cast("int")
                        .alias("note_length_chars"))


def audit_entries(parsed: DataFrame, replies: DataFrame, notes: DataFrame, run_id: str) -> DataFrame:
    """One audit event per parsed reply; the note's text is reduced to its length before the join."""
    meta = replies.select("reply_id", "model_used", F.col("replied_at").alias("abstracted_at"))
    j = (parsed.join(meta, "reply_id", "left")
         .join(note_lengths(notes), "note_id", "left"))
    return j.select(
        "reply_id", audit_id(run_id, F.col("reply_id")).alias("audit_id"), "patient_id", "condition",
        "measure_name", *ABSTRACTION_COLUMNS, "model_used", "abstracted_at",
        F.coalesce(F.col("note_length_chars"), F.lit(0)).cast("int").alias("note_length_chars"), "error")


def audit_event_struct(events: DataFrame) -> DataFrame:
    """Events in the nested log layout: the abstraction as one object with ``lab_values_found`` rebuilt
    element by element from the four aligned lab lists."""
    lab = F.when(
        F.col("lab_loinc_codes").isNotNull(),
        F.transform(F.sequence(F.lit(0), F.size("lab_loinc_codes") - 1), lambda i: F.struct(
            F.col("lab_loinc_codes")[i].alias("loinc_code"), F.col("lab_values")[i].alias("value"),
            F.col("lab_units")[i].alias("units"), F.col("lab_dates")[i].alias("date"))))
    lab = F.when(F.size("lab_loinc_codes") == 0,
                 F.array().cast("array<struct<loinc_code:string,value:double,units:string,date:string>>")
                 ).otherwise(lab)
    result = F.struct(
        "has_qualifying_diagnosis", "qualifying_icd10_codes_found", "active_medications_mentioned",
        "medications_explicitly_discontinued", lab.alias("lab_values_found"), "has_care_gap", "gap_reason",
        "confidence_score", "evidence_quote", "abstractor_notes")
    return events.select("audit_id", "patient_id", "condition", "measure_name",
                         result.alias("abstraction_result"), "model_used", "abstracted_at",
                         "note_length_chars", "error")


def read_audit(lines: DataFrame) -> DataFrame:
    """Typed events from raw log lines ``(log_file, line_no, line)``; unusable lines are skipped."""
    allow_repeated_keys(lines.sparkSession)
    v = lines.select("log_file", "line_no", parse_object(F.col("line")).alias("v")).filter(F.col("v").isNotNull())
    result = field(F.col("v"), "abstraction_result")
    v = v.withColumn("_result", F.when(is_object(result), result))
    res = F.col("_result")
    return v.select(
        "log_file", "line_no",
        as_string(field(F.col("v"), "audit_id")).alias("audit_id"),
        as_string(field(F.col("v"), "patient_id")).alias("patient_id"),
        as_string(field(F.col("v"), "condition")).alias("condition"),
        as_string(field(F.col("v"), "measure_name")).alias("measure_name"),
        *abstraction_fields(res),
        as_string(field(F.col("v"), "model_used")).alias("model_used"),
        utc_instant(as_string(field(F.col("v"), "abstracted_at")), allow_fraction=True).alias("abstracted_at"),
        as_int(field(F.col("v"), "note_length_chars")).alias("note_length_chars"),
        as_string(field(F.col("v"), "error")).alias("error"),
    )


def first_per_audit_id(events: DataFrame) -> DataFrame:
    """One event per audit_id, the first by (log_file, line_no); events without an id are all kept.

    A ``min`` over a struct led by the position: a partial aggregate, so retried writes of one id are
    merged map-side.
    """
    cols = [c for c in events.columns if c not in ("audit_id",)]
    keyed = events.filter(F.col("audit_id").isNotNull())
    first = keyed.groupBy("audit_id").agg(F.min(F.struct(*cols)).alias("k")).select("audit_id", "k.*")
    return first.select(*events.columns).unionByName(events.filter(F.col("audit_id").isNull()))


FLAT_COLUMNS = ("audit_id", "patient_id", "condition", "measure_name", "model_used", "abstracted_at",
                "note_length_chars", "has_qualifying_dx", "has_care_gap", "gap_reason", "confidence_score",
                "evidence_quote", "active_medications", "abstractor_notes")


def flatten_audit(events: DataFrame) -> DataFrame:
    meds = F.col("active_medications_mentioned")
    return events.select(
        *[empty_if_null(c).alias(c) for c in ("audit_id", "patient_id", "condition", "measure_name", "model_used")],
        "abstracted_at",
        F.coalesce(F.col("note_length_chars"), F.lit(0)).cast("int").alias("note_length_chars"),
        F.col("has_qualifying_diagnosis").alias("has_qualifying_dx"),
        "has_care_gap",
        empty_if_null("gap_reason").alias("gap_reason"),
        "confidence_score",
        empty_if_null("evidence_quote").alias("evidence_quote"),
        F.coalesce(F.array_join(meds, ", "), F.lit("")).alias("active_medications"),
        empty_if_null("abstractor_notes").alias("abstractor_notes"),
    )


def confidence_sums(conf: Column) -> tuple[Column, Column]:
    """Two sums of confidences, NULL counting as 0: values below 10^15 as an exact decimal, and larger ones, which would not
    fit it, as a double (NULL when there are none)."""
    small = F.abs(conf) < 1e15
    return F.sum(F.when(small, conf).otherwise(0.0).cast("decimal(38,12)")), F.sum(F.when(~small, conf))


def mean_confidence(exact: Column, large: Column, n: Column) -> Column:
    """The mean from both sums, rounded half up to three decimals."""
    return F.when(large.isNull(), decimal_mean_half_up(exact, n, 3)).otherwise((large + exact.cast("double")) / n)


def audit_stats_agg(events: DataFrame, *group: str) -> DataFrame:
    """Audit headline statistics, overall or per ``group`` columns.

    The mean confidence counts NULL as 0 and is rounded half up to three decimals on the exact decimal
    sum; a NULL confidence is not low.
    """
    conf = F.col("confidence_score")
    exact, large = confidence_sums(conf)
    agg = [F.count(F.lit(1)).alias("total_abstractions"),
           F.count_if(F.col("has_care_gap")).alias("gaps_identified"),
           exact.alias("_conf_sum"), large.alias("_conf_large"),
           F.count_if(conf.isNotNull() & (conf < 0.6)).alias("low_confidence_flags"),
           F.max("abstracted_at").alias("last_abstracted_at")]
    g = events.groupBy(*group).agg(*agg) if group else events.agg(*agg)
    return g.select(
        *group, "total_abstractions", "gaps_identified",
        pct(F.col("gaps_identified"), F.col("total_abstractions")).alias("gap_rate_pct"),
        mean_confidence(F.col("_conf_sum"), F.col("_conf_large"), F.col("total_abstractions")).alias("avg_confidence_score"),
        "low_confidence_flags", "last_abstracted_at")


def audit_stats(events: DataFrame) -> DataFrame:
    return audit_stats_agg(first_per_audit_id(events))


def slice_audit(flat: DataFrame, condition: str | None = None, date_from: dt.date | None = None,
                date_to: dt.date | None = None, min_confidence: float | None = None,
                has_gap: bool | None = None) -> DataFrame:
    out = flat
    day = F.to_date(F.col("abstracted_at"))
    if condition is not None:
        out = out.filter(F.col("condition") == condition)
    if date_from is not None:
        out = out.filter(day >= F.lit(date_from))
    if date_to is not None:
        out = out.filter(day <= F.lit(date_to))
    if min_confidence is not None:
        out = out.filter(F.col("confidence_score") >= min_confidence)
    if has_gap is not None:
        out = out.filter(F.col("has_care_gap") == has_gap)
    return out.select("patient_id", "condition", "has_care_gap", "confidence_score", "evidence_quote",
                      "abstracted_at")


def abstraction_agreement(events: DataFrame, rule_registry: DataFrame) -> DataFrame:
    """Per measure, how often the model's latest verdict per patient matches the rule registry."""
    latest = events.groupBy("patient_id", "measure_name").agg(
        F.max(F.struct("abstracted_at", "audit_id", "has_care_gap")).alias("k")).select(
        "patient_id", "measure_name", F.col("k.has_care_gap").alias("model_gap"))
    rules = rule_registry.select("patient_id", F.col("quality_measure").alias("measure_name"),
                                 F.col("has_gap").alias("rule_gap"))
    pairs = latest.join(rules, ["patient_id", "measure_name"], "inner")
    g = pairs.groupBy("measure_name").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("model_gap") == F.col("rule_gap")).alias("agree"),
        F.count_if(F.col("model_gap") != F.col("rule_gap")).alias("disagree"),
        F.count_if(F.col("model_gap").isNull()).alias("model_null"))
    return g.select("measure_name", "matched", "agree", "disagree", "model_null",
                    pct(F.col("agree"), F.col("agree") + F.col("disagree")).alias("agreement_pct"))


def review_queue(parsed: DataFrame, notes: DataFrame) -> DataFrame:
    """Confidence band and evidence-quote checks for every parsed reply."""
    j = parsed.join(notes.select("note_id", "clinical_note"), "note_id", "left")
    conf = F.col("confidence_score")
    band = F.when(conf >= 0.9, "clear").when(conf >= 0.6, "inferred").otherwise("review")
    quote = F.col("evidence_quote")
    missing = quote.isNull() | (trim_ws(quote) == "")
    in_note = F.coalesce(F.instr(F.col("clinical_note"), quote) > 0, F.lit(False))
    not_in = ~missing & ~in_note
    return j.select("reply_id", "note_id", "patient_id", "confidence_score", band.alias("band"),
                    missing.alias("quote_missing"), not_in.alias("quote_not_in_note"),
                    ((band == "review") | missing | not_in).alias("needs_review"))
