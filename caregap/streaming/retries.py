"""A second chance for notes whose model replies were all unusable.

Replies belong together when they answer the same question: one note, condition and measure. All earlier replies of such a group
decide whether it may be sent again. Groups are claimed, called and logged like notes (see ``notes``), so a restart sends none twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.functions.abstraction_json import ABSTRACTION_COLUMNS
from caregap.functions.columns import empty_if_null
from caregap.operators import abstraction
from caregap.session import checkpoint_root
from caregap.streaming.notes import NOTES_AT_ONCE, call_once, log_new_events

GROUP = ("note_id", "condition", "measure_name")


def failed_groups(replies: DataFrame) -> DataFrame:
    """The groups without any usable reply: their keys, the number of replies and the error of the latest one."""
    parsed = abstraction.with_reply_object(replies)
    status, *_, error = abstraction.parsed_reply(F.col("reply_text"), F.col("error"))
    return (parsed.select(*GROUP, "replied_at", "reply_id", status, error).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("prior_attempts"), F.count_if(F.col("parse_status") == "ok").alias("usable"),
        F.max(F.struct("replied_at", "reply_id", "error")).alias("last"))
        .filter("usable = 0").select(*GROUP, "prior_attempts", F.col("last.error").alias("last_error")))


def retry_failed_abstractions(replies: DataFrame, notes: DataFrame, model: Callable[[str], str], log_dir: str, calls_dir: str,
                              run_id: str, model_name: str, concurrency: int = 1, notes_at_once: int = NOTES_AT_ONCE) -> DataFrame:
    """Send each failed group whose note exists to the model once, log one audit event for each, and return the new outcomes.

    Safe to rerun after a stop: the same run sends nothing again and returns the same rows.
    """
    checkpoint_root(replies.sparkSession)
    groups = failed_groups(replies).join(notes.dropDuplicates(["note_id"]), "note_id").select(
        *GROUP, "prior_attempts", "last_error", empty_if_null("patient_id").alias("patient_id"),
        F.coalesce(F.length("clinical_note"), F.lit(0)).cast("int").alias("note_length_chars"),
        abstraction.prompt_text(F.col("condition"), F.col("measure_name")).alias("prompt"))
    calls = call_once(groups, model, calls_dir, run_id, concurrency, notes_at_once, GROUP)
    outcomes = abstraction.abstract_replies(groups, calls, GROUP).checkpoint()
    log_new_events(outcomes.select(
        abstraction.audit_id(run_id, *(F.col(c) for c in GROUP)).alias("audit_id"), "patient_id", "condition", "measure_name",
        *ABSTRACTION_COLUMNS, F.lit(model_name).alias("model_used"), F.col("called_at").alias("abstracted_at"), "note_length_chars",
        "error"), log_dir)
    return outcomes.select(*GROUP, "patient_id", "prior_attempts", "last_error", "reply_text", "parse_status", "has_care_gap",
                           "gap_reason", "confidence_score")
