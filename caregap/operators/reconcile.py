"""Drugs that clinical notes mention, compared with prescriptions, to find gaps that only a missing record explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.operators import cohorts
from caregap.operators.specs import measure_code_sets, measure_params

PAIR = ["measure_name", "patient_id"]
#: Characters of a drug name by which mentions look names up.
START = 4


def latest_mentions(events: DataFrame, specs: DataFrame, small: bool) -> DataFrame:
    """The drugs named by the latest event of each patient and measure: (measure_name, patient_id, mentions).

    Ties go to the greatest audit_id, then to the first line of the log, so repeated log lines change nothing.
    """
    known = cohorts.code_side(specs.select("measure_name"), small)
    rows = events.filter("patient_id is not null and active_medications_mentioned is not null").join(known, "measure_name")
    first = rows.groupBy(*PAIR, "abstracted_at", "audit_id").agg(
        F.min(F.struct("log_file", "line_no", "active_medications_mentioned")).alias("line"))
    last = first.groupBy(*PAIR).agg(F.max(F.struct("abstracted_at", "audit_id", "line")).alias("k"))
    return last.select(*PAIR, F.col("k.line.active_medications_mentioned").alias("mentions"))


def named_classes(mentions: DataFrame, specs: DataFrame, small: bool) -> DataFrame:
    """(mention, measure_name, class_name) for every distinct ``mention`` that contains a generic name of the class, in any case.

    A mention is looked up by the first characters of every place in it, and the names found there are then compared in full. So
    the work does not grow with mentions times names. Empty names match nothing.
    """
    names = (specs.select("measure_name", F.explode("medication_classes").alias("c"))
             .select("measure_name", "c.class_name", F.explode("c.generic_names").alias("name"))
             .select("measure_name", "class_name", F.lower("name").alias("name")).filter("name <> ''").distinct()
             .withColumn("start", F.substring("name", 1, START)))
    lower = F.lower("mention")
    # Names shorter than START are found by starts of their own length.
    starts = F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.length("mention")),
        lambda i: F.transform(F.sequence(F.lit(1), F.lit(START)), lambda n: F.substr(lower, i, n)))))
    places = mentions.filter("mention <> ''").distinct().select("mention", F.explode(starts).alias("start"))
    return (places.join(cohorts.code_side(names, small), "start").filter(F.contains(lower, F.col("name")))
            .select("mention", "measure_name", "class_name").distinct())


def reconcile_note_medications(events: DataFrame, medications: DataFrame, specs: DataFrame,
                               small: bool | None = None) -> DataFrame:
    """One row per patient with an audited note, measure and therapy class: is the class in the note, and is it prescribed?

    ``events`` are parsed audit events with their place in the log, ``medications`` staged prescriptions.
    """
    small = cohorts.specs_small(specs) if small is None else small
    latest = latest_mentions(events, specs, small)
    mentioned = latest.select(*PAIR, F.explode("mentions").alias("mention")).distinct()
    named = named_classes(mentioned.select("mention"), specs, small)
    in_note = mentioned.join(named, ["measure_name", "mention"]).select(*PAIR, "class_name", F.lit(True).alias("in_note")).distinct()
    prescribed = cohorts.treated_pairs(medications, measure_code_sets(specs), measure_params(specs), small=small, by_class=True)
    classes = specs.select("measure_name", F.explode("medication_classes.class_name").alias("class_name"))
    rows = (latest.select(*PAIR).join(cohorts.code_side(classes, small), "measure_name")
            .join(in_note, [*PAIR, "class_name"], "left")
            .join(prescribed.withColumn("prescribed", F.lit(True)), [*PAIR, "class_name"], "left")
            .na.fill(False, ["in_note", "prescribed"]))
    note, record = F.col("in_note"), F.col("prescribed")
    finding = F.when(note & record, "both").when(note, "note_only").when(record, "prescription_only").otherwise("neither")
    return rows.select("patient_id", "measure_name", "class_name", "in_note", "prescribed", finding.alias("finding"))
