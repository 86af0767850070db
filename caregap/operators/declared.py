"""Quality measures scored as their definitions declare them: required visits, therapy and the last lab readings together.

The gap registries test each rule by itself. A declared result needs all of a measure's rules at once, and an absent reading
matters: a treated patient whose lab was never taken is neither in the numerator nor a gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.functions.columns import pct
from caregap.operators import cohorts
from caregap.operators.specs import measure_code_sets, measure_params

PAIR = ["measure_name", "patient_id"]


def denominator(specs: DataFrame, conditions: DataFrame, encounters: DataFrame, as_of: dt.date, small: bool) -> DataFrame:
    """Diagnosed patients of every measure; where visits are required, only those with enough of them in the lookback."""
    settings = measure_params(specs).withColumn("_required", F.coalesce("encounter_required", F.lit(False)))
    diagnosed = cohorts.diagnosed_pairs(conditions, measure_code_sets(specs), small).join(
        cohorts.code_side(settings, small), "measure_name")
    # Visits are counted per day first, so a patient with very many of them meets the measures as a few thousand days.
    days = (encounters.filter(F.col("encounter_date") <= F.lit(as_of))
            .groupBy("patient_id", "encounter_date").agg(F.count(F.lit(1)).alias("_n")))
    in_window = F.col("encounter_date") >= F.date_sub(F.lit(as_of), F.col("lookback_days"))
    seen = (diagnosed.filter("_required and min_encounters > 0").join(days, "patient_id").filter(in_window)
            .groupBy(*PAIR, "min_encounters").agg(F.sum("_n").alias("_visits"))
            .filter("_visits >= min_encounters").select(*PAIR))
    none_needed = ~F.col("_required") | (F.col("min_encounters") <= 0)
    return diagnosed.filter(none_needed).select(*PAIR).union(seen)


def last_readings(specs: DataFrame, observations: DataFrame, as_of: dt.date, small: bool) -> DataFrame:
    """Per measure and patient, how many of the measure's lab targets have a reading in the lookback, and whether the last
    reading of any of them fails. Of several readings on the last day the worst counts."""
    targets = specs.select("measure_name", "lookback_days", F.posexplode("lab_targets").alias("target", "t")).select(
        "measure_name", "target", F.col("t.loinc_code").alias("loinc_code"), F.col("t.threshold").cast("double").alias("threshold"),
        F.col("t.direction").alias("direction"), F.col("lookback_days").cast("int").alias("lookback_days"))
    value = F.col("observation_value_numeric")
    fails = F.coalesce(cohorts.failing(value, F.col("threshold"), F.col("direction")), F.lit(False))
    readings = (observations.filter(value.isNotNull()).select("patient_id", "loinc_code", "observation_date", value)
                .join(cohorts.code_side(targets, small), "loinc_code")
                .filter(F.col("observation_date") >= F.date_sub(F.lit(as_of), F.col("lookback_days"))))
    # If any reading of the day fails, so does the worst one, and no other.
    last = readings.groupBy(*PAIR, "target").agg(F.max(F.struct("observation_date", fails.alias("fails"))).alias("k"))
    return last.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_measured"), F.bool_or("k.fails").alias("_fails"))


def declared_measure_results(specs: DataFrame, conditions: DataFrame, medications: DataFrame, observations: DataFrame,
                             encounters: DataFrame, as_of: dt.date, small: bool | None = None) -> DataFrame:
    """One row per measure and patient of its denominator: therapy, lab status, numerator and gap.

    ``lab_status`` is ``not_required`` without lab targets, ``uncontrolled`` when a last reading fails, ``not_measured`` when
    a target has no reading, else ``controlled``. Every measure is scored in the same scan of each fact table.
    """
    small = cohorts.specs_small(specs) if small is None else small
    treated = cohorts.treated_pairs(medications, measure_code_sets(specs), measure_params(specs), small=small)
    wanted = specs.select("measure_name", F.coalesce(F.size("lab_targets"), F.lit(0)).alias("_size")).select(
        "measure_name", F.greatest("_size", F.lit(0)).alias("_targets"))
    rows = (denominator(specs, conditions, encounters, as_of, small)
            .join(treated.withColumn("_treated", F.lit(True)), PAIR, "left")
            .join(last_readings(specs, observations, as_of, small), PAIR, "left")
            .join(cohorts.code_side(wanted, small), "measure_name"))
    status = (F.when(F.col("_targets") == 0, "not_required").when(F.col("_fails"), "uncontrolled")
              .when(F.coalesce("_measured", F.lit(0)) < F.col("_targets"), "not_measured").otherwise("controlled"))
    scored = rows.select(*PAIR, F.coalesce("_treated", F.lit(False)).alias("on_therapy"), status.alias("lab_status"))
    return scored.select(
        "*", (F.col("on_therapy") & F.col("lab_status").isin("controlled", "not_required")).alias("in_numerator"),
        (~F.col("on_therapy") | (F.col("lab_status") == "uncontrolled")).alias("has_gap"))


def declared_measure_rates(results: DataFrame, specs: DataFrame) -> DataFrame:
    """Denominator, numerator, gaps and the measure's rate for every measure of ``specs``, also one without patients."""
    counts = results.groupBy("measure_name").agg(
        F.count(F.lit(1)).alias("denominator"), F.count_if("in_numerator").alias("numerator"), F.count_if("has_gap").alias("gaps"))
    rows = specs.select("measure_name").join(counts, "measure_name", "left").na.fill(0, ["denominator", "numerator", "gaps"])
    return rows.withColumn("rate_pct", pct(F.col("numerator"), F.col("denominator")))
