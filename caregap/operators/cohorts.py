"""Cohort predicates: who is diagnosed, treated, failing a lab target or recently seen.

Multi-measure forms take the flattened code sets of ``specs.measure_code_sets`` and return
``(measure_name, patient_id)`` pairs, so any number of measures is evaluated in one scan of each fact
table through a join to the (small, size-checked) code table instead of one query per measure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregap.operators.specs import MAX_BROADCAST_CODE_ROWS, code_rows_bound


def is_small(definitions: DataFrame, max_rows: int = MAX_BROADCAST_CODE_ROWS) -> bool:
    """Whether a definition table (code sets, spec settings) has at most ``max_rows`` rows.

    The check reads only the spec table, never the facts, and is done once per job; the answer decides
    whether definition tables are broadcast or joined with a shuffle.
    """
    return definitions.limit(max_rows + 1).count() <= max_rows


def specs_small(specs: DataFrame, max_rows: int = MAX_BROADCAST_CODE_ROWS) -> bool:
    """Whether every code set derived from ``specs`` has at most ``max_rows`` rows, from an upper bound
    (the summed lengths of the code lists) that one small aggregate over the spec table computes."""
    return code_rows_bound(specs).first()["n"] <= max_rows


def code_side(df: DataFrame, small: bool | None = None) -> DataFrame:
    """A definition table as a join side: broadcast when known (or checked) to be small."""
    if small is None:
        small = is_small(df)
    return F.broadcast(df) if small else df


def kind_codes(code_sets: DataFrame, kind: str) -> DataFrame:
    return code_sets.filter(F.col("kind") == kind).drop("kind")


def diagnosed_pairs(conditions: DataFrame, code_sets: DataFrame, small: bool | None = None) -> DataFrame:
    """Distinct (measure_name, patient_id) with an active staged row whose undotted code is listed."""
    dx = code_side(kind_codes(code_sets, "diagnosis").select("measure_name", F.col("code").alias("icd10_code")),
                   small)
    return (conditions.filter(F.col("is_active")).select("patient_id", "icd10_code")
            .join(dx, "icd10_code").select("measure_name", "patient_id").distinct())


def treated_pairs(medications: DataFrame, code_sets: DataFrame, params: DataFrame,
                  lookback_days: int | None = None, small: bool | None = None, by_class: bool = False) -> DataFrame:
    """Distinct (measure_name, patient_id) with a listed drug started within the lookback, with ``by_class`` also per class_name.

    Stopped drugs and future starts count; rows without a start do not. ``lookback_days`` overrides
    each spec's own lookback.
    """
    group = ["measure_name", "class_name"] if by_class else ["measure_name"]
    med = kind_codes(code_sets, "medication").select(*group, F.col("code").alias("rxnorm_code"))
    lb = params.select("measure_name", F.col("lookback_days").alias("_lookback"))
    codes = code_side(med.join(lb, "measure_name"), small)
    limit = F.lit(lookback_days) if lookback_days is not None else F.col("_lookback")
    return (medications.filter(F.col("days_since_start").isNotNull())
            .select("patient_id", "rxnorm_code", "days_since_start")
            .join(codes, "rxnorm_code")
            .filter(F.col("days_since_start") <= limit)
            .select(*group, "patient_id").distinct())


def failing(value: Column, threshold: Column, direction: Column) -> Column:
    """A reading fails ``less_than`` at or above the threshold, any other direction at or below it."""
    return F.when(direction == "less_than", value >= threshold).otherwise(value <= threshold)


def lab_targets(code_sets: DataFrame, params: DataFrame) -> DataFrame:
    lab = kind_codes(code_sets, "lab").select(
        "measure_name", F.col("code").alias("loinc_code"), "threshold", "direction")
    return lab.join(params.select("measure_name", F.col("lookback_days").alias("_lookback")), "measure_name")


def _window_readings(observations: DataFrame, targets: DataFrame, as_of: dt.date,
                     lookback_days: int | None, small: bool | None = None) -> DataFrame:
    """Readings of a target's LOINC code on or after ``as_of - lookback`` (no upper bound)."""
    limit = F.lit(lookback_days) if lookback_days is not None else F.col("_lookback")
    return (observations.select("patient_id", "loinc_code", "observation_date", "observation_value_numeric")
            .join(code_side(targets, small), "loinc_code")
            .filter(F.col("observation_date") >= F.date_sub(F.lit(as_of), limit)))


def lab_gap_pairs(observations: DataFrame, diagnosed: DataFrame | None, code_sets: DataFrame, params: DataFrame,
                  as_of: dt.date, lookback_days: int | None = None, small: bool | None = None) -> DataFrame:
    """(measure_name, patient_id) pairs with any failing reading in the lookback window, limited to
    ``diagnosed`` when given (callers that left-join to the cohort anyway pass None)."""
    readings = _window_readings(observations, lab_targets(code_sets, params), as_of, lookback_days, small)
    fails = (readings.filter(failing(F.col("observation_value_numeric"), F.col("threshold"), F.col("direction")))
             .select("measure_name", "patient_id").distinct())
    return fails if diagnosed is None else fails.join(diagnosed, ["measure_name", "patient_id"], "left_semi")


def latest_lab_pairs(observations: DataFrame, diagnosed: DataFrame, code_sets: DataFrame, params: DataFrame,
                     as_of: dt.date, lookback_days: int | None = None, small: bool | None = None) -> DataFrame:
    """Last numeric reading per (measure, patient, target code) in the window, worse value on a tie day.

    Reduced with ``max`` over (date, badness) so the per-patient choice is a partial aggregate.
    """
    readings = _window_readings(observations, lab_targets(code_sets, params), as_of, lookback_days, small).filter(
        F.col("observation_value_numeric").isNotNull())
    readings = readings.join(diagnosed, ["measure_name", "patient_id"], "left_semi")
    value = F.col("observation_value_numeric")
    badness = F.when(F.col("direction") == "less_than", value).otherwise(-value)
    best = readings.groupBy("measure_name", "patient_id", "loinc_code").agg(
        F.max(F.struct(F.col("observation_date").alias("d"), badness.alias("b"), value.alias("v"),
                       F.col("threshold").alias("t"), F.col("direction").alias("dir"))).alias("k"))
    return best.select(
        "measure_name", "patient_id", "loinc_code",
        F.col("k.d").alias("observation_date"),
        F.col("k.v").alias("observation_value"),
        failing(F.col("k.v"), F.col("k.t"), F.col("k.dir")).alias("is_failing"),
    )


def recently_seen_patients(lenient_encounters: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Distinct non-NULL patients with a visit at most ``days`` before ``as_of`` (future visits count)."""
    return (lenient_encounters
            .filter(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull()
                    & (F.datediff(F.lit(as_of), F.col("encounter_date")) <= days))
            .select("patient_id").distinct())


def for_measure(pairs: DataFrame, measure_name: str) -> DataFrame:
    return pairs.filter(F.col("measure_name") == measure_name).drop("measure_name")


def listed_drugs(medications: DataFrame, classes: dict[str, tuple[str, ...]], within: Column) -> DataFrame:
    """Medication rows with a code of any class that satisfy ``within``."""
    return medications.filter(F.col("rxnorm_code").isin(*sorted({c for codes in classes.values() for c in codes})) & within)


def on_class(classes: dict[str, tuple[str, ...]]) -> list[Column]:
    """Aggregates ``on_<class>``: whether any row has a code of the class."""
    return [F.bool_or(F.col("rxnorm_code").isin(*codes)).alias(f"on_{name}") for name, codes in classes.items()]


def class_flags(medications: DataFrame, classes: dict[str, tuple[str, ...]], within: Column) -> DataFrame:
    """Per patient, ``on_<class>`` = a row with a listed code satisfying ``within``.

    One aggregate for all classes: the medication table is scanned and shuffled once, already filtered
    to the listed codes and reduced map-side to one row per patient.
    """
    return listed_drugs(medications, classes, within).groupBy("patient_id").agg(*on_class(classes))
