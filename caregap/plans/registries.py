"""Registry jobs over a folder of raw tables.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame, as seen on the day ``as_of``; the heavy lifting is in
``caregap.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregap.operators import cohorts, registry, staging
from caregap.operators.specs import (
    HF_MEASURE, measure_code_sets, measure_params, validate_measure_specs,
)
from caregap.plans.defaults import AS_OF, RUN_TS, Staged


def hf_cohort(s: Staged, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return registry.patient_cohort(s.conditions, s.patients, s.encounter_summary, run_ts)


def hf_gap_registry(s: Staged, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return registry.gap_registry(hf_cohort(s, run_ts), s.medications, run_ts)


def hf_runner_registry(s: Staged, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return registry.runner_registry(s.lenient, s.as_of, run_ts)


# ---- staging and enrichment -------------------------------------------------------------------

def stage_patients(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).patients


def stage_conditions(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).conditions


def stage_medications(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).medications


def stage_encounters(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).encounters


def stage_observations(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).observations


def lenient_patients(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).lenient["lenient_patients"]


def lenient_conditions(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).lenient["lenient_conditions"]


def lenient_medications(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).lenient["lenient_medications"]


def lenient_encounters(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).lenient["lenient_encounters"]


def lenient_observations(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).lenient["lenient_observations"]


def patient_conditions(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).patient_conditions


def medication_recency(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).medication_recency


def encounter_summary(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return Staged(spark, folder, as_of).encounter_summary


# ---- measure definitions and cohort predicates -------------------------------------------------

def measure_code_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return measure_code_sets(Staged(spark, folder).specs)


def validate_measure_specs_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_measure_specs(Staged(spark, folder).specs)


def _one(s: Staged, measure_name: str):
    spec = registry.one_measure(s.specs, measure_name)
    return measure_code_sets(spec), measure_params(spec)


def diagnosed_patients(spark: SparkSession, folder: str, measure_name: str = HF_MEASURE,
                       as_of: dt.date = AS_OF) -> DataFrame:
    s = Staged(spark, folder, as_of)
    codes, _ = _one(s, measure_name)
    return cohorts.for_measure(cohorts.diagnosed_pairs(s.conditions, codes, s.codes_small), measure_name)


def treated_patients(spark: SparkSession, folder: str, measure_name: str = HF_MEASURE, class_name: str | None = None,
                     lookback_days: int | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    s = Staged(spark, folder, as_of)
    codes, params = _one(s, measure_name)
    if class_name is not None:
        codes = codes.filter((F.col("kind") != "medication") | (F.col("class_name") == class_name))
    return cohorts.for_measure(
        cohorts.treated_pairs(s.medications, codes, params, lookback_days, s.codes_small), measure_name)


def lab_gap_patients(spark: SparkSession, folder: str, measure_name: str = "DM_CONTROL_GAP",
                     lookback_days: int | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    s = Staged(spark, folder, as_of)
    codes, params = _one(s, measure_name)
    dx = cohorts.diagnosed_pairs(s.conditions, codes, s.codes_small)
    return cohorts.for_measure(
        cohorts.lab_gap_pairs(s.observations, dx, codes, params, s.as_of, lookback_days, s.codes_small), measure_name)


def latest_lab_status(spark: SparkSession, folder: str, measure_name: str = "DM_CONTROL_GAP",
                      lookback_days: int | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    s = Staged(spark, folder, as_of)
    codes, params = _one(s, measure_name)
    dx = cohorts.diagnosed_pairs(s.conditions, codes, s.codes_small)
    return cohorts.for_measure(
        cohorts.latest_lab_pairs(s.observations, dx, codes, params, s.as_of, lookback_days, s.codes_small),
        measure_name)


def recently_seen_patients(spark: SparkSession, folder: str, days: int = 365, as_of: dt.date = AS_OF) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return cohorts.recently_seen_patients(s.lenient["lenient_encounters"], s.as_of, days)


# ---- registries --------------------------------------------------------------------------------

def patient_cohort(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                   run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return hf_cohort(Staged(spark, folder, as_of), run_ts)


def gap_registry(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return hf_gap_registry(Staged(spark, folder, as_of), run_ts)


def measure_registry(spark: SparkSession, folder: str, measure_name: str = HF_MEASURE, as_of: dt.date = AS_OF,
                     run_ts: dt.datetime = RUN_TS) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return registry.measure_registry(s.specs, s.patients, s.conditions, s.medications, measure_name,
                                     s.as_of, run_ts, small=s.codes_small)


def measure_registry_labs(spark: SparkSession, folder: str, measure_name: str = "DM_CONTROL_GAP",
                          as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return registry.measure_registry_labs(s.specs, s.patients, s.conditions, s.medications, s.observations,
                                          measure_name, s.as_of, run_ts, small=s.codes_small)


def all_measures_registry(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                          run_ts: dt.datetime = RUN_TS) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return registry.all_measures_registry(s.specs, s.patients, s.conditions, s.medications, s.observations,
                                          s.as_of, run_ts, small=s.codes_small)


def encounter_gated_registry(spark: SparkSession, folder: str, measure_name: str = HF_MEASURE, as_of: dt.date = AS_OF,
                             run_ts: dt.datetime = RUN_TS) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return registry.encounter_gated_registry(s.specs, s.patients, s.conditions, s.medications, s.observations,
                                             s.encounters, measure_name, s.as_of, run_ts, small=s.codes_small)


def detect_gaps(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return registry.detect_gaps(s.conditions, s.known_medications, run_ts)


def active_therapy_registry(spark: SparkSession, folder: str, measure_name: str = HF_MEASURE, as_of: dt.date = AS_OF,
                            run_ts: dt.datetime = RUN_TS) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return registry.active_therapy_registry(s.specs, s.patients, s.conditions, s.medications, measure_name,
                                            run_ts, small=s.codes_small)


def runner_registry(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                    run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return hf_runner_registry(Staged(spark, folder, as_of), run_ts)


def gap_definition_comparison(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return registry.gap_definition_comparison(
        s.specs, s.patients, staging.stage_conditions(s.raw.conditions, as_of, exported=("stop",)),
        staging.stage_medications(s.raw.medications, as_of, exported=("code",)), s.encounters, as_of, small=s.codes_small)
