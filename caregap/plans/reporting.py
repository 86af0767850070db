"""Summary, dashboard, data-test and audit queries over a folder of tables at default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caregap.operators import abstraction, cohorts, quality, reports, summary
from caregap.operators.registry import one_measure
from caregap.operators.specs import HF_MEASURE, HF_SPEC_RXNORM_CODES, measure_code_sets
from caregap.plans.defaults import AS_OF, RUN_ID, RUN_TS, Staged
from caregap.plans.registries import hf_gap_registry
from caregap.operators import registry as reg_ops


# ---- quality-measure aggregates -----------------------------------------------------------------

def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Staged(spark, folder)
    return summary.quality_summary(hf_gap_registry(s), s.as_of, RUN_TS)


def measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.measure_summary(_runner(spark, folder))


def measure_rates(spark: SparkSession, folder: str) -> DataFrame:
    s = Staged(spark, folder)
    allreg = reg_ops.all_measures_registry(s.specs, s.patients, s.conditions, s.medications, s.observations,
                                           s.as_of, RUN_TS, small=s.codes_small)
    return summary.measure_rates(allreg, s.as_of)


def run_summary_for(s: Staged, measure_name: str) -> DataFrame:
    spec = one_measure(s.specs, measure_name)
    reg = reg_ops.config_registry(spec, s.patients, s.conditions, s.medications, s.observations, s.as_of, RUN_TS,
                                  small=s.codes_small)
    return summary.run_summary(reg, spec)


def run_summary(spark: SparkSession, folder: str, measure_name: str = HF_MEASURE) -> DataFrame:
    return run_summary_for(Staged(spark, folder), measure_name)


# ---- dashboard reports over the runner registry -------------------------------------------------
# ``filters`` are those of ``reports.slice_registry``: gender, race, state, age_range and status.

def _runner(spark, folder, as_of: dt.date = AS_OF) -> DataFrame:
    """The dashboard registry without its display sort; these reports aggregate or filter it."""
    s = Staged(spark, folder, as_of)
    return reg_ops.runner_registry(s.lenient, s.as_of, RUN_TS, sort=False)


def kpi_cards(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, **filters) -> DataFrame:
    return reports.kpi_cards(reports.slice_registry(_runner(spark, folder, as_of), **filters))


def filter_options(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.filter_options(_runner(spark, folder, as_of))


def slice_registry(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, **filters) -> DataFrame:
    return reports.slice_registry(_runner(spark, folder, as_of), **filters)


def gap_reason_counts(spark: SparkSession, folder: str, gaps_only: bool = True, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.gap_reason_counts(_runner(spark, folder, as_of), gaps_only=gaps_only)


def gap_rate_by_gender(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.gap_rate_by_gender(_runner(spark, folder, as_of))


def gap_rate_by_race(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.gap_rate_by_race(_runner(spark, folder, as_of))


def age_histogram(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.age_histogram(_runner(spark, folder, as_of))


def mean_age_by_status(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.mean_age_by_status(_runner(spark, folder, as_of))


def care_funnel(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.care_funnel(_runner(spark, folder, as_of))


def therapy_coverage(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, **filters) -> DataFrame:
    return reports.therapy_coverage(reports.slice_registry(_runner(spark, folder, as_of), **filters))


def search_registry(spark: SparkSession, folder: str, pattern: str = "", as_of: dt.date = AS_OF) -> DataFrame:
    return reports.search_registry(_runner(spark, folder, as_of), pattern)


def demographic_breakdown(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.demographic_breakdown(_runner(spark, folder, as_of))


def cohort_funnel(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.cohort_funnel(_runner(spark, folder, as_of))


# ---- reports over the mart registry -------------------------------------------------------------

def gap_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gap_rate_by_state(hf_gap_registry(Staged(spark, folder)))


def spot_check_gaps(spark: SparkSession, folder: str, n: int = 10, seed: int = 42) -> DataFrame:
    s = Staged(spark, folder)
    return reports.spot_check_gaps(hf_gap_registry(s), s.medications, HF_SPEC_RXNORM_CODES, n, seed)


def approx_cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    s = Staged(spark, folder)
    dx = cohorts.diagnosed_pairs(s.conditions, measure_code_sets(s.specs), s.codes_small)
    return reports.approx_cohort_sizes(dx, s.patients)


# ---- data tests ---------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    s = Staged(spark, folder)
    return quality.check_not_null(s.raw.patients, quality.NOT_NULL_RULES["patients"])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(Staged(spark, folder).raw.encounters, "id")


def check_duplicate_patients(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_duplicate_patients(Staged(spark, folder).patients)


def check_icd10_format(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_icd10_format(Staged(spark, folder).conditions)


def check_gap_flags(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_gap_flags(hf_gap_registry(Staged(spark, folder)))


# ---- notes, replies and the audit log -----------------------------------------------------------

def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return abstraction.build_prompts(Staged(spark, folder).raw.clinical_notes)


def parse_abstractions(spark: SparkSession, folder: str) -> DataFrame:
    return abstraction.parse_abstractions(Staged(spark, folder).raw.model_replies)


def audit_entries(spark: SparkSession, folder: str, run_id: str = RUN_ID) -> DataFrame:
    raw = Staged(spark, folder).raw
    replies = raw.model_replies
    return abstraction.audit_entries(abstraction.parse_abstractions(replies), replies, raw.clinical_notes, run_id)


def read_audit(spark: SparkSession, folder: str) -> DataFrame:
    return abstraction.read_audit(Staged(spark, folder).raw.audit_lines)


def flatten_audit(spark: SparkSession, folder: str) -> DataFrame:
    return abstraction.flatten_audit(read_audit(spark, folder))


def audit_stats(spark: SparkSession, folder: str) -> DataFrame:
    return abstraction.audit_stats(read_audit(spark, folder))


def slice_audit(spark: SparkSession, folder: str) -> DataFrame:
    return abstraction.slice_audit(flatten_audit(spark, folder))


def confidence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.confidence_histogram(flatten_audit(spark, folder))


def abstraction_agreement(spark: SparkSession, folder: str) -> DataFrame:
    s = Staged(spark, folder)
    rules = reg_ops.all_measures_registry(s.specs, s.patients, s.conditions, s.medications, s.observations,
                                          s.as_of, RUN_TS, small=s.codes_small)
    return abstraction.abstraction_agreement(read_audit(spark, folder), rules)


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    raw = Staged(spark, folder).raw
    return abstraction.review_queue(abstraction.parse_abstractions(raw.model_replies), raw.clinical_notes)
