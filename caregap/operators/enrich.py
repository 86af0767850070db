"""Per-patient enrichment of staged facts: latest condition per code, medication recency, visit summary.

Each operator first reduces the fact table by its grouping key (a hash aggregate with map-side partial
aggregation) and only then semi-joins to the known patients, so a patient holding a large share of the
rows is shrunk before any shuffle and the join sees one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregap.functions.columns import days_between
from caregap.operators.ranking import number_by_day


def _known(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Rows whose patient_id is a staged patient (orphans dropped), as a semi join."""
    return df.join(patients.select("patient_id"), "patient_id", "left_semi")


def _latest_first(c: str, nulls_first: bool = True):
    """Struct fields that make ``max`` prefer NULL (as if latest) and then the greatest value."""
    col = F.col(c)
    return [col.isNull().alias(f"_{c}_null"), col.alias(c)] if nulls_first else [col.alias(c)]


CONDITION_COLS = ["patient_id", "encounter_id", "condition_start_date", "condition_end_date",
                  "icd10_code_raw", "icd10_code", "condition_description", "is_active"]


def condition_order() -> F.Column:
    """A struct of a staged condition whose greatest value is the latest row of its (patient_id, icd10_code).

    Latest means greatest start date with NULL ranked as latest; ties go to the greater encounter id
    (NULL first), later end date (NULL first), then greater raw code and description.
    """
    return F.struct(
        *_latest_first("condition_start_date"),
        *_latest_first("encounter_id"),
        *_latest_first("condition_end_date"),
        F.col("icd10_code_raw"),
        *_latest_first("condition_description"),
        F.col("is_active"),
    )


def latest_condition_rows(conditions: DataFrame, *also: F.Column) -> DataFrame:
    """Latest staged row per (patient_id, icd10_code) plus that pair's row count ``_rows`` and the aggregates in ``also``."""
    return (conditions.groupBy("patient_id", "icd10_code")
            .agg(F.max(condition_order()).alias("k"), F.count(F.lit(1)).alias("_rows"), *also))


def patient_conditions(conditions: DataFrame, patients: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per known (patient_id, icd10_code): the latest row, days since diagnosis, row count."""
    latest = _known(latest_condition_rows(conditions), patients)
    per_patient = Window.partitionBy("patient_id")
    return latest.select(
        "patient_id",
        F.col("k.encounter_id").alias("encounter_id"),
        F.col("k.condition_start_date").alias("condition_start_date"),
        F.col("k.condition_end_date").alias("condition_end_date"),
        F.col("k.icd10_code_raw").alias("icd10_code_raw"),
        "icd10_code",
        F.col("k.condition_description").alias("condition_description"),
        F.col("k.is_active").alias("is_active"),
        days_between(as_of, F.col("k.condition_start_date")).alias("days_since_diagnosis"),
        F.sum("_rows").over(per_patient).cast("long").alias("total_conditions_count"),
        F.lit(1).alias("condition_recency_rank"),
    )


def recency_flags(days: F.Column):
    """Lookback flags on days since start: NULL days give false, future starts give true."""
    return [
        F.coalesce(days <= 365, F.lit(False)).alias("within_12_months"),
        F.coalesce(days <= 180, F.lit(False)).alias("within_6_months"),
        F.coalesce(days <= 90, F.lit(False)).alias("within_90_days"),
    ]


def known_medications(medications: DataFrame, patients: DataFrame) -> DataFrame:
    """Every medication row of a known patient with its recency flags (no rank)."""
    return _known(medications, patients).select(
        "patient_id", "encounter_id", "med_start_date", "med_end_date", "rxnorm_code",
        "medication_name", "is_active", "days_since_start", *recency_flags(F.col("days_since_start")))


def medication_recency(medications: DataFrame, patients: DataFrame) -> DataFrame:
    """Every medication row of a known patient with recency flags and a rank per (patient, code)."""
    meds = known_medications(medications, patients)
    order = [F.col("med_end_date").desc_nulls_first(), F.col("encounter_id").asc_nulls_first(),
             F.col("medication_name").asc_nulls_first(), F.col("is_active").asc_nulls_first(),
             F.col("days_since_start").asc_nulls_first()]
    return number_by_day(meds, ["patient_id", "rxnorm_code"], "med_start_date", order, "med_recency_rank")


def visit_totals(as_of: dt.date) -> list[F.Column]:
    """Aggregates over staged visits: the last one, those of the last calendar year, and the cost of all."""
    since = F.add_months(F.lit(as_of), -12)
    return [F.max("encounter_date").alias("last_encounter_date"),
            F.count_if(F.col("encounter_date") >= since).alias("encounters_last_12m"),
            F.sum("total_claim_cost").alias("total_cost")]


def encounter_summary(encounters: DataFrame, patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Visit totals per known patient; every staged row counts, repeats and reused ids included."""
    cls = F.col("encounter_class")
    agg = encounters.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.min("encounter_date").alias("first_encounter_date"),
        F.count_if(cls == "outpatient").alias("outpatient_count"),
        F.count_if(cls == "inpatient").alias("inpatient_count"),
        F.count_if(cls == "emergency").alias("ed_count"),
        *visit_totals(as_of),
    )
    return _known(agg, patients).select(
        "patient_id", "total_encounters", "first_encounter_date", "last_encounter_date",
        days_between(as_of, F.col("last_encounter_date")).alias("days_since_last_encounter"),
        "outpatient_count", "inpatient_count", "ed_count", "encounters_last_12m",
        (F.col("encounters_last_12m") >= 1).alias("has_qualifying_encounter"),
        F.col("total_cost").cast("decimal(28,2)").alias("total_cost"),
    )
