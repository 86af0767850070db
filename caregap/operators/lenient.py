"""Lenient staging used by the dashboard refresh: codes mostly as exported, unreadable dates as NULL.

Differences from the strict stages: patients keep the earliest birthdate text per id (NULL ids form one
group), a condition or drug is active only when its stop is missing, and medication codes and encounter
classes are not normalized, so padded codes match nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.functions.columns import (
    days_between, lenient_visit_date, na_to_null, plain_decimal, strict_date, trim_ws, year_boundaries,
)


def _na(df: DataFrame, *cols: str, required: tuple[str, ...] = ()) -> DataFrame:
    """NA tokens as NULL in ``cols``; rows with a NULL ``required`` column dropped (the raw test first,
    so it reaches the Parquet scan)."""
    for c in required:
        df = df.filter(F.col(c).isNotNull())
    out = df.select(*[na_to_null(c).alias(c) for c in cols])
    for c in required:
        out = out.filter(F.col(c).isNotNull())
    return out


def _nulls_last(c: str):
    """Struct fields that make ``min`` prefer non-NULL values, then the smallest."""
    return [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c)]


def lenient_patients(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per id (NULL ids as one group): the smallest birthdate text, NULLs last.

    Ties go to the smallest address, first and last name, NULLs last; reduced with a ``min`` over a
    struct so duplicates collapse in the map-side partial aggregate.
    """
    p = _na(raw, "id", "birthdate", "address", "first", "last", "gender", "race", "ethnicity", "state", "zip")
    key = F.struct(
        *_nulls_last("birthdate"), *_nulls_last("address"), *_nulls_last("first"), *_nulls_last("last"),
        *_nulls_last("gender"), *_nulls_last("race"), *_nulls_last("ethnicity"), *_nulls_last("state"),
        *_nulls_last("zip"),
    )
    best = p.groupBy(F.col("id").alias("patient_id")).agg(F.min(key).alias("k"))
    return best.select(
        "patient_id",
        F.concat(F.col("k.first"), F.lit(" "), F.col("k.last")).alias("full_name"),
        F.col("k.gender").alias("gender"),
        F.col("k.race").alias("race"),
        F.col("k.ethnicity").alias("ethnicity"),
        F.col("k.state").alias("state"),
        F.col("k.zip").alias("zip"),
        F.col("k.birthdate").alias("birthdate"),
        year_boundaries(as_of, strict_date("k.birthdate")).alias("age"),
    )


def lenient_conditions(raw: DataFrame, as_of: dt.date) -> DataFrame:
    c = _na(raw, "start", "stop", "patient", "encounter", "code", "description", required=("code",))
    onset = strict_date("start")
    return c.select(
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        F.upper(F.regexp_replace(trim_ws("code"), r"\.", "")).alias("icd10_code"),
        F.col("description").alias("condition_name"),
        onset.alias("onset_date"),
        strict_date("stop").alias("resolved_date"),
        F.col("stop").isNull().alias("is_active"),
        days_between(as_of, onset).alias("days_since_onset"),
    )


def lenient_medications(raw: DataFrame, as_of: dt.date) -> DataFrame:
    m = _na(raw, "start", "stop", "patient", "encounter", "code", "description", required=("code",))
    start = strict_date("start")
    return m.select(
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        F.col("code").alias("rxnorm_code"),
        F.col("description").alias("medication_name"),
        start.alias("start_date"),
        strict_date("stop").alias("stop_date"),
        F.col("stop").isNull().alias("is_active"),
        days_between(as_of, start).alias("days_since_start"),
    )


def lenient_encounters(raw: DataFrame) -> DataFrame:
    e = _na(raw, "id", "patient", "encounterclass", "start", "description", required=("id",))
    return e.select(
        F.col("id").alias("encounter_id"),
        F.col("patient").alias("patient_id"),
        F.col("encounterclass").alias("encounter_class"),
        lenient_visit_date("start").alias("encounter_date"),
        F.col("description"),
    )


def lenient_observations(raw: DataFrame) -> DataFrame:
    o = _na(raw, "date", "patient", "encounter", "code", "description", "value", "units", required=("code",))
    return o.select(
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        F.col("code").alias("loinc_code"),
        F.col("description").alias("observation_name"),
        plain_decimal("value", 10, 2).alias("numeric_value"),
        F.col("units"),
        strict_date("date").alias("observation_date"),
    )


def lenient_views(raw: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The five lenient stages keyed by their published view names."""
    return {
        "lenient_patients": lenient_patients(raw["patients"], as_of),
        "lenient_conditions": lenient_conditions(raw["conditions"], as_of),
        "lenient_medications": lenient_medications(raw["medications"], as_of),
        "lenient_encounters": lenient_encounters(raw["encounters"]),
        "lenient_observations": lenient_observations(raw["observations"]),
    }
