"""Strict staging of the raw exports: typed, trimmed and normalized columns, one output per raw row.

NA tokens become NULL first; dates and times must be well formed or they are NULL. Only the
patients stage deduplicates (one row per id); the others keep every row, repeats included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregap.functions.columns import (
    days_between, money, na_to_null, plain_decimal, strict_date, trim_ws, utc_instant, year_boundaries,
)


def _na(df: DataFrame, *cols: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Replace NA tokens by NULL in the named columns, dropping rows where a ``required`` one is NULL.

    The raw ``IS NOT NULL`` test on required columns comes first: it implies nothing about NA tokens but
    is pushed to the Parquet scan, which skips row groups that hold only NULLs there.
    """
    for c in required:
        df = df.filter(F.col(c).isNotNull())
    out = df.select(*[na_to_null(c).alias(c) for c in cols])
    for c in required:
        out = out.filter(F.col(c).isNotNull())
    return out


def patient_registrations(raw: DataFrame) -> DataFrame:
    """Every registration as (patient_id, r); a patient's valid one is the greatest ``r``.

    That is the one with the latest valid birth date; ties go to the greatest address, first and last name (NULL lowest).
    """
    p = _na(raw, "id", "birthdate", "address", "first", "last", "gender", "race", "ethnicity",
            "city", "state", "zip", required=("id",))
    return p.select(
        F.col("id").alias("patient_id"),
        F.struct(
            strict_date("birthdate").alias("birth_date"),
            F.col("address"), F.col("first"), F.col("last"),
            F.upper(trim_ws("gender")).alias("gender"),
            F.upper(trim_ws("race")).alias("race"),
            F.upper(trim_ws("ethnicity")).alias("ethnicity"),
            F.col("city"), F.col("state"), F.col("zip"),
        ).alias("r"),
    )


def registration_columns(as_of: dt.date) -> list[Column]:
    """The staged demographics out of a registration ``r``."""
    return [F.col("r.birth_date").alias("birth_date"), year_boundaries(as_of, F.col("r.birth_date")).alias("age"),
            *(F.col(f"r.{c}").alias(c) for c in ("gender", "race", "ethnicity", "city", "state", "zip"))]


def stage_patients(raw: DataFrame, as_of: dt.date, contact: bool = False) -> DataFrame:
    """One row per non-NULL id, keeping the row with the latest valid birth date; ``contact`` adds its names and address.

    The choice is a ``max`` over a struct, so it runs as an aggregate with map-side partial aggregation: a patient with very
    many registrations is reduced before the shuffle instead of being sorted in one task.
    """
    best = patient_registrations(raw).groupBy("patient_id").agg(F.max("r").alias("r"))
    return best.select(
        "patient_id", *registration_columns(as_of),
        *([F.col("r.first").alias("first_name"), F.col("r.last").alias("last_name"), "r.address"] if contact else []),
    )


def _as_exported(columns: tuple[str, ...]):
    return [F.col(c).alias(f"raw_{c}") for c in columns]


def stage_conditions(raw: DataFrame, as_of: dt.date, exported: tuple[str, ...] = ()) -> DataFrame:
    """``exported`` names columns to keep as ``raw_<name>`` too, with only their NA tokens replaced."""
    c = _na(raw, "start", "stop", "patient", "encounter", "code", "description", required=("patient", "code"))
    code_raw = F.upper(trim_ws("code"))
    end = strict_date("stop")
    return c.select(
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        strict_date("start").alias("condition_start_date"),
        end.alias("condition_end_date"),
        code_raw.alias("icd10_code_raw"),
        F.regexp_replace(code_raw, r"\.", "").alias("icd10_code"),
        F.col("description").alias("condition_description"),
        (end.isNull() | (end > F.lit(as_of))).alias("is_active"),
        *_as_exported(exported),
    )


def stage_medications(raw: DataFrame, as_of: dt.date, exported: tuple[str, ...] = ()) -> DataFrame:
    """``exported`` as for ``stage_conditions``."""
    m = _na(raw, "start", "stop", "patient", "encounter", "code", "description", required=("patient", "code"))
    start = strict_date("start")
    end = strict_date("stop")
    return m.select(
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        start.alias("med_start_date"),
        end.alias("med_end_date"),
        F.upper(trim_ws("code")).alias("rxnorm_code"),
        F.lower(trim_ws("description")).alias("medication_name"),
        (end.isNull() | (end > F.lit(as_of))).alias("is_active"),
        days_between(as_of, start).alias("days_since_start"),
        *_as_exported(exported),
    )


def stage_encounters(raw: DataFrame, exported: tuple[str, ...] = ()) -> DataFrame:
    """``exported`` as for ``stage_conditions``; here it names columns that are not staged otherwise."""
    e = _na(raw, "id", "start", "stop", "patient", "payer", "encounterclass", "description",
            "base_encounter_cost", "total_claim_cost", "payer_coverage", "reasoncode",
            "reasondescription", *exported, required=("id", "patient"))
    start_ts = utc_instant("start")
    return e.select(
        F.col("id").alias("encounter_id"),
        F.col("patient").alias("patient_id"),
        start_ts.alias("encounter_start_ts"),
        utc_instant("stop").alias("encounter_end_ts"),
        # The text is already in UTC, so its first ten characters are the UTC calendar date.
        F.when(start_ts.isNotNull(), F.to_date(F.substring(trim_ws("start"), 1, 10))).alias("encounter_date"),
        F.lower(trim_ws("encounterclass")).alias("encounter_class"),
        F.lower(trim_ws("description")).alias("encounter_description"),
        F.upper(trim_ws("reasoncode")).alias("reason_icd10_code"),
        F.lower(trim_ws("reasondescription")).alias("reason_description"),
        F.col("payer"),
        money("base_encounter_cost").alias("base_encounter_cost"),
        money("total_claim_cost").alias("total_claim_cost"),
        money("payer_coverage").alias("payer_coverage"),
        *_as_exported(exported),
    )


def stage_observations(raw: DataFrame) -> DataFrame:
    o = _na(raw, "date", "patient", "encounter", "code", "description", "value", "units", "type",
            required=("patient", "code"))
    return o.select(
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        strict_date("date").alias("observation_date"),
        F.upper(trim_ws("code")).alias("loinc_code"),
        F.lower(trim_ws("description")).alias("observation_name"),
        F.col("value").alias("observation_value_raw"),
        plain_decimal("value", 10, 4).alias("observation_value_numeric"),
        F.lower(trim_ws("units")).alias("units"),
        F.lower(trim_ws("type")).alias("observation_type"),
    )
