"""Data tests must report violations when the input breaks their rule, and nothing otherwise."""

from __future__ import annotations

from pyspark.sql import functions as F

from caregap.operators import quality, staging
from caregap.plans import registries
from caregap.plans.defaults import AS_OF


def test_not_null_counts_na_tokens(spark):
    # Made-up patients: NA tokens count as NULL, white space does not.
    raw = spark.createDataFrame([("1", "2000-01-01", "F"), ("NA", "2000-01-01", "M"), ("3", "", "  "),
                                 ("4", None, "#N/A")], "id string, birthdate string, gender string")
    rows = {r.id: r.null_columns for r in quality.check_not_null(raw, ("id", "birthdate", "gender")).collect()}
    assert rows == {"NA": ["id"], "3": ["birthdate"], "4": ["birthdate", "gender"]}
    counts = {r.test_name: r.violations for r in quality.not_null_counts(raw, "patients", ("id", "gender")).collect()}
    assert counts == {"not_null_patients_id": 1, "not_null_patients_gender": 1}


def test_unique_ignores_nulls_and_compares_exactly(spark):
    raw = spark.createDataFrame([("a",), ("a",), ("A",), ("a ",), (None,), ("NA",), ("NA",)], "id string")
    assert {(r.value, r.occurrence_count) for r in quality.check_unique(raw, "id").collect()} == {("a", 2)}


def test_icd10_shape(spark):
    raw = spark.createDataFrame(
        [("2020-01-01", None, "p", None, c, "d") for c in ("I50.9", "i50.91", "84114007", "UNKNOWN", "I5O.9",
                                                             "I50 9", "   ", "I50.9\n", "E11.65", "I10")],
        "start string, stop string, patient string, encounter string, code string, description string")
    bad = {r.icd10_code for r in quality.check_icd10_format(staging.stage_conditions(raw, AS_OF)).collect()}
    assert bad == {"84114007", "UNKNOWN", "I5O9", "I50 9", ""}


def test_flipped_gap_flags_are_found(spark, sf001):
    reg = registries.gap_registry(spark, sf001).checkpoint()
    assert quality.check_gap_flags(reg).count() == 0
    flip = reg.select(F.min("patient_id")).first()[0]
    broken = reg.withColumn("has_care_gap", F.when(F.col("patient_id") == flip, ~F.col("has_care_gap"))
                            .otherwise(F.col("has_care_gap")))
    assert [r.patient_id for r in quality.check_gap_flags(broken).collect()] == [flip]


def test_duplicate_staged_patients_would_be_reported(spark):
    staged = spark.createDataFrame([("a",), ("a",), ("b",)], "patient_id string")
    assert [(r.patient_id, r.occurrence_count) for r in quality.check_duplicate_patients(staged).collect()] == [
        ("a", 2)]
