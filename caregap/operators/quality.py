"""Data tests: each returns its violating rows, so an empty result means the rule passes.

``caregap.plans.jobs.run_quality_checks`` evaluates every test and reports one violation count per
test; the counts of all not-null rules of a table come from a single aggregate over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.functions.columns import na_to_null

# Declared not-null columns of the raw exports.
NOT_NULL_RULES = {
    "patients": ("id", "birthdate", "gender"),
    "encounters": ("id", "patient"),
    "conditions": ("patient", "code"),
    "medications": ("patient", "code"),
    "observations": ("patient", "code"),
}
# Declared unique columns of the raw exports.
UNIQUE_RULES = (("patients", "id"), ("encounters", "id"))

ICD10_SHAPE = r"^[A-Z][0-9]{2}[0-9A-Z]{0,4}\z"


def check_not_null(raw: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows with at least one declared column NULL or an NA token, plus the names of those columns."""
    nulls = [F.when(na_to_null(c).isNull(), F.lit(c)) for c in columns]
    listed = F.filter(F.array(*nulls), lambda x: x.isNotNull())
    return raw.select("*", listed.alias("null_columns")).filter(F.size("null_columns") > 0)


def not_null_counts(raw: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per rule ``not_null_<table>_<column>`` with its violation count, from one aggregate."""
    agg = raw.agg(*[F.count_if(na_to_null(c).isNull()).alias(c) for c in columns])
    args = ", ".join(f"'not_null_{table}_{c}', `{c}`" for c in columns)
    return agg.select(F.expr(f"stack({len(columns)}, {args})").alias("test_name", "violations"))


def check_unique(raw: DataFrame, column: str) -> DataFrame:
    """Values (NA tokens as NULL, NULL ignored) that occur in more than one row, with their count."""
    v = raw.select(na_to_null(column).alias("value")).filter(F.col("value").isNotNull())
    return v.groupBy("value").agg(F.count(F.lit(1)).alias("occurrence_count")).filter("occurrence_count > 1")


def check_duplicate_patients(staged_patients: DataFrame) -> DataFrame:
    return (staged_patients.groupBy("patient_id").agg(F.count(F.lit(1)).alias("occurrence_count"))
            .filter("occurrence_count > 1"))


def check_icd10_format(staged_conditions: DataFrame) -> DataFrame:
    """Staged rows whose undotted code is not one letter, two digits and up to four letters or digits.

    ``\\z`` anchors at the very end, so a trailing line break fails too.
    """
    code = F.col("icd10_code")
    return (staged_conditions.filter(code.isNotNull() & ~code.rlike(ICD10_SHAPE))
            .select("patient_id", "icd10_code", "condition_description"))


def check_gap_flags(registry: DataFrame) -> DataFrame:
    """Registry rows whose has_care_gap disagrees with the missing-therapy flags."""
    gap = F.col("has_care_gap")
    missing = F.col("missing_beta_blocker") | F.col("missing_ace_arb")
    return (registry.filter((gap & ~missing) | (~gap & missing))
            .select("patient_id", "has_care_gap", "missing_beta_blocker", "missing_ace_arb", "gap_reason"))


def violation_count(name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("test_name"), "violations")


def test_report(counts: list[DataFrame]) -> DataFrame:
    """Stack per-test counts into ``(test_name, violations, passed)``."""
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("test_name", F.col("violations").cast("long"), (F.col("violations") == 0).alias("passed"))
