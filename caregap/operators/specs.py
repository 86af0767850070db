"""Measure definitions: fixed heart-failure code lists, spec flattening and spec validation.

A measure spec names a condition, its ICD-10 diagnosis codes, therapy classes of RxNorm codes and
optional LOINC lab targets. Specs live in a small table (one row per measure); every job that evaluates
several measures joins the facts to the flattened code sets instead of collecting specs to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregap.functions.columns import trim_ws

# Heart-failure ICD-10 codes used by the mart and runner registries, without dots.
HF_ICD10_CODES = ("I500", "I501", "I509", "I5020", "I5030")
# Beta-blocker RxNorm codes (carvedilol, bisoprolol, metoprolol succinate).
BETA_BLOCKER_CODES = ("866511", "854901", "200031")
# ACE inhibitor / ARB RxNorm codes of the mart and runner registries, valsartan 49276 included.
ACE_ARB_CODES = ("29046", "214354", "18867", "49276")
# Heart-failure drugs as the measure spec lists them: both classes, without valsartan 49276.
HF_SPEC_RXNORM_CODES = ("866511", "854901", "200031", "29046", "214354", "18867")

HF_CONDITION = "heart_failure"
HF_MEASURE = "HF_GDMT_GAP"

# Largest code-set table that jobs broadcast; larger spec tables are joined with a shuffle.
MAX_BROADCAST_CODE_ROWS = 100_000


def measure_code_sets(specs: DataFrame) -> DataFrame:
    """One row per (measure_name, kind, class_name, code), with lab threshold and direction.

    Diagnosis codes lose their dots so they compare with staged, undotted condition codes.
    """
    dx = specs.select(
        "measure_name",
        F.lit("diagnosis").alias("kind"),
        F.lit("diagnosis").alias("class_name"),
        F.explode("icd10_codes").alias("code"),
    ).select("measure_name", "kind", "class_name", F.regexp_replace("code", r"\.", "").alias("code"),
             F.lit(None).cast("double").alias("threshold"), F.lit(None).cast("string").alias("direction"))
    med = (
        specs.select("measure_name", F.explode("medication_classes").alias("c"))
        .select("measure_name", F.col("c.class_name").alias("class_name"),
                F.explode("c.rxnorm_codes").alias("code"))
        .select("measure_name", F.lit("medication").alias("kind"), "class_name", "code",
                F.lit(None).cast("double").alias("threshold"), F.lit(None).cast("string").alias("direction"))
    )
    lab = (
        specs.select("measure_name", F.explode("lab_targets").alias("t"))
        .select("measure_name", F.lit("lab").alias("kind"), F.col("t.name").alias("class_name"),
                F.col("t.loinc_code").alias("code"), F.col("t.threshold").cast("double").alias("threshold"),
                F.col("t.direction").alias("direction"))
    )
    return dx.unionByName(med).unionByName(lab).dropDuplicates(["measure_name", "kind", "class_name", "code"])


def code_rows_bound(specs: DataFrame) -> DataFrame:
    """One row, ``n``: the number of code-set rows ``measure_code_sets`` can produce at most (the lengths
    of all code lists added up), computed without the de-duplicating shuffle."""
    def size0(c):
        return F.coalesce(F.size(c), F.lit(0))

    per_spec = (size0("icd10_codes") + size0("lab_targets")
                + F.coalesce(F.aggregate(F.transform("medication_classes", lambda c: size0(c["rxnorm_codes"])),
                                         F.lit(0), lambda a, b: a + b), F.lit(0)))
    return specs.select(per_spec.cast("long").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))


def measure_params(specs: DataFrame) -> DataFrame:
    """Scalar settings of each measure, one row per measure."""
    return specs.select(
        "measure_name",
        F.col("condition_name"),
        F.col("lookback_days").cast("int").alias("lookback_days"),
        F.col("encounter_required"),
        F.col("min_encounters").cast("int").alias("min_encounters"),
    )


def _empty_after_trim(c: Column) -> Column:
    return c.isNull() | (trim_ws(c) == "")


def validate_measure_specs(specs: DataFrame) -> DataFrame:
    """One row per spec with the sorted list of problems that stop a gap job, and ``valid``."""
    classes = F.coalesce(F.col("medication_classes"), F.array())
    targets = F.coalesce(F.col("lab_targets"), F.array())
    has_class_code = F.exists(classes, lambda c: F.coalesce(F.size(c["rxnorm_codes"]), F.lit(0)) > 0)
    checks = [
        ("no_measure_name", _empty_after_trim(F.col("measure_name"))),
        ("no_condition", _empty_after_trim(F.col("condition_name"))),
        ("no_diagnosis_codes", F.coalesce(F.size("icd10_codes"), F.lit(-1)) <= 0),
        ("no_interventions", ~has_class_code & (F.size(targets) == 0)),
        ("empty_class", F.exists(classes, lambda c: F.coalesce(F.size(c["rxnorm_codes"]), F.lit(-1)) <= 0)),
        ("bad_lab_target", F.exists(targets, lambda t: t["loinc_code"].isNull() | t["threshold"].isNull()
                                    | ~F.coalesce(t["direction"].isin("less_than", "greater_than"), F.lit(False)))),
        ("bad_lookback", F.coalesce(F.col("lookback_days") <= 0, F.lit(True))),
        ("bad_min_encounters", F.coalesce(F.col("encounter_required"), F.lit(False))
         & F.coalesce(F.col("min_encounters") < 1, F.lit(True))),
    ]
    # A name shared by several specs marks every copy; counting per name is one small aggregate.
    dup_names = (specs.filter(F.col("measure_name").isNotNull()).groupBy("measure_name")
                 .agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1"))
    flagged = specs.join(dup_names, "measure_name", "left")
    codes = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]
    codes.append(F.when(F.col("_copies").isNotNull(), F.lit("duplicate_name")))
    problems = F.array_sort(F.filter(F.array(*codes), lambda x: x.isNotNull()))
    return flagged.select("measure_name", problems.alias("problems")).withColumn(
        "valid", F.size("problems") == 0)


def spec_problems(specs: DataFrame, measure_name: str) -> list[str]:
    """Problems of one named spec, or ``['missing_spec']`` when no spec has that name.

    Reads only the one spec row to the driver, so a job can refuse to start before touching any data.
    """
    rows = validate_measure_specs(specs).filter(F.col("measure_name") == measure_name).limit(2).collect()
    if not rows:
        return ["missing_spec"]
    return list(rows[0]["problems"])
