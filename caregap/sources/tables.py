"""Reading the raw health-record tables and the definition tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("patients", "encounters", "conditions", "medications", "observations")

# Column names of the raw exports, in file order; every raw column is text.
RAW_COLUMNS = {
    "patients": ("id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first", "last", "suffix",
                 "maiden", "marital", "race", "ethnicity", "gender", "birthplace", "address", "city", "state",
                 "county", "fips", "zip", "lat", "lon", "healthcare_expenses", "healthcare_coverage", "income"),
    "encounters": ("id", "start", "stop", "patient", "organization", "provider", "payer", "encounterclass", "code",
                   "description", "base_encounter_cost", "total_claim_cost", "payer_coverage", "reasoncode",
                   "reasondescription"),
    "conditions": ("start", "stop", "patient", "encounter", "code", "description"),
    "medications": ("start", "stop", "patient", "payer", "encounter", "code", "description", "base_cost",
                    "payer_coverage", "dispenses", "totalcost", "reasoncode", "reasondescription"),
    "observations": ("date", "patient", "encounter", "category", "code", "description", "value", "units", "type"),
}
# Declared schemas: reading with them skips schema inference, and a column missing from a file reads as NULL.
SCHEMAS = {
    **{t: ", ".join(f"`{c}` string" for c in cols) for t, cols in RAW_COLUMNS.items()},
    "clinical_notes": "note_id bigint, patient_id string, note_date string, note_type string, clinical_note string",
    "model_replies": "reply_id bigint, note_id bigint, patient_id string, condition string, measure_name string, "
                     "model_used string, reply_text string, error string, replied_at timestamp",
    "audit_lines": "log_file string, line_no bigint, line string",
    "measure_specs": "measure_name string, condition_name string, display_name string, icd10_codes array<string>, "
                     "medication_classes array<struct<class_name: string, display: string, "
                     "rxnorm_codes: array<string>, generic_names: array<string>>>, "
                     "lab_targets array<struct<name: string, display: string, loinc_code: string, "
                     "threshold: double, direction: string>>, lookback_days int, encounter_required boolean, "
                     "min_encounters int",
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet`` (a file or a directory of parts), with its declared
    schema when it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).patients``. Given ``frames`` stand in for its files."""

    def __init__(self, spark: SparkSession, folder: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]
