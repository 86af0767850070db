"""What becomes of care gaps: measures scored as declared, gaps followed over time, and gaps explained by missing records.

Each function takes ``(spark, folder)`` and returns a DataFrame, as seen on the day or dates given.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caregap.operators import (abstraction, continuity, declared, episodes, outreach, quarantine, reconcile, registry, reports,
                               staging, trend)
from caregap.plans.defaults import AS_OF, RUN_TS, SNAPSHOT_DATES, Staged
from caregap.plans.jobs import snapshot_history
from caregap.session import checkpoint_root, new_run_dir
from caregap.sources.tables import RAW_TABLES


@dataclass
class DeclaredScores:
    results: DataFrame
    rates: DataFrame


def score_declared_measures(spark: SparkSession, folder: str, out_dir: str | None = None, as_of: dt.date = AS_OF) -> DeclaredScores:
    """Score every measure as declared, and write the patients' results and the measures' rates as tables under ``out_dir``."""
    checkpoint_root(spark)
    s = Staged(spark, folder, as_of)
    out_dir = out_dir or new_run_dir(spark, "declared_measures")
    scored = declared.declared_measure_results(s.specs, s.conditions, s.medications, s.observations, s.encounters, as_of,
                                               s.codes_small)
    scored.write.mode("overwrite").parquet(f"{out_dir}/results")
    results = spark.read.schema(scored.schema).parquet(f"{out_dir}/results")
    rates = declared.declared_measure_rates(results, s.specs)
    rates.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/rates")
    return DeclaredScores(results, spark.read.schema(rates.schema).parquet(f"{out_dir}/rates"))


def declared_measure_results(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return score_declared_measures(spark, folder, as_of=as_of).results


def care_gap_episodes(spark: SparkSession, folder: str, dates=SNAPSHOT_DATES, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return episodes.care_gap_episodes(snapshot_history(Staged(spark, folder), dates, run_ts), list(dates))


def measure_gap_trend(spark: SparkSession, folder: str, dates=SNAPSHOT_DATES) -> DataFrame:
    s = Staged(spark, folder)
    return trend.measure_gap_trend(s.specs, s.conditions, s.medications, s.observations, list(dates), s.codes_small)


def dashboard_kpi_cube(spark: SparkSession, folder: str, age_range: tuple[int, int] | None = None, as_of: dt.date = AS_OF,
                       run_ts: dt.datetime = RUN_TS) -> DataFrame:
    s = Staged(spark, folder, as_of)
    patients = registry.runner_registry(s.lenient, as_of, run_ts, sort=False)
    return reports.dashboard_kpi_cube(reports.slice_registry(patients, age_range=age_range))


def reconcile_note_medications(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return reconcile.reconcile_note_medications(abstraction.read_audit(s.raw.audit_lines), s.medications, s.specs, s.codes_small)


def therapy_continuity(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return continuity.therapy_continuity(s.specs, s.conditions, s.medications, as_of, s.codes_small)


def _all_measures(s: Staged, run_ts: dt.datetime) -> DataFrame:
    return registry.all_measures_registry(s.specs, s.patients, s.conditions, s.medications, s.observations, s.as_of, run_ts,
                                          small=s.codes_small)


def _organizations(s: Staged) -> DataFrame:
    return outreach.patient_organizations(staging.stage_encounters(s.raw.encounters, exported=("organization",)), s.as_of)


def organization_scorecards(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return outreach.organization_scorecards(_all_measures(s, run_ts), _organizations(s))


def outreach_worklist(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    s = Staged(spark, folder, as_of)
    return outreach.outreach_worklist(_all_measures(s, run_ts), staging.stage_patients(s.raw.patients, as_of, contact=True),
                                      outreach.deceased(s.raw.patients, as_of), _organizations(s))


def quarantine_raw_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the affected rows of every raw table to ``<out_dir>/<table>`` and count their problems."""
    raw = Staged(spark, folder).raw
    return quarantine.quarantine_raw_rows({t: getattr(raw, t) for t in RAW_TABLES}, out_dir or new_run_dir(spark, "quarantine"))
