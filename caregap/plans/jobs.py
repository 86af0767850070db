"""End-to-end jobs that write results: mart builds, dashboard refresh, exports, data tests, snapshots.

Every job takes ``(spark, folder)`` plus optional output locations; without one it writes under a fresh
folder of the session's shared checkpoint folder. Intermediate results that several outputs reuse are
written once and read back, which both cuts lineage (a lost executor recomputes from the written
table, not from the raw exports) and keeps expensive stages from running twice.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregap.operators import abstraction, quality, registry, reports, summary
from caregap.operators.history import gap_registry_at_dates
from caregap.operators.registry import one_measure
from caregap.operators.specs import HF_MEASURE, spec_problems
from caregap.plans.defaults import AS_OF, RUN_ID, RUN_TS, SNAPSHOT_DATES, Staged
from caregap.plans.registries import hf_cohort
from caregap.session import checkpoint_root, new_run_dir
from caregap.sources import files
from caregap.sources.published import new_version, publish_tables


class SpecError(ValueError):
    """A measure spec cannot drive a gap job."""


class DataTestFailure(RuntimeError):
    """At least one data test found violations."""


@dataclass
class MartBuild:
    version: str
    gap_registry: DataFrame
    patient_cohort: DataFrame
    quality_summary: DataFrame
    data_tests: DataFrame


def _out(spark: SparkSession, path: str | None, name: str) -> str:
    checkpoint_root(spark)
    return path or new_run_dir(spark, name)


MART_TESTS = ("unique_encounters_id", "assert_no_duplicate_patients", "assert_valid_icd10_codes", "assert_gap_flag_logic")


def data_test_counts(s: Staged, registry_df: DataFrame, names: tuple[str, ...] | None = None) -> DataFrame:
    """Violation counts of the declared source rules and the three data assertions, one row per test.

    With ``names`` only those tests are built; the not-null rules, which share one scan per table, run without it.
    """
    raw = s.raw
    violations = {f"unique_{t}_{c}": quality.check_unique(getattr(raw, t), c) for t, c in quality.UNIQUE_RULES} | {
        "assert_no_duplicate_patients": quality.check_duplicate_patients(s.patients),
        "assert_valid_icd10_codes": quality.check_icd10_format(s.conditions),
        "assert_gap_flag_logic": quality.check_gap_flags(registry_df),
    }
    counts = [quality.violation_count(n, rows) for n, rows in violations.items() if names is None or n in names]
    if names is None:
        counts += [quality.not_null_counts(getattr(raw, t), t, cols) for t, cols in quality.NOT_NULL_RULES.items()]
    return quality.test_report(counts)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a report as a small table and read it back."""
    df.coalesce(1).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_hf_registry_marts(spark: SparkSession, folder: str, dest: str | None = None, as_of: dt.date = AS_OF,
                            run_ts: dt.datetime = RUN_TS) -> MartBuild:
    """Stage, enrich and build the heart-failure cohort, gap registry and quality summary marts.

    The cohort is computed once and checkpointed; the registry and summary derive from it. All three
    marts are published together as one version, so readers never see a partial build. The data tests
    then run against the published registry; their counts are written to the version's ``data_tests``
    table and do not undo the build.
    """
    dest = _out(spark, dest, "hf_marts")  # also makes sure checkpoints have a folder
    s = Staged(spark, folder, as_of)
    cohort = hf_cohort(s, run_ts).checkpoint()
    reg = registry.gap_registry(cohort, s.medications, run_ts).checkpoint()
    qs = summary.quality_summary(reg, as_of, run_ts)
    version = publish_tables(spark, dest, {"patient_cohort": cohort, "gap_registry": reg, "quality_summary": qs})
    back = {n: spark.read.parquet(f"{version}/{n}") for n in ("patient_cohort", "gap_registry", "quality_summary")}
    tests = _written(data_test_counts(s, back["gap_registry"], MART_TESTS), f"{version}/data_tests")
    return MartBuild(version, back["gap_registry"], back["patient_cohort"], back["quality_summary"], tests)


def build_hf_registry_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_hf_registry_marts(spark, folder).gap_registry


def materialize_layers(spark: SparkSession, folder: str, dest: str | None = None, as_of: dt.date = AS_OF,
                       run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Publish staging and intermediate results as temp views and the marts as stored tables.

    Returns ``(object_name, kind, row_count)``; view counts are one aggregate over each view and table
    counts come from the written tables.
    """
    s = Staged(spark, folder, as_of)
    views = {
        "stg_patients": s.patients, "stg_conditions": s.conditions, "stg_medications": s.medications,
        "stg_encounters": s.encounters, "stg_observations": s.observations,
        "int_patient_conditions": s.patient_conditions, "int_active_medications": s.medication_recency,
        "int_encounter_summary": s.encounter_summary,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    build = build_hf_registry_marts(spark, folder, dest, as_of, run_ts)
    tables = {"mart_patient_cohort": build.patient_cohort, "mart_gap_registry": build.gap_registry,
              "mart_quality_summary": build.quality_summary}
    rows = None
    for kind, objs in (("view", {n: spark.table(n) for n in views}), ("table", tables)):
        for name, df in objs.items():
            c = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "row_count")
            rows = c if rows is None else rows.unionByName(c)
    return rows


#: What keeps a measure from running; other findings of the spec validation concern settings this job does not need.
BLOCKING = {"missing_spec", "no_condition", "no_diagnosis_codes", "no_interventions"}


@dataclass
class MeasureRun:
    registry: DataFrame
    summary: DataFrame
    csv_path: str


def run_measure_gap_analysis(spark: SparkSession, folder: str, out_dir: str | None = None,
                             measure_name: str = HF_MEASURE, as_of: dt.date = AS_OF,
                             run_ts: dt.datetime = RUN_TS) -> MeasureRun:
    """Validate one spec, build its lab-aware registry, export it as a dated CSV and summarize it.

    Only the one spec row is read before validation, so an invalid spec fails before any patient data
    is touched. The summary is written as a table in a new folder under ``run_summary`` beside the CSV.
    """
    checkpoint_root(spark)
    s = Staged(spark, folder, as_of)
    problems = [p for p in spec_problems(s.specs, measure_name) if p in BLOCKING]
    if problems:
        raise SpecError(f"measure {measure_name!r} cannot run: {', '.join(problems)}")
    spec = one_measure(s.specs, measure_name)
    condition = spec.select("condition_name").first()["condition_name"]
    reg = registry.measure_registry_labs(s.specs, s.patients, s.conditions, s.medications, s.observations,
                                         measure_name, as_of, run_ts, small=s.codes_small).checkpoint()
    out_dir = _out(spark, out_dir, "measure_exports")
    path = files.write_single_csv(reg, os.path.join(out_dir, files.dated_export_name(condition, as_of)))
    totals = _written(summary.run_summary(reg, spec), f"{out_dir}/run_summary/{new_version()}")
    return MeasureRun(reg, totals, path)


def run_measure_gap_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_measure_gap_analysis(spark, folder).registry


@dataclass
class DashboardRefresh:
    version: str
    runner_registry: DataFrame
    measure_summary: DataFrame
    csv_paths: list[str]


def refresh_dashboard_tables(spark: SparkSession, folder: str, dest: str | None = None, as_of: dt.date = AS_OF,
                             run_ts: dt.datetime = RUN_TS) -> DashboardRefresh:
    """Publish the five lenient views, then write the runner registry and measure summary as tables and
    headered CSV files for the dashboard."""
    checkpoint_root(spark)
    s = Staged(spark, folder, as_of)
    for name, df in s.lenient.items():
        df.createOrReplaceTempView(name)
    lenient_views = {n: spark.table(n) for n in s.lenient}
    runner = registry.runner_registry(lenient_views, as_of, run_ts).checkpoint()
    msum = summary.measure_summary(runner)
    dest = _out(spark, dest, "dashboard")
    version = publish_tables(spark, dest, {"runner_registry": runner, "measure_summary": msum})
    back_runner = spark.read.parquet(f"{version}/runner_registry").orderBy(
        F.col("has_care_gap").desc(), F.col("patient_id").asc_nulls_last())
    back_summary = spark.read.parquet(f"{version}/measure_summary")
    paths = [files.write_single_csv(back_runner, f"{version}/runner_registry.csv"),
             files.write_single_csv(back_summary, f"{version}/measure_summary.csv")]
    return DashboardRefresh(version, back_runner, back_summary, paths)


def refresh_dashboard_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_dashboard_tables(spark, folder).runner_registry


def export_csv(spark: SparkSession, folder: str, out_dir: str | None = None, as_of: dt.date = AS_OF,
               run_ts: dt.datetime = RUN_TS, single_file: bool = True) -> DataFrame:
    """Write the flagship registry as ``heart_failure_gaps_<YYYYMMDD>.csv`` and read it back as text.

    One file suits a spreadsheet; for a large registry turn ``single_file`` off to get a folder of parts written in parallel.
    """
    s = Staged(spark, folder, as_of)
    reg = registry.gap_registry(hf_cohort(s, run_ts), s.medications, run_ts)
    out_dir = _out(spark, out_dir, "exports")
    write = files.write_single_csv if single_file else files.write_csv_parts
    path = write(reg, os.path.join(out_dir, files.dated_export_name("heart_failure", as_of)))
    return files.read_csv_as_text(spark, path)


def export_audit_csv(spark: SparkSession, folder: str, out_dir: str | None = None, single_file: bool = True) -> DataFrame:
    """Flatten the audit log (in log order) into one headered CSV, or into a folder of parts without ``single_file``; returns the
    flattened rows in order."""
    checkpoint_root(spark)
    lines = Staged(spark, folder).raw.audit_lines
    flat = abstraction.flatten_audit(abstraction.read_audit(lines).orderBy("log_file", "line_no")).checkpoint()
    out_dir = _out(spark, out_dir, "audit_exports")
    write = files.write_single_csv if single_file else files.write_csv_parts
    write(flat, os.path.join(out_dir, "audit_log_export.csv"), timestamp_format="yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return flat


def run_quality_checks(spark: SparkSession, folder: str, fail: bool = False, report_dir: str | None = None) -> DataFrame:
    """All 16 data tests with their violation counts.

    Every test runs. The counts and the run's status are then written to the tables ``data_tests`` and ``run_status`` in a
    new folder under ``report_dir``; the status is ``failed`` when any test found violations, and names those tests. With
    ``fail`` the job also ends with ``DataTestFailure`` then.
    """
    report_dir = f"{_out(spark, report_dir, 'quality_reports').rstrip('/')}/{new_version()}"
    s = Staged(spark, folder)
    report = _written(data_test_counts(s, registry.gap_registry(hf_cohort(s), s.medications, RUN_TS)), f"{report_dir}/data_tests")
    failed = F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("test_name"))))  # at most one name per test
    status = _written(report.agg(failed.alias("failed_tests")).select(
        F.when(F.size("failed_tests") > 0, "failed").otherwise("passed").alias("status"), "failed_tests"), f"{report_dir}/run_status")
    if fail:
        outcome = status.first()
        if outcome["status"] == "failed":
            raise DataTestFailure("data tests failed: " + ", ".join(outcome["failed_tests"]))
    return report


def run_quality_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_quality_checks(spark, folder, fail=False)


def snapshot_history(s: Staged, dates=SNAPSHOT_DATES, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The flagship registry at every date, computed in one pass (see ``operators.history``)."""
    return gap_registry_at_dates(s.patients, s.conditions, s.medications, s.encounters, list(dates), run_ts)


def gap_registry_history(spark: SparkSession, folder: str, dates=SNAPSHOT_DATES, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The registry at each distinct date of a list, ``as_of_date`` first, for history tables that are rebuilt as a whole."""
    return snapshot_history(Staged(spark, folder), dates, run_ts)


def read_snapshots(spark: SparkSession, history_dir: str) -> DataFrame:
    """The patients of every stored snapshot, ``as_of_date`` first."""
    stored = spark.read.parquet(history_dir).filter(F.col("patient_id").isNotNull())
    return stored.select("as_of_date", *[c for c in stored.columns if c != "as_of_date"])


def snapshot_gap_registry(spark: SparkSession, folder: str, history_dir: str | None = None,
                          dates=SNAPSHOT_DATES, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Upsert the registry at each date into a history table partitioned by ``as_of_date``.

    One job writes every date with dynamic partition overwrite: the dates written replace their own
    partitions as a whole at commit, other dates stay untouched, and a rerun or a restart after a stop
    leaves exactly one complete snapshot per date. Each date also gets one row without a patient, so that
    a date that has no patients any more is replaced too; ``read_snapshots`` leaves those rows out.
    """
    history_dir = _out(spark, history_dir, "gap_registry_history")
    hist = snapshot_history(Staged(spark, folder), dates, run_ts)
    taken = spark.createDataFrame([(d,) for d in sorted(set(dates))], "as_of_date date")
    (hist.unionByName(taken, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of_date").parquet(history_dir))
    return read_snapshots(spark, history_dir)


def gap_trend(spark: SparkSession, folder: str, dates=SNAPSHOT_DATES, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return reports.gap_trend(snapshot_history(Staged(spark, folder), dates, run_ts), dates)


def append_audit_batches(spark: SparkSession, folder: str, log_dir: str | None = None,
                         run_id: str = RUN_ID) -> DataFrame:
    """Append the audit events of all model replies to a fresh log in two batches and read it back.

    The batches split at an approximate median reply id (a bounded-memory sketch); any split gives the
    same log content because appends never touch earlier lines.
    """
    checkpoint_root(spark)
    raw = Staged(spark, folder).raw
    replies = raw.model_replies
    events = abstraction.audit_entries(abstraction.parse_abstractions(replies), replies, raw.clinical_notes,
                                       run_id).checkpoint()
    log_dir = _out(spark, log_dir, "audit_log")
    median = events.agg(F.percentile_approx("reply_id", 0.5, 10000).alias("m")).first()["m"]
    for part in (events.filter(F.col("reply_id") < median), events.filter(F.col("reply_id") >= median)):
        files.append_audit(abstraction.audit_event_struct(part), log_dir)
    back = abstraction.read_audit(files.audit_log_lines(spark, log_dir))
    return back.drop("log_file", "line_no")
