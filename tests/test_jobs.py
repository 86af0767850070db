"""Jobs that write: reruns and restarts leave complete, non-doubled results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from caregap.plans import jobs
from caregap.sources.published import MARKER, latest_version, publish_tables, read_published


def test_snapshot_rerun_replaces_only_its_dates(spark, sf001, tmp_path):
    history = str(tmp_path / "history")
    dates = [dt.date(2026, 1, 1), dt.date(2026, 4, 1)]
    first = jobs.snapshot_gap_registry(spark, sf001, history, dates=dates)
    counts = {r.as_of_date: r["count"] for r in first.groupBy("as_of_date").count().collect()}
    jobs.snapshot_gap_registry(spark, sf001, history, dates=[dt.date(2026, 4, 1), dt.date(2026, 7, 1)])
    again = jobs.read_snapshots(spark, history)
    per_date = {r.as_of_date: r["count"] for r in again.groupBy("as_of_date").count().collect()}
    assert per_date[dt.date(2026, 1, 1)] == counts[dt.date(2026, 1, 1)]
    assert per_date[dt.date(2026, 4, 1)] == counts[dt.date(2026, 4, 1)]
    assert dt.date(2026, 7, 1) in per_date
    assert again.groupBy("as_of_date", "patient_id").count().filter("count > 1").count() == 0


def test_snapshot_of_a_date_that_lost_its_patients_becomes_empty(spark, sf001, tmp_path):
    history, dates = str(tmp_path / "history"), [dt.date(2026, 4, 1), dt.date(2026, 7, 1)]
    assert jobs.snapshot_gap_registry(spark, sf001, history, dates=dates).filter(F.col("as_of_date") == dates[1]).count() > 0
    # The same tables, but nobody has a diagnosis any more.
    corrected = tmp_path / "corrected"
    corrected.mkdir()
    for name in os.listdir(sf001):
        if name != "conditions.parquet":
            os.symlink(os.path.join(sf001, name), corrected / name)
    spark.read.parquet(f"{sf001}/conditions.parquet").limit(0).write.parquet(f"{corrected}/conditions.parquet")
    left = jobs.snapshot_gap_registry(spark, str(corrected), history, dates=dates[1:])
    assert [r.as_of_date for r in left.select("as_of_date").distinct().collect()] == dates[:1]


def test_published_version_is_visible_only_when_complete(spark, tmp_path):
    root = str(tmp_path / "marts")
    v1 = publish_tables(spark, root, {"t": spark.range(3)})
    assert latest_version(spark, root).endswith(os.path.basename(v1))
    # A build that stopped before its marker is never read.
    spark.range(10).write.parquet(os.path.join(root, "v99999999999999999999-unfinished", "t"))
    assert read_published(spark, root, "t").count() == 3
    v2 = publish_tables(spark, root, {"t": spark.range(5)})
    assert os.path.exists(os.path.join(v2.replace("file:", ""), MARKER))
    assert read_published(spark, root, "t").count() == 5


def test_mart_build_publishes_three_tables_and_reports_tests(spark, sf001, tmp_path):
    build = jobs.build_hf_registry_marts(spark, sf001, str(tmp_path / "marts"))
    assert build.gap_registry.count() == build.patient_cohort.filter("has_qualifying_encounter").count()
    assert build.quality_summary.count() == 1
    tests = {r.test_name: r.violations for r in build.data_tests.collect()}
    assert set(tests) == {"unique_encounters_id", "assert_no_duplicate_patients", "assert_valid_icd10_codes",
                          "assert_gap_flag_logic"}
    stored = {r.test_name: r.violations for r in spark.read.parquet(f"{build.version}/data_tests").collect()}
    assert stored == tests
    assert tests["assert_gap_flag_logic"] == 0 and tests["assert_no_duplicate_patients"] == 0


def test_measure_run_rejects_a_bad_spec_and_names_the_export(spark, sf001, tmp_path):
    try:
        jobs.run_measure_gap_analysis(spark, sf001, str(tmp_path), measure_name="NO_SUCH_MEASURE")
        raise AssertionError("a missing spec must fail")
    except jobs.SpecError as e:
        assert "missing_spec" in str(e)
    run = jobs.run_measure_gap_analysis(spark, sf001, str(tmp_path))
    assert os.path.basename(run.csv_path) == "heart_failure_gaps_20260701.csv"
    with open(run.csv_path, encoding="utf-8") as f:
        header = f.readline().strip().split(",")
    assert header == run.registry.columns
    s = run.summary.first()
    assert spark.read.parquet(f"{tmp_path}/run_summary/*").collect() == [s]
    assert s.total == run.registry.count() and s.adherence_pct == round(100 - s.gap_rate_pct, 1)


def test_quality_run_fails_when_a_test_fails(spark, sf001, tmp_path):
    report = jobs.run_quality_checks(spark, sf001, report_dir=str(tmp_path))
    assert report.count() == 16
    failing = report.filter(~F.col("passed")).count()
    status = spark.read.parquet(f"{tmp_path}/*/run_status").first()
    assert (status.status, len(status.failed_tests)) == ("failed" if failing else "passed", failing)
    try:
        jobs.run_quality_checks(spark, sf001, fail=True)
        assert failing == 0
    except jobs.DataTestFailure:
        assert failing > 0
