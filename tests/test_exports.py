"""Exported files: exactly one headered CSV per export, values that read back as written."""

from __future__ import annotations

import csv
import os

import pytest

from caregap.plans import jobs
from caregap.sources import files
from caregap.sources.published import read_published


def _read(path):
    with open(path, encoding="utf-8", newline="") as f:
        return list(csv.reader(f))


def test_registry_export_is_one_dated_file(spark, sf001, tmp_path):
    back = jobs.export_csv(spark, sf001, str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == ["heart_failure_gaps_20260701.csv"]
    rows = _read(tmp_path / "heart_failure_gaps_20260701.csv")
    header, body = rows[0], rows[1:]
    assert header == back.columns and len(body) == back.count()
    col = {name: i for i, name in enumerate(header)}
    assert {r[col["has_care_gap"]] for r in body} <= {"true", "false"}
    assert all(r[col["gap_identified_at"]] == "2026-07-01T06:00:00Z" for r in body)
    assert all(r[col["total_cost"]] == "" or r[col["total_cost"]].split(".")[1].__len__() == 2 for r in body)


def test_audit_export_round_trips_awkward_text(spark, sf01, tmp_path):
    flat = jobs.export_audit_csv(spark, sf01, str(tmp_path))
    rows = _read(tmp_path / "audit_log_export.csv")
    assert rows[0] == flat.columns
    want = [["" if v is None else str(v) for v in r] for r in flat.select(
        "audit_id", "patient_id", "evidence_quote", "active_medications", "abstractor_notes").collect()]
    idx = [rows[0].index(c) for c in ("audit_id", "patient_id", "evidence_quote", "active_medications",
                                      "abstractor_notes")]
    got = [[r[i] for i in idx] for r in rows[1:]]
    assert got == want


def test_dashboard_refresh_writes_tables_and_files(spark, sf001, tmp_path):
    refresh = jobs.refresh_dashboard_tables(spark, sf001, str(tmp_path / "dash"))
    for path in refresh.csv_paths:
        assert os.path.isfile(path.replace("file:", ""))
    runner = read_published(spark, str(tmp_path / "dash"), "runner_registry")
    assert runner.count() == refresh.runner_registry.count()
    rows = _read(refresh.csv_paths[0].replace("file:", ""))
    assert rows[0] == refresh.runner_registry.columns and len(rows) - 1 == runner.count()
    assert {r.name for r in spark.catalog.listTables() if r.isTemporary} >= {
        "lenient_patients", "lenient_conditions", "lenient_medications", "lenient_encounters",
        "lenient_observations"}


def test_stopped_export_leaves_the_earlier_file(spark, tmp_path, monkeypatch):
    class Stopping:
        """A file system on which joining the parts fails."""

        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def open(self, path):
            raise OSError("stopped")

    target, real = tmp_path / "export.csv", files._fs
    files.write_single_csv(spark.createDataFrame([(1, "a")], "n int, t string"), str(target))
    with monkeypatch.context() as m:
        m.setattr(files, "_fs", lambda *args: (Stopping(real(*args)[0]), real(*args)[1]))
        with pytest.raises(OSError, match="stopped"):
            files.write_single_csv(spark.createDataFrame([(2, "b")], "n int, t string"), str(target))
    assert target.read_text() == "n,t\n1,a\n"
    files.write_single_csv(spark.createDataFrame([(2, "b")], "n int, t string"), str(target))
    assert target.read_text() == "n,t\n2,b\n"
