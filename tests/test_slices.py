"""Dashboard and audit filters: each given filter narrows the rows; NULL values fail equality filters."""

from __future__ import annotations

import datetime as dt

from caregap.operators import abstraction, reports


def _registry(spark):
    # Made-up registry rows, including NULL age and NULL gender.
    rows = [("a", "F", "WHITE", 40, "Ohio", True), ("b", "M", "ASIAN", 70, "Ohio", False),
            ("c", None, "WHITE", 55, "Utah", True), ("d", "F", None, None, "Utah", False),
            ("e", " F", "WHITE", 90, None, True)]
    return spark.createDataFrame(rows, "patient_id string, gender string, race string, age int, state string, "
                                       "has_care_gap boolean")


def ids(df):
    return sorted(r.patient_id for r in df.collect())


def test_slice_registry_filters(spark):
    reg = _registry(spark)
    assert ids(reports.slice_registry(reg)) == ["a", "b", "c", "e"]
    assert ids(reports.slice_registry(reg, gender="F")) == ["a"]
    assert ids(reports.slice_registry(reg, state="Utah")) == ["c"]
    assert ids(reports.slice_registry(reg, age_range=(50, 90), status="gap_only")) == ["c", "e"]
    assert ids(reports.slice_registry(reg, status="treated_only")) == ["b"]
    assert ids(reports.slice_registry(reg, race="WHITE", age_range=(0, 60))) == ["a", "c"]


def test_slice_audit_filters(spark):
    flat = spark.createDataFrame(
        [("p1", "heart_failure", True, 0.9, "q", dt.datetime(2026, 5, 1, 23, 0)),
         ("p2", "heart_failure", False, 0.5, "q", dt.datetime(2026, 5, 2, 1, 0)),
         ("p3", "diabetes_type2", None, None, "", dt.datetime(2026, 5, 3))],
        "patient_id string, condition string, has_care_gap boolean, confidence_score double, "
        "evidence_quote string, abstracted_at timestamp")
    assert ids(abstraction.slice_audit(flat)) == ["p1", "p2", "p3"]
    assert ids(abstraction.slice_audit(flat, condition="heart_failure", min_confidence=0.6)) == ["p1"]
    assert ids(abstraction.slice_audit(flat, date_from=dt.date(2026, 5, 2), date_to=dt.date(2026, 5, 2))) == ["p2"]
    assert ids(abstraction.slice_audit(flat, has_gap=False)) == ["p2"]
    assert ids(abstraction.slice_audit(flat, min_confidence=0.0)) == ["p1", "p2"]
