"""Continuity of therapy, organizations, the outreach list and quarantined rows on hand-written rows, all made up."""

from __future__ import annotations

import datetime as dt

from caregap.operators import continuity, outreach, quarantine
from caregap.operators.staging import stage_encounters, stage_patients
from caregap.sources.tables import RAW_COLUMNS, SCHEMAS

AS_OF = dt.date(2026, 7, 1)


def raw(spark, table, rows):
    """Raw rows from dictionaries; columns not named are NULL."""
    columns = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[table])


def test_covered_days(spark):
    specs = spark.createDataFrame([("M", "m", "M", ["I50.9"], [("bb", "", ["b1", "b2"], []), ("ace", "", [], [])], [], 10, False, 0)],
                                  SCHEMAS["measure_specs"])  # the window is 22 June to 1 July
    people = {
        # prescriptions as (code, start, end), then days covered, longest break and whether 1 July is covered
        "always": ([("b1", "2020-01-01", None)], 10, 0, True), "none": ([("zz", "2026-06-01", None)], 0, 10, False),
        "ends_today": ([("b1", "2026-06-01", "2026-07-01")], 9, 1, False), "too_old": ([("b1", "2026-01-01", "2026-06-22")], 0, 10, False),
        "overlap": ([("b1", "2026-06-23", "2026-06-26"), ("b2", "2026-06-24", "2026-06-25"), ("b1", "2026-06-25", "2026-06-28"),
                     ("b1", "2026-06-23", "2026-06-26"), ("b1", "2026-07-01", None)], 6, 3, True),
        "backwards": ([("b1", "2026-06-25", "2026-06-25"), ("b1", "2026-06-26", "2026-06-20"), ("b1", None, None)], 0, 10, False),
        "future": ([("b1", "2026-07-02", None)], 0, 10, False)}
    days = {x: x and dt.date.fromisoformat(x) for rows, *_ in people.values() for _, *ends in rows for x in ends}
    meds = spark.createDataFrame([(p, c, days[s], days[e]) for p, (rows, *_) in people.items() for c, s, e in rows],
                                 "patient_id string, rxnorm_code string, med_start_date date, med_end_date date")
    cond = spark.createDataFrame([(p, "I509", True) for p in people], "patient_id string, icd10_code string, is_active boolean")
    got = {(r.patient_id, r.class_name): tuple(r)[3:] for r in continuity.therapy_continuity(specs, cond, meds, AS_OF).collect()}
    assert got == {(p, "bb"): (n, n * 10.0, pause, now) for p, (_, n, pause, now) in people.items()} | {
        (p, "ace"): (0, 0.0, 10, False) for p in people}


def test_organization_of_a_patient(spark):
    visits = [("more_days", "B", "2026-01-01"), ("more_days", "B", "2026-01-02"), ("more_days", "A", "2026-06-01"),
              ("one_day", "A", "2026-01-01"), ("one_day", "A", "2026-01-01"), ("one_day", "B", "2026-02-01"),  # repeats are one day
              ("tie", "B", "2026-02-01"), ("tie", "A", "2026-02-01"), ("old", "A", "2025-06-30"), ("edge", "A", "2025-07-01"),
              ("ahead", "A", "2026-07-02"), ("unnamed", "N/A", "2026-02-01")]
    encounters = raw(spark, "encounters", [dict(id=str(i), patient=p, organization=o, start=f"{d}T10:00:00Z")
                                           for i, (p, o, d) in enumerate(visits)])
    organizations = outreach.patient_organizations(stage_encounters(encounters, exported=("organization",)), AS_OF)
    assert {tuple(r) for r in organizations.collect()} == {("more_days", "B"), ("one_day", "B"), ("tie", "A"), ("edge", "A")}
    registry = spark.createDataFrame([("tie", "M", True), ("edge", "M", False), ("old", "M", True)],
                                     "patient_id string, quality_measure string, has_gap boolean")
    assert {tuple(r) for r in outreach.organization_scorecards(registry, organizations).collect()} == {
        ("M", "A", 2, 1, 50.0), ("M", None, 1, 1, 100.0)}


def test_worklist(spark):
    patients = raw(spark, "patients", [
        dict(id="two", birthdate="1950-01-01", first=" Ann ", last="NA", address="Old St", city="X"),
        dict(id="two", birthdate="1950-01-02", first=" Ann ", last="NA", address="New St", city="Y"),
        dict(id="dead", birthdate="1950-01-01"), dict(id="dead", deathdate=" 2026-07-01 "),
        dict(id="dies_later", deathdate="2026-07-02"), dict(id="odd_date", deathdate="2026-02-30"), dict(id="fine")])
    registry = spark.createDataFrame(
        [("two", "B", True, "r"), ("two", "A", True, "r"), ("two", "C", False, "ok"), ("dead", "A", True, "r"), ("fine", "A", False, "ok"),
         ("dies_later", "A", True, "r"), ("odd_date", "A", True, "r"), ("unknown", "A", True, "r")],
        "patient_id string, quality_measure string, has_gap boolean, gap_reason string")
    organizations = spark.createDataFrame([("two", "O")], "patient_id string, organization string")
    rows = outreach.outreach_worklist(registry, stage_patients(patients, AS_OF, contact=True), outreach.deceased(patients, AS_OF), organizations)
    got = {r.patient_id: tuple(r)[1:] for r in rows.collect()}
    assert set(got) == {"two", "dies_later", "odd_date"}
    assert got["two"] == (" Ann ", None, "New St", "Y", None, None, "O", 2, ["A", "B"], ["r", "r"])


def test_quarantine(spark, tmp_path):
    tables = {"patients": raw(spark, "patients", [dict(id="a", birthdate="2020-02-30", first="x"), dict(id="NA", birthdate="2020-02-30"),
                                                  dict(id="b", birthdate="N/A"), dict(id="c", birthdate=" 2020-02-29 ")]),
              "observations": raw(spark, "observations", [
                  dict(patient="a", code="c", value=">9", type=" Numeric"), dict(patient="a", code="c", value=">9", type="text"),
                  dict(patient="a", code="c", value="7.25", type="numeric", date="2020-01-01")])}
    got = {tuple(r) for r in quarantine.quarantine_raw_rows(tables, str(tmp_path)).collect()}
    assert got == {("patients", "birthdate", "unreadable", "2020-02-30", 2), ("patients", "id", "missing", None, 1),
                   ("observations", "value", "unreadable", ">9", 1)}
    kept = spark.read.parquet(str(tmp_path / "patients")).orderBy("id").collect()
    assert [(r.id, r.first, len(r.problems)) for r in kept] == [("NA", None, 2), ("a", "x", 1)]
    assert quarantine.quarantine_raw_rows({"patients": tables["patients"].filter("id = 'c'")}, str(tmp_path)).count() == 0
