"""Hand-built patients that separate the five gap definitions and the lab-aware registry.

All rows are made up for the test. as_of is 2026-07-01: 365 days back and one calendar year back are
both 2025-07-01. Unless a case says otherwise a patient exists, has an open I50.9, was seen 30 days ago,
and any drug named started 30 days ago and is ongoing. BB is 866511 (beta-blocker), ACE is 29046.
"""

from __future__ import annotations

import os
import shutil

import pytest

from caregap.plans import registries
from conftest import write_raw

PATIENT_COLS = ["id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first", "last", "suffix",
                "maiden", "marital", "race", "ethnicity", "gender", "birthplace", "address", "city", "state",
                "county", "fips", "zip", "lat", "lon", "healthcare_expenses", "healthcare_coverage", "income"]
ENC_COLS = ["id", "start", "stop", "patient", "organization", "provider", "payer", "encounterclass", "code",
            "description", "base_encounter_cost", "total_claim_cost", "payer_coverage", "reasoncode",
            "reasondescription"]
COND_COLS = ["start", "stop", "patient", "encounter", "code", "description"]
MED_COLS = ["start", "stop", "patient", "payer", "encounter", "code", "description", "base_cost", "payer_coverage",
            "dispenses", "totalcost", "reasoncode", "reasondescription"]
OBS_COLS = ["date", "patient", "encounter", "category", "code", "description", "value", "units", "type"]

RECENT = "2026-06-01"
CASES = {
    # name: (in patients, conditions [(start, stop, code)], drugs [(start, stop, code)], visit dates)
    "c01_both": (True, [("2020-01-01", "", "I50.9")], [(RECENT, "", "866511"), (RECENT, "", "29046")], [RECENT]),
    "c02_none": (True, [("2020-01-01", "", "I50.9")], [], [RECENT]),
    "c03_bb_only": (True, [("2020-01-01", "", "I50.9")], [(RECENT, "", "866511")], [RECENT]),
    "c04_stopped": (True, [("2020-01-01", "", "I50.9")],
                    [(RECENT, "2026-06-30", "866511"), (RECENT, "2026-06-30", "29046")], [RECENT]),
    "c05_365_days": (True, [("2020-01-01", "", "I50.9")],
                     [("2025-07-01", "", "866511"), ("2025-07-01", "", "29046")], [RECENT]),
    "c06_366_days": (True, [("2020-01-01", "", "I50.9")],
                     [("2025-06-30", "", "866511"), ("2025-06-30", "", "29046")], [RECENT]),
    "c07_valsartan": (True, [("2020-01-01", "", "I50.9")], [(RECENT, "", "49276")], [RECENT]),
    "c08_no_visit": (True, [("2020-01-01", "", "I50.9")], [], []),
    "c09_old_visit": (True, [("2020-01-01", "", "I50.9")], [], ["2025-06-30"]),
    "c10_newer_resolved": (True, [("2020-01-01", "", "I50.9"), ("2021-01-01", "2022-01-01", "I50.9")], [], [RECENT]),
    "c11_stops_later": (True, [("2020-01-01", "2026-08-01", "I50.9")], [], [RECENT]),
    "c12_orphan": (False, [("2020-01-01", "", "I50.9")], [(RECENT, "", "866511"), (RECENT, "", "29046")], [RECENT]),
    "c13_other_code": (True, [("2020-01-01", "", "I50.22")], [], [RECENT]),
}
# Expected verdicts: True = gap, False = no gap, None = no row.
EXPECTED = {
    #                     mart   config macro runner active
    "c01_both":           (False, False, False, False, False),
    "c02_none":           (True, True, True, True, True),
    "c03_bb_only":        (True, False, False, True, False),
    "c04_stopped":        (False, False, False, False, True),
    "c05_365_days":       (False, False, False, False, False),
    "c06_366_days":       (True, True, True, True, True),
    "c07_valsartan":      (True, True, True, True, True),
    "c08_no_visit":       (None, True, True, True, True),
    "c09_old_visit":      (None, True, True, True, True),
    "c10_newer_resolved": (None, True, True, True, True),
    "c11_stops_later":    (True, True, True, None, True),
    "c12_orphan":         (None, False, True, False, False),
    "c13_other_code":     (None, None, None, None, None),
}


def _patient(pid):
    row = {c: None for c in PATIENT_COLS}
    row.update(id=pid, birthdate="1950-12-31", first="Ann", last="Lee", race="white", ethnicity="nonhispanic",
               gender="F", address="1 Main St", city="Town", state="Ohio", zip="44000")
    return tuple(row[c] for c in PATIENT_COLS)


@pytest.fixture(scope="module")
def edge_folder(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    patients, encs, conds, meds, obs = [], [], [], [], []
    for pid, (known, conditions, drugs, visits) in CASES.items():
        if known:
            patients.append(_patient(pid))
        for i, v in enumerate(visits):
            encs.append((f"{pid}-e{i}", f"{v}T10:00:00Z", f"{v}T11:00:00Z", pid, None, None, "payer", "outpatient",
                         "185349003", "visit", "100.00", "150.00", "50.00", None, None))
        for start, stop, code in conditions:
            conds.append((start, stop, pid, None, code, "Heart failure"))
        for start, stop, code in drugs:
            meds.append((start, stop, pid, None, None, code, "drug", "1", "0", "1", "1", None, None))
    # Diabetes patients for the lab-aware registry (statin 301542, HbA1c 4548-4, target less_than 8.0).
    diabetes = {
        "d1_statin_ok": (True, ["7.9"]), "d2_statin_at_threshold": (True, ["8.0"]),
        "d3_statin_high_then_low": (True, ["9.0", "7.0"]), "d4_statin_unreadable": (True, [">9"]),
        "d5_no_statin_high": (False, ["9.0"]), "d6_no_statin_low": (False, ["7.0"]),
    }
    for pid, (statin, values) in diabetes.items():
        patients.append(_patient(pid))
        conds.append(("2020-01-01", "", pid, None, "E11.9", "Diabetes"))
        if statin:
            meds.append((RECENT, "", pid, None, None, "301542", "statin", "1", "0", "1", "1", None, None))
        for i, v in enumerate(values):
            obs.append((f"2026-0{3 + i}-01", pid, None, "laboratory", "4548-4", "HbA1c", v, "%", "numeric"))
    write_raw(spark, folder, "patients", PATIENT_COLS, patients)
    write_raw(spark, folder, "encounters", ENC_COLS, encs)
    write_raw(spark, folder, "conditions", COND_COLS, conds)
    write_raw(spark, folder, "medications", MED_COLS, meds)
    write_raw(spark, folder, "observations", OBS_COLS, obs)
    shutil.copytree(os.path.join(sf001, "measure_specs.parquet"), os.path.join(folder, "measure_specs.parquet")) \
        if os.path.isdir(os.path.join(sf001, "measure_specs.parquet")) else \
        shutil.copy(os.path.join(sf001, "measure_specs.parquet"), os.path.join(folder, "measure_specs.parquet"))
    return folder


def _verdicts(df, col):
    return {r["patient_id"]: r[col] for r in df.collect()}


def test_five_definitions(spark, edge_folder):
    results = [
        _verdicts(registries.gap_registry(spark, edge_folder), "has_care_gap"),
        _verdicts(registries.measure_registry(spark, edge_folder), "has_gap"),
        _verdicts(registries.detect_gaps(spark, edge_folder), "has_gap"),
        _verdicts(registries.runner_registry(spark, edge_folder), "has_care_gap"),
        _verdicts(registries.active_therapy_registry(spark, edge_folder), "has_care_gap"),
    ]
    for pid, expected in EXPECTED.items():
        got = tuple(r.get(pid) for r in results)
        assert got == expected, f"{pid}: got {got}, expected {expected}"


def test_comparison_lines_up_with_registries(spark, edge_folder):
    rows = {r["patient_id"]: r for r in registries.gap_definition_comparison(spark, edge_folder).collect()}
    assert "c13_other_code" not in rows
    for pid, expected in EXPECTED.items():
        if all(v is None for v in expected):
            continue
        r = rows[pid]
        assert (r["mart_gap"], r["config_gap"], r["macro_gap"], r["runner_gap"], r["active_gap"]) == expected
        assert r["n_definitions"] == sum(v is not None for v in expected)
        assert r["disagree"] == (0 < sum(bool(v) for v in expected) < r["n_definitions"])


def test_mart_reasons_and_valsartan(spark, edge_folder):
    reg = {r["patient_id"]: r for r in registries.gap_registry(spark, edge_folder).collect()}
    assert reg["c07_valsartan"]["on_ace_arb"] and not reg["c07_valsartan"]["on_beta_blocker"]
    assert reg["c07_valsartan"]["gap_reason"] == "Missing beta-blocker"
    assert reg["c03_bb_only"]["gap_reason"] == "Missing ACE inhibitor or ARB"
    assert reg["c02_none"]["gap_reason"] == "Missing both beta-blocker and ACE/ARB"
    assert reg["c01_both"]["gap_reason"] == "On complete GDMT"
    runner = {r["patient_id"]: r for r in registries.runner_registry(spark, edge_folder).collect()}
    assert runner["c08_no_visit"]["has_qualifying_encounter"] is False
    assert runner["c09_old_visit"]["has_qualifying_encounter"] is False
    assert runner["c01_both"]["has_qualifying_encounter"] is True


def test_lab_aware_registry(spark, edge_folder):
    reg = {r["patient_id"]: (r["is_treated"], r["has_gap"], r["gap_reason"])
           for r in registries.measure_registry_labs(spark, edge_folder).collect()}
    assert reg["d1_statin_ok"] == (True, False, "Receiving appropriate therapy")
    assert reg["d2_statin_at_threshold"] == (True, True, "Out-of-range lab value")
    assert reg["d3_statin_high_then_low"] == (True, True, "Out-of-range lab value")
    assert reg["d4_statin_unreadable"] == (True, False, "Receiving appropriate therapy")
    assert reg["d5_no_statin_high"] == (False, True, "Missing medication + out-of-range lab value")
    assert reg["d6_no_statin_low"] == (False, True, "Not on guideline-directed therapy")
    latest = {r["patient_id"]: r["is_failing"] for r in registries.latest_lab_status(spark, edge_folder).collect()}
    assert latest["d3_statin_high_then_low"] is False
    assert latest["d2_statin_at_threshold"] is True
    assert "d4_statin_unreadable" not in latest
