"""Declared results, episodes, trends, the filter cube and note reconciliation on hand-written rows.

All patients, definitions and log events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caregap.operators import declared, episodes, reconcile, reports, trend
from caregap.operators.registry import all_measures_registry
from caregap.operators.staging import stage_conditions, stage_medications
from caregap.plans import outcomes
from caregap.plans.defaults import  Staged
from caregap.sources.tables import SCHEMAS

AS_OF = dt.date(2026, 7, 1)
DAY = dt.date.fromisoformat
CONDITIONS = "patient_id string, icd10_code string, condition_end_date date, is_active boolean"
MEDICATIONS = "patient_id string, rxnorm_code string, med_start_date date, days_since_start int"
OBSERVATIONS = "patient_id string, loinc_code string, observation_date date, observation_value_numeric decimal(10,4)"


def spec(name, codes, drugs, targets=(), visits=None, names=()):
    return (name, name.lower(), name, list(codes), [(c, c, [rx], list(names)) for c, rx in drugs.items()],
            [(f"{code} {limit}", "", code, float(limit), way) for code, limit, way in targets], 365, visits is not None, visits or 0)


@pytest.fixture(scope="module")
def specs(spark):
    return spark.createDataFrame([
        spec("SUGAR", ["E11.9"], {"statin": "s1"}, [("a1c", 8, "less_than"), ("a1c", 4, "greater_than"), ("bp", 140, "less_than")]),
        spec("HEART", ["I50.9"], {"bb": "b1", "ace": "a1"}, visits=2),
        spec("NOBODY", ["Z99"], {"x": "x1"}),
    ], SCHEMAS["measure_specs"])


def conditions(spark, rows):
    return spark.createDataFrame([(p, c, e and DAY(e), e is None or DAY(e) > AS_OF) for p, c, e in rows], CONDITIONS)


def medications(spark, rows):
    return spark.createDataFrame([(p, c, DAY(s), (AS_OF - DAY(s)).days) for p, c, s in rows], MEDICATIONS)


def readings(spark, rows):
    return (spark.createDataFrame([(p, c, DAY(d), v) for p, c, d, v in rows], OBSERVATIONS.replace("decimal(10,4)", "double"))
            .withColumn("observation_value_numeric", F.col("observation_value_numeric").cast("decimal(10,4)")))


def test_declared_lab_status_tests_every_target(spark, specs):
    cond = conditions(spark, [(p, "E119", None) for p in ("ok", "low", "late", "tie", "half", "none", "untreated")])
    meds = medications(spark, [(p, "s1", "2026-06-01") for p in ("ok", "low", "late", "tie", "half", "none")])
    obs = readings(spark, [
        ("ok", "a1c", "2026-01-01", 9.0), ("ok", "a1c", "2026-02-01", 6.0), ("ok", "bp", "2026-01-01", 120.0),
        ("low", "a1c", "2026-02-01", 3.0), ("low", "bp", "2026-01-01", 120.0),  # fails the lower limit of the same test
        ("late", "a1c", "2026-02-01", 6.0), ("late", "bp", "2025-06-30", 120.0),  # before the lookback
        ("tie", "a1c", "2026-02-01", 6.0), ("tie", "a1c", "2026-02-01", 8.0), ("tie", "bp", "2026-01-01", 120.0),
        ("half", "bp", "2026-01-01", 150.0), ("untreated", "a1c", "2026-02-01", 6.0), ("untreated", "bp", "2026-01-01", 120.0)])
    visits = spark.createDataFrame([], "patient_id string, encounter_date date")
    got = declared.declared_measure_results(specs, cond, meds, obs, visits, AS_OF)
    assert {r.patient_id: tuple(r)[2:] for r in got.collect()} == {
        #             therapy  lab status     numerator  gap
        "ok":        (True, "controlled", True, False),
        "low":       (True, "uncontrolled", False, True),
        "late":      (True, "not_measured", False, False),
        "tie":       (True, "uncontrolled", False, True),
        "half":      (True, "uncontrolled", False, True),  # one bad reading decides, although the other test is missing
        "none":      (True, "not_measured", False, False),
        "untreated": (False, "controlled", False, True),
    }


def test_declared_results_need_the_visits_the_measure_asks_for(spark, specs):
    cond = conditions(spark, [(p, "I509", None) for p in ("two", "same_day", "one", "old", "ahead")] + [("gone", "I509", "2026-07-01")])
    visits = spark.createDataFrame([(p, DAY(d)) for p, d in [
        ("two", "2025-07-01"), ("two", "2026-07-01"), ("same_day", "2026-01-01"), ("same_day", "2026-01-01"), ("one", "2026-01-01"),
        ("old", "2025-06-30"), ("old", "2026-01-01"), ("ahead", "2026-07-02"), ("ahead", "2026-01-01"), ("gone", "2026-01-01"),
        ("gone", "2026-01-02")]], "patient_id string, encounter_date date")
    got = declared.declared_measure_results(specs, cond, medications(spark, [("two", "a1", "2026-01-01")]), readings(spark, []),
                                            visits, AS_OF)
    assert {tuple(r) for r in got.collect()} == {("HEART", "two", True, "not_required", True, False),
                                                 ("HEART", "same_day", False, "not_required", False, True)}
    rates = {r.measure_name: tuple(r)[1:] for r in declared.declared_measure_rates(got, specs).collect()}
    assert rates == {"HEART": (2, 1, 1, 50.0), "SUGAR": (0, 0, 0, None), "NOBODY": (0, 0, 0, None)}


def test_episodes(spark):
    days = [dt.date(2026, m, 1) for m in range(1, 7)]
    # Month by month: a gap (with its reason), "-" for no gap, None for no row. Nobody has a row in May.
    people = {"break": ["A", "B", "-", "A", None, "A"], "leaves": ["-", "A", "A", None, None, None],
              "always": ["A", "A", "A", "A", None, "A"], "never": ["-", "-", "-", "-", None, "-"]}
    history = spark.createDataFrame([(p, d, r != "-", r) for p, row in people.items() for d, r in zip(days, row) if r],
                                    "patient_id string, as_of_date date, has_care_gap boolean, gap_reason string")
    got = episodes.care_gap_episodes(history, days[::-1] + days[:1]).collect()
    month = {None: None} | {d: d.month for d in days}
    assert {(r.patient_id, month[r.opened_on], month[r.last_seen_on], month[r.closed_on], r.snapshots, r.first_reason, r.last_reason,
             r.outcome) for r in got} == {
        ("break", 1, 2, 3, 2, "A", "B", "treated"), ("break", 4, 4, 5, 1, "A", "A", "left_registry"),
        ("break", 6, 6, None, 1, "A", "A", "open"), ("leaves", 2, 3, 4, 2, "A", "A", "left_registry"),
        ("always", 1, 4, 5, 4, "A", "A", "left_registry"), ("always", 6, 6, None, 1, "A", "A", "open")}
    assert sum(r.snapshots for r in got) == history.filter("has_care_gap").count()


def test_trend_by_hand(spark, specs):
    days = [dt.date(2026, m, 1) for m in (1, 2, 3)] + [dt.date(2026, 3, 15)]
    cond = conditions(spark, [("leaves", "E119", "2026-02-01"), ("treated", "E119", None), ("treated", "E119", "2026-01-15")])
    meds = medications(spark, [("treated", "s1", "2025-02-01")])  # covers up to 2026-02-01
    obs = readings(spark, [("treated", "a1c", "2025-01-01", 9.0), ("treated", "a1c", "2025-01-20", 5.0)])  # fails up to 2026-01-01
    got = {(r.measure_name, r.month.month): tuple(r)[2:] for r in trend.measure_gap_trend(specs, cond, meds, obs, days).collect()}
    assert got == {("SUGAR", 1): (2, 2, 100.0), ("SUGAR", 2): (1, 0, 0.0), ("SUGAR", 3): (1, 1, 100.0)} | {
        (m, month): (0, 0, None) for m in ("HEART", "NOBODY") for month in (1, 2, 3)}


def test_cube_equals_filtered_headlines(spark):
    rows = [("F", "white", "OH", True, False, True), ("F", None, "OH", False, True, True), (None, "white", "OH", True, False, False),
            ("f", "white", None, True, True, False), (None, None, None, False, True, True)]
    reg = spark.createDataFrame([(*r, 60) for r in rows], "gender string, race string, state string, has_care_gap boolean, "
                                "on_beta_blocker boolean, on_ace_arb boolean, age int")
    cube = reports.dashboard_kpi_cube(reg).collect()
    assert len({tuple(r)[:3] for r in cube}) == len(cube)
    assert {tuple(r)[:3]: r.total for r in cube if r.race is None} == {
        (None, None, None): 5, ("F", None, None): 2, ("f", None, None): 1, (None, None, "OH"): 3, ("F", None, "OH"): 2}
    for r in cube:
        k = reports.kpi_cards(reports.slice_registry(reg, r.gender, r.race, r.state)).first()
        assert tuple(r)[3:] == (k.total, k.gaps, k.fully_treated, k.gap_rate_pct, k.beta_blocker_rate_pct, k.ace_arb_rate_pct)
    assert reports.dashboard_kpi_cube(reg.limit(0)).count() == 0


def test_reconciliation(spark):
    specs = spark.createDataFrame([spec("HEART", ["I50.9"], {"bb": "b1"}, names=["Carvedilol", "XR"]),
                                   spec("SUGAR", ["E11.9"], {"statin": "s1"}, names=["statin"])], SCHEMAS["measure_specs"])
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    events = spark.createDataFrame([
        ("case", "HEART", late, "a", "f", 1, ["CARVEDILOL 25 mg"]), ("case", "HEART", late, "a", "f", 2, []),  # a repeated line
        ("short", "HEART", late, "a", "f", 3, ["toprol xr"]), ("older", "HEART", early, "z", "f", 4, ["carvedilol"]),
        ("older", "HEART", late, "a", "f", 5, ["aspirin", None]), ("tie", "HEART", late, "b", "f", 6, ["carvedilol"]),
        ("tie", "HEART", late, None, "f", 7, []), ("empty", "HEART", None, None, "f", 8, []),
        ("other", "SUGAR", late, "a", "f", 9, ["carvedilol"]), ("case", "SUGAR", late, "a", "f", 10, ["atorvastatin"]),
        ("no_list", "HEART", late, "a", "f", 11, None), (None, "HEART", late, "a", "f", 12, []), ("x", "UNKNOWN", late, "a", "f", 13, [])],
        "patient_id string, measure_name string, abstracted_at timestamp, audit_id string, log_file string, line_no long, "
        "active_medications_mentioned array<string>")
    meds = medications(spark, [("case", "b1", "2026-01-01"), ("empty", "b1", "2026-01-01"), ("short", "b1", "2025-01-01")])
    got = {(r.patient_id, r.class_name): (r.in_note, r.prescribed, r.finding)
           for r in reconcile.reconcile_note_medications(events, meds, specs).collect()}
    assert got == {
        ("case", "bb"): (True, True, "both"), ("case", "statin"): (True, False, "note_only"), ("short", "bb"): (True, False, "note_only"),
        ("older", "bb"): (False, False, "neither"), ("tie", "bb"): (True, False, "note_only"),
        ("empty", "bb"): (False, True, "prescription_only"), ("other", "statin"): (False, False, "neither")}


def test_scoring_measures_writes_both_tables(spark, sf001, tmp_path):
    for _ in range(2):  # a rerun replaces them
        scores = outcomes.score_declared_measures(spark, sf001, str(tmp_path))
    written = spark.read.parquet(os.path.join(tmp_path, "rates"))
    assert scores.results.count() == sum(r.denominator for r in written.collect()) and written.count() == 3
