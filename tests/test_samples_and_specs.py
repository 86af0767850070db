"""Queries without exact reference SQL: approximate counts within 5%, seeded samples, spec validation."""

from __future__ import annotations

from caregap.operators.reference_sql import load
from caregap.operators.specs import validate_measure_specs
from caregap.plans import reporting
from reference_check import duckdb_rows


def test_approx_cohort_sizes_within_five_percent(spark, sf01):
    _, exact = duckdb_rows(load("_exact_cohort_sizes"), sf01)
    want = {(m, s): n for m, s, n in exact}
    got = {(r.measure_name, r.state): r.approx_patients for r in reporting.approx_cohort_sizes(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_spec_validation_lists_every_problem(spark):
    # Made-up specs, each broken in its own way.
    schema = ("measure_name string, condition_name string, display_name string, icd10_codes array<string>, "
              "medication_classes array<struct<class_name:string, display:string, rxnorm_codes:array<string>, "
              "generic_names:array<string>>>, lab_targets array<struct<name:string, display:string, "
              "loinc_code:string, threshold:double, direction:string>>, lookback_days int, "
              "encounter_required boolean, min_encounters int")
    good_class = [("bb", "Beta", ["1"], ["x"])]
    rows = [
        ("OK", "c", "d", ["I10"], good_class, [], 365, True, 1),
        ("  ", None, "d", [], [("e", "E", [], [])], [("t", "T", None, 1.0, "sideways")], 0, True, 0),
        ("DUP", "c", "d", ["I10"], good_class, [], 365, False, None),
        ("DUP", "c", "d", ["I10"], None, [("t", "T", "4548-4", 8.0, "less_than")], None, False, 0),
        ("BARE", "c", "d", ["I10"], None, None, 30, False, None),
    ]
    out = [(r.measure_name, r.problems, r.valid) for r in validate_measure_specs(spark.createDataFrame(rows, schema))
           .collect()]
    by_name = {}
    for name, problems, valid in out:
        by_name.setdefault(name, []).append((problems, valid))
    assert by_name["OK"] == [([], True)]
    # It has a lab target, even a bad one, so it is not without interventions.
    assert by_name["  "] == [(sorted(["no_measure_name", "no_condition", "no_diagnosis_codes", "empty_class",
                                      "bad_lab_target", "bad_lookback", "bad_min_encounters"]), False)]
    assert by_name["BARE"] == [(["no_interventions"], False)]
    assert sorted(by_name["DUP"]) == sorted([(["duplicate_name"], False),
                                             (["bad_lookback", "duplicate_name"], False)])
