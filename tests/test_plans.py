"""Plan shape: no Python outside the model call, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from caregap.plans import jobs, registries, reporting

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [registries.gap_registry, registries.all_measures_registry,
                                registries.runner_registry, registries.encounter_gated_registry,
                                registries.gap_definition_comparison, reporting.parse_abstractions,
                                reporting.read_audit, reporting.quality_summary, reporting.age_histogram,
                                reporting.measure_rates, registries.stage_patients, jobs.gap_trend])
def test_no_python_and_no_pairing_joins(spark, sf001, fn):
    text = plan_text(fn(spark, sf001))
    for node in PYTHON_NODES:
        assert node not in text, f"{fn.__name__} runs Python: {node}"
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_all_gap_definitions_share_one_scan_of_each_table(spark, sf001):
    text = plan_text(registries.gap_definition_comparison(spark, sf001)).split("== Initial Plan ==")[0]
    for table in ("patients", "conditions", "medications", "encounters"):
        assert sum("Scan parquet" in line and f"{table}.parquet" in line for line in text.splitlines()) == 1, table


def test_medication_ranks_sort_single_days_only(spark, sf001):
    text = plan_text(registries.medication_recency(spark, sf001))
    windows = [line for line in text.splitlines() if "windowspecdefinition" in line]
    assert windows and "row_number" not in text
    # Rows are put in order within one day; across days only the count of each day is added up.
    for line in windows:
        assert "sum(_on_day" in line or "med_start_date" in line.split("windowspecdefinition(")[1].split(" DESC")[0]


def test_medication_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(registries.gap_registry(spark, sf001))
    scans = [line for line in text.splitlines() if "medications" in line and "ReadSchema" in line]
    assert scans, "medications scan not found"
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "payer" not in schema and "totalcost" not in schema and "dispenses" not in schema
