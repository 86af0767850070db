"""Ready-made queries at another date and with the dashboard's filters."""

from __future__ import annotations

import datetime as dt

from caregap.plans import jobs, registries, reporting


def test_registry_at_another_date(spark, sf001, tmp_path):
    day = dt.date(2026, 1, 1)
    then = registries.gap_registry(spark, sf001, as_of=day)
    snapshot = jobs.snapshot_gap_registry(spark, sf001, str(tmp_path / "history"), dates=[day])
    assert then.count() > 0
    assert sorted(map(str, then.collect())) == sorted(map(str, snapshot.select(*then.columns).collect()))


def test_filtered_cards_and_search(spark, sf001):
    rows = reporting.slice_registry(spark, sf001).collect()
    gender = rows[0].gender
    chosen = [r for r in rows if r.gender == gender and r.has_care_gap]
    got = reporting.slice_registry(spark, sf001, gender=gender, status="gap_only").collect()
    assert sorted(r.patient_id for r in got) == sorted(r.patient_id for r in chosen)
    cards = reporting.kpi_cards(spark, sf001, gender=gender, status="gap_only").first()
    assert len(chosen) in tuple(cards)
    wanted = rows[0].patient_id
    assert [r.patient_id for r in reporting.search_registry(spark, sf001, f"^{wanted.upper()}$").collect()] == [wanted]


def test_history_rows_of_a_date_equal_the_registry_at_that_date(spark, sf001):
    day = dt.date(2026, 2, 1)
    history = jobs.gap_registry_history(spark, sf001, dates=[dt.date(2026, 7, 1), day, day])
    then = registries.gap_registry(spark, sf001, as_of=day)
    rows = history.filter(history.as_of_date == day).select(*then.columns)
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, then.collect()))
