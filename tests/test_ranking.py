"""Row numbers within groups: hand-derived ranks, a hot group, and no task that sorts a whole group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from caregap.operators import ranking
from caregap.operators.enrich import medication_recency
from caregap.operators.ranking import number_by_day


def test_hot_group_numbering_matches_window(spark, monkeypatch):
    # Made-up rows: group "hot" holds a third of them; days repeat, and so do whole rows.
    monkeypatch.setattr(ranking, "COPIES_AT_ONCE", 7)
    rows = [("hot" if i % 3 == 0 else f"g{i % 17}", i % 5 or None, (i * 7) % 11, f"r{i % 40}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, a int, b int, tag string")
    order = [F.col("b").asc_nulls_first(), F.col("tag").asc_nulls_first()]
    got = number_by_day(df, ["g"], "a", order, "rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.col("a").desc_nulls_first(), *order)))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_null_keys_days_and_copies(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), (None, 2), (None, None), ("a", 1)], "g string, v int")
    got = number_by_day(df, ["g"], "v", [F.lit(1)], "rn").collect()
    assert sorted((str(r.g), str(r.v), r.rn) for r in got) == [
        ("None", "1", 3), ("None", "1", 4), ("None", "2", 2), ("None", "None", 1), ("a", "1", 1)]


def test_medication_ranks_of_one_patient(spark):
    """One patient takes one drug: no start date ranks first, then the latest start, then an open end before a closed one."""
    day = dt.date
    rows = [("p1", "e1", day(2026, 1, 1), day(2026, 2, 1), "100", "drug", False, 181),
            ("p1", "e2", day(2026, 1, 1), None, "100", "drug", True, 181),
            ("p1", "e3", day(2026, 6, 1), None, "100", "drug", True, 30),
            ("p1", "e4", None, None, "100", "drug", True, None),
            ("p1", "e1", day(2026, 1, 1), day(2026, 2, 1), "100", "drug", False, 181),
            ("p1", "e5", day(2025, 1, 1), None, "200", "other", True, 546),
            ("stranger", "e6", day(2026, 1, 1), None, "100", "drug", True, 181)]
    meds = spark.createDataFrame(rows, "patient_id string, encounter_id string, med_start_date date, med_end_date date, "
                                       "rxnorm_code string, medication_name string, is_active boolean, days_since_start int")
    got = medication_recency(meds, spark.createDataFrame([("p1",)], "patient_id string")).collect()
    assert sorted((r.rxnorm_code, r.med_recency_rank, r.encounter_id) for r in got) == [
        ("100", 1, "e4"), ("100", 2, "e3"), ("100", 3, "e2"), ("100", 4, "e1"), ("100", 5, "e1"), ("200", 1, "e5")]
    flags = {r.encounter_id: (r.within_12_months, r.within_6_months, r.within_90_days) for r in got}
    assert flags["e4"] == (False, False, False) and flags["e3"] == (True, True, True)
    assert flags["e2"] == (True, False, False) and flags["e5"] == (False, False, False)
