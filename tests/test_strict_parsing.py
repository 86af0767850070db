"""Replies and log lines must be one JSON object; statistics and trends keep extreme and empty cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caregap.functions.abstraction_json import parse_object
from caregap.operators import abstraction, reports


def test_only_a_single_object_is_accepted(spark):
    # Made-up replies.
    texts = {'{"a": 1}': True, ' {"a": [1, {"b": "]"}]}\n': True, '{"a": 1} as you asked': False, '{"a": 1}{"a": 2}': False,
             '{"a": 1}, {"a": 2}': False, '{"a": 1}] more': False, "[1]": False, "": False, '{"a": ': False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", parse_object(F.col("t")).isNotNull().alias("ok")).collect()} == texts


def test_repeated_keys_keep_the_last_value(spark):
    # Made-up replies and log lines; the session's own setting would reject them.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    reply = '{"confidence_score": 0.1, "confidence_score": 0.9, "has_care_gap": true}'
    replies = spark.createDataFrame([(1, 1, "p", "c", "m", reply, None)], "reply_id long, note_id long, patient_id string, "
                                    "condition string, measure_name string, reply_text string, error string")
    r = abstraction.parse_abstractions(replies).first()
    assert (r.parse_status, r.confidence_score, r.has_care_gap) == ("ok", 0.9, True)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    lines = spark.createDataFrame([("f", 1, '{"audit_id": "x", "audit_id": "y", "abstraction_result": ' + reply + "}")],
                                  "log_file string, line_no long, line string")
    events = abstraction.read_audit(lines)
    assert [(e.audit_id, e.confidence_score) for e in events.join(events.select("audit_id"), "audit_id").collect()] == [("y", 0.9)]


def test_a_huge_confidence_counts_in_the_mean(spark):
    events = spark.createDataFrame([(True, 1e16, "2026-01-01"), (False, None, "2026-01-02")],
                                   "has_care_gap boolean, confidence_score double, abstracted_at string")
    r = abstraction.audit_stats_agg(events).first()
    assert r.total_abstractions == 2 and r.avg_confidence_score == 5e15


def test_a_month_without_patients_has_a_row(spark):
    days = [dt.date(2026, 1, 1), dt.date(2026, 2, 1)]
    snapshots = spark.createDataFrame([(days[0], True), (days[0], False)], "as_of_date date, has_care_gap boolean")
    got = [tuple(r)[1:3] for r in reports.gap_trend(snapshots, days).collect()]
    assert got == [(2, 1), (0, 0)]
