"""Model replies, fallback records, exactly-once model calls and audit statistics."""

from __future__ import annotations

import datetime as dt
import json

from caregap.operators import abstraction, reports
from caregap.sources import files
from caregap.streaming.notes import abstract_notes_batch

GOOD = {"has_qualifying_diagnosis": True, "qualifying_icd10_codes_found": ["I50.9"],
        "active_medications_mentioned": ["carvedilol"], "medications_explicitly_discontinued": [],
        "lab_values_found": [{"loinc_code": "4548-4", "value": 7.2, "units": "%", "date": "2026-01-01"}, 5],
        "has_care_gap": False, "gap_reason": "ok", "confidence_score": 0.91, "evidence_quote": "q",
        "abstractor_notes": ""}


def _replies(spark, texts):
    rows = [(i, 100 + i, "p", "heart_failure", "HF_GDMT_GAP", "m", t, e, dt.datetime(2026, 1, 1))
            for i, (t, e) in enumerate(texts)]
    return spark.createDataFrame(rows, "reply_id long, note_id long, patient_id string, condition string, "
                                       "measure_name string, model_used string, reply_text string, error string, "
                                       "replied_at timestamp")


def test_reply_shapes(spark):
    good = json.dumps(GOOD)
    texts = [(good, None), ("```json\n" + good + "\n```\ntrailing prose", None), ("  \n" + good + "\t", None),
             (good[:40], None), ("[" + good + "]", None), ("no json here", None), (None, "timeout"),
             (json.dumps({**GOOD, "confidence_score": "0.9", "has_care_gap": "false"}), None),
             ("```\n" + good, None), ("42", None)]
    rows = {r.reply_id: r for r in abstraction.parse_abstractions(_replies(spark, texts)).collect()}
    assert [rows[i].parse_status for i in range(10)] == [
        "ok", "ok", "ok", "parse_error", "parse_error", "parse_error", "api_error", "ok", "ok", "parse_error"]
    ok = rows[0]
    assert ok.lab_loinc_codes == ["4548-4", None] and ok.lab_values == [7.2, None]
    assert ok.confidence_score == 0.91 and ok.has_care_gap is False
    assert rows[3].gap_reason == "Parse error — model returned non-JSON" and rows[3].error == "JSON parse error"
    assert rows[3].confidence_score == 0.0 and rows[3].has_care_gap is None and rows[3].evidence_quote == ""
    assert rows[6].gap_reason == "API error" and rows[6].abstractor_notes == "Error: timeout"
    assert rows[7].confidence_score is None and rows[7].has_care_gap is None


def _notes(spark):
    # Made-up notes; the test model raises for the one mentioning "boom".
    return spark.createDataFrame([(1, "p1", "HF I50.9 carvedilol"), (2, None, "boom"), (3, "p3", None),
                                  (3, "p3", None)], "note_id long, patient_id string, clinical_note string")


def _model(prompt: str) -> str:
    if "boom" in prompt:
        raise RuntimeError("upstream failure")
    return json.dumps({**GOOD, "evidence_quote": prompt.split("\n")[0]})


def test_abstract_notes_failures_become_records(spark):
    rows = {r.note_id: r for r in abstraction.abstract_notes(_notes(spark), _model).collect()}
    threaded = {r.note_id: r for r in abstraction.abstract_notes(_notes(spark), _model, concurrency=4).collect()}
    assert threaded == rows
    assert len(rows) == 3
    assert rows[2].parse_status == "api_error" and rows[2].error == "upstream failure"
    assert rows[2].patient_id == "" and rows[2].reply_text is None
    assert rows[1].parse_status == "ok" and rows[1].evidence_quote == "Patient ID: p1"


def test_batch_abstraction_is_exactly_once(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def counting_model(prompt: str) -> str:
        calls.add(1)
        return _model(prompt)

    log, store = str(tmp_path / "log"), str(tmp_path / "calls")
    first = abstract_notes_batch(_notes(spark), counting_model, log, store, "run-a", "test-model")
    assert first.count() == 3 and calls.value == 3
    again = abstract_notes_batch(_notes(spark), counting_model, log, store, "run-a", "test-model")
    assert calls.value == 3
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
    events = abstraction.read_audit(files.audit_log_lines(spark, log))
    assert events.count() == 3
    lengths = {r.note_id: r.note_length_chars for r in first.collect()}
    assert lengths == {1: len("HF I50.9 carvedilol"), 2: 4, 3: 0}


def test_audit_stats_rules(spark):
    rows = [("a", "f1", 1, True, 0.5, dt.datetime(2026, 1, 2)), ("a", "f1", 2, True, 0.9, dt.datetime(2026, 1, 1)),
            ("b", "f1", 3, False, None, dt.datetime(2026, 1, 3)), (None, "f1", 4, None, 0.2, None),
            (None, "f2", 1, True, 0.7, None)]
    events = spark.createDataFrame(rows, "audit_id string, log_file string, line_no long, has_care_gap boolean, "
                                         "confidence_score double, abstracted_at timestamp")
    events = events.select("log_file", "line_no", "audit_id", "has_care_gap", "confidence_score", "abstracted_at")
    s = abstraction.audit_stats(events).first()
    # Four events: a (first line), b, and both id-less lines.
    assert s.total_abstractions == 4 and s.gaps_identified == 2 and s.gap_rate_pct == 50.0
    assert s.avg_confidence_score == round((0.5 + 0 + 0.2 + 0.7) / 4, 3)
    assert s.low_confidence_flags == 2
    assert s.last_abstracted_at == dt.datetime(2026, 1, 3)
    empty = abstraction.audit_stats(events.limit(0)).first()
    assert (empty.total_abstractions, empty.gaps_identified, empty.low_confidence_flags) == (0, 0, 0)
    assert empty.gap_rate_pct is None and empty.avg_confidence_score is None


def test_confidence_histogram_covers_every_bin(spark):
    flat = spark.createDataFrame([(0.0,), (0.05,), (0.1,), (1.0,), (None,), (1.5,)], "confidence_score double")
    rows = reports.confidence_histogram(flat, bins=10).collect()
    assert [r.bin for r in rows] == list(range(1, 11))
    counts = {r.bin: r.events for r in rows}
    assert counts[1] == 2 and counts[2] == 1 and counts[10] == 1 and sum(counts.values()) == 4


def test_review_queue_flags(spark):
    parsed = spark.createDataFrame(
        [(1, 10, "p", 0.95, "exact words"), (2, 10, "p", 0.7, "not there"), (3, 11, "p", None, "  "),
         (4, 12, "p", 0.95, "anything")],
        "reply_id long, note_id long, patient_id string, confidence_score double, evidence_quote string")
    notes = spark.createDataFrame([(10, "has the exact words"), (11, "x")], "note_id long, clinical_note string")
    rows = {r.reply_id: r for r in abstraction.review_queue(parsed, notes).collect()}
    assert (rows[1].band, rows[1].needs_review) == ("clear", False)
    assert (rows[2].band, rows[2].quote_not_in_note, rows[2].needs_review) == ("inferred", True, True)
    assert (rows[3].band, rows[3].quote_missing, rows[3].quote_not_in_note) == ("review", True, False)
    assert rows[4].quote_not_in_note is True
