"""Failed abstractions are sent to the model once more, also across a stop; all notes and replies are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from caregap.operators.abstraction import read_audit
from caregap.sources.files import audit_log_lines
from caregap.streaming.retries import failed_groups, retry_failed_abstractions

GOOD, BAD = '{"has_care_gap": true, "confidence_score": 0.8}', "I cannot tell."


def tables(spark, groups: int):
    day = dt.datetime(2026, 1, 1)
    replies = [(3 * i + k, i, "p", "hf", m, text, error, day + dt.timedelta(days=d)) for i in range(groups)
               for k, (m, text, error, d) in enumerate([("A", BAD, None, 2), ("A", None, "timeout", 2), ("B", BAD, None, 1)])]
    replies += [(9001, 0, "p", "hf", "B", GOOD, None, day), (9002, 777, "p", "hf", "A", BAD, None, day)]
    notes = [(i, None if i == 1 else f"p{i}", f"note number {i} .") for i in range(groups)]
    return (spark.createDataFrame(replies, "reply_id long, note_id long, patient_id string, condition string, measure_name string, "
                                  "reply_text string, error string, replied_at timestamp"),
            spark.createDataFrame(notes, "note_id long, patient_id string, clinical_note string"))


def recording_model(folder, stop_after=None):
    calls = os.path.join(folder, "calls.txt")

    def model(prompt: str) -> str:
        with open(calls, "a+", encoding="utf-8") as f:
            f.seek(0)
            if stop_after is not None and len(f.readlines()) >= stop_after:
                raise KeyboardInterrupt
            f.write(prompt.split("Quality Measure: ")[1][0] + prompt.rsplit("note number ", 1)[1].split()[0] + "\n")
        if "note number 2 " in prompt:
            raise RuntimeError("still down")
        return GOOD

    return model


def test_only_groups_without_a_usable_reply_are_failed(spark):
    replies, _ = tables(spark, 2)
    got = {(r.note_id, r.measure_name): (r.prior_attempts, r.last_error) for r in failed_groups(replies).collect()}
    assert got == {(0, "A"): (2, "timeout"), (1, "A"): (2, "timeout"), (1, "B"): (1, "JSON parse error"),
                   (777, "A"): (1, "JSON parse error")}


@pytest.mark.parametrize("stop_after", [None, 13])
def test_each_group_is_sent_once_across_restarts(spark, tmp_path, stop_after):
    replies, notes = tables(spark, 20)
    places = str(tmp_path / "log"), str(tmp_path / "calls")

    def run(stop=None):
        return retry_failed_abstractions(replies, notes, recording_model(str(tmp_path), stop), *places, "run", "m", notes_at_once=8)

    if stop_after:
        with pytest.raises(Exception):
            run(stop_after)
    first = {tuple(r) for r in run().collect()}
    assert {tuple(r) for r in run().collect()} == first
    with open(tmp_path / "calls.txt", encoding="utf-8") as f:
        called = Counter(f.read().split())
    wanted = {f"A{i}" for i in range(20)} | {f"B{i}" for i in range(1, 20)}
    assert set(called) <= wanted and max(called.values()) == 1
    assert {f"{m}{n}" for n, _, m, *_ in first} == wanted == {f"{r[2]}{r[0]}" for r in first}
    status = {f"{r[2]}{r[0]}": (r[3], r[7]) for r in first}
    if not stop_after:
        assert set(called) == wanted and status["A2"] == ("p2", "api_error") and status["B1"] == ("", "ok")
    events = read_audit(audit_log_lines(spark, places[0])).collect()
    assert len(events) == len({e.audit_id for e in events}) == len(wanted)
    assert json.loads(GOOD)["confidence_score"] in {e.confidence_score for e in events}
