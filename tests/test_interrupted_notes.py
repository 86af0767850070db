"""A stopped abstraction run goes on without calling the model again for any note."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from caregap.streaming.notes import abstract_notes_batch


def recording_model(folder: str, stop_after: int | None):
    """A made-up model that writes down each call, and takes the job down after ``stop_after`` of them."""
    calls = os.path.join(folder, "calls.txt")

    def model(prompt: str) -> str:
        with open(calls, "a+", encoding="utf-8") as f:
            f.seek(0)
            if stop_after is not None and len(f.readlines()) >= stop_after:
                raise KeyboardInterrupt
            f.write(prompt.rsplit("note number ", 1)[1].split()[0] + "\n")
        return json.dumps({"confidence_score": 0.5, "has_care_gap": False})

    return model, calls


@pytest.mark.parametrize("stop_after", [0, 25])
def test_restart_calls_no_note_twice(spark, tmp_path, stop_after):
    notes = spark.createDataFrame([(i, f"p{i}", f"note number {i} .") for i in range(40)],
                                  "note_id long, patient_id string, clinical_note string")
    places = str(tmp_path / "log"), str(tmp_path / "calls")
    model, calls = recording_model(str(tmp_path), stop_after)
    with pytest.raises(Exception):
        abstract_notes_batch(notes, model, *places, "run-a", "test-model", notes_at_once=10)
    model, _ = recording_model(str(tmp_path), None)
    events = abstract_notes_batch(notes, model, *places, "run-a", "test-model", notes_at_once=10).collect()
    again = abstract_notes_batch(notes, model, *places, "run-a", "test-model", notes_at_once=10).collect()

    with open(calls, encoding="utf-8") as f:
        called = Counter(f.read().split())
    assert max(called.values()) == 1
    assert sorted(e.note_id for e in events) == list(range(40)) and len(again) == 40
    lost = [e for e in events if e.error is not None]
    assert all(e.error == "stopped before the reply was stored" for e in lost)
    assert 0 < len(lost) < 25  # one group of about ten notes, not those finished before
    assert set(map(str, range(40))) - set(called) <= {str(e.note_id) for e in lost}
