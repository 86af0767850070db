"""The streamed gap registry: right after every batch, whatever the order of arrival, and after stops and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from caregap.plans.defaults import AS_OF, RUN_TS
from caregap.plans.registries import gap_registry
from caregap.sources.tables import RAW_COLUMNS, SCHEMAS, read_table
from caregap.streaming.registry import SOURCES, GapRegistryStream

# Made-up patients: their rows by batch and table, as {column: text}.
HF = {"patient": "a", "code": "I50.9", "start": "2020-01-01", "encounter": "e1"}
VISIT = {"id": "e1", "patient": "a", "start": "2026-03-01T08:00:00Z", "total_claim_cost": "10.50"}
BATCHES = [
    # a's visit comes twice and before a; b has a diagnosis and visit only.
    {"encounters": [VISIT, VISIT, {**VISIT, "patient": "b"}], "conditions": [{**HF, "patient": "b"}]},
    {"patients": [{"id": "a", "birthdate": "1950-01-01"}], "conditions": [HF]},
    {"patients": [{"id": "a", "birthdate": "1960-01-01", "gender": "f"}, {"id": "b", "birthdate": "1970-01-01"}],
     "medications": [{"patient": "a", "code": "866511", "start": "2026-01-01"}]},
    {"medications": [{"patient": "a", "code": "29046", "start": "2026-02-01"}, {"patient": "a", "code": "1", "start": "2026-02-01"}],
     "encounters": [VISIT]},
    # The newest diagnosis of b is resolved; another code of a is too, which changes nothing.
    {"conditions": [{**HF, "patient": "b", "start": "2021-01-01", "stop": "2022-01-01"},
                    {**HF, "code": "I50.1", "stop": "2021-01-01"}]},
]
MISSING_BOTH, MISSING_ACE, COMPLETE = "Missing both beta-blocker and ACE/ARB", "Missing ACE inhibitor or ARB", "On complete GDMT"
# After each batch: patient, birth year, visits, cost, reason.
EXPECTED = [
    [],
    [("a", 1950, 2, 21.0, MISSING_BOTH)],
    [("a", 1960, 2, 21.0, MISSING_ACE), ("b", 1970, 1, 10.5, MISSING_BOTH)],
    [("a", 1960, 3, 31.5, COMPLETE), ("b", 1970, 1, 10.5, MISSING_BOTH)],
    [("a", 1960, 3, 31.5, COMPLETE)],
]


def streams(spark, folder):
    for name in SOURCES:
        os.makedirs(os.path.join(folder, name), exist_ok=True)
    return {name: spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True).parquet(os.path.join(folder, name))
            for name in SOURCES}


def arrive(spark, folder, number, batch):
    for name, rows in batch.items():
        table = spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS[name]) for r in rows], SCHEMAS[name])
        table.coalesce(1).write.parquet(os.path.join(folder, name, str(number)))


def test_registry_follows_every_batch(spark, tmp_path):
    src = str(tmp_path / "in")
    for number, (batch, want) in enumerate(zip(BATCHES, EXPECTED)):
        arrive_in = streams(spark, src)
        arrive(spark, src, number, batch)
        # A new object and a new query each time: a restart from what is stored.
        stream = GapRegistryStream(str(tmp_path / "registry"), AS_OF, RUN_TS, merge_every=2)
        stream.start(arrive_in).awaitTermination()
        got = [(r.patient_id, r.birth_date.year, r.encounters_last_12m, float(r.total_cost), r.gap_reason)
               for r in stream.registry(spark).orderBy("patient_id").collect()]
        assert got == want, number
    changed = spark.read.parquet(stream.changes_dir).groupBy("batch").agg(F.sort_array(F.collect_list("patient_id")).alias("ids"))
    touched = [sorted({r.get("patient", r.get("id")) for rows in b.values() for r in rows}) for b in BATCHES]
    assert [r.ids for r in changed.orderBy("batch").collect()] == touched
    assert os.path.exists(stream.merged_dir)


def test_stopped_batch_is_applied_once(spark, tmp_path):
    """A batch whose rows were written but that stopped before the stream noted it runs again."""
    src, stream = str(tmp_path / "in"), GapRegistryStream(str(tmp_path / "registry"), AS_OF, RUN_TS, merge_every=1)

    class Stopped(GapRegistryStream):
        def revise(self, facts, batch_id):
            super().revise(facts, batch_id)
            raise RuntimeError("stopped")

    arrive_in = streams(spark, src)
    arrive(spark, src, 0, BATCHES[0])
    stream.start(arrive_in).awaitTermination()
    arrive(spark, src, 1, BATCHES[1])
    with pytest.raises(Exception, match="stopped"):
        Stopped(str(tmp_path / "registry"), AS_OF, RUN_TS, merge_every=1).start(streams(spark, src)).awaitTermination()
    stream.start(streams(spark, src)).awaitTermination()
    assert [(r.patient_id, r.encounters_last_12m) for r in stream.registry(spark).collect()] == [("a", 2)]


def test_streamed_equals_batch_registry(spark, sf001, tmp_path):
    src = str(tmp_path / "in")
    stream = GapRegistryStream(str(tmp_path / "registry"), AS_OF, RUN_TS)
    for part in range(2):
        arrive_in = streams(spark, src)
        for name in SOURCES:
            table = read_table(spark, sf001, name)
            (table.filter(F.pmod(F.xxhash64(*table.columns), F.lit(2)) == part).write.parquet(os.path.join(src, name, str(part))))
        stream.start(arrive_in).awaitTermination()
    got, want = stream.registry(spark), gap_registry(spark, sf001)
    assert got.dtypes == want.dtypes
    assert want.count() and sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
