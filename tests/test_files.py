"""Round trips through the CSV and JSON-lines sources and sinks, with deliberately awkward rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from caregap.functions.columns import NA_TOKENS
from caregap.operators import abstraction
from caregap.sources import files

# Made up for the test: CR LF inside fields, quotes, commas, padding, tabs, non-ASCII, NA tokens.
AWKWARD = [
    ("2024-01-01", None, "p1", "e1", " I50.9 ", "line one\r\nline two"),
    ("2024-01-02", "NA", "p2", "", "I509\n", 'says "hi", then leaves'),
    ("\t2024-01-03", "2024-02-30", "p3", "e3", "N/A", "Çağrı Ünal ünïcode"),
    ("2024-01-01", None, "p1", "e1", " I50.9 ", "line one\r\nline two"),
]
COLS = ["start", "stop", "patient", "encounter", "code", "description"]


def row_key(r):
    return repr(tuple(r))


def _na(v):
    return None if v is None or v in NA_TOKENS else v


def test_raw_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, ", ".join(f"{c} string" for c in COLS))
    path = files.write_single_csv(df, str(tmp_path / "conditions.csv"))
    assert os.path.isfile(path) and len([p for p in os.listdir(tmp_path) if p.endswith(".csv")]) == 1
    back = files.read_raw_csv(spark, path)
    assert back.columns == COLS
    want = sorted((tuple(_na(v) for v in r) for r in AWKWARD), key=repr)
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    assert got == want


def test_normalize_headers_idempotent(spark):
    df = spark.createDataFrame([("1", "2")], "`BASE ENCOUNTER-COST` string, `Total Claim Cost` string")
    once = files.normalize_headers(df)
    assert once.columns == ["base_encounter_cost", "total_claim_cost"]
    assert files.normalize_headers(once).columns == once.columns


def test_read_notes_positions_and_fallback_ids(spark, tmp_path):
    # Made-up notes with multi-line text and an empty patient id.
    notes = spark.createDataFrame([("a", "first\r\nnote"), ("", "second, \"quoted\""), ("c", None)],
                                  "patient_id string, clinical_note string")
    with_pid = files.write_single_csv(notes, str(tmp_path / "notes.csv"))
    rows = files.read_notes(spark, with_pid).orderBy("row_number").collect()
    assert [(r.row_number, r.patient_id, r.clinical_note) for r in rows] == [
        (1, "a", "first\r\nnote"), (2, "", 'second, "quoted"'), (3, "c", "")]
    without = files.write_single_csv(notes.select("clinical_note"), str(tmp_path / "notes2.csv"))
    rows = files.read_notes(spark, without).orderBy("row_number").collect()
    assert [r.patient_id for r in rows] == ["P00001", "P00002", "P00003"]


def _events(spark, sf001):
    replies = spark.read.parquet(os.path.join(sf001, "model_replies.parquet"))
    notes = spark.read.parquet(os.path.join(sf001, "clinical_notes.parquet"))
    return abstraction.audit_entries(abstraction.parse_abstractions(replies), replies, notes, "r1")


def test_audit_append_order_does_not_matter(spark, sf001, tmp_path):
    events = _events(spark, sf001).checkpoint()
    median = events.agg(F.percentile_approx("reply_id", 0.5)).first()[0]
    a, b = events.filter(F.col("reply_id") < median), events.filter(F.col("reply_id") >= median)
    logs = []
    for name, order in (("ab", (a, b)), ("ba", (b, a))):
        log = str(tmp_path / name)
        for part in order:
            files.append_audit(abstraction.audit_event_struct(part), log)
        logs.append(abstraction.read_audit(files.audit_log_lines(spark, log)).drop("log_file", "line_no"))
    first, second = (sorted(x.collect(), key=row_key) for x in logs)
    assert first == second
    assert len(first) == events.count()
    written = {r.audit_id: r for r in events.collect()}
    for r in first:
        w = written[r.audit_id]
        assert (r.gap_reason, r.confidence_score, r.lab_values, r.note_length_chars, r.error) == (
            w.gap_reason, w.confidence_score, w.lab_values, w.note_length_chars, w.error)


def test_audit_lines_keep_nulls_and_positions(spark, sf001, tmp_path):
    log = str(tmp_path / "log")
    files.append_audit(abstraction.audit_event_struct(_events(spark, sf001).limit(3)), log)
    lines = files.audit_log_lines(spark, log).collect()
    assert all('"error":' in r.line and r.line.startswith("{") for r in lines)
    per_file = {}
    for r in lines:
        per_file.setdefault(r.log_file, []).append(r.line_no)
    for nums in per_file.values():
        assert sorted(nums) == list(range(1, len(nums) + 1))
    assert files.audit_log_lines(spark, str(tmp_path / "missing")).count() == 0


def test_load_raw_tables_skips_missing_files_and_rejects_missing_folder(spark, tmp_path):
    # Made-up exports with upper-case, spaced headers; only two of the tables are present.
    src = tmp_path / "exports"
    src.mkdir()
    patients = spark.createDataFrame([("1", "NA"), ("2", "2000-01-01")], "`ID` string, `BIRTH DATE` string")
    conditions = spark.createDataFrame([("1", "I50.9", "x")], "`PATIENT` string, `CODE` string, `DESCRIPTION` string")
    files.write_single_csv(patients, str(src / "PATIENTS.csv"))
    files.write_single_csv(conditions, str(src / "conditions.csv"))
    report = {r.table_name: (r.row_count, r.column_count)
              for r in files.load_raw_tables(spark, str(src), str(tmp_path / "raw")).collect()}
    assert report == {"patients": (2, 2), "conditions": (1, 3)}
    from caregap.sources.published import read_published

    loaded = read_published(spark, str(tmp_path / "raw"), "patients")
    assert loaded.columns == ["id", "birth_date"]
    assert sorted((r.id, r.birth_date) for r in loaded.collect()) == [("1", None), ("2", "2000-01-01")]
    try:
        files.load_raw_tables(spark, str(tmp_path / "no_such_folder"), str(tmp_path / "raw2"))
        raise AssertionError("a missing folder must fail")
    except FileNotFoundError:
        pass


def test_audit_line_numbers_hold_across_many_splits(spark, tmp_path):
    # A made-up log of 3,000 numbered lines, read in splits of about 2 KB.
    log = tmp_path / "log"
    log.mkdir()
    with open(log / "part-0.json", "w", encoding="utf-8") as f:
        for i in range(1, 3001):
            f.write(f'{{"audit_id": "a{i}", "n": {i}}}\n')
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2048")
    try:
        lines = files.audit_log_lines(spark, str(log)).collect()
    finally:
        spark.conf.set(key, before)
    assert len(lines) == 3000
    assert all(r.line == f'{{"audit_id": "a{r.line_no}", "n": {r.line_no}}}' for r in lines)
