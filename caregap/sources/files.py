"""CSV and JSON-lines sources and sinks: raw exports, notes, dated registry exports, the audit log.

Readers declare every column as text (no schema inference) and keep values byte for byte; writers
produce exactly one headered CSV file where a downstream tool expects one. Part files are written in
parallel by the executors and then appended in order into the final file with the Hadoop FileSystem
API, a streamed byte copy with a fixed buffer, so no task or driver holds the table in memory.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregap.functions.columns import na_to_null

# A quoted empty field ("") is an empty string and an unquoted empty field is NULL. The reader marks the
# former with a control character that text exports do not contain and turns it back into "".
EMPTY_MARK = "\u0001"
CSV_READ_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
    "emptyValue": EMPTY_MARK,
}
CSV_WRITE_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'", "dateFormat": "yyyy-MM-dd", "timeZone": "UTC",
    "lineSep": "\n",
}


def normalize_header(name: str) -> str:
    """Lower case, with spaces and hyphens as underscores."""
    return re.sub(r"[ \-]", "_", name.lower())


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_header``; applying it twice changes nothing."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def _header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line, read as one tiny job (no inference over the data)."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path).limit(0).columns


def _text_fields(df: DataFrame) -> DataFrame:
    """Restore quoted empty fields to the empty string."""
    return df.select(*[F.regexp_replace(F.col(f"`{n}`"), f"^{EMPTY_MARK}$", "").alias(n) for n in df.columns])


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered raw export as all-text columns with NA tokens as NULL and everything else exact."""
    names = _header_names(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = _text_fields(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path))
    return df.select(*[na_to_null(n).alias(n) for n in names])


def csv_exports(spark: SparkSession, src: str, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    """Every present ``<table>.csv`` of a folder as an all-text table with normalized headers."""
    fs, jpath = _fs(spark, src)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        raise FileNotFoundError(f"no export folder {src}")
    present = {os.path.splitext(st.getPath().getName())[0].lower(): st.getPath().toString()
               for st in fs.listStatus(jpath) if st.getPath().getName().lower().endswith(".csv")}
    return {t: normalize_headers(read_raw_csv(spark, present[t])) for t in tables if t in present}


def load_raw_tables(spark: SparkSession, src: str, dest: str,
                    tables: tuple[str, ...] = ("patients", "encounters", "conditions", "medications",
                                               "observations", "procedures", "allergies", "careplans")) -> DataFrame:
    """Load every present ``<table>.csv`` of ``src`` as raw all-text tables published under ``dest``.

    An export is a CSV file or a folder of CSV parts, which are read in parallel. Headers are normalized and NA tokens become NULL. All loaded tables form one new published version
    (see ``caregap.sources.published``), which replaces the earlier load for readers once complete. A
    missing file is skipped; a missing folder is an error. Returns one row per loaded table with its row
    count (read back from the written table) and column count.
    """
    from caregap.sources.published import publish_tables

    frames = csv_exports(spark, src, tables)
    if not frames:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    version = publish_tables(spark, dest, frames)
    counts = None
    for table in frames:
        back = spark.read.parquet(f"{version}/{table}")
        c = back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count", F.lit(len(back.columns)).alias("column_count"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _csv_field(value: str) -> str:
    return '"' + value.replace('"', '""') + '"' if re.search(r'[",\r\n]', value) else value


def _no_blank_lines(df: DataFrame) -> DataFrame:
    """A lone empty field would be a blank line, which CSV readers skip; it is written as an empty text in quotes instead."""
    if len(df.columns) == 1 and dict(df.dtypes)[df.columns[0]] == "string":
        return df.select(F.coalesce(F.col(f"`{df.columns[0]}`"), F.lit("")).alias(df.columns[0]))
    return df


def write_csv_parts(df: DataFrame, target: str, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss'Z'") -> str:
    """Write ``df`` as a folder of headered CSV parts, in parallel: the form for tables of any size. Values are written as by
    ``write_single_csv``; an earlier folder is replaced."""
    options = {**CSV_WRITE_OPTIONS, "header": "true", "timestampFormat": timestamp_format}
    _no_blank_lines(df).write.mode("overwrite").options(**options).csv(target)
    return target


def write_single_csv(df: DataFrame, target: str,
                     timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss'Z'") -> str:
    """Write ``df`` as one headered CSV file at ``target``, keeping the row order of ``df``.

    Executors write header-less part files in parallel into a fresh staging folder beside the target;
    the parts are then joined there in order behind a header line, the result replaces ``target`` in one step, and the
    staging folder is removed. A stopped export leaves an earlier file as it was.
    Booleans are ``true``/``false``, timestamps ISO 8601 in UTC with ``Z``, NULL an empty field, and
    fields holding commas, quotes or line breaks are quoted.
    """
    spark = df.sparkSession
    staging = f"{target}._parts-{uuid.uuid4().hex}"
    df = _no_blank_lines(df)
    header = ",".join(_csv_field(c) for c in df.columns) + "\n"
    df.write.options(**{**CSV_WRITE_OPTIONS, "timestampFormat": timestamp_format}).csv(staging)
    fs, _ = _fs(spark, staging)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    parts = sorted((st.getPath() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
                    if st.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    joined = jvm.org.apache.hadoop.fs.Path(f"{staging}/joined.csv")
    # No checksum sidecar file beside the export on file systems that write one (a no-op elsewhere);
    # the shared file-system object gets its default back once the file is created.
    fs.setWriteChecksum(False)
    try:
        out = fs.create(joined, True)
    finally:
        fs.setWriteChecksum(True)
    try:
        out.write(bytearray(header.encode("utf-8")))
        for p in parts:
            stream = fs.open(p)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()
    # Moved into place in one step, so readers see the old file or the whole new one.
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        joined, fs.makeQualified(jvm.org.apache.hadoop.fs.Path(target)), overwrite)
    # The staging folder was created above by this call, so removing it removes nothing else.
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return target


def dated_export_name(condition: str, as_of: dt.date) -> str:
    return f"{condition}_gaps_{as_of:%Y%m%d}.csv"


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV read back with every column as text: an empty field is NULL, a quoted empty field
    the empty string."""
    names = _header_names(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return _text_fields(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path))


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``row_number``: 1-based position of each row across the files, in file name then line order.

    ``monotonically_increasing_id`` orders rows within a partition; a partition's offset is the row
    count of earlier (file, partition) pairs, computed from one small per-partition count table, so no
    window gathers the rows themselves into one task.
    """
    tagged = df.select("*", F.input_file_name().alias("_file"), F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_file", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    order = Window.orderBy("_file", "_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", "_part", "_first",
                           F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_offset"))
    j = tagged.join(F.broadcast(offsets), ["_file", "_part"])
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return j.select(*df.columns, pos.cast("long").alias("row_number"))


def read_notes(spark: SparkSession, path: str) -> DataFrame:
    """Notes CSV (multi-line quoted notes) as ``(row_number, patient_id, clinical_note)``.

    Empty fields are empty strings. Without a ``patient_id`` column the id is ``P`` plus the row number
    padded to five digits; without ``clinical_note`` every note is empty.
    """
    df = read_csv_as_text(spark, path)
    cols = set(df.columns)
    pos = with_file_position(df)
    pid = (F.coalesce(F.col("patient_id"), F.lit("")) if "patient_id" in cols
           else F.format_string("P%05d", F.col("row_number")))
    note = F.coalesce(F.col("clinical_note"), F.lit("")) if "clinical_note" in cols else F.lit("")
    return pos.select("row_number", pid.alias("patient_id"), note.alias("clinical_note"))


AUDIT_WRITE_OPTIONS = {
    "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC",
    "encoding": "UTF-8", "lineSep": "\n",
}


def append_audit(events_nested: DataFrame, log_dir: str) -> None:
    """Append events (nested layout) to the JSON-lines log as new files; old lines are never touched."""
    events_nested.write.mode("append").options(**AUDIT_WRITE_OPTIONS).json(log_dir)


def audit_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Raw lines of a JSON-lines log folder as ``(log_file, line_no, line)``; a missing log is empty.

    ``line_no`` is the line's position within its file. A large file is read as several splits; each
    split's rows are contiguous within its task, and the splits of a file are ordered by their byte
    offset (``_metadata.file_block_start``), so the numbering holds however the splits are packed into
    tasks. The offsets table has one row per split.
    """
    fs, jpath = _fs(spark, log_dir)
    if not fs.exists(jpath):
        return spark.createDataFrame([], "log_file string, line_no bigint, line string")
    raw = spark.read.option("lineSep", "\n").text(log_dir)
    tagged = raw.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("log_file"),
                        F.col("_metadata.file_block_start").alias("_block"), F.spark_partition_id().alias("_p"),
                        F.monotonically_increasing_id().alias("_mid"))
    starts = tagged.groupBy("log_file", "_block", "_p").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("log_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select("log_file", "_block", "_p", "_first",
                            F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_o"))
    j = tagged.join(F.broadcast(offsets), ["log_file", "_block", "_p"])
    return j.select("log_file", (F.col("_o") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"),
                    "line")
