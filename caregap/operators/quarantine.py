"""Raw rows that staging drops or reads only in part, set aside with their problems so that the source can be corrected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.functions.columns import money, na_to_null, plain_decimal, strict_date, trim_ws, utc_instant

#: Columns without which staging drops a row.
REQUIRED = {"patients": ("id",), "encounters": ("id", "patient"), "conditions": ("patient", "code"), "medications": ("patient", "code"),
            "observations": ("patient", "code")}
#: How staging reads each typed column.
READ = {"patients": {"birthdate": strict_date},
        "encounters": {"start": utc_instant, "stop": utc_instant, "base_encounter_cost": money, "total_claim_cost": money,
                       "payer_coverage": money},
        "conditions": {"start": strict_date, "stop": strict_date}, "medications": {"start": strict_date, "stop": strict_date},
        "observations": {"date": strict_date, "value": lambda c: plain_decimal(c, 10, 4)}}


def with_problems(raw: DataFrame, table: str) -> DataFrame:
    """The affected rows of a raw table, unchanged, with ``problems``: (column_name, problem, value) of each offending value."""
    def problem(column, kind, value, found):
        return F.when(found, F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("problem"), value.cast("string").alias("value")))

    found = [problem(c, "missing", F.lit(None), na_to_null(c).isNull()) for c in REQUIRED[table]]
    for column, read in READ[table].items():
        unread = na_to_null(column).isNotNull() & read(column).isNull()
        if (table, column) == ("observations", "value"):  # other readings are text by nature
            unread &= F.lower(trim_ws("type")) == "numeric"
        found.append(problem(column, "unreadable", F.col(column), unread))
    return raw.withColumn("problems", F.array_compact(F.array(*found))).filter(F.size("problems") > 0)


def quarantine_raw_rows(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the affected rows of each table to ``<out_dir>/<table>`` and count every offending value.

    Returns (table_name, column_name, problem, value, row_count); ``value`` is the exact raw text, NULL where it is missing.
    """
    counts = []
    for table, raw in tables.items():
        rows = with_problems(raw, table)
        rows.write.mode("overwrite").parquet(f"{out_dir}/{table}")
        stored = raw.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/{table}")
        counts.append(stored.select(F.explode("problems").alias("p")).groupBy("p.column_name", "p.problem", "p.value").agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "column_name", "problem", "value", "row_count"))
    return reduce(DataFrame.unionByName, counts)
