"""Row numbers within groups that may hold a large share of all rows.

A plain ``row_number() OVER (PARTITION BY g ORDER BY day, ...)`` sorts each group in a single task. Here a group is
numbered in two levels: rows are counted per group and day, those small counts are added up over the days, and only the
rows of one day are put in order together. Equal rows are counted as one row with copies first and written out again at
the end, so a row repeated very often costs no more to sort than a single one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Copies of one row that are written out from one array, which bounds the memory it takes.
COPIES_AT_ONCE = 10_000


def number_by_day(df: DataFrame, keys: list[str], day: str, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` plus ``name``: each row's 1-based place in its ``keys`` group, latest ``day`` first (NULL before all),
    then by ``order``, which should name every other column that can differ. Equal rows take consecutive numbers."""
    group = [*keys, day]
    before = (Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy(*keys).orderBy(F.col(day).desc_nulls_first()).rowsBetween(*before)
    days = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_on_day")).select(
        *[F.col(c).alias(f"_of_{c}") for c in group],
        F.coalesce(F.sum("_on_day").over(earlier_days), F.lit(0)).alias("_before_day"))

    same_day = Window.partitionBy(*group).orderBy(*order).rowsBetween(*before)
    placed = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_before_row", F.coalesce(F.sum("_copies").over(same_day), F.lit(0)))
              .join(days, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group]))

    first = F.col("_before_day") + F.col("_before_row") + 1
    step = F.lit(COPIES_AT_ONCE).cast("long")
    runs = placed.select(*df.columns, (first + F.col("_copies") - 1).alias("_last"),
                         F.explode(F.sequence(first, first + F.col("_copies") - 1, step)).alias("_from"))
    numbers = F.sequence("_from", F.least(F.col("_from") + step - 1, "_last"))
    return runs.select(*df.columns, F.explode(F.transform(numbers, lambda n: n.cast("int"))).alias(name))
