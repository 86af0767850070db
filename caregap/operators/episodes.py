"""Care-gap episodes: when each patient's gap opened, how long it lasted and what ended it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def care_gap_episodes(history: DataFrame, dates: list[dt.date]) -> DataFrame:
    """One row per longest unbroken run of snapshot dates on which a patient has a gap.

    ``history`` holds one row per patient and date of ``dates``, as ``history.gap_registry_at_dates`` gives it. A date without
    a gap or without a row ends a run. What follows the run decides its outcome: ``treated`` when the patient is still in the
    registry on the next date, ``left_registry`` when not, and ``open`` when there is no next date.

    Each date has its place in the list. Within a run the place and the number of gaps so far grow together, so their difference
    names the run. One window over a patient's dates finds it, and a patient has at most as many rows as there are dates.
    """
    ordered = sorted(set(dates))
    days = F.array(*[F.lit(d) for d in ordered])
    by_date = Window.partitionBy("patient_id").orderBy("place")
    rows = (history.select("patient_id", "has_care_gap", "gap_reason", F.array_position(days, F.col("as_of_date")).alias("place"))
            .filter("place > 0")
            .withColumn("run", F.col("place") - F.count_if("has_care_gap").over(by_date))
            .withColumn("stays", F.coalesce(F.lead("place").over(by_date) == F.col("place") + 1, F.lit(False))))
    runs = rows.filter("has_care_gap").groupBy("patient_id", "run").agg(
        F.min(F.struct("place", "gap_reason")).alias("first"), F.max(F.struct("place", "gap_reason", "stays")).alias("last"),
        F.count(F.lit(1)).alias("snapshots"))
    closed_on = F.get(days, F.col("last.place").cast("int"))  # places count from 1, so this is the next date
    return runs.select(
        "patient_id", F.get(days, (F.col("first.place") - 1).cast("int")).alias("opened_on"),
        F.get(days, (F.col("last.place") - 1).cast("int")).alias("last_seen_on"), closed_on.alias("closed_on"), "snapshots",
        F.col("first.gap_reason").alias("first_reason"), F.col("last.gap_reason").alias("last_reason"),
        F.when(closed_on.isNull(), "open").when(F.col("last.stays"), "treated").otherwise("left_registry").alias("outcome"))
