"""Gap rates of every measure at many dates from one pass over the facts.

No rule of the config-driven registries has an upper bound in time: a diagnosis counts until it ends, a prescription until its
lookback is over, a failing lab reading likewise. So every fact affects all dates before some day, and the ranges of a patient's
facts merge into one by taking the latest day. That leaves three days for each patient and measure, whatever the number of facts
and dates. From them come the days on which a patient leaves the measure or changes its verdict, and adding those changes up in
date order gives the counts at every date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregap.functions.columns import pct
from caregap.operators import cohorts
from caregap.operators.specs import measure_code_sets, measure_params

PAIR = ["measure_name", "patient_id"]
BEFORE_ALL, AFTER_ALL = dt.date(1000, 1, 1), dt.date(9999, 12, 31)


def verdict_days(specs: DataFrame, conditions: DataFrame, medications: DataFrame, observations: DataFrame,
                 small: bool) -> DataFrame:
    """Per measure and patient, the first day on which the diagnosis, the therapy and the failing labs no longer count."""
    codes, params = measure_code_sets(specs), measure_params(specs)

    def coded(kind, code):
        side = cohorts.kind_codes(codes, kind).withColumnRenamed("code", code).join(
            params.select("measure_name", "lookback_days"), "measure_name")
        return cohorts.code_side(side, small)

    def after_lookback(day):
        return F.max(F.date_add(day, F.col("lookback_days") + 1))

    diagnosed = (conditions.join(coded("diagnosis", "icd10_code"), "icd10_code").groupBy(*PAIR)
                 .agg(F.max(F.coalesce("condition_end_date", F.lit(AFTER_ALL))).alias("in_until")))
    treated = (medications.filter("med_start_date is not null").join(coded("medication", "rxnorm_code"), "rxnorm_code")
               .groupBy(*PAIR).agg(after_lookback(F.col("med_start_date")).alias("treated_until")))
    fails = cohorts.failing(F.col("observation_value_numeric"), F.col("threshold"), F.col("direction"))
    labs = (observations.join(coded("lab", "loinc_code"), "loinc_code").filter(fails)
            .groupBy(*PAIR).agg(after_lookback(F.col("observation_date")).alias("lab_until")))
    return diagnosed.join(treated, PAIR, "left").join(labs, PAIR, "left")


def measure_counts_at_dates(specs: DataFrame, conditions: DataFrame, medications: DataFrame, observations: DataFrame,
                            dates: list[dt.date], small: bool | None = None) -> DataFrame:
    """(measure_name, as_of_date, patients, gaps) for every measure and date, also where there are no patients."""
    small = cohorts.specs_small(specs) if small is None else small
    days = verdict_days(specs, conditions, medications, observations, small)
    # Without a gap are the days from the end of the failing labs to the end of the therapy, while in the measure.
    start = F.coalesce("lab_until", F.lit(BEFORE_ALL))
    end = F.least(F.col("in_until"), F.coalesce("treated_until", F.lit(BEFORE_ALL)))

    def change(day, patients, gaps):
        return F.struct(day.alias("day"), F.lit(patients).alias("patients"), F.lit(gaps).alias("gaps"))

    never = F.array().cast("array<struct<day: date, patients: int, gaps: int>>")
    changes = F.concat(F.array(change(F.lit(BEFORE_ALL), 1, 1), change(F.col("in_until"), -1, -1)),
                       F.when(start < end, F.array(change(start, 0, -1), change(end, 0, 1))).otherwise(never))
    per_day = (days.select("measure_name", F.explode(changes).alias("c")).groupBy("measure_name", "c.day")
               .agg(F.sum("c.patients").alias("patients"), F.sum("c.gaps").alias("gaps")))
    wanted = specs.select("measure_name", F.explode(F.array(*[F.lit(d) for d in sorted(set(dates))])).alias("day"))
    # At most one row per measure and calendar day is left here.
    so_far = Window.partitionBy("measure_name").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = per_day.withColumn("asked", F.lit(False)).unionByName(
        wanted.select("*", F.lit(0).alias("patients"), F.lit(0).alias("gaps"), F.lit(True).alias("asked")))
    return (both.withColumn("patients", F.sum("patients").over(so_far)).withColumn("gaps", F.sum("gaps").over(so_far))
            .filter("asked").select("measure_name", F.col("day").alias("as_of_date"), "patients", "gaps"))


def measure_gap_trend(specs: DataFrame, conditions: DataFrame, medications: DataFrame, observations: DataFrame,
                      dates: list[dt.date], small: bool | None = None) -> DataFrame:
    """Gap rate per measure and month; the latest date of a month stands for it."""
    last = {d.replace(day=1): d for d in sorted(dates)}
    counts = measure_counts_at_dates(specs, conditions, medications, observations, list(last.values()), small)
    return counts.select("measure_name", F.trunc("as_of_date", "month").alias("month"), "patients", "gaps",
                         pct(F.col("gaps"), F.col("patients")).alias("gap_rate_pct"))
