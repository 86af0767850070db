"""How continuously prescriptions cover the lookback of a measure, to find therapy that lapsed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregap.functions.columns import pct
from caregap.operators import cohorts
from caregap.operators.specs import measure_code_sets

GROUP = ["measure_name", "patient_id", "class_name"]


def therapy_continuity(specs: DataFrame, conditions: DataFrame, medications: DataFrame, as_of: dt.date,
                       small: bool | None = None) -> DataFrame:
    """Per measure, diagnosed patient and drug class: days covered, their share, the longest break, and whether as_of is covered.

    A prescription covers the days from its start to the day before its end, or all later days without an end. Of prescriptions that
    start on the same day only the longest matters, so a patient and class keep at most one row for each day of the lookback.
    """
    small = cohorts.specs_small(specs) if small is None else small
    codes = measure_code_sets(specs)
    lookback = specs.select("measure_name", F.col("lookback_days").cast("int").alias("lookback_days"))
    drugs = cohorts.kind_codes(codes, "medication").select("measure_name", "class_name", F.col("code").alias("rxnorm_code")).join(
        lookback, "measure_name").withColumn("opens", F.date_sub(F.lit(as_of), F.col("lookback_days") - 1))
    last_day = F.least(F.coalesce(F.date_sub("med_end_date", 1), F.lit(as_of)), F.lit(as_of))
    stretches = (medications.filter("med_start_date is not null").join(cohorts.code_side(drugs, small), "rxnorm_code")
                 .filter(F.col("med_end_date").isNull() | (F.col("med_end_date") > F.col("med_start_date")))
                 .select(*GROUP, "opens", F.greatest("med_start_date", "opens").alias("first"), last_day.alias("last"))
                 .filter("first <= last").groupBy(*GROUP, "opens", "first").agg(F.max("last").alias("last")))
    earlier = Window.partitionBy(*GROUP).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    covered_until = F.coalesce(F.max("last").over(earlier), F.date_sub("opens", 1))
    steps = stretches.withColumn("until", covered_until).select(
        *GROUP, "last", F.greatest(F.lit(0), F.datediff("last", F.greatest("until", F.date_sub("first", 1)))).alias("new_days"),
        F.greatest(F.lit(0), F.datediff("first", "until") - 1).alias("pause"))
    cover = steps.groupBy(*GROUP).agg(F.sum("new_days").alias("days_covered"), F.max("pause").alias("pause"), F.max("last").alias("last"))
    classes = specs.select("measure_name", F.explode("medication_classes.class_name").alias("class_name")).distinct().join(lookback, "measure_name")
    rows = (cohorts.diagnosed_pairs(conditions, codes, small).join(cohorts.code_side(classes, small), "measure_name")
            .join(cover, GROUP, "left"))
    days = F.coalesce("days_covered", F.lit(0)).cast("long")
    longest = F.when(F.col("last").isNull(), F.col("lookback_days")).otherwise(F.greatest("pause", F.datediff(F.lit(as_of), "last")))
    return rows.select(*GROUP, days.alias("days_covered"), pct(days, F.col("lookback_days")).alias("covered_pct"),
                       longest.cast("long").alias("longest_break_days"),
                       F.coalesce(F.col("last") == F.lit(as_of), F.lit(False)).alias("covered_now"))
