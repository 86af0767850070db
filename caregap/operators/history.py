"""The flagship heart-failure registry at many as_of dates in one pass, for snapshots and trends.

Evaluating the registry once per date would scan every fact table once per date. Instead each fact
table is reduced once to what the as_of-dependent rules need, and each patient's row is expanded only
into the dates it belongs to:

* a drug class is "on" at date d when the class's latest start date is on or after d - 365, so one
  ``max(start)`` per patient and class decides every date;
* the heart-failure cohort at d holds patients whose latest row for some listed code is still open at d,
  i.e. whose greatest end date among those latest rows (NULL as open) is after d;
* a visit counts for all dates up to twelve months after it, so visits are counted per patient and number of
  dates they count for, and the count at a date adds up those that reach it. No visit is copied.

The result equals ``gap_registry`` evaluated at each date, plus an ``as_of_date`` column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.operators.enrich import latest_condition_rows
from caregap.operators.registry import HF_CLASSES, MART_REASONS, _two_class_reason
from caregap.operators.specs import HF_ICD10_CODES

OPEN_END = dt.date(9999, 12, 31)


def _dates_array(dates: list[dt.date]):
    return F.array(*[F.lit(d) for d in sorted(set(dates))])


def gap_registry_at_dates(patients: DataFrame, conditions: DataFrame, medications: DataFrame,
                          encounters: DataFrame, dates: list[dt.date], run_ts: dt.datetime,
                          lookback_days: int = 365) -> DataFrame:
    """``as_of_date`` plus every gap_registry column, for each date in ``dates``.

    Inputs are the strict stages (any as_of: only date columns that do not depend on it are used).
    """
    all_dates = _dates_array(dates)

    hf_latest = latest_condition_rows(conditions.filter(F.col("icd10_code").isin(*HF_ICD10_CODES)))
    open_until = (hf_latest.groupBy("patient_id")
                  .agg(F.max(F.coalesce(F.col("k.condition_end_date"), F.lit(OPEN_END))).alias("_open_until")))

    enc_static = encounters.groupBy("patient_id").agg(
        F.max("encounter_date").alias("last_encounter_date"),
        F.sum("total_claim_cost").cast("decimal(28,2)").alias("total_cost"))
    reach = F.expr(" + ".join(f"int(encounter_date >= add_months(DATE'{d}', -12))" for d in sorted(set(dates))))
    per_day = (encounters.filter(F.col("encounter_date") >= F.add_months(F.lit(min(dates)), -12))
               .groupBy("patient_id", "encounter_date").agg(F.count(F.lit(1)).alias("_n")))
    visits = (per_day.groupBy("patient_id", reach.alias("_reach")).agg(F.sum("_n").alias("_n"))
              .groupBy("patient_id").agg(F.collect_list(F.struct("_reach", "_n")).alias("_visits")))

    codes = sorted({c for cs in HF_CLASSES.values() for c in cs})
    starts = (medications.filter(F.col("rxnorm_code").isin(*codes) & F.col("med_start_date").isNotNull())
              .groupBy("patient_id")
              .agg(*[F.max(F.when(F.col("rxnorm_code").isin(*cs), F.col("med_start_date"))).alias(f"_start_{n}")
                     for n, cs in HF_CLASSES.items()]))

    cohort = (patients.join(open_until, "patient_id", "inner")
              .select("*", F.explode(F.filter(all_dates, lambda d: F.col("_open_until") > d)).alias("as_of_date")))
    place = F.array_position(all_dates, F.col("as_of_date"))
    counted = F.aggregate(F.filter("_visits", lambda v: v["_reach"] >= F.col("_place")), F.lit(0).cast("long"), lambda n, v: n + v["_n"])
    seen = (cohort.join(visits, "patient_id").withColumn("_place", place)
            .withColumn("encounters_last_12m", counted).filter("encounters_last_12m > 0"))
    j = seen.join(enc_static, "patient_id", "left").join(starts, "patient_id", "left")

    def on(name):
        return F.coalesce(F.col(f"_start_{name}") >= F.date_sub(F.col("as_of_date"), lookback_days), F.lit(False))

    on_bb, on_ace = on("beta_blocker"), on("ace_arb")
    return j.select(
        "as_of_date", "patient_id", "birth_date",
        (F.year("as_of_date") - F.year("birth_date")).cast("int").alias("age"),
        "gender", "race", "ethnicity", "state", "zip",
        F.col("encounters_last_12m").cast("long").alias("encounters_last_12m"), "last_encounter_date", "total_cost",
        on_bb.alias("on_beta_blocker"), on_ace.alias("on_ace_arb"), (on_bb & on_ace).alias("on_full_gdmt"),
        (~on_bb).alias("missing_beta_blocker"), (~on_ace).alias("missing_ace_arb"),
        (~on_bb | ~on_ace).alias("has_care_gap"),
        _two_class_reason(on_bb, on_ace, MART_REASONS).alias("gap_reason"),
        F.lit(run_ts).alias("gap_identified_at"),
    )
