"""Gap registries: one row per cohort patient with therapy flags, a gap verdict and a reason.

Five definitions of a care gap coexist and disagree on the same data; each has its own function:

* ``gap_registry`` (mart): latest diagnosis row per code, known patients seen in the last calendar
  year, every therapy class required.
* ``measure_registry`` / ``measure_registry_labs`` (config): any active diagnosis row, orphans kept,
  any listed drug treats, optional lab targets.
* ``detect_gaps`` (minimal macro): caller code lists, treated only among known patients' drugs.
* ``runner_registry`` (dashboard): lenient staging, visit as a flag, every class required.
* ``active_therapy_registry``: config form where the drug must also still be active.

Fact tables are reduced to one row per patient (or per measure and patient) before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregap.operators import cohorts
from caregap.operators.enrich import latest_condition_rows
from caregap.operators.specs import (
    ACE_ARB_CODES, BETA_BLOCKER_CODES, HF_CONDITION, HF_ICD10_CODES, HF_MEASURE, HF_SPEC_RXNORM_CODES,
    measure_code_sets,
    measure_params,
)

HF_CLASSES = {"beta_blocker": BETA_BLOCKER_CODES, "ace_arb": ACE_ARB_CODES}

MART_REASONS = ("Missing both beta-blocker and ACE/ARB", "Missing beta-blocker",
                "Missing ACE inhibitor or ARB", "On complete GDMT")
RUNNER_REASONS = ("Missing both beta-blocker and ACE/ARB", "Missing beta-blocker therapy",
                  "Missing ACE inhibitor or ARB therapy", "Receiving full GDMT")
CONFIG_REASONS = ("Missing medication + out-of-range lab value", "Out-of-range lab value",
                  "Not on guideline-directed therapy", "Receiving appropriate therapy")


def _two_class_reason(on_bb, on_ace, reasons):
    both, no_bb, no_ace, ok = reasons
    return (F.when(~on_bb & ~on_ace, both).when(~on_bb, no_bb).when(~on_ace, no_ace).otherwise(ok))


def patient_cohort(conditions: DataFrame, patients: DataFrame, enc_summary: DataFrame,
                   run_ts: dt.datetime) -> DataFrame:
    """Known patients whose latest row for a heart-failure code is active, with visit totals.

    The code filter runs before the per-(patient, code) reduction; both are equivalent because the
    reduction is per code.
    """
    hf = conditions.filter(F.col("icd10_code").isin(*HF_ICD10_CODES))
    active = (latest_condition_rows(hf).filter(F.col("k.is_active"))
              .select("patient_id").distinct())
    cohort = patients.join(active, "patient_id", "inner")
    enc = enc_summary.select("patient_id", "total_encounters", "last_encounter_date", "encounters_last_12m",
                             "has_qualifying_encounter", "total_cost")
    return cohort.join(enc, "patient_id", "left").select(
        "patient_id", "birth_date", "age", "gender", "race", "ethnicity", "city", "state", "zip",
        "total_encounters", "last_encounter_date", "encounters_last_12m", "has_qualifying_encounter",
        "total_cost", F.lit(True).alias("has_hf_diagnosis"), F.lit(run_ts).alias("cohort_generated_at"),
    )


def gap_registry(cohort: DataFrame, medications: DataFrame, run_ts: dt.datetime,
                 lookback_days: int = 365) -> DataFrame:
    """Flagship heart-failure registry over the cohort's patients with a qualifying visit.

    ``medications`` are staged medications; a drug counts when its start is at most ``lookback_days``
    before as_of (stopped and future-dated drugs count). The class flags are one aggregate per patient.
    """
    seen = cohort.filter(F.col("has_qualifying_encounter"))
    # Reduced to one row per patient on a listed drug before the join; no second pass over the cohort.
    flags = cohorts.class_flags(medications, HF_CLASSES, started_within(lookback_days))
    return gap_rows(seen.join(flags, "patient_id", "left"), run_ts)


def started_within(lookback_days: int) -> Column:
    return F.coalesce(F.col("days_since_start") <= lookback_days, F.lit(False))


def gap_rows(patients: DataFrame, run_ts: dt.datetime, *also: str) -> DataFrame:
    """The flagship registry's verdicts for patients with their visit totals and ``on_<class>`` flags (NULL: not on it).

    ``also`` names further columns to keep, last.
    """
    on_bb = F.coalesce(F.col("on_beta_blocker"), F.lit(False))
    on_ace = F.coalesce(F.col("on_ace_arb"), F.lit(False))
    return patients.select(
        "patient_id", "birth_date", "age", "gender", "race", "ethnicity", "state", "zip",
        "encounters_last_12m", "last_encounter_date", "total_cost",
        on_bb.alias("on_beta_blocker"), on_ace.alias("on_ace_arb"),
        (on_bb & on_ace).alias("on_full_gdmt"),
        (~on_bb).alias("missing_beta_blocker"), (~on_ace).alias("missing_ace_arb"),
        (~on_bb | ~on_ace).alias("has_care_gap"),
        _two_class_reason(on_bb, on_ace, MART_REASONS).alias("gap_reason"),
        F.lit(run_ts).alias("gap_identified_at"), *also,
    )


CONFIG_COLUMNS = ["patient_id", "gender", "race", "age", "state", "zip", "is_treated", "has_gap",
                  "condition", "quality_measure", "gap_reason", "identified_at"]


def config_registry(specs: DataFrame, patients: DataFrame, conditions: DataFrame, medications: DataFrame,
                    observations: DataFrame | None, as_of: dt.date, run_ts: dt.datetime,
                    with_labs: bool = True, small: bool | None = None) -> DataFrame:
    """Registries of every spec in ``specs`` at once, keyed by (quality_measure, patient_id).

    Diagnosed patients (orphans kept) left-joined to treated and lab-gap pairs, then to demographics.
    Restrict ``specs`` to one measure for a single registry. ``small`` says whether the code sets may be
    broadcast; when not given it is checked here.
    """
    codes = measure_code_sets(specs)
    params = measure_params(specs)
    small = cohorts.specs_small(specs) if small is None else small
    dx = cohorts.diagnosed_pairs(conditions, codes, small)
    treated = cohorts.treated_pairs(medications, codes, params, small=small).withColumn("_treated", F.lit(True))
    reg = dx.join(treated, ["measure_name", "patient_id"], "left")
    if with_labs and observations is not None:
        # The left join to the diagnosed pairs already limits lab gaps to the cohort.
        lab = cohorts.lab_gap_pairs(observations, None, codes, params, as_of, small=small).withColumn(
            "_lab", F.lit(True))
        reg = reg.join(lab, ["measure_name", "patient_id"], "left")
    else:
        reg = reg.withColumn("_lab", F.lit(None).cast("boolean"))
    reg = reg.join(cohorts.code_side(params.select("measure_name", "condition_name"), small), "measure_name", "left")
    demo = patients.select("patient_id", "gender", "race", "age", "state", "zip")
    reg = reg.join(demo, "patient_id", "left")
    treated_c = F.coalesce(F.col("_treated"), F.lit(False))
    lab_c = F.coalesce(F.col("_lab"), F.lit(False))
    untreated, lab_gap, no_therapy, ok = CONFIG_REASONS
    reason = (F.when(~treated_c & lab_c, untreated).when(lab_c, lab_gap)
              .when(~treated_c, no_therapy).otherwise(ok))
    return reg.select(
        F.col("measure_name").alias("quality_measure"), "patient_id",
        F.col("condition_name").alias("condition"),
        "gender", "race", "age", "state", "zip",
        treated_c.alias("is_treated"), (~treated_c | lab_c).alias("has_gap"),
        reason.alias("gap_reason"), F.lit(run_ts).alias("identified_at"),
    )


def one_measure(specs: DataFrame, measure_name: str) -> DataFrame:
    return specs.filter(F.col("measure_name") == measure_name)


def measure_registry(specs, patients, conditions, medications, measure_name: str, as_of: dt.date,
                     run_ts: dt.datetime, observations: DataFrame | None = None,
                     with_labs: bool = False, small: bool | None = None) -> DataFrame:
    """One measure's registry ordered by gap first, then patient_id; labs only with ``with_labs``."""
    reg = config_registry(one_measure(specs, measure_name), patients, conditions, medications, observations,
                          as_of, run_ts, with_labs=with_labs, small=small)
    return reg.select(*CONFIG_COLUMNS).orderBy(F.col("has_gap").desc(), F.col("patient_id").asc_nulls_last())


def measure_registry_labs(specs, patients, conditions, medications, observations, measure_name: str,
                          as_of: dt.date, run_ts: dt.datetime, small: bool | None = None) -> DataFrame:
    return measure_registry(specs, patients, conditions, medications, measure_name, as_of, run_ts,
                            observations=observations, with_labs=True, small=small)


def all_measures_registry(specs, patients, conditions, medications, observations, as_of: dt.date,
                          run_ts: dt.datetime, small: bool | None = None) -> DataFrame:
    """Lab-aware registries of every spec stacked in one job (one scan of each fact table)."""
    reg = config_registry(specs, patients, conditions, medications, observations, as_of, run_ts, small=small)
    return reg.select("quality_measure", "patient_id", "condition", "gender", "race", "age", "state", "zip",
                      "is_treated", "has_gap", "gap_reason", "identified_at")


def encounter_gated_registry(specs, patients, conditions, medications, observations, encounters,
                             measure_name: str, as_of: dt.date, run_ts: dt.datetime,
                             small: bool | None = None) -> DataFrame:
    """measure_registry_labs limited, when the spec requires it, to patients with enough recent visits.

    Visits count within [as_of - lookback, as_of]; the spec's flag is applied as a column so the decision
    needs no driver round trip. Visits are first reduced to counts per (patient, day) and joined on the
    patient to the registry rows, which carry their spec's settings; every join is an equi-join.
    """
    spec = one_measure(specs, measure_name)
    small = cohorts.specs_small(spec) if small is None else small
    base = config_registry(spec, patients, conditions, medications, observations, as_of, run_ts, small=small)
    p = cohorts.code_side(measure_params(spec).withColumnRenamed("measure_name", "quality_measure"), small)
    rows = base.join(p.select("quality_measure", "lookback_days", "encounter_required", "min_encounters"),
                     "quality_measure", "left")
    per_day = (encounters.filter(F.col("encounter_date") <= F.lit(as_of))
               .groupBy("patient_id", "encounter_date").agg(F.count(F.lit(1)).alias("_n")))
    in_window = (rows.select("quality_measure", "patient_id", "lookback_days").join(per_day, "patient_id")
                 .filter(F.col("encounter_date") >= F.date_sub(F.lit(as_of), F.col("lookback_days"))))
    counts = in_window.groupBy("quality_measure", "patient_id").agg(F.sum("_n").alias("_visits"))
    gated = rows.join(counts, ["quality_measure", "patient_id"], "left")
    keep = (~F.coalesce(F.col("encounter_required"), F.lit(False))
            | (F.coalesce(F.col("_visits"), F.lit(0)) >= F.col("min_encounters")))
    return (gated.filter(keep).select(*CONFIG_COLUMNS)
            .orderBy(F.col("has_gap").desc(), F.col("patient_id").asc_nulls_last()))


def detect_gaps(conditions: DataFrame, known_medications: DataFrame, run_ts: dt.datetime,
                icd10_codes=HF_ICD10_CODES, rxnorm_codes=HF_SPEC_RXNORM_CODES,
                lookback_days: int = 365) -> DataFrame:
    """Minimal gap test: active diagnosis by caller codes; treated by caller drugs of known patients.

    ``known_medications`` are staged medications of known patients (``enrich.known_medications``).
    """
    dx = (conditions.filter(F.col("is_active") & F.col("icd10_code").isin(*icd10_codes))
          .select("patient_id").distinct())
    rx = list(rxnorm_codes)
    if rx:
        listed = F.col("rxnorm_code").isin(*rx) & (F.col("days_since_start") <= lookback_days)
        treated = known_medications.filter(listed).select("patient_id").distinct().withColumn("_t", F.lit(True))
    else:
        treated = known_medications.limit(0).select("patient_id").withColumn("_t", F.lit(True))
    t = F.coalesce(F.col("_t"), F.lit(False))
    return dx.join(treated, "patient_id", "left").select(
        "patient_id", t.alias("is_treated"), (~t).alias("has_gap"), F.lit(run_ts).alias("identified_at"))


def active_therapy_registry(specs, patients, conditions, medications, measure_name: str,
                            run_ts: dt.datetime, small: bool | None = None) -> DataFrame:
    """Config registry where a listed drug treats only if started within the lookback and still active."""
    spec = one_measure(specs, measure_name)
    codes = measure_code_sets(spec)
    params = measure_params(spec)
    small = cohorts.specs_small(spec) if small is None else small
    dx = cohorts.for_measure(cohorts.diagnosed_pairs(conditions, codes, small), measure_name)
    active = cohorts.for_measure(
        cohorts.treated_pairs(medications.filter(F.col("is_active")), codes, params, small=small), measure_name)
    r = dx.join(active.withColumn("_r", F.lit(True)), "patient_id", "left").join(
        patients.select("patient_id", "gender", "race", "birth_date", "age"), "patient_id", "left")
    rec = F.coalesce(F.col("_r"), F.lit(False))
    return r.select("patient_id", "gender", "race", "birth_date", "age", F.lit(True).alias("has_hf_diagnosis"),
                    rec.alias("is_receiving_gdmt"), (~rec).alias("has_care_gap"),
                    F.lit(run_ts).alias("gap_identified_at"))


def runner_registry(lenient: dict[str, DataFrame], as_of: dt.date, run_ts: dt.datetime,
                    sort: bool = True) -> DataFrame:
    """Dashboard registry over lenient staging: every active heart-failure patient, NULL id included.

    The 365-day visit is a flag, not a filter. Ordered by gap first, then patient_id, unless ``sort`` is
    false (for callers that aggregate it anyway).
    """
    dx = (lenient["lenient_conditions"].filter(F.col("is_active") & F.col("icd10_code").isin(*HF_ICD10_CODES))
          .select("patient_id").distinct())
    within = F.coalesce(F.col("days_since_start") <= 365, F.lit(False))
    flags = cohorts.class_flags(lenient["lenient_medications"].filter(F.col("patient_id").isNotNull()),
                                HF_CLASSES, within)
    seen = cohorts.recently_seen_patients(lenient["lenient_encounters"], as_of, 365).withColumn("_seen", F.lit(True))
    pats = lenient["lenient_patients"].filter(F.col("patient_id").isNotNull())
    r = dx.join(pats, "patient_id", "left").join(flags, "patient_id", "left").join(seen, "patient_id", "left")
    on_bb = F.coalesce(F.col("on_beta_blocker"), F.lit(False))
    on_ace = F.coalesce(F.col("on_ace_arb"), F.lit(False))
    out = r.select(
        "patient_id", "full_name", "gender", "race", "ethnicity", "age", "state", "zip",
        on_bb.alias("on_beta_blocker"), on_ace.alias("on_ace_arb"),
        F.coalesce(F.col("_seen"), F.lit(False)).alias("has_qualifying_encounter"),
        (~on_bb | ~on_ace).alias("has_care_gap"),
        _two_class_reason(on_bb, on_ace, RUNNER_REASONS).alias("gap_reason"),
        F.lit(HF_MEASURE).alias("quality_measure"), F.lit(HF_CONDITION).alias("condition"),
        F.lit(run_ts).alias("gap_identified_at"),
    )
    return out.orderBy(F.col("has_care_gap").desc(), F.col("patient_id").asc_nulls_last()) if sort else out


def gap_definition_comparison(specs: DataFrame, patients: DataFrame, conditions: DataFrame, medications: DataFrame,
                              encounters: DataFrame, as_of: dt.date, measure_name: str = HF_MEASURE,
                              small: bool | None = None) -> DataFrame:
    """The verdicts of all five definitions side by side per patient, NULL where a definition has no row for the patient.

    Every fact table is read and reduced to one row per patient once, with the rules of all definitions in the same aggregate.
    ``conditions`` and ``medications`` are strict stages that also keep the raw ``stop`` and ``code``, which the dashboard tests.
    """
    spec = one_measure(specs, measure_name)
    small = cohorts.specs_small(spec) if small is None else small
    codes = measure_code_sets(spec)

    def listed(rows: DataFrame, kind: str, code: str) -> DataFrame:
        side = cohorts.kind_codes(codes, kind).select(F.col("code").alias(code), "measure_name").dropDuplicates([code])
        side = side.join(measure_params(spec).select("measure_name", "lookback_days"), "measure_name").withColumn("in_spec", F.lit(True))
        return rows.join(cohorts.code_side(side, small), code, "left").withColumn("in_spec", F.coalesce("in_spec", F.lit(False)))

    def any_row(rule, name: str):
        return F.coalesce(F.bool_or(rule), F.lit(False)).alias(name)

    is_hf = F.col("icd10_code").isin(*HF_ICD10_CODES)
    coded = listed(conditions, "diagnosis", "icd10_code").filter(is_hf | F.col("in_spec"))
    per_code = latest_condition_rows(coded, any_row("is_active", "active"), any_row(F.col("raw_stop").isNull(), "open"),
                                     any_row("in_spec", "in_spec"))
    diagnosed = per_code.groupBy("patient_id").agg(
        any_row(is_hf & F.col("k.is_active"), "mart_dx"), any_row(F.col("in_spec") & F.col("active"), "config_dx"),
        any_row(is_hf & F.col("active"), "macro_dx"), any_row(is_hf & F.col("open"), "runner_dx"))

    days, drug = F.col("days_since_start"), F.col("rxnorm_code")
    in_spec = F.col("in_spec") & (days <= F.col("lookback_days"))
    classes = [any_row(column.isin(*of) & (days <= 365), f"{who}_{name}") for who, column in (("mart", drug), ("runner", F.col("raw_code")))
               for name, of in HF_CLASSES.items()]
    every = sorted({c for of in HF_CLASSES.values() for c in of} | set(HF_SPEC_RXNORM_CODES))
    treated = (listed(medications, "medication", "rxnorm_code").filter(days.isNotNull() & (F.col("in_spec") | drug.isin(*every)))
               .groupBy("patient_id").agg(*classes, any_row(in_spec, "config_rx"), any_row(in_spec & F.col("is_active"), "active_rx"),
                                          any_row(drug.isin(*HF_SPEC_RXNORM_CODES) & (days <= 365), "macro_rx")))
    seen = (encounters.filter(F.col("encounter_date") >= F.add_months(F.lit(as_of), -12)).groupBy("patient_id")
            .agg(F.lit(True).alias("seen")))
    known = patients.select("patient_id", F.lit(True).alias("known"))
    flags = [c for c in treated.columns if c != "patient_id"] + ["seen", "known"]
    r = diagnosed.join(treated, "patient_id", "left").join(seen, "patient_id", "left").join(known, "patient_id", "left").na.fill(False, flags)

    def on_both(who: str):
        return F.col(f"{who}_beta_blocker") & F.col(f"{who}_ace_arb")

    verdicts = {"mart_gap": F.when(F.col("mart_dx") & F.col("seen") & F.col("known"), ~on_both("mart")),
                "config_gap": F.when(F.col("config_dx"), ~F.col("config_rx")),
                "macro_gap": F.when(F.col("macro_dx"), ~(F.col("macro_rx") & F.col("known"))),
                "runner_gap": F.when(F.col("runner_dx"), ~on_both("runner")),
                "active_gap": F.when(F.col("config_dx"), ~F.col("active_rx"))}
    wide = r.select("patient_id", *[v.alias(n) for n, v in verdicts.items()])
    n_def = sum((F.col(n).isNotNull().cast("int") for n in verdicts), F.lit(0))
    n_gap = sum((F.coalesce(F.col(n).cast("int"), F.lit(0)) for n in verdicts), F.lit(0))
    return wide.filter(n_def > 0).select("*", n_def.cast("int").alias("n_definitions"), n_gap.cast("int").alias("n_gap"),
                                         ((n_gap > 0) & (n_gap < n_def)).alias("disagree"))
