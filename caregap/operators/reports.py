"""Dashboard and notebook analytics over a registry: filters, headline numbers, breakdowns, funnels.

All of them are aggregates or filters that Spark distributes; nothing is collected. Histograms first
reduce to one row per distinct value (a bounded domain such as ages) before computing bin edges, so the
global minimum and maximum are taken over a small frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregap.functions.columns import complement_pct, pct, ratio_half_up


def filter_options(registry: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL genders and races, and the age range, as one row."""
    return registry.agg(
        F.array_sort(F.collect_set("gender")).alias("genders"),
        F.array_sort(F.collect_set("race")).alias("races"),
        F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
    )


def slice_registry(registry: DataFrame, gender: str | None = None, race: str | None = None,
                   state: str | None = None, age_range: tuple[int, int] | None = None,
                   status: str = "all") -> DataFrame:
    """Rows passing every given filter. Without ``age_range`` the registry's own range applies, which
    drops rows with a NULL age."""
    out = registry
    for name, value in (("gender", gender), ("race", race), ("state", state)):
        if value is not None:
            out = out.filter(F.col(name) == value)
    if age_range is not None:
        lo, hi = age_range
        out = out.filter(F.col("age").between(lo, hi))
    else:
        # The default range is [min age, max age], which every non-NULL age satisfies.
        out = out.filter(F.col("age").isNotNull())
    if status == "gap_only":
        out = out.filter(F.col("has_care_gap"))
    elif status == "treated_only":
        out = out.filter(~F.col("has_care_gap"))
    elif status != "all":
        raise ValueError(f"unknown status {status!r}")
    return out


def kpi_cards(registry: DataFrame) -> DataFrame:
    g = registry.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("has_care_gap")).alias("gaps"),
        F.count_if(F.col("on_beta_blocker")).alias("_bb"),
        F.count_if(F.col("on_ace_arb")).alias("_ace"),
    )
    rate = pct(F.col("gaps"), F.col("total"), zero=0.0)
    return g.select(
        "total", "gaps", (F.col("total") - F.col("gaps")).alias("fully_treated"),
        rate.alias("gap_rate_pct"), complement_pct(rate).alias("treated_rate_pct"),
        pct(F.col("_bb"), F.col("total"), zero=0.0).alias("beta_blocker_rate_pct"),
        pct(F.col("_ace"), F.col("total"), zero=0.0).alias("ace_arb_rate_pct"),
    )


def dashboard_kpi_cube(registry: DataFrame, filters: tuple[str, ...] = ("gender", "race", "state")) -> DataFrame:
    """Headline numbers for every choice of the filters that some patient passes; NULL means that a column is not filtered.

    Patients are first counted per combination of stored values, and only these counts are rolled up. ``grouping`` tells a
    column that is not filtered from a missing value, which no choice names.
    """
    counts = registry.groupBy(*filters).agg(
        F.count(F.lit(1)).alias("total"), F.count_if("has_care_gap").alias("gaps"),
        F.count_if("on_beta_blocker").alias("bb"), F.count_if("on_ace_arb").alias("ace"))
    cube = counts.cube(*filters).agg(*[F.sum(c).alias(c) for c in ("total", "gaps", "bb", "ace")],
                                     *[F.grouping(c).alias(f"any_{c}") for c in filters])
    for c in filters:
        cube = cube.filter((F.col(f"any_{c}") == 1) | F.col(c).isNotNull())
    # Without any patient the row of totals has no number.
    total = F.col("total")
    return cube.filter(total > 0).select(
        *filters, "total", "gaps", (total - F.col("gaps")).alias("fully_treated"), pct(F.col("gaps"), total).alias("gap_rate_pct"),
        pct(F.col("bb"), total).alias("beta_blocker_rate_pct"), pct(F.col("ace"), total).alias("ace_arb_rate_pct"))


def gap_reason_counts(registry: DataFrame, gaps_only: bool = True) -> DataFrame:
    rows = registry.filter(F.col("has_care_gap")) if gaps_only else registry
    return (rows.groupBy("gap_reason").agg(F.count(F.lit(1)).alias("patient_count"))
            .orderBy(F.col("patient_count").desc(), F.col("gap_reason").asc_nulls_last()))


def gap_rate_by(registry: DataFrame, dim: str) -> DataFrame:
    """Gap count, patient count and rate per non-NULL value of ``dim``, values exactly as stored."""
    g = (registry.filter(F.col(dim).isNotNull()).groupBy(dim)
         .agg(F.count_if(F.col("has_care_gap")).alias("gap_count"), F.count(F.lit(1)).alias("total")))
    return g.select(dim, "gap_count", "total", pct(F.col("gap_count"), F.col("total")).alias("gap_rate"))


def gap_rate_by_gender(registry: DataFrame) -> DataFrame:
    return gap_rate_by(registry, "gender")


def gap_rate_by_race(registry: DataFrame) -> DataFrame:
    return gap_rate_by(registry, "race").orderBy(F.col("gap_rate").asc(), F.col("race").asc())


def gap_rate_by_state(registry: DataFrame) -> DataFrame:
    """Mart registry per state (NULL state its own row), largest first."""
    g = registry.groupBy("state").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("has_care_gap")).alias("gaps"),
        F.count_if(F.col("missing_beta_blocker")).alias("missing_beta_blocker"),
        F.count_if(F.col("missing_ace_arb")).alias("missing_ace_arb"),
    )
    return g.select("state", "patients", "gaps", pct(F.col("gaps"), F.col("patients")).alias("gap_rate_pct"),
                    "missing_beta_blocker", "missing_ace_arb").orderBy(
        F.col("patients").desc(), F.col("state").asc_nulls_last())


def _whole_frame() -> Window:
    """A window over a whole frame; used only on frames already reduced to a bounded size."""
    return Window.partitionBy(F.lit(0))


def age_histogram(registry: DataFrame, bins: int = 20) -> DataFrame:
    """Counts per equal-width age bin on [min, max] and gap status; the maximum falls in the last bin.

    Rows are first reduced to one per (age, has_care_gap), a domain bounded by the number of distinct
    ages, and the range and bins are computed on that small frame.
    """
    per_age = (registry.filter(F.col("age").isNotNull()).groupBy("age", "has_care_gap")
               .agg(F.count(F.lit(1)).alias("n")))
    w = _whole_frame()
    lo = F.min("age").over(w).cast("long")
    hi = F.max("age").over(w).cast("long")
    ranged = per_age.select("age", "has_care_gap", "n", lo.alias("lo"), hi.alias("hi"))
    # Bin b holds lo + (b-1)w <= age < lo + bw with w = (hi - lo) / bins; in integers that is
    # b - 1 = floor((age - lo) * bins / (hi - lo)).
    raw_bin = F.floor(((F.col("age") - F.col("lo")) * bins) / (F.col("hi") - F.col("lo"))).cast("int") + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    binned = ranged.select(b.alias("bin"), "has_care_gap", "n", "lo", "hi")
    g = binned.groupBy("bin", "has_care_gap").agg(
        F.sum("n").alias("patient_count"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    lo_d = F.col("lo").cast("double")
    w2 = (F.col("hi") - F.col("lo")).cast("double") / F.lit(float(bins))
    same = F.col("hi") == F.col("lo")
    return g.select(
        "bin", "has_care_gap",
        F.when(same, lo_d).otherwise(lo_d + (F.col("bin") - 1) * w2).alias("bin_lo"),
        F.when(same, lo_d).otherwise(lo_d + F.col("bin") * w2).alias("bin_hi"),
        F.col("patient_count").cast("long").alias("patient_count"),
    )


def mean_age_by_status(registry: DataFrame) -> DataFrame:
    g = registry.groupBy("has_care_gap").agg(
        F.sum(F.col("age").cast("long")).alias("_sum"), F.count("age").alias("_n"),
        F.count(F.lit(1)).alias("patient_count"))
    return g.select("has_care_gap", ratio_half_up(F.col("_sum"), F.col("_n"), 1).alias("mean_age"),
                    "patient_count")


def _stages(counts: DataFrame, names: list[str], *keep: str) -> DataFrame:
    """One row per stage from a one-row frame of counts ``_s1.._sN``, keeping the ``keep`` columns."""
    args = ", ".join(f"{i}, '{name}', `_s{i}`" for i, name in enumerate(names, start=1))
    return counts.select(*keep, F.expr(f"stack({len(names)}, {args})").alias("stage_order", "stage", "patients"))


def care_funnel(registry: DataFrame) -> DataFrame:
    """Three unnested stages on the unfiltered registry, each as a share of the first."""
    counts = registry.agg(F.count(F.lit(1)).alias("_s1"),
                          F.count_if(F.col("has_qualifying_encounter")).alias("_s2"),
                          F.count_if(~F.col("has_care_gap")).alias("_s3"))
    rows = _stages(counts, ["HF Diagnosed", "Qualifying Encounter", "Receiving Full GDMT"], "_s1")
    return rows.select(F.col("stage_order").cast("int"), "stage", F.col("patients").cast("long"),
                       pct(F.col("patients"), F.col("_s1")).alias("pct_of_initial"))


def cohort_funnel(registry: DataFrame) -> DataFrame:
    """Four nested stages: diagnosed, seen, on at least one class, on every class."""
    seen = F.col("has_qualifying_encounter")
    counts = registry.agg(
        F.count(F.lit(1)).alias("_s1"),
        F.count_if(seen).alias("_s2"),
        F.count_if(seen & (F.col("on_beta_blocker") | F.col("on_ace_arb"))).alias("_s3"),
        F.count_if(seen & F.col("on_beta_blocker") & F.col("on_ace_arb")).alias("_s4"))
    rows = _stages(counts, ["diagnosed", "seen", "on_therapy", "gap_closed"], "_s1", "_s2", "_s3")
    previous = (F.when(F.col("stage_order") == 2, F.col("_s1")).when(F.col("stage_order") == 3, F.col("_s2"))
                .when(F.col("stage_order") == 4, F.col("_s3")))
    return rows.select(F.col("stage_order").cast("int"), "stage", F.col("patients").cast("long"),
                       pct(F.col("patients"), previous).alias("pct_of_previous"))


def therapy_coverage(registry: DataFrame, classes: tuple[tuple[str, str], ...] = (
        ("beta_blocker", "on_beta_blocker"), ("ace_arb", "on_ace_arb"))) -> DataFrame:
    """Per therapy class: patients on it and missing it, with shares of the rows."""
    counts = registry.agg(F.count(F.lit(1)).alias("_n"),
                          *[F.count_if(F.col(flag)).alias(f"_on_{name}") for name, flag in classes])
    args = ", ".join(f"'{name}', `_on_{name}`" for name, _ in classes)
    rows = counts.select("_n", F.expr(f"stack({len(classes)}, {args})").alias("therapy_class", "on_count"))
    missing = F.col("_n") - F.col("on_count")
    return rows.select("therapy_class", F.col("on_count").cast("long"), missing.cast("long").alias("missing_count"),
                       pct(F.col("on_count"), F.col("_n")).alias("on_pct"),
                       pct(missing, F.col("_n")).alias("missing_pct"))


SEARCH_COLUMNS = ("patient_id", "age", "gender", "race", "state", "on_beta_blocker", "on_ace_arb",
                  "has_care_gap", "gap_reason")


def search_registry(registry: DataFrame, pattern: str = "") -> DataFrame:
    """Display columns of rows where a case-insensitive regex is found in any of them.

    Booleans are matched as ``True``/``False`` and integers as digits; NULL never matches.
    """
    shown = registry.select(*SEARCH_COLUMNS)
    if not pattern:
        return shown
    types = dict(shown.dtypes)

    def text(c: str) -> Column:
        if types[c] == "boolean":
            return F.when(F.col(c), F.lit("True")).when(~F.col(c), F.lit("False"))
        return F.col(c).cast("string")

    rx = "(?iu)" + pattern
    hit = None
    for c in SEARCH_COLUMNS:
        m = F.coalesce(text(c).rlike(rx), F.lit(False))
        hit = m if hit is None else (hit | m)
    return shown.filter(hit)


def spot_check_gaps(registry: DataFrame, medications: DataFrame, target_codes: tuple[str, ...],
                    n: int = 10, seed: int = 42, max_broadcast: int = 100_000) -> DataFrame:
    """A seeded sample of ``n`` gap patients with their total and target drug row counts.

    The sample is the ``n`` smallest seeded hashes of patient_id (a top-k, not a shuffle sort), so the
    same seed and data always give the same patients. The counts are one aggregate over the sampled
    patients' rows, reached by a broadcast semi join when ``n`` is small. The sample is stored first, so that
    the registry is built once.
    """
    from caregap.session import checkpoint_root

    checkpoint_root(registry.sparkSession)
    gaps = registry.filter(F.col("has_care_gap")).select("patient_id", "gap_reason")
    sample = (gaps.withColumn("_h", F.xxhash64(F.lit(seed), F.col("patient_id")))
              .orderBy("_h", "patient_id").limit(n).drop("_h").checkpoint())
    side = F.broadcast(sample) if n <= max_broadcast else sample
    meds = medications.join(side.select("patient_id"), "patient_id", "left_semi")
    counts = meds.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_medications"),
        F.count_if(F.col("rxnorm_code").isin(*target_codes)).alias("target_medications"))
    return sample.join(counts, "patient_id", "left").select(
        "patient_id", "gap_reason",
        F.coalesce(F.col("total_medications"), F.lit(0)).cast("long").alias("total_medications"),
        F.coalesce(F.col("target_medications"), F.lit(0)).cast("long").alias("target_medications"))


def gap_trend(snapshots: DataFrame, dates=()) -> DataFrame:
    """Gap rate per month of ``as_of_date``; the latest snapshot of a month stands for it.

    ``dates`` names the snapshots taken, so that one without any patient still gives its month a row.
    """
    per_date = snapshots.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("has_care_gap")).alias("gaps"))
    if dates:
        taken = snapshots.sparkSession.createDataFrame([(d,) for d in dates], "as_of_date date")
        per_date = taken.join(per_date, "as_of_date", "left").na.fill(0, ["patients", "gaps"])
    month = F.trunc("as_of_date", "month")
    latest = per_date.groupBy(month.alias("month")).agg(
        F.max(F.struct("as_of_date", "patients", "gaps")).alias("k"))
    return latest.select("month", F.col("k.patients").alias("patients"), F.col("k.gaps").alias("gaps"),
                         pct(F.col("k.gaps"), F.col("k.patients")).alias("gap_rate_pct")).orderBy("month")


def demographic_breakdown(registry: DataFrame) -> DataFrame:
    """Counts by gender and by race, each split by gap status; NULL values form their own group.

    Each row is emitted once per dimension with ``stack`` and counted in a single aggregate.
    """
    pairs = registry.select(
        F.expr("stack(2, 'gender', gender, 'race', race)").alias("dimension", "value"), "has_care_gap")
    return pairs.groupBy("dimension", "value", "has_care_gap").agg(F.count(F.lit(1)).alias("patient_count"))


def confidence_histogram(flat: DataFrame, bins: int = 10) -> DataFrame:
    """Events per confidence bin on [0, 1], every bin listed; 1.0 falls in the last bin."""
    conf = F.col("confidence_score")
    ok = flat.filter(conf.isNotNull() & (conf >= 0) & (conf <= 1))
    b = F.least(F.floor(conf * bins).cast("int") + 1, F.lit(bins))
    counts = ok.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("events"))
    spark = flat.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_lo"),
                    (F.col("bin") / F.lit(float(bins))).alias("bin_hi"),
                    F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"))
            .orderBy("bin"))


def approx_cohort_sizes(diagnosed: DataFrame, patients: DataFrame) -> DataFrame:
    """Diagnosed patients per (measure_name, state), for dashboards that would accept an estimate.

    ``diagnosed`` holds each patient once per measure and ``patients`` each patient once, so a plain count is exact, and
    cheaper than a sketch.
    """
    with_state = diagnosed.join(patients.select("patient_id", "state"), "patient_id", "left")
    return with_state.groupBy("measure_name", "state").agg(F.count("patient_id").cast("double").alias("approx_patients"))
