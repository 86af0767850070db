"""Properties that must hold for any data: exact rounding, monotone lookbacks, order independence."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caregap.functions.columns import pct
from caregap.operators import enrich, registry, staging
from caregap.plans import registries
from caregap.plans.defaults import AS_OF, RUN_TS
from caregap.sources.tables import read_table


def half_up_tenths(n, d):
    q = Fraction(100 * n, d) * 10
    return float((q + Fraction(1, 2)).__floor__()) / 10


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 6), st.integers(1, 10 ** 6)), min_size=1, max_size=200))
def test_percent_is_exact_half_up(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs] + [(23, 80), (1, 8), (0, 7)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", pct(F.col("n"), F.col("d")).alias("p"))
    for r in df.collect():
        assert r.p == half_up_tenths(r.n, r.d), (r.n, r.d, r.p)


def test_23_of_80(spark):
    assert spark.range(1).select(pct(F.lit(23), F.lit(80)).alias("p")).first().p == 28.8


def test_longer_lookback_never_removes_treated(spark, sf01):
    sets = [{r.patient_id for r in registries.treated_patients(spark, sf01, lookback_days=lb).collect()}
            for lb in (30, 365, 3650)]
    assert sets[0] <= sets[1] <= sets[2]


def test_longer_drug_lookback_never_adds_a_gap(spark, sf01):
    s = registries.Staged(spark, sf01)
    cohort = registries.hf_cohort(s)
    gaps = [{r.patient_id for r in registry.gap_registry(cohort, s.medications, RUN_TS, lb)
             .filter("has_care_gap").collect()} for lb in (90, 365, 1000)]
    assert gaps[0] >= gaps[1] >= gaps[2]


def test_registry_ignores_row_order_and_partitioning(spark, sf01):
    def build(shuffle):
        raw = {n: read_table(spark, sf01, n) for n in ("patients", "conditions", "medications", "encounters")}
        if shuffle:
            raw = {n: df.orderBy(F.rand(7)).repartition(13) for n, df in raw.items()}
        p = staging.stage_patients(raw["patients"], AS_OF)
        c = staging.stage_conditions(raw["conditions"], AS_OF)
        e = enrich.encounter_summary(staging.stage_encounters(raw["encounters"]), p, AS_OF)
        m = staging.stage_medications(raw["medications"], AS_OF)
        return sorted(map(tuple, registry.gap_registry(registry.patient_cohort(c, p, e, RUN_TS), m, RUN_TS)
                          .collect()), key=repr)

    assert build(False) == build(True)


def test_one_registry_row_per_patient_and_counts_add_up(spark, sf01):
    reg = registries.gap_registry(spark, sf01)
    n = reg.count()
    assert reg.select("patient_id").distinct().count() == n
    assert reg.filter("has_care_gap").count() + reg.filter("on_full_gdmt").count() == n
