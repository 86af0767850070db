"""The flagship gap registry kept current while rows of the raw exports arrive.

The four exports are read as streams and merged into one streaming aggregation per patient. What it keeps of a patient is
what the registry needs and can be merged in any order: the valid registration, the latest row of each heart-failure
code, visit totals and the therapy classes. Rows may therefore arrive split and ordered in any way, also before the
patient's registration. Spark stores these aggregates in its state store, applies each batch to them once across
restarts, and hands on only the patients that the batch touched.

Each batch writes those patients' new registry rows, or a mark that they do not qualify, to its own partition. A replayed
batch rewrites that partition with the same rows. The registry is every patient's newest row; once in ``merge_every``
batches it is written whole, so that readers never go through more than that many batches.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregap.operators import cohorts, enrich, registry, staging
from caregap.operators.specs import HF_ICD10_CODES
from caregap.session import checkpoint_root

SOURCES = ("patients", "encounters", "conditions", "medications")

REGISTRY = ("patient_id string, birth_date date, age int, gender string, race string, ethnicity string, state string, zip string, "
            "encounters_last_12m bigint, last_encounter_date date, total_cost decimal(28,2), on_beta_blocker boolean, "
            "on_ace_arb boolean, on_full_gdmt boolean, missing_beta_blocker boolean, missing_ace_arb boolean, "
            "has_care_gap boolean, gap_reason string, gap_identified_at timestamp")


def patient_facts(raw: dict[str, DataFrame], as_of: dt.date, lookback_days: int = 365) -> DataFrame:
    """One row per patient named in any of the raw tables, streamed or not, with all that the registry needs of them."""
    conditions = staging.stage_conditions(raw["conditions"], as_of).filter(F.col("icd10_code").isin(*HF_ICD10_CODES))
    drugs = cohorts.listed_drugs(staging.stage_medications(raw["medications"], as_of), registry.HF_CLASSES,
                                 registry.started_within(lookback_days))
    rows = [staging.patient_registrations(raw["patients"]),
            staging.stage_encounters(raw["encounters"]).select("patient_id", "encounter_date", "total_claim_cost"),
            conditions.select("patient_id", "icd10_code", enrich.condition_order().alias("k")),
            drugs.select("patient_id", "rxnorm_code")]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    latest = [F.max(F.when(F.col("icd10_code") == code, F.col("k"))).alias(code) for code in HF_ICD10_CODES]
    return merged.groupBy("patient_id").agg(F.max("r").alias("r"), *latest, *enrich.visit_totals(as_of),
                                            *cohorts.on_class(registry.HF_CLASSES))


def qualifies() -> F.Column:
    """A registered patient with an active heart-failure diagnosis and a visit in the last calendar year."""
    diagnosed = reduce(lambda a, b: a | b, (F.coalesce(F.col(f"{code}.is_active"), F.lit(False)) for code in HF_ICD10_CODES))
    return F.col("r").isNotNull() & diagnosed & (F.col("encounters_last_12m") >= 1)


class GapRegistryStream:
    """One registry under ``root``: ``changes`` by batch, ``merged`` registries, and the stream's ``checkpoint``.

    ``as_of`` and ``run_ts`` hold for the whole stream; a registry for another day is another stream.
    """

    def __init__(self, root: str, as_of: dt.date, run_ts: dt.datetime, merge_every: int = 50):
        self.as_of, self.run_ts, self.merge_every = as_of, run_ts, merge_every
        self.changes_dir = os.path.join(root, "changes")
        self.merged_dir = os.path.join(root, "merged")
        self.checkpoint_dir = os.path.join(root, "checkpoint")

    def start(self, raw: dict[str, DataFrame], available_now: bool = True):
        """Start the query over streams of the four raw tables."""
        checkpoint_root(raw["patients"].sparkSession)
        w = (patient_facts(raw, self.as_of).writeStream.outputMode("update").foreachBatch(self.revise)
             .option("checkpointLocation", self.checkpoint_dir))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start()

    def revise(self, facts: DataFrame, batch_id: int) -> None:
        """Store the verdicts on the patients that a batch touched."""
        patients = (facts.select("*", *staging.registration_columns(self.as_of), qualifies().alias("qualifies"))
                    .withColumn("total_cost", F.col("total_cost").cast("decimal(28,2)")))
        verdicts = registry.gap_rows(patients, self.run_ts, "qualifies")
        kept = [F.when(F.col("qualifies"), F.col(c)).alias(c) for c in verdicts.columns[1:-1]]
        self._write(verdicts.select("patient_id", *kept, "qualifies"), self.changes_dir, batch_id)
        if batch_id % self.merge_every == self.merge_every - 1:
            self._write(self._newest(facts.sparkSession, batch_id), self.merged_dir, batch_id)

    def registry(self, spark: SparkSession) -> DataFrame:
        """The registry for all rows that have arrived, one row per patient."""
        return self._newest(spark).drop("qualifies")

    def _write(self, rows: DataFrame, path: str, batch_id: int) -> None:
        (rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))

    def _stored(self, spark: SparkSession, path: str) -> tuple[DataFrame, list[int]]:
        """The rows stored under ``path`` and, from the names of its folders, their batches."""
        schema = f"{REGISTRY}, qualifies boolean, batch bigint"
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return spark.createDataFrame([], schema), []
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return spark.read.schema(schema).parquet(path), [int(n[6:]) for n in names if n.startswith("batch=")]

    def _newest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The last merged registry (of a batch below ``before``, if given) brought up to date with the changes since."""
        merged, batches = self._stored(spark, self.merged_dir)
        last = max((b for b in batches if before is None or b < before), default=-1)
        changes, _ = self._stored(spark, self.changes_dir)
        rows = merged.filter(F.col("batch") == last).union(changes.filter(F.col("batch") > last))
        row = F.struct(*(c for c in rows.columns if c not in ("patient_id", "batch")))
        newest = rows.groupBy("patient_id").agg(F.max_by(row, "batch").alias("row"))
        return newest.filter("row.qualifies").select("patient_id", "row.*")
