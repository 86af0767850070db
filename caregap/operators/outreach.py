"""Who should reach out to whom: patients assigned to organizations, organizations compared, and one list of open gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.functions.columns import na_to_null, pct, strict_date


def patient_organizations(encounters: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """(patient_id, organization): the organization with most of a patient's visit days in the last ``days`` days.

    Ties go to the latest visit day, then to the smallest name. ``encounters`` are staged visits that keep the raw organization.
    """
    visits = (encounters.filter(F.col("raw_organization").isNotNull()
                                & F.col("encounter_date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of)))
              .groupBy("patient_id", "raw_organization", "encounter_date").agg(F.lit(1).alias("day")))
    per_organization = visits.groupBy("patient_id", "raw_organization").agg(F.sum("day").alias("days"), F.max("encounter_date").alias("last"))
    best = F.min(F.struct(-F.col("days"), -F.unix_date("last"), F.col("raw_organization").alias("organization")))
    return per_organization.groupBy("patient_id").agg(best.alias("best")).select("patient_id", "best.organization")


def organization_scorecards(registry: DataFrame, organizations: DataFrame) -> DataFrame:
    """Patients, gaps and gap rate per measure and organization; patients without an organization form a row with NULL."""
    return (registry.join(organizations, "patient_id", "left").groupBy(F.col("quality_measure").alias("measure_name"), "organization")
            .agg(F.count(F.lit(1)).alias("patients"), F.count_if("has_gap").alias("gaps"))
            .withColumn("gap_rate_pct", pct(F.col("gaps"), F.col("patients"))))


def deceased(raw_patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Ids with a registration that names a day of death up to ``as_of``."""
    died = raw_patients.select(na_to_null("id").alias("patient_id"), strict_date("deathdate").alias("day"))
    return died.filter(F.col("day") <= F.lit(as_of)).select("patient_id").distinct()


def outreach_worklist(registry: DataFrame, patients: DataFrame, dead: DataFrame, organizations: DataFrame) -> DataFrame:
    """Every known living patient with an open gap in any measure, once, with all gaps, the address and the organization.

    ``patients`` are staged patients with their contact details. Measures and reasons stand in the same order, by measure.
    """
    gap = F.struct(F.col("quality_measure").alias("measure"), F.col("gap_reason").alias("reason"))
    gaps = registry.filter("has_gap").groupBy("patient_id").agg(F.sort_array(F.collect_list(gap)).alias("gaps"))
    return (gaps.join(patients, "patient_id").join(dead, "patient_id", "left_anti").join(organizations, "patient_id", "left")
            .select("patient_id", "first_name", "last_name", "address", "city", "state", "zip", "organization",
                    F.size("gaps").cast("long").alias("open_gaps"), F.col("gaps.measure").alias("measures"),
                    F.col("gaps.reason").alias("gap_reasons")))
