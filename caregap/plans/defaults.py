"""Default run parameters and the staged inputs every registry job starts from."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from caregap.operators import cohorts, enrich, lenient, staging
from caregap.sources.tables import Tables

AS_OF = dt.date(2026, 7, 1)
RUN_TS = dt.datetime(2026, 7, 1, 6, 0, 0, tzinfo=dt.timezone.utc)
RUN_ID = "run-2026-07-01"
# First day of each month from 2025-07-01 to 2026-07-01: the default snapshot dates.
SNAPSHOT_DATES = tuple(dt.date(2025 + (6 + i) // 12, (6 + i) % 12 + 1, 1) for i in range(13))


@dataclass
class Staged:
    """Lazily staged tables of one folder at one as_of date."""

    spark: SparkSession
    folder: str
    as_of: dt.date = AS_OF
    frames: dict[str, DataFrame] | None = None  # tables to use instead of the folder's
    _cache: dict = field(default_factory=dict)

    @property
    def raw(self) -> Tables:
        return self._get("raw", lambda: Tables(self.spark, self.folder, self.frames))

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def patients(self) -> DataFrame:
        return self._get("patients", lambda: staging.stage_patients(self.raw.patients, self.as_of))

    @property
    def conditions(self) -> DataFrame:
        return self._get("conditions", lambda: staging.stage_conditions(self.raw.conditions, self.as_of))

    @property
    def medications(self) -> DataFrame:
        return self._get("medications", lambda: staging.stage_medications(self.raw.medications, self.as_of))

    @property
    def encounters(self) -> DataFrame:
        return self._get("encounters", lambda: staging.stage_encounters(self.raw.encounters))

    @property
    def observations(self) -> DataFrame:
        return self._get("observations", lambda: staging.stage_observations(self.raw.observations))

    @property
    def specs(self) -> DataFrame:
        return self.raw.measure_specs

    @property
    def codes_small(self) -> bool:
        """Whether all measures' code sets together are small enough to broadcast (checked once)."""
        return self._get("codes_small", lambda: cohorts.specs_small(self.specs))

    @property
    def patient_conditions(self) -> DataFrame:
        return enrich.patient_conditions(self.conditions, self.patients, self.as_of)

    @property
    def medication_recency(self) -> DataFrame:
        return enrich.medication_recency(self.medications, self.patients)

    @property
    def known_medications(self) -> DataFrame:
        return enrich.known_medications(self.medications, self.patients)

    @property
    def encounter_summary(self) -> DataFrame:
        return self._get("encounter_summary",
                         lambda: enrich.encounter_summary(self.encounters, self.patients, self.as_of))

    @property
    def lenient(self) -> dict[str, DataFrame]:
        raw = {n: getattr(self.raw, n) for n in ("patients", "conditions", "medications", "encounters",
                                                 "observations")}
        return self._get("lenient", lambda: lenient.lenient_views(raw, self.as_of))
