"""The warehouse model over one source folder: raw, staged, marts and stored events.

Every accessor returns a lazily planned DataFrame. Nothing is cached in
memory; jobs that reuse a table several times write it out and read it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.plans import events, marts
from wardstar.plans.staging import Staging
from wardstar.sources.extracts import read_extract, read_messages
from wardstar.sources.schemas import RAW_TABLES


class Warehouse:
    """Raw extracts in `source` and every model derived from them."""

    def __init__(self, spark: SparkSession, source: str, fmt: str = "parquet", as_of: dt.date | None = None,
                 unread: dict[str, list[str]] | None = None):
        """`unread` names, by raw table, last columns that a job has no use for: they are NULL and not read."""
        self.spark = spark
        self.source = source
        self.as_of = as_of
        self.staging = Staging(
            {name: (lambda n=name: self._read(n, fmt, (unread or {}).get(n, []))) for name in RAW_TABLES}
        )

    def _read(self, table: str, fmt: str, unread: list[str]) -> DataFrame:
        df = read_extract(self.spark, self.source, table, fmt)
        return df.withColumns({c: F.lit(None).cast(df.schema[c].dataType) for c in unread}) if unread else df

    def raw(self, table: str) -> DataFrame:
        return self.staging.raw(table)

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in RAW_TABLES}

    def stg(self, table: str) -> DataFrame:
        return self.staging[table]

    def staged_tables(self) -> dict[str, DataFrame]:
        return {name: self.stg(name) for name in ["states", *RAW_TABLES]}

    def dim_date(self, style: str = "full") -> DataFrame:
        return marts.dim_date(self.spark, style=style)

    def dim_medication(self) -> DataFrame:
        return marts.dim_medication(self.stg("medications"))

    def dim_procedure(self) -> DataFrame:
        return marts.dim_procedure(self.stg("procedures"))

    def dim_doctor(self) -> DataFrame:
        return marts.dim_doctor(
            self.stg("doctors"), self.stg("hospitals"), self.stg("addresses"), self.stg("cities"), self.stg("states")
        )

    def dim_patient(self, age_mode: str = "completed") -> DataFrame:
        # Policies are ranked with dense_rank, so repeated raw pairs share a rank and the
        # raw bridge gives the same insurers as its distinct pairs, one shuffle sooner.
        return marts.dim_patient(
            self.stg("patients"), self.raw("patient_insurance"), self.stg("insurance_providers"), self.as_of, age_mode
        )

    def fact_prescription(self) -> DataFrame:
        return marts.fact_prescription(self.stg("prescriptions"), self.stg("medications"))

    def fact_hospital_visit(self) -> DataFrame:
        return marts.fact_hospital_visit(
            self.stg("hospital_visits"), self.stg("hospitals"), self.stg("insurance_providers"), self.stg("procedures")
        )

    def marts(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date(),
            "dim_medication": self.dim_medication(),
            "dim_procedure": self.dim_procedure(),
            "dim_doctor": self.dim_doctor(),
            "dim_patient": self.dim_patient(),
            "fact_prescription": self.fact_prescription(),
            "fact_hospital_visit": self.fact_hospital_visit(),
        }

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.source)

    def valid_events(self) -> DataFrame:
        return events.valid_events(self.messages())

    def stored_events(self, payload: bool = True) -> DataFrame:
        return events.stored_events(self.messages(), payload=payload)

    def typed_events(self, event_type: str) -> DataFrame:
        return events.typed_events(self.stored_events(), event_type)
