"""Staging layer: clean each raw extract and keep one row per key.

Cleaning strips spaces from the spec's text columns and upper-cases code
columns; everything else passes through unchanged, in raw order and types.
Rows are cleaned before deduplication, so rows that differ only by padding
collapse into one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions import trim_spaces, upper_code
from wardstar.operators.dedup import first_row_per_key
from wardstar.sources.schemas import RAW_TABLES, STATES, TableSpec


def clean(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the spec's trimming and upper-casing to the staged columns."""
    cols = []
    for c in spec.staged_columns:
        if c in spec.upper:
            cols.append(upper_code(c).alias(c))
        elif c in spec.trimmed:
            cols.append(trim_spaces(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(cols)


def stage(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Cleaned extract with one row per key value (NULL keys give one row)."""
    return first_row_per_key(clean(raw, spec), spec.key)


def stg_states(raw_cities: DataFrame) -> DataFrame:
    """State lookup derived from the city rows: one cleaned row per non-NULL state_id."""
    states = raw_cities.where(F.col("state_id").isNotNull()).select("state_id", "state_name", "state_abbr")
    return stage(states, STATES)


def stg_patient_insurance(raw: DataFrame) -> DataFrame:
    """Distinct patient-insurer pairs; a pair with a NULL side is kept once."""
    return raw.select("patient_id", "insurance_provider_id").distinct()


def staging_model(table: str) -> Callable[[DataFrame], DataFrame]:
    """The staging function of a raw extract."""
    if table == "patient_insurance":
        return stg_patient_insurance
    spec = RAW_TABLES[table]
    return lambda raw: stage(raw, spec)


class Staging:
    """Staged tables built lazily from a mapping of raw extracts.

    `raw` maps a raw table name to its DataFrame (or to a zero-argument
    callable returning it). Each staged table is built once per instance;
    nothing is cached in memory, so Spark prunes every plan to what its
    consumer needs.
    """

    def __init__(self, raw: dict[str, DataFrame | Callable[[], DataFrame]]):
        self._raw = raw
        self._read: dict[str, DataFrame] = {}
        self._built: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._read:
            src = self._raw[table]
            self._read[table] = src() if callable(src) else src
        return self._read[table]

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._built:
            if table == "states":
                self._built[table] = stg_states(self.raw("cities"))
            else:
                self._built[table] = staging_model(table)(self.raw(table))
        return self._built[table]
