"""The full refresh: publication only when the contract holds and all 60 data tests pass."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardstar.plans import warehouse
from wardstar.plans.model import Warehouse
from wardstar.sources.layers import published_locations, register_views
from wardstar.sources.schemas import FOREIGN_KEYS, RAW_TABLES


def _clean_source(spark, folder: str) -> str:
    """Raw extracts reduced to rows that satisfy every declared test and the table
    contract (NULL keys, orphans, unaccepted sex values, over-wide strings and dates
    outside the calendar removed)."""
    w = Warehouse(spark, folder)
    raw = {name: w.raw(name) for name in RAW_TABLES}
    for name, spec in RAW_TABLES.items():
        for k in spec.key:
            raw[name] = raw[name].where(F.col(k).isNotNull())
        for c, width in spec.widths.items():
            raw[name] = raw[name].where(F.col(c).isNull() | (F.char_length(F.btrim(c, F.lit(" "))) <= width))
    raw["patients"] = raw["patients"].where(F.upper(F.btrim("sex", F.lit(" "))).isin("M", "F"))
    lo, hi = dt.date(2010, 1, 1), dt.date(2029, 12, 31)
    dated = (("hospital_visits", ("admission_date", "discharge_date")), ("prescriptions", ("prescribed_date",)))
    for name, cols in dated:
        for c in cols:
            raw[name] = raw[name].where(F.col(c).isNull() | F.col(c).between(lo, hi))
    order = ["cities", "addresses", "hospitals", "doctors", "patient_insurance", "prescriptions", "hospital_visits"]
    for child in order:
        for fk in FOREIGN_KEYS:
            if fk.child != child or fk.parent == "states":
                continue
            parent = raw[fk.parent].select(F.col(fk.parent_key).alias("_k")).distinct()
            df = raw[child]
            raw[child] = df.join(parent, df[fk.column] == parent["_k"], "left").where(
                F.col(fk.column).isNull() | F.col("_k").isNotNull()
            ).drop("_k")
    out = tempfile.mkdtemp(prefix="wardstar-clean-")
    for name, df in raw.items():
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_dirty_extracts_stop_before_publication(spark):
    root = tempfile.mkdtemp(prefix="wardstar-wh-")
    with pytest.raises(warehouse.DataTestsFailed):
        warehouse.refresh_warehouse(spark, data_dir("sf0.001"), root)
    assert published_locations(spark, os.path.join(root, "analytics")) == {}
    result = warehouse.refresh_warehouse(spark, data_dir("sf0.001"), root, raise_on_failure=False)
    assert not result.published and result.tests.count() == 60
    assert result.row_counts.count() == 9


def test_clean_extracts_publish_and_rerun_is_identical(spark):
    source = _clean_source(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="wardstar-wh-")
    first = warehouse.refresh_warehouse(spark, source, root, as_of=dt.date(2026, 1, 1))
    failed = first.tests.where(~F.col("passed")).collect()
    assert failed == [] and first.violations.count() == 0
    assert first.published
    marts = published_locations(spark, os.path.join(root, "analytics"))
    assert set(marts) == {"dim_date", "dim_medication", "dim_procedure", "dim_doctor", "dim_patient",
                          "fact_prescription", "fact_hospital_visit"}
    assert "analytics_dim_patient" in register_views(spark, os.path.join(root, "analytics"), "analytics_")
    assert spark.sql("SELECT count(*) FROM analytics_fact_hospital_visit").first()[0] > 0
    counts = {r.table_name: r.row_count for r in first.row_counts.collect()}
    second = warehouse.refresh_warehouse(spark, source, root, as_of=dt.date(2026, 1, 1))
    assert {r.table_name: r.row_count for r in second.row_counts.collect()} == counts
    again = published_locations(spark, os.path.join(root, "analytics"))
    for name in marts:
        a = spark.read.parquet(marts[name])
        b = spark.read.parquet(again[name])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
