"""Sources and sinks: CSV round trip, all-or-nothing loads, the lake and the JDBC summary."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import data_dir, multiset, rows_of_spark
from wardstar import jobs
from wardstar.plans import warehouse
from wardstar.plans.model import Warehouse
from wardstar.sources.extracts import inferred_types, read_csv_inferred, read_csv_text, write_csv_extract
from wardstar.sources.layers import published_locations
from wardstar.sources.schemas import RAW_TABLES


def test_csv_export_loads_back_without_loss(spark):
    work = tempfile.mkdtemp(prefix="wardstar-csv-")
    w = Warehouse(spark, data_dir("odd"))
    counts = {r.table_name: r.row_count for r in warehouse.export_raw_extracts(spark, w.raw_tables(), work).collect()}
    assert counts == {name: w.raw(name).count() for name in RAW_TABLES}
    exports = warehouse.published_exports(work, spark)
    assert set(exports) == set(RAW_TABLES)
    assert all("/raw/" in loc for loc in exports.values())
    warehouse.export_raw_extracts(spark, w.raw_tables(), work)  # replaces the first export
    loaded = warehouse.load_raw_layer(spark, f"{work}/raw", os.path.join(work, "loaded"), fmt="csv")
    assert {r.table_name: r.row_count for r in loaded.collect()} == counts
    back = warehouse.published_raw(spark, os.path.join(work, "loaded"))
    for name in RAW_TABLES:
        assert multiset(rows_of_spark(back[name])) == multiset(rows_of_spark(w.raw(name))), name


def test_failed_load_leaves_previous_layer(spark):
    work = tempfile.mkdtemp(prefix="wardstar-load-")
    src = os.path.join(work, "src")
    w = Warehouse(spark, data_dir("sf0.001"))
    for name in RAW_TABLES:
        w.raw(name).write.csv(os.path.join(src, name), header=True)
    raw_root = os.path.join(work, "raw")
    warehouse.load_raw_layer(spark, src, raw_root, fmt="csv")
    before = published_locations(spark, raw_root)
    # A visit file with a date that does not parse (made up for the test).
    bad = os.path.join(work, "bad")
    os.makedirs(os.path.join(bad, "hospital_visits"))
    for name in RAW_TABLES:
        if name != "hospital_visits":
            os.symlink(os.path.join(src, name), os.path.join(bad, name))
    with open(os.path.join(bad, "hospital_visits", "part-0.csv"), "w") as f:
        f.write("visit_id,admission_date,discharge_date,patient_id,doctor_id,hospital_id,insurance_provider_id,"
                "room_no,admission_type,procedure_id,diagnosis\n1,2024-13-45,,1,1,1,1,101,E,1,x\n")
    with pytest.raises(warehouse.LoadFailed):
        warehouse.load_raw_layer(spark, bad, raw_root, fmt="csv")
    assert published_locations(spark, raw_root) == before


def test_types_are_inferred_from_all_values(spark, tmp_path):
    """Values made up for the test."""
    columns = {
        "whole": ["00501", "-9223372036854775808", None],
        "beyond": ["9223372036854775808", "1", "+2"],
        "padded": [" 101", "7.", "\t.5"],
        "day": ["2024-02-29", "", "0001-01-01"],
        "no_day": ["2024-02-30", "2024-01-01", None],
        "flag": ["TRUE", "false", None],
        "suffix": ["12D", "1", "1"],
        "empty": ["", None, ""],
        "odd, `name`": ["a\nb", '"', "1"],
    }
    text = spark.createDataFrame(list(zip(*columns.values())), [*columns])
    write_csv_extract(text, f"{tmp_path}/values")
    found = {r.column_name: r.inferred_type for r in inferred_types(read_csv_text(spark, f"{tmp_path}/values").toDF(*columns)).collect()}
    assert [*found.values()] == ["whole", "decimal", "decimal", "date", "text", "boolean", "text", "text", "text"]
    typed = read_csv_inferred(spark, f"{tmp_path}/values").select("whole", "padded", "day", "flag")
    assert [kind for _, kind in typed.dtypes] == ["bigint", "double", "date", "boolean"]
    assert {r.whole for r in typed.collect()} == {501, -(1 << 63), None} and {r.padded for r in typed.collect()} == {101, 7, 0.5}


def test_exported_types_beside_declared_ones(spark):
    found = {(r.table_name, r.column_name): r for r in jobs.infer_extract_schemas(spark, data_dir("odd")).collect()}
    assert len(found) == sum(len(spec.columns) for spec in RAW_TABLES.values())
    assert found["hospital_visits", "room_no"].declared_type == "text" and found["hospital_visits", "room_no"].differs
    differing = {r.declared_type for r in found.values() if r.differs}
    assert differing == {"text"}
