"""Faults of the event topic and the raw load, on rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardstar import jobs
from wardstar.plans import events, warehouse


def test_topic_of_several_files_is_read_whole(spark, tmp_path):
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/patient_event_messages.parquet")
    messages.repartition(3).write.parquet(f"{tmp_path}/patient_event_messages.parquet")
    distinct = events.valid_events(messages).select("event_id").distinct().count()
    assert jobs.ingest_patient_events(spark, str(tmp_path)).count() == distinct > 0


def test_values_that_are_no_json_object(spark):
    values = ["", "  ", '{"event_id": "a"} and more', "[1]", None]
    rows = spark.createDataFrame([(0, k, v) for k, v in enumerate(values)], "msg_partition int, msg_offset long, value string")
    rows = rows.withColumn("received_at", F.current_timestamp())
    assert {r["reason"] for r in events.rejected_messages(rows).collect()} == {"not_json"}


def test_extract_without_a_declared_column_is_refused(spark, tmp_path):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/medications.parquet")
    table.withColumnRenamed("medication_cost", "cost").write.parquet(f"{tmp_path}/medications.parquet")
    with pytest.raises(warehouse.LoadFailed, match="medication_cost"):
        warehouse.load_raw_layer(spark, str(tmp_path), f"{tmp_path}/raw", tables=["medications"])
