"""The ingestion stream against the batch definition of the same tables.

The captured topic is split into three files by delivery time and streamed
one file per micro-batch, then resumed, and replayed with a new checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, multiset, rows_of_spark
from wardstar.plans import events
from wardstar.sources.extracts import read_messages
from wardstar.streaming import ingest, publish

STORED = ["event_id", "event_type", "patient_id", "event_time", "payload"]


@pytest.fixture(scope="module")
def topic(spark):
    """The sf0.01 messages as three files ordered by delivery month."""
    folder = tempfile.mkdtemp(prefix="wardstar-topic-")
    msgs = read_messages(spark, data_dir("sf0.01"))
    month = F.month("received_at")
    parts = [(1, 4), (5, 8), (9, 12)]
    for i, (lo, hi) in enumerate(parts):
        msgs.where(month.between(lo, hi)).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder, msgs


def _stage_parts(spark, src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for name in names:
        part = [f for f in os.listdir(os.path.join(src, name)) if f.endswith(".parquet")][0]
        with open(os.path.join(src, name, part), "rb") as fin, open(os.path.join(dst, f"{name}.parquet"), "wb") as fout:
            fout.write(fin.read())


def test_stream_matches_batch_and_survives_restart_and_replay(spark, topic):
    src, msgs = topic
    work = tempfile.mkdtemp(prefix="wardstar-stream-")
    landing = os.path.join(work, "landing")
    tables = ingest.EventTables(os.path.join(work, "tables"))
    checkpoint = os.path.join(work, "checkpoint")

    _stage_parts(spark, src, landing, ["part0"])
    ingest.drain(ingest.file_message_stream(spark, landing, max_files_per_trigger=1), tables, checkpoint)
    first = ingest.read_stored_events(spark, tables).count()
    assert first > 0

    _stage_parts(spark, src, landing, ["part1", "part2"])
    ingest.drain(ingest.file_message_stream(spark, landing, max_files_per_trigger=1), tables, checkpoint)
    stored = ingest.read_stored_events(spark, tables)
    batch = events.stored_events(msgs)
    assert multiset(rows_of_spark(stored.select(STORED))) == multiset(rows_of_spark(batch.select(STORED)))
    assert stored.select("event_id").distinct().count() == stored.count()

    before = stored.count()
    ingest.drain(
        ingest.file_message_stream(spark, landing, max_files_per_trigger=1), tables, os.path.join(work, "checkpoint2")
    )
    assert ingest.read_stored_events(spark, tables).count() == before

    q = ingest.read_quarantine(spark, tables).select("msg_partition", "msg_offset", "reason")
    assert multiset(rows_of_spark(q)) == multiset(
        rows_of_spark(events.rejected_messages(msgs).select("msg_partition", "msg_offset", "reason"))
    )
    # Consumed counts include every delivery, once per run over the topic: two runs here.
    consumed = {r.event_type: r.consumed for r in ingest.read_consumed_counts(spark, tables).collect()}
    once = {r.event_type: r.consumed for r in events.consumed_counts(events.valid_events(msgs)).collect()}
    assert consumed == {k: 2 * v for k, v in once.items()}

    vitals = events.typed_events(batch, "vital_sign")

    def check_aggregates():
        hourly = ingest.read_hourly_counts(spark, tables)
        assert multiset(rows_of_spark(hourly)) == multiset(rows_of_spark(events.hourly_counts(batch)))
        assert multiset(rows_of_spark(ingest.read_latest_vitals(spark, tables))) == multiset(
            rows_of_spark(events.latest_vitals(vitals))
        )
        assert multiset(rows_of_spark(ingest.read_vitals_hourly(spark, tables))) == multiset(
            rows_of_spark(events.vitals_hourly(vitals))
        )

    check_aggregates()
    # Compaction keeps every reader's result; batches after it still add on top.
    ingest.compact_partials(spark, tables)
    check_aggregates()
    ingest.drain(
        ingest.file_message_stream(spark, landing, max_files_per_trigger=1), tables, os.path.join(work, "checkpoint3")
    )
    ingest.compact_partials(spark, tables)
    check_aggregates()
    consumed = {r.event_type: r.consumed for r in ingest.read_consumed_counts(spark, tables).collect()}
    assert consumed == {k: 3 * v for k, v in once.items()}


def test_published_events_reingest_to_same_rows(spark, topic):
    _, msgs = topic
    work = tempfile.mkdtemp(prefix="wardstar-publish-")
    stored = events.stored_events(msgs)
    out = os.path.join(work, "published")
    publish.publish_to_files(stored, out)
    sent = spark.read.parquet(out)
    assert sent.count() == stored.count()
    as_topic = sent.select(
        F.lit(0).cast("int").alias("msg_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.current_timestamp().alias("received_at"),
        "value",
    )
    again = events.stored_events(as_topic)
    cols = ["event_id", "event_type", "patient_id", "event_time", "payload"]
    assert multiset(rows_of_spark(again.select(cols))) == multiset(rows_of_spark(stored.select(cols)))
