"""Rewriting the event table between, before and after batches, on events made up for the test."""

from __future__ import annotations

import json

import pytest

from wardstar.streaming import ingest


def batch_of(spark, ids, kind="admission"):
    rows = [
        (0, i, json.dumps({"event_id": f"e{i}", "event_type": kind, "patient_id": i % 3, "event_time": f"2025-0{1 + i % 9}-02T00:30:00+00:00"}))
        for i in ids
    ]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, value string").selectExpr(
        "msg_partition", "msg_offset", "timestamp_seconds(1760000000 + msg_offset) received_at", "value"
    )


def content(spark, tables):
    return sorted(tuple(r) for r in ingest.read_stored_with_delivery(spark, tables).collect())


def ids(spark, tables):
    return sorted(r.event_id for r in ingest.read_stored_events(spark, tables).collect())


def test_rewriting_keeps_every_event_once(spark, tmp_path, monkeypatch):
    tables = ingest.EventTables(f"{tmp_path}/tables")
    ingest.optimize_events(spark, tables)
    assert content(spark, tables) == []

    stream = ingest.EventIngest(tables, "s")
    stream.process_batch(batch_of(spark, range(6)), 0)
    stream.process_batch(batch_of(spark, range(4, 9), "vital_sign"), 1)
    before = content(spark, tables)
    assert len(before) == 9

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "publish", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            ingest.optimize_events(spark, tables)
    assert content(spark, tables) == before

    for _ in range(2):
        ingest.optimize_events(spark, tables)
        assert content(spark, tables) == before

    # A retry of a batch that was rewritten, then one that holds old and new events.
    stream.process_batch(batch_of(spark, range(4, 9), "vital_sign"), 1)
    stream.process_batch(batch_of(spark, range(7, 12)), 2)
    assert ids(spark, tables) == sorted(f"e{i}" for i in range(12))
    counts = {r.event_type: r.events for r in ingest.read_hourly_counts(spark, tables).groupBy("event_type").agg({"events": "sum"}).toDF("event_type", "events").collect()}
    assert counts == {"admission": 9, "vital_sign": 3}
    ingest.optimize_events(spark, tables)
    assert ids(spark, tables) == sorted(f"e{i}" for i in range(12))


def test_filters_reach_the_rewritten_files(spark, tmp_path, capsys):
    tables = ingest.EventTables(f"{tmp_path}/tables")
    ingest.EventIngest(tables, "s").process_batch(batch_of(spark, range(9)), 0)
    ingest.optimize_events(spark, tables)
    found = ingest.read_event_table(spark, tables).where("event_type = 'admission' AND patient_id = 1 AND event_date = DATE'2025-02-02'")
    assert [r.event_id for r in found.collect()] == ["e1"]
    found.explain("formatted")
    plan = capsys.readouterr().out
    for filtered in ("EqualTo(event_type,admission)", "EqualTo(patient_id,1)", "EqualTo(event_date,2025-02-02)"):
        assert filtered in plan
    # Nothing is left to read of the batches' own files.
    assert "Union" not in plan


def land(spark, folder, name, ids):
    batch_of(spark, ids).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def drained(spark, folder, tables, checkpoint):
    messages = ingest.file_message_stream(spark, f"{folder}/*")
    ingest.drain(messages, tables, checkpoint)
    return ids(spark, tables)


def test_the_stream_knows_ids_without_reading_stored_events(spark, tmp_path, monkeypatch):
    tables, landing, checkpoint = ingest.EventTables(f"{tmp_path}/tables"), f"{tmp_path}/landing", f"{tmp_path}/checkpoint"
    land(spark, landing, "a", range(6))
    drained(spark, landing, tables, checkpoint)
    ingest.optimize_events(spark, tables)

    def never(*args):
        raise AssertionError("the event table was read")

    land(spark, landing, "b", range(3, 9))
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "read_event_table", never)
        ingest.drain(ingest.file_message_stream(spark, f"{landing}/*"), tables, checkpoint)
    assert ids(spark, tables) == [f"e{i}" for i in range(9)]


def test_a_batch_that_failed_halfway_is_stored_once(spark, tmp_path, monkeypatch):
    tables, landing, checkpoint = ingest.EventTables(f"{tmp_path}/tables"), f"{tmp_path}/landing", f"{tmp_path}/checkpoint"
    land(spark, landing, "a", range(4))
    drained(spark, landing, tables, checkpoint)
    land(spark, landing, "b", range(2, 8))

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "write_tables", stopped)
        with pytest.raises(Exception, match="stopped"):
            drained(spark, landing, tables, checkpoint)
    # Its events are written, but readers and rewrites leave them out until it has finished.
    assert ids(spark, tables) == [f"e{i}" for i in range(4)]
    ingest.optimize_events(spark, tables)
    assert drained(spark, landing, tables, checkpoint) == [f"e{i}" for i in range(8)]


def test_a_checkpoint_that_others_have_overtaken_is_refused(spark, tmp_path):
    tables, landing = ingest.EventTables(f"{tmp_path}/tables"), f"{tmp_path}/landing"
    land(spark, landing, "a", range(4))
    drained(spark, landing, tables, f"{tmp_path}/first")
    # A replay that finds nothing new does no harm.
    assert drained(spark, landing, tables, f"{tmp_path}/second") == [f"e{i}" for i in range(4)]
    land(spark, landing, "b", range(3, 6))
    assert drained(spark, landing, tables, f"{tmp_path}/first") == [f"e{i}" for i in range(6)]
    with pytest.raises(ValueError, match="another stream"):
        drained(spark, landing, tables, f"{tmp_path}/second")
    assert drained(spark, landing, tables, f"{tmp_path}/third") == [f"e{i}" for i in range(6)]


def test_a_new_id_is_looked_up_once_in_the_state(spark, tmp_path):
    land(spark, f"{tmp_path}/landing", "a", range(100))
    messages = ingest.file_message_stream(spark, f"{tmp_path}/landing/*")
    query = ingest.start_event_ingest(messages, ingest.EventTables(f"{tmp_path}/tables"), f"{tmp_path}/checkpoint")
    query.awaitTermination()
    states = [json.loads(progress.json)["stateOperators"] for progress in query.recentProgress]
    assert sum(state["customMetrics"]["rocksdbGetCount"] for batch in states for state in batch) == 100
