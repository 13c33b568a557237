"""Low-oxygen alerts over readings that arrive out of order, on readings made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from wardstar.streaming import alerts, ingest

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def message(k: int, hour: float, spo2: int | None, patient: int = 1) -> tuple:
    time = (START + dt.timedelta(hours=hour)).isoformat()
    value = {"event_id": f"e{k}", "event_type": "vital_sign", "patient_id": patient, "event_time": time, "spo2_pct": spo2}
    return 0, k, START, json.dumps(value)


def test_late_readings_correct_alerts(spark, tmp_path):
    tables = ingest.EventTables(str(tmp_path / "tables"))

    def after(*messages: tuple) -> list[tuple]:
        batch = spark.createDataFrame(list(messages), "msg_partition int, msg_offset long, received_at timestamp, value string")
        batch.write.mode("append").parquet(str(tmp_path / "topic"))
        ingest.drain(ingest.file_message_stream(spark, str(tmp_path / "topic")), tables, str(tmp_path / "checkpoint"))
        alerts.refresh_low_oxygen(spark, tables, str(tmp_path / "alerts"))
        found = alerts.read_low_oxygen_alerts(spark, str(tmp_path / "alerts")).collect()
        return sorted((r.first_event_id, r.patient_id, r.readings, r.lowest_spo2_pct) for r in found)

    assert after() == []
    # Exactly 24 hours apart counts, a single reading or one without a value doesn't.
    assert after(message(1, 20, 90), message(2, 44, 88), message(3, 70, 91), message(4, 1, 80, 2), message(5, 2, None, 2)) == [("e1", 1, 2, 88)]
    # A late low reading joins runs over two midnights.
    assert after(message(6, 50, 91)) == [("e1", 1, 4, 88)]
    # A late normal reading splits them; a resend changes nothing.
    assert after(message(7, 46, 97), message(1, 20, 10)) == [("e1", 1, 2, 88), ("e6", 1, 2, 91)]
    # Once no run has two readings, no alert is left of the first.
    assert after(message(8, 30, 92)) == [("e6", 1, 2, 91)]
