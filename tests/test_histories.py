"""Patient histories, readmission rates and coverage, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir
from wardstar import jobs
from wardstar.operators.ordering import next_in_order, number_in_order
from wardstar.plans import analytics, events, histories, warehouse


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


def test_numbers_and_successors_cross_blocks(spark):
    from pyspark.sql import functions as F

    df = spark.range(50).select((F.col("id") % 2).alias("k"), (F.col("id") * 7 % 50).alias("v"))
    block = F.floor(F.col("v") / 9)
    numbered = {(r.k, r.v): r.n for r in number_in_order(df, ["k"], block, ["v"], "n").collect()}
    after = {(r.k, r.v): r.x and r.x.v for r in next_in_order(df, ["k"], block, ["v"], "x").collect()}
    for k in (0, 1):
        values = sorted(v for key, v in numbered if key == k)
        assert [numbered[k, v] for v in values] == list(range(1, len(values) + 1))
        assert [after[k, v] for v in values] == [*values[1:], None]


def test_episodes_join_on_a_shared_day_only(spark):
    rows = [(1, day(1), day(5), 1), (1, day(2), day(3), 2), (1, day(5), day(6), 1), (1, day(7), day(7), None),
            (2, day(4), day(3), 1), (None, day(1), day(2), 1)]
    visits = spark.createDataFrame(rows, "patient_id long, admission_date date, discharge_date date, hospital_id long")
    got = sorted(tuple(r) for r in histories.inpatient_episodes(visits).collect())
    assert got == [(1, day(1), day(6), 5, 3, 2), (1, day(7), day(7), 0, 1, 0)]


def test_followup_is_the_next_time_of_the_same_test(spark):
    def at(d, h=0):
        return dt.datetime(2025, 1, d, h)

    rows = [("a", 1, "T", at(1), True), ("b", 1, "T", at(1), True), ("c", 1, "U", at(2), False),
            ("d", 1, "T", at(9, 12), None), ("e", 1, "T", at(9, 12), False), ("f", 1, "T", at(20), True), ("g", 2, "T", at(3), None)]
    labs = spark.createDataFrame(rows, "event_id string, patient_id long, test_name string, event_time timestamp, abnormal_flag boolean")
    got = {r.event_id: (r.followup_time, r.followup_abnormal, r.hours_to_followup) for r in histories.abnormal_lab_followups(labs).collect()}
    assert got == {"a": (at(9, 12), False, 204.0), "b": (at(9, 12), False, 204.0), "f": (None, None, None)}


def test_patient_versions(spark, tmp_path):
    ddl = "patient_id long, first_name string, last_name string, dob date, sex string, blood_type string"

    def load(date, *rows):
        df = spark.createDataFrame([(i, "F", last, None, None, None) for i, last in rows], ddl)
        out = histories.apply_patient_load(spark, str(tmp_path), df, date)
        return sorted((r.patient_id, r.last_name, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in out.collect())

    first = [(1, "A", 1, None, True), (2, None, 1, None, True)]
    assert load(day(1), (1, "A"), (2, None)) == load(day(1), (1, "A"), (2, None)) == first
    second = [(1, "A", 1, 2, False), (1, "B", 2, None, True), (2, None, 1, None, True), (3, "C", 2, None, True)]
    assert load(day(2), (1, "B"), (3, "C")) == load(day(2), (1, "B"), (3, "C")) == second
    with pytest.raises(ValueError):
        load(day(1), (1, "Z"))


def test_every_discharge_before_a_readmission_counts(spark):
    rows = [(1, "H", 20250101, 20250105), (1, "H", 20250102, 20250106), (1, "H", 20250110, 20250110), (None, "H", 20250101, 20250102)]
    facts = spark.createDataFrame(rows, "patient_id long, hospital string, admission_date int, discharge_date int")
    r = analytics.readmission_rate_by_hospital(facts).first()
    assert (r.hospital, r.discharges, r.readmissions) == ("H", 3, 2)


def test_visit_without_an_id_keeps_its_events(spark):
    facts = spark.createDataFrame([(None, 1, "H", 20250101, 20250103)],
                                  "visit_id long, patient_id long, hospital string, admission_date int, discharge_date int")
    stored = spark.createDataFrame([(1, "x", dt.datetime(2025, 1, 2))], "patient_id long, event_type string, event_time timestamp")
    assert [tuple(r) for r in events.events_during_stay_by_type(stored, facts).collect()] == [("H", "x", 1)]


def test_events_of_stays_are_not_broadcast(spark, tmp_path):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    rows = [(0, k, dt.datetime(2025, 1, 1), f'{{"event_id": "{k}", "event_type": "t", "patient_id": {k}, "event_time": "2025-01-01T00:00:00Z"}}') for k in range(5000)]
    spark.createDataFrame(rows, "msg_partition int, msg_offset long, received_at timestamp, value string").coalesce(1).write.parquet(f"{tmp_path}/m")
    stored = events.stored_events(spark.read.parquet(f"{tmp_path}/m"), payload=False)
    facts = spark.createDataFrame([(1, "H", 20250101, 20250103)], "patient_id long, hospital string, admission_date int, discharge_date int")
    assert "BroadcastHashJoin" not in plan(events.events_during_stay_by_type(stored, facts))
    size = sum(f.stat().st_size for f in (tmp_path / "m").glob("*.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(size // 8))
    try:
        others = spark.range(10**6).withColumnRenamed("id", "patient_id")
        assert "BroadcastHashJoin" not in plan(others.join(stored, "patient_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_fields_of_another_type(spark):
    envelope = '"patient_id": 1, "event_time": "2025-01-01T00:00:00Z"'
    values = ['{"event_id": 5, "event_type": "t", %s}', '{"event_id": "a", "event_type": true, %s}', '{"event_id": null, "event_type": "t", %s}',
              '{"event_id": "b", "event_type": "t", %s} {}', '{"event_id": "c", "event_type": "admission", "room_no": 12, "diagnosis": {"a": 1}, "admission_type": "E", %s}',
              '{"event_id": "d", "event_type": "t", "x": 1, "x": 2, %s}']
    rows = [(0, k, dt.datetime(2025, 1, 1), v % envelope) for k, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "msg_partition int, msg_offset long, received_at timestamp, value string")
    reasons = {r.msg_offset: r.reason for r in events.rejected_messages(messages).collect()}
    assert reasons == {0: "missing_field", 1: "missing_field", 2: "missing_field", 3: "not_json"}
    r = events.typed_events(events.stored_events(messages), "admission").first()
    assert (r.event_id, r.room_no, r.diagnosis, r.admission_type) == ("c", None, None, "E")


def test_coverage_and_beds(spark):
    visits = spark.createDataFrame([(1, 1, 7, day(1), 3), (None, 1, 8, day(1), None), (3, 2, 7, day(1), 3), (4, None, 7, day(1), 3)],
                                   "visit_id long, patient_id long, insurance_provider_id long, admission_date date, procedure_id long")
    policies = spark.createDataFrame([(1, 7), (2, None)], "patient_id long, insurance_provider_id long")
    charges = spark.createDataFrame([(3, 5)], "procedure_id long, procedure_charge long")
    got = {(r.visit_id, r.billing_amount, r.has_other_policy) for r in analytics.visits_without_coverage(visits, policies, charges).collect()}
    assert got == {(None, 0, True), (3, 5, False)}
    census = spark.createDataFrame([("H", day(1), 31), ("H", day(9), 31), (None, day(1), 31)], "hospital string, census_date date, visits_in_house long")
    hospitals = spark.createDataFrame([(1, "H"), (2, "H"), (3, "H")], "hospital_id long, hospital_name string")
    beds = spark.createDataFrame([(1, 3), (1, 2), (2, 1), (3, None)], "hospital_id long, bed_count int")
    rows = {tuple(r) for r in analytics.bed_occupancy_by_month(census, hospitals, beds).collect()}
    assert rows == {("H", 2025, 1, 2.0, 4, 0.5), (None, 2025, 1, 1.0, None, None)}


def test_catalog_is_replaced(spark):
    first = {(r.schema_name, r.model_name, r.kind): r.row_count for r in jobs.publish_catalog(spark, data_dir("sf0.001")).collect()}
    again = {(r.schema_name, r.model_name, r.kind): r.row_count for r in jobs.publish_catalog(spark, data_dir("odd")).collect()}
    assert len(first) == 19 and set(first) == set(again)
    assert again["staging", "stg_patients", "view"] == jobs.stg_patients(spark, data_dir("odd")).count()
    assert again["analytics", "dim_patient", "table"] == jobs.dim_patient(spark, data_dir("odd")).count()


def test_failed_data_tests_can_stop_the_run(spark):
    with pytest.raises(warehouse.DataTestsFailed):
        jobs.data_quality_suite(spark, data_dir("odd"), raise_on_failure=True)


def test_reports_do_not_read_diagnoses_and_counts_do_not_shuffle_payloads(spark):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "diagnosis:string" not in plan(jobs.avg_stay_by_hospital(spark, data_dir("sf0.001")))
    assert "payload" not in plan(jobs.stored_event_counts(spark, data_dir("sf0.001")))
