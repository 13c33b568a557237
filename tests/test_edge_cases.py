"""Hand-built rows with known answers for the semantic edge cases.

All names, ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardstar.operators.checks import ForeignKeyCheck, orphans
from wardstar.plans import analytics, events, histories, marts, quality, reports, staging
from wardstar.sources.schemas import RAW_TABLES

D = dt.date


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_TABLES[table].ddl)


def test_dedup_keeps_same_whole_row_in_any_order(spark):
    a = (1, " Ann ", "Lee", D(1990, 1, 1), " f", "o+")
    b = (1, "Ann", "Leigh", D(1990, 1, 1), "F", "O+")
    for rows in ([a, b], [b, a]):
        out = staging.stage(raw(spark, "patients", rows), RAW_TABLES["patients"]).collect()
        assert len(out) == 1
        assert tuple(out[0]) == (1, "Ann", "Lee", D(1990, 1, 1), "F", "O+")


def test_null_keys_collapse_to_one_row(spark):
    rows = [(None, "A", "B", None, "M", "A+"), (None, "C", "D", None, "F", "B+"), (2, "E", "F", None, "M", "O-")]
    out = staging.stage(raw(spark, "patients", rows), RAW_TABLES["patients"])
    assert out.count() == 2
    assert out.where(F.col("patient_id").isNull()).count() == 1


def test_trimming_keeps_tabs_and_upper_cases_codes(spark):
    rows = [(1, "\tAnn ", "   ", None, " m", " ab+ ")]
    out = staging.stage(raw(spark, "patients", rows), RAW_TABLES["patients"]).first()
    assert out["first_name"] == "\tAnn"
    assert out["last_name"] == ""
    assert out["sex"] == "M"
    assert out["blood_type"] == "AB+"


def test_states_derived_from_cities(spark):
    rows = [(1, "X", 5, " State of A ", " ab"), (2, "Y", 5, "State of A", "AB "), (3, "Z", None, "Q", "QQ")]
    out = staging.stg_states(raw(spark, "cities", rows)).collect()
    assert [tuple(r) for r in out] == [(5, "State of A", "AB")]


def test_calendar_row_and_styles(spark):
    full = marts.dim_date(spark).where(F.col("actual_dt") == D(2024, 12, 29)).first()
    assert (full.julian_day, full.day_name, full.day_abbrev, full.day_in_week, full.day_in_year, full.quarter) == (
        20241229, "Sunday", "Sun", 7, 364, 4)
    assert (full.month_name, full.month_abbrev, full.year_name, full.year_num) == ("December", "Dec", "2024", 2024)
    short = marts.dim_date(spark, style="short").where(F.col("actual_dt") == D(2024, 12, 29)).first()
    assert (short.day_name, short.month_name, short.day_in_week) == ("Sun", "Dec", 0)
    assert marts.dim_date(spark).count() == 7305


def test_doctor_with_hospital_lacking_address(spark):
    docs = raw(spark, "doctors", [(1, "A", "B", 10, "Cardio", "555")]).drop()
    hosp = raw(spark, "hospitals", [(10, "General", None, "123")])
    addr = raw(spark, "addresses", [(7, "Main", 3, "00501")])
    cities = spark.createDataFrame([(3, "Town", 9)], "city_id bigint, city_name string, state_id bigint")
    states = spark.createDataFrame([(9, "State", "ST")], "state_id bigint, state_name string, state_abbr string")
    r = marts.dim_doctor(docs, hosp, addr, cities, states).first()
    assert (r.hospital_affi, r.hospital_phone_no, r.hospital_zip, r.hospital_city, r.hospital_state) == (
        "General", "123", None, None, None)


@pytest.mark.parametrize(
    "dob,as_of,age,band",
    [
        (D(2008, 1, 2), D(2026, 1, 1), 17, "Under 18"),
        (D(2008, 1, 1), D(2026, 1, 1), 18, "18-34"),
        (D(1991, 1, 1), D(2026, 1, 1), 35, "35-54"),
        (D(1991, 1, 2), D(2026, 1, 1), 34, "18-34"),
        (D(1971, 1, 2), D(2026, 1, 1), 54, "35-54"),
        (D(1971, 1, 1), D(2026, 1, 1), 55, "55-74"),
        (D(1951, 1, 2), D(2026, 1, 1), 74, "55-74"),
        (D(1951, 1, 1), D(2026, 1, 1), 75, "75+"),
        (D(2000, 2, 29), D(2018, 2, 28), 17, "Under 18"),
        (D(2000, 2, 29), D(2018, 3, 1), 18, "18-34"),
        (None, D(2026, 1, 1), None, "75+"),
        (D(2027, 6, 1), D(2026, 1, 1), -1, "Under 18"),
    ],
)
def test_age_and_band(spark, dob, as_of, age, band):
    pats = raw(spark, "patients", [(1, "A", "B", dob, "M", "A+")])
    pi = raw(spark, "patient_insurance", [])
    ins = raw(spark, "insurance_providers", [])
    r = marts.dim_patient(pats, pi, ins, as_of=as_of).first()
    assert (r.age, r.age_group) == (age, band)


def test_calendar_age_mode(spark):
    pats = raw(spark, "patients", [(1, "A", "B", D(2007, 12, 31), "M", "A+")])
    r = marts.dim_patient(pats, raw(spark, "patient_insurance", []), raw(spark, "insurance_providers", []),
                          as_of=D(2025, 1, 1), age_mode="calendar").first()
    assert (r.age, r.age_group) == (18, "18-34")


def test_primary_and_secondary_insurer(spark):
    pats = raw(spark, "patients", [(1, "A", "B", None, "M", "A+"), (2, "C", "D", None, "F", "B+")])
    pi = raw(spark, "patient_insurance", [(1, 5), (1, 2), (1, 7), (1, 2), (1, 99)])
    ins = raw(spark, "insurance_providers", [(2, "Two", "HMO", "1"), (5, "Five", "PPO", "2"), (7, "Seven", "EPO", "3")])
    rows = {r.patient_id: r for r in marts.dim_patient(pats, pi, ins, as_of=D(2026, 1, 1)).collect()}
    assert (rows[1].primary_insur_prov, rows[1].primary_plan_type) == ("Two", "HMO")
    assert (rows[1].secondary_insur_prov, rows[1].secondary_plan_type) == ("Five", "PPO")
    assert rows[2].primary_insur_prov is None and rows[2].secondary_insur_prov is None
    assert rows[1].patient_phone_no is None


def test_prescription_costs(spark):
    rx = raw(spark, "prescriptions", [
        (1, 1, 1, None, 3, "5mg", "daily", D(2024, 1, 31), True, 1),
        (2, 1, 1, 9, 3, "5mg", "daily", None, False, 0),
        (3, 1, 1, 9, None, "5mg", "daily", D(2024, 2, 1), None, 0),
    ])
    meds = raw(spark, "medications", [(9, "Med", "Co", "Cat", Decimal("2.50"))])
    rows = {r.prescription_id: r for r in marts.fact_prescription(rx, meds).collect()}
    assert (rows[1].medication_cost, rows[1].total_cost, rows[1].prescribed_date) == (None, None, 20240131)
    assert (rows[2].total_cost, rows[2].prescribed_date) == (Decimal("7.50"), None)
    assert rows[3].total_cost is None


def _visits(spark, rows):
    return raw(spark, "hospital_visits", rows)


def test_visit_fact_billing_and_stay(spark):
    v = _visits(spark, [
        (1, D(2024, 1, 1), D(2024, 1, 1), 1, 1, 1, 1, "1", "E", None, "x"),
        (2, D(2024, 1, 1), None, 1, 1, 1, 1, "1", "E", 3, "x"),
        (3, D(2024, 1, 5), D(2024, 1, 2), 1, 1, 1, 1, "1", "E", 3, "x"),
    ])
    hosp = raw(spark, "hospitals", [(1, "H", 1, "1")])
    ins = raw(spark, "insurance_providers", [(1, "I", "HMO", "1")])
    procs = raw(spark, "procedures", [(3, "P", "Cat", None)])
    rows = {r.visit_id: r for r in marts.fact_hospital_visit(v, hosp, ins, procs).collect()}
    assert (rows[1].billing_amount, rows[1].length_of_stay) == (Decimal("0.00"), 0)
    assert (rows[2].length_of_stay, rows[2].discharge_date) == (None, None)
    assert rows[3].length_of_stay == -3
    assert rows[1].room_charge is None and rows[1].misc_charge is None


def test_mean_stay_rounds_exactly(spark):
    facts = spark.createDataFrame(
        [("H", 1), ("H", 1), ("H", 1), ("H", 2), ("G", None)], "hospital string, length_of_stay int"
    )
    rows = {r.hospital: r for r in reports.avg_stay_by_hospital(facts).collect()}
    assert rows["H"].avg_length_of_stay_days == Decimal("1.3")
    assert rows["G"].avg_length_of_stay_days is None
    ordered = [r.hospital for r in reports.avg_stay_by_hospital(facts).collect()]
    assert ordered == ["G", "H"]


def test_half_away_from_zero_on_large_groups(spark):
    # 0.24996 exactly: rounding an intermediate quotient would give 0.3.
    n = 100_000
    facts = spark.range(n).select(
        F.lit("H").alias("hospital"),
        F.when(F.col("id") < 24996, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("length_of_stay"),
    )
    assert reports.avg_stay_by_hospital(facts).first().avg_length_of_stay_days == Decimal("0.2")
    facts = spark.range(20).select(F.lit("H").alias("hospital"),
                                   F.when(F.col("id") < 1, F.lit(1)).otherwise(0).cast("int").alias("length_of_stay"))
    assert reports.avg_stay_by_hospital(facts).first().avg_length_of_stay_days == Decimal("0.1")


def test_billing_and_procedure_means_differ_on_null_charges(spark):
    facts = spark.createDataFrame(
        [(1, "I", 1, Decimal("100.00"), Decimal("100.00")), (2, "I", 1, None, Decimal("0.00"))],
        "visit_id bigint, insurance_provider string, procedure_id bigint, procedure_charge decimal(12,2), "
        "billing_amount decimal(12,2)",
    )
    procs = spark.createDataFrame(
        [(1, "P", "Cat")], "procedure_id bigint, procedure_name string, medical_category string"
    )
    assert reports.billing_by_insurer(facts).first().avg_billed_per_visit == Decimal("50.00")
    r = reports.revenue_by_procedure_category(facts, procs).first()
    assert (r.procedure_count, r.total_revenue, r.avg_charge) == (2, Decimal("100.00"), Decimal("100.00"))


def test_refill_share_counts_null_as_not_refillable(spark):
    rx = spark.createDataFrame([(1, True), (1, False), (1, None)], "medication_id bigint, refill_allowed boolean")
    meds = spark.createDataFrame([(1, "M", "Cat")], "medication_id bigint, medication_name string, category string")
    r = reports.refill_rate_by_category(rx, meds).first()
    assert (r.total_prescriptions, r.refillable_count, r.refillable_pct) == (3, 1, Decimal("33.3"))


def test_top_k_tie_break_and_namesakes(spark):
    visits = spark.createDataFrame([(d, p) for d in range(1, 13) for p in range(2)] + [(1, 9)],
                                   "doctor_id bigint, patient_id bigint")
    docs = spark.createDataFrame(
        [(d, "Sam", "Smith" if d != 3 else None, "S", "H") for d in range(1, 13)],
        "doctor_id bigint, first_name string, last_name string, specialty string, hospital_affi string",
    )
    out = reports.top_doctors(visits, docs).collect()
    assert len(out) == 10
    assert out[0].total_visits == 3 and out[0].unique_patients_seen == 3
    assert [r.doctor_name for r in out].count(None) == 1
    assert [r.doctor_name for r in out].count("Sam Smith") == 9


def test_calendar_drops_dates_outside_range(spark):
    facts = spark.createDataFrame([(20091231, Decimal("1.00")), (20100101, Decimal("2.00")), (None, Decimal("3.00"))],
                                  "admission_date int, billing_amount decimal(12,2)")
    out = reports.monthly_admissions(facts, marts.dim_date(spark)).collect()
    assert [(r.year_num, r.month_num, r.admissions) for r in out] == [(2010, 1, 1)]
    v = _visits(spark, [(1, D(2009, 12, 31), D(2010, 1, 2), 1, 1, 1, 1, "1", "E", 1, "x")])
    rx = raw(spark, "prescriptions", [])
    cov = marts.calendar_coverage(v, rx).collect()
    assert [(r.date_column, r.date_value) for r in cov] == [("admission_date", D(2009, 12, 31))]


def test_orphans_and_unaccepted(spark):
    staged = {name: raw(spark, name, []) for name in RAW_TABLES}
    staged["states"] = spark.createDataFrame([], "state_id bigint, state_name string, state_abbr string")
    staged["cities"] = spark.createDataFrame([], "city_id bigint, city_name string, state_id bigint")
    staged["patients"] = raw(spark, "patients", [(1, "A", "B", None, "X", "A+"), (2, "A", "B", None, None, "A+")])
    staged["hospital_visits"] = _visits(spark, [
        (1, None, None, 1, None, None, None, None, None, None, None),
        (2, None, None, 5, None, None, None, None, None, None, None),
        (3, None, None, None, None, None, None, None, None, None, None),
    ])
    out = quality.orphan_foreign_keys(staged).collect()
    assert [(r.child_table, r.fk_column, r.fk_value, r.row_count) for r in out] == [
        ("hospital_visits", "patient_id", 5, 1)]
    plan = quality.orphan_foreign_keys(staged)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Broadcast" not in plan  # parents' keys may be too many to send to every executor
    dp = spark.createDataFrame([("75+",)], "age_group string")
    bad = quality.unaccepted_values(staged["patients"], dp).collect()
    assert [(r.model, r.value, r.row_count) for r in bad] == [("stg_patients", "X", 1)]


def test_contract_widths(spark):
    staged = {name: raw(spark, name, []) for name in RAW_TABLES}
    staged["states"] = spark.createDataFrame([], "state_id bigint, state_name string, state_abbr string")
    staged["cities"] = spark.createDataFrame([], "city_id bigint, city_name string, state_id bigint")
    staged["hospitals"] = raw(spark, "hospitals", [(1, "H", None, "0" * 22)])
    staged["insurance_providers"] = raw(spark, "insurance_providers", [(1, "I", "HMO", "0" * 51)])
    out = {(r.table_name, r.column_name, r.rule): r.violating_rows
           for r in quality.contract_violations(staged).collect()}
    assert out == {("insurance_providers", "phone_no", "width"): 1}


def test_readmissions(spark):
    v = _visits(spark, [
        (1, D(2024, 1, 1), D(2024, 1, 5), 7, 1, 1, 1, "1", "E", 1, "x"),
        (2, D(2024, 1, 5), D(2024, 1, 5), 7, 1, 1, 1, "1", "E", 1, "x"),
        (3, D(2024, 2, 4), D(2024, 2, 6), 7, 1, 1, 1, "1", "E", 1, "x"),
        (4, D(2024, 3, 8), D(2024, 3, 9), 7, 1, 1, 1, "1", "E", 1, "x"),
        (5, D(2024, 1, 3), D(2024, 1, 4), 7, 1, 1, 1, "1", "E", 1, "x"),
        (6, D(2024, 1, 3), D(2024, 1, 1), 7, 1, 1, 1, "1", "E", 1, "x"),
    ])
    out = {r.visit_id: (r.previous_visit_id, r.days_since_discharge)
           for r in analytics.readmissions_within_30_days(v).collect()}
    # 2: discharged 1 and 5 that day qualify over the same-day visit 2 itself; latest discharge wins, id 1.
    # 3: latest discharge before Feb 4 is Jan 5 (visits 1 and 2), tie broken by the smaller id.
    # 4: 31 days after Feb 6: not a readmission.
    assert out == {2: (1, 0), 3: (1, 30)}


def test_daily_census(spark):
    facts = spark.createDataFrame(
        [("H", 20240101, 20240103), ("H", 20240102, None), ("H", 20240105, 20240104), (None, 20240101, 20240101)],
        "hospital string, admission_date int, discharge_date int",
    )
    out = sorted((r.hospital or "", str(r.census_date), r.visits_in_house)
                 for r in analytics.daily_census_by_hospital(facts).collect())
    assert out == [("", "2024-01-01", 1), ("H", "2024-01-01", 1), ("H", "2024-01-02", 2), ("H", "2024-01-03", 1),
                   ("H", "2024-01-05", 1)]


def test_event_decoding_and_first_copy(spark):
    # Messages made up for the test: a resend with an extra field, an unknown type,
    # a truncated value and one without patient_id.
    msgs = spark.createDataFrame(
        [
            (0, 0, dt.datetime(2025, 1, 1, 10), '{"event_id": "a", "event_type": "lab_result", "patient_id": 1, '
             '"event_time": "2025-01-01T09:00:00+00:00", "test_name": "T", "result_value": 5.5, '
             '"reference_range": "1-5", "abnormal_flag": false}'),
            (1, 0, dt.datetime(2025, 1, 2, 10), '{"event_id": "a", "event_type": "lab_result", "patient_id": 1, '
             '"event_time": "2025-01-01T09:00:00+00:00", "corrected": true}'),
            (0, 1, dt.datetime(2025, 1, 1, 11), '{"event_id": "b", "event_type": "Vital_Sign", "patient_id": 2, '
             '"event_time": "2025-01-01T11:00:00+02:00", "note": "n"}'),
            (0, 2, dt.datetime(2025, 1, 1, 12), '{"event_id": "c", "event_type": "vital_sign", "patient'),
            (0, 3, dt.datetime(2025, 1, 1, 13), '{"event_id": "d", "event_type": "vital_sign", '
             '"event_time": "2025-01-01T11:00:00+00:00"}'),
            (0, 4, dt.datetime(2025, 1, 1, 13), None),
        ],
        "msg_partition int, msg_offset bigint, received_at timestamp, value string",
    )
    rejected = {(r.msg_offset, r.reason) for r in events.rejected_messages(msgs).collect()}
    assert rejected == {(2, "not_json"), (3, "missing_field"), (4, "not_json")}
    stored = events.stored_events(msgs)
    rows = {r.event_id: r for r in stored.collect()}
    assert set(rows) == {"a", "b"}
    assert '"corrected"' not in rows["a"].payload
    assert rows["b"].event_time == dt.datetime(2025, 1, 1, 9)
    consumed = {r.event_type: r.consumed for r in events.consumed_counts(events.valid_events(msgs)).collect()}
    assert consumed == {"lab_result": 2, "Vital_Sign": 1}
    dup = events.duplicate_deliveries(events.valid_events(msgs)).first()
    assert (dup.event_id, dup.deliveries, dup.distinct_payloads) == ("a", 2, 2)
    labs = events.typed_events(stored, "lab_result")
    flag = events.lab_flag_mismatches(labs).first()
    assert (flag.event_id, flag.out_of_range, flag.abnormal_flag) == ("a", True, False)


def test_approximate_distinct_is_exact_when_small_and_close_when_large(spark):
    from wardstar.operators.distinct import approx_distinct_by_group

    sizes = {1: 1, 2: 99, 3: 150, 4: 5000, 5: 50000}
    parts = [spark.range(n * 3).select(F.lit(g).alias("g"), (F.col("id") % n).alias("v")) for g, n in sizes.items()]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    got = {r.g: r.n for r in approx_distinct_by_group(df, "g", "v", "n").collect()}
    for g, n in sizes.items():
        if n < 100:
            assert got[g] == n
        else:
            assert abs(got[g] - n) <= 0.05 * n
    assert got[3] == 150


def test_patients_with_more_than_one_visit(spark):
    visits = spark.createDataFrame(
        [(1, Decimal("10.50")), (1, Decimal("0.25")), (2, Decimal("9.00")), (3, None), (3, None), (3, Decimal("1.00")),
         (4, Decimal("5.00")), (4, Decimal("5.00")), (5, Decimal("1.00")), (5, Decimal("1.00")), (None, Decimal("1.00")), (None, Decimal("1.00"))],
        "patient_id long, billing_amount decimal(12,2)",
    )
    patients = spark.createDataFrame(
        [(1, "Ana", "Ruiz"), (2, "Bo", "Li"), (3, "Cy", "Day"), (4, "Di", None), (None, "No", "One")],
        "patient_id long, first_name string, last_name string",
    )
    assert [tuple(r) for r in reports.repeat_patients(visits, patients).collect()] == [
        (3, "Cy Day", 3, Decimal("1.00")), (1, "Ana Ruiz", 2, Decimal("10.75")), (4, None, 2, Decimal("10.00")),
    ]


def test_patient_timeline_numbers_records_of_all_sources(spark):
    day, noon = dt.date(2025, 3, 2), dt.datetime(2025, 3, 2, 12)
    visits = spark.createDataFrame(
        [(10, 1, day, "cough"), (9, 1, day, None), (11, None, day, "x"), (12, 1, None, "x"), (None, 1, day, "x"), (13, 2, day, "burn")],
        "visit_id long, patient_id long, admission_date date, diagnosis string",
    )
    prescriptions = spark.createDataFrame(
        [(5, 1, 7, day), (6, 1, 8, day), (7, 1, None, dt.date(2024, 1, 1))],
        "prescription_id long, patient_id long, medication_id long, prescribed_date date",
    )
    medications = spark.createDataFrame([(7, "Aspirin"), (None, "none")], "medication_id long, medication_name string")
    events_ = spark.createDataFrame(
        [("e2", 1, noon, "admission"), ("e1", 1, noon, "lab_result"), ("e3", 1, dt.datetime(2025, 3, 1, 23, 59), "vital_sign")],
        "event_id string, patient_id long, event_time timestamp, event_type string",
    )
    found = histories.patient_timeline(visits, prescriptions, medications, events_).orderBy("patient_id", "entry_no").collect()
    assert [(r.patient_id, r.entry_no, r.kind, r.record_id, r.title) for r in found] == [
        (1, 1, "prescription", "7", None),
        (1, 2, "event", "e3", "vital_sign"),
        (1, 3, "prescription", "5", "Aspirin"),
        (1, 4, "prescription", "6", None),
        (1, 5, "visit", "10", "cough"),
        (1, 6, "visit", "9", None),
        (1, 7, "event", "e1", "lab_result"),
        (1, 8, "event", "e2", "admission"),
        (2, 1, "visit", "13", "burn"),
    ]
    assert found[2].occurred_at == dt.datetime(2025, 3, 2)


def test_a_parent_key_serves_several_tests(spark):
    parent = spark.createDataFrame([(1, 10), (2, 20)], "id long, code long")
    child = spark.createDataFrame([(1, 3, 10), (4, 2, 1), (None, 3, None)], "a long, b long, c long")
    checks = [ForeignKeyCheck(name, child, name, parent, key) for name, key in (("a", "id"), ("b", "id"), ("c", "code"))]
    assert {tuple(r) for r in orphans(checks).select("test", "fk_value", "row_count").collect()} == {("a", 4, 1), ("b", 3, 2), ("c", 1, 1)}
