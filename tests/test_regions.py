"""Regional billing, visits released for research and long stays, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wardstar.plans import events, regions

VISITS = "visit_id long, patient_id long, hospital_id long, procedure_id long, admission_date date, discharge_date date"
PLACES = "hospital_id long, hospital_name string, city_id long, city_name string, state_id long, state_name string"
PROCEDURES = "procedure_id long, medical_category string, procedure_charge decimal(12,2)"
DAY = dt.date(2025, 3, 10)


def test_levels_add_up_and_count_patients_once(spark):
    places = spark.createDataFrame([(1, "A", 10, "X", 5, "S"), (2, "B", 11, "Y", 5, "S"), (3, "C", None, None, None, None)], PLACES)
    rows = [(1, 7, 1, 1), (2, 7, 2, 1), (3, 8, 2, None), (4, None, 3, 1), (5, 7, 99, 1)]
    visits = spark.createDataFrame([(*r, DAY, DAY) for r in rows], VISITS)
    procedures = spark.createDataFrame([(1, "Q", Decimal("2.50")), (None, "Z", Decimal("9.00"))], PROCEDURES)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in regions.regional_billing(visits, procedures, places).collect()}
    money = Decimal
    assert found == {
        ("hospital", 5, 10, 1, "A"): (1, 1, money("2.50")), ("hospital", 5, 11, 2, "B"): (2, 2, money("2.50")),
        ("hospital", None, None, 3, "C"): (1, 0, money("2.50")), ("hospital", None, None, None, None): (1, 1, money("2.50")),
        ("city", 5, 10, None, "X"): (1, 1, money("2.50")), ("city", 5, 11, None, "Y"): (2, 2, money("2.50")),
        ("city", None, None, None, None): (2, 1, money("5.00")),
        ("state", 5, None, None, "S"): (3, 2, money("5.00")), ("state", None, None, None, None): (2, 1, money("5.00")),
        ("total", None, None, None, None): (5, 2, money("10.00")),
    }
    empty = regions.regional_billing(visits.limit(0), procedures, places).collect()
    assert [tuple(r) for r in empty] == [("total", None, None, None, None, 0, 0, money("0.00"))]


def test_release_leaves_out_rare_patients(spark):
    places = spark.createDataFrame([(1, "A", 10, "X", 5, "S")], PLACES)
    procedures = spark.createDataFrame([(1, "Q", Decimal("1.00"))], PROCEDURES)
    born = dt.date(1990, 3, 10)
    patients = spark.createDataFrame(
        [*[(k, born, "F") for k in (1, 2, 3)], (4, dt.date(1990, 3, 11), "M"), (5, None, None), (6, dt.date(2026, 1, 1), None), (None, born, "F")],
        "patient_id long, dob date, sex string",
    )
    rows = [(1, 1, 1, 1, 4), (2, 1, 1, None, 0), (3, 2, 1, 1, 0), (4, 3, 9, 1, 0), (5, 4, 1, 1, 0), (6, 4, 1, 1, 0), (7, 5, None, 1, 1), (8, 6, None, 1, 0),
            (9, None, 1, 1, 0), (10, 77, 1, 1, 0)]
    visits = spark.createDataFrame([(*r[:4], DAY, DAY + dt.timedelta(r[4])) for r in rows] + [(11, 3, 1, 1, None, DAY)], VISITS)

    def release(secret):
        return regions.research_visits(visits, patients, procedures, places, secret, min_patients=2).collect()

    found = release("k1")
    assert sorted((tuple(r)[1:] for r in found), key=str) == sorted([
        (2025, "35-54", "F", "S", "Q", 4), (2025, "35-54", "F", "S", None, 0), (2025, "35-54", "F", "S", "Q", 0),
        (2025, None, None, None, "Q", 1), (2025, None, None, None, "Q", 0),
    ], key=str)
    persons = {r.person for r in found}
    assert len(persons) == 4 and sorted(sum(r.person == p for r in found) for p in persons) == [1, 1, 1, 2]
    assert not persons & {r.person for r in release("k2")}


def test_served_days_come_from_one_source(spark):
    visits = spark.createDataFrame([(DAY, "\tEmergency "), (DAY, "emergency"), (DAY + dt.timedelta(1), "x"), (None, "x")], "admission_date date, admission_type string")
    streamed = spark.createDataFrame([(DAY, "emergency", 9), (DAY + dt.timedelta(1), None, 4)], "admission_date date, admission_type string, admissions long")
    found = {tuple(r) for r in events.serve_daily_admissions(visits, streamed, DAY).collect()}
    assert found == {(DAY, "emergency", 2, "warehouse"), (DAY + dt.timedelta(1), None, 4, "stream")}
    assert {r.source for r in events.serve_daily_admissions(visits, streamed, DAY + dt.timedelta(1)).collect()} == {"warehouse"}


def test_stays_without_an_end_stop_at_the_last_result(spark):
    far = dt.date(9999, 12, 31)
    visits = spark.createDataFrame([(1, 7, 1, 1, DAY, far), (2, 7, 1, 1, DAY, None), (3, 7, 1, 1, far, far)], VISITS)
    dated = spark.createDataFrame([(DAY + dt.timedelta(2),)], "_on date")
    assert [(r.visit_id, r._day) for r in events._days_in_house(visits, dated, "visit_id").collect()] == [(1, DAY + dt.timedelta(k)) for k in range(3)]
    assert events._days_in_house(visits, dated.limit(0), "visit_id").count() == 0
