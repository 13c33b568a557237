"""Properties of the staging and mart layers over generated extracts.

Rows are generated for the test: small id ranges force repeated and NULL keys,
and names carry padding and mixed case.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import multiset, rows_of_spark
from wardstar.plans import marts, staging
from wardstar.sources.schemas import RAW_TABLES

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
text = st.one_of(st.none(), st.sampled_from(["a", " a", "a ", "\ta", "B", " b ", "", "\u00e9", "e\u0301"]))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(2009, 12, 25), max_value=dt.date(2010, 1, 10)))
money = st.one_of(st.none(), st.decimals(min_value=0, max_value=100, places=2).map(lambda d: Decimal(d)))

visit_rows = st.lists(
    st.tuples(ids, dates, dates, ids, ids, ids, ids, text, text, ids, text), min_size=0, max_size=25
)
procedure_rows = st.lists(st.tuples(ids, text, text, money), min_size=0, max_size=8)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=visit_rows)
def test_staging_is_idempotent_and_ignores_order_and_partitioning(spark, rows):
    spec = RAW_TABLES["hospital_visits"]
    raw = spark.createDataFrame(rows, spec.ddl)
    once = staging.stage(raw, spec)
    expected = multiset(rows_of_spark(once))
    assert multiset(rows_of_spark(staging.stage(once, spec))) == expected
    shuffled = spark.createDataFrame(list(reversed(rows)), spec.ddl).repartition(5)
    assert multiset(rows_of_spark(staging.stage(shuffled, spec))) == expected
    keys = [r[0] for r in rows]
    assert once.count() == len(set(keys))


@SETTINGS
@given(visits=visit_rows, procedures=procedure_rows)
def test_visit_fact_keeps_one_row_per_staged_visit(spark, visits, procedures):
    v = staging.stage(spark.createDataFrame(visits, RAW_TABLES["hospital_visits"].ddl), RAW_TABLES["hospital_visits"])
    p = staging.stage(spark.createDataFrame(procedures, RAW_TABLES["procedures"].ddl), RAW_TABLES["procedures"])
    h = spark.createDataFrame([], RAW_TABLES["hospitals"].ddl)
    i = spark.createDataFrame([], RAW_TABLES["insurance_providers"].ddl)
    fact = marts.fact_hospital_visit(v, h, i, p)
    assert fact.count() == v.count()
    charges = {r.procedure_id: r.procedure_charge for r in p.collect() if r.procedure_id is not None}
    for r in fact.collect():
        want = charges.get(r.procedure_id)
        assert r.procedure_charge == want
        assert r.billing_amount == (want if want is not None else Decimal("0.00"))
