"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the sf0.01 tables and on the small table set with extra nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck, multiset, rows_of_duck, rows_of_spark
from wardstar import jobs
from wardstar.oracles import reference_sql

SQL = reference_sql()

# Approximate queries: exact below 100 distinct values and within 5% above.
APPROXIMATE = {"approx_unique_patients_by_doctor", "approx_distinct_event_patients_by_day"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    got = rows_of_spark(df)
    cols, want = rows_of_duck(duck(folder), SQL[name])
    assert df.columns == cols
    if name in APPROXIMATE:
        key = {r[0]: r for r in want}
        assert len(got) == len(want)
        for r in got:
            exact = key[r[0]][-1][1]
            est = r[-1][1]
            if exact < 100:
                assert est == exact, r
            else:
                assert abs(est - exact) <= 0.05 * exact, r
        return
    g, w = multiset(got), multiset(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        pytest.fail(f"{name}: {len(got)} rows vs {len(want)}; missing {missing}; extra {extra}")
