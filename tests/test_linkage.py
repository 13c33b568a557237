"""Record linkage against a comparison of all pairs, on names made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from wardstar.plans.linkage import link_records


def plain(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c) and not c.isspace()).lower()


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :]


def test_links_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    names = ["", "A", "a", "ab", "ba", "abc", "acb", "Ånn", "ann", "Ånn ", "Øle", "Ole", "o le", "le", "aab", "abb", "aaaa", "aaa", None]
    people = [(k, rng.choice(names), rng.choice(names), rng.choice([dt.date(1990, 1, 1), dt.date(1990, 1, 1), dt.date(1991, 1, 1), None])) for k in range(400)]
    found = link_records(
        spark.createDataFrame(people[:150], "list_id long, first_name string, last_name string, dob date"),
        spark.createDataFrame(people[100:], "patient_id long, first_name string, last_name string, dob date"),
    ).collect()
    wanted = set()
    whole = [(k, plain(a), plain(b), day) for k, a, b, day in people if None not in (a, b, day)]
    for k, a, b, day in (p for p in whole if p[0] < 150):
        for other, c, d, born in (p for p in whole if p[0] >= 100):
            if day == born and (a == c and (b == d or one_edit(b, d)) or b == d and one_edit(a, c)):
                wanted.add((k, other, int((a, b) != (c, d))))
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_only_patients_who_share_a_day_and_a_name_with_an_entry_are_spelled(spark):
    people = "first_name string, last_name string, dob date"
    entries = spark.createDataFrame([(1, "Ann", "Lee", dt.date(1990, 1, 1))], f"list_id long, {people}")
    patients = spark.createDataFrame([(2, "An", "Lee", dt.date(1990, 1, 1)), (3, "Bo", "Moe", dt.date(1991, 1, 1))], f"patient_id long, {people}")
    found = link_records(entries, patients)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "Broadcast" not in plan.split("LeftSemi")[0].splitlines()[-1]
