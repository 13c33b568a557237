"""Matches patient records of different origin although names are misspelled."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON = ["first_name", "last_name", "dob"]


def _plain_names(people: DataFrame) -> DataFrame:
    """People whose record is whole, with names in lower case, without accents and white space."""

    # Defined here, the function travels with its tasks, so executors need no copy of the package.
    def plain(name: str) -> str:
        parts = unicodedata.normalize("NFD", name)
        return "".join(c for c in parts if not unicodedata.category(c).startswith("M") and not c.isspace()).lower()

    @F.pandas_udf("string")
    def plain_name(names: pd.Series) -> pd.Series:
        return names.map(plain, na_action="ignore")

    return people.dropna().withColumns({name: plain_name(name) for name in PERSON[:2]})


def _spellings(name: Column) -> Column:
    """Hashes of the name and of all that it becomes when it loses a character: names one edit apart share one."""
    places = F.sequence(F.lit(0), F.length(name))
    # At place 0 nothing is lost.
    shorter = F.transform(places, lambda k: F.xxhash64(F.when(k == 0, name).otherwise(F.concat(F.left(name, k - 1), F.substr(name, k + 1)))))
    return F.array_distinct(shorter)


def _ways(people: DataFrame, key: str) -> DataFrame:
    """The two ways to find a person: one name as it is, and a spelling of the other."""
    ways = F.array(
        F.struct(F.lit(1).alias("same"), F.col("first_name").alias("exact"), F.col("last_name").alias(f"{key}_name")),
        F.struct(F.lit(2).alias("same"), F.col("last_name").alias("exact"), F.col("first_name").alias(f"{key}_name")),
    )
    return people.select(key, "dob", F.inline(ways))


def link_records(entries: DataFrame, patients: DataFrame) -> DataFrame:
    """Pairs of a list's entry (list_id) and a patient (patient_id) who may be the same person, and the edits between them.

    Both are born on the same day, one of their names is equal, and the other equal or one added,
    dropped or replaced character apart. Case, accents and white space don't count. Records with a
    NULL take no part. Only records that share a spelling meet, so those that merely share a day and a
    name are never paired.
    """
    left = _ways(_plain_names(entries.select("list_id", *PERSON)), "list_id")
    right = _ways(_plain_names(patients.select("patient_id", *PERSON)), "patient_id")
    # Most patients share no day and name with an entry, and are left out before they are spelled in many ways.
    right = right.join(left.select("dob", "same", "exact").hint("merge"), ["dob", "same", "exact"], "left_semi")
    left, right = (x.withColumn("spelling", F.explode(_spellings(F.col(name)))) for x, name in ((left, "list_id_name"), (right, "patient_id_name")))
    edits = F.levenshtein("list_id_name", "patient_id_name")
    pairs = left.join(right, ["dob", "same", "exact", "spelling"]).select("list_id", "patient_id", edits.cast("int").alias("edits"))
    return pairs.where("edits <= 1").distinct()
