"""Data quality and reconciliation over the raw, staging and mart layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions import AGE_BANDS
from wardstar.operators.checks import (
    ForeignKeyCheck,
    KeyCheck,
    duplicated_values,
    key_profiles,
    orphans,
    unaccepted,
    union_all,
)
from wardstar.sources.schemas import FOREIGN_KEYS, MONEY_COLUMNS, RAW_TABLES, STAGED_TABLES

ACCEPTED_SEX = ["M", "F"]


def _key_text(key: tuple[str, ...]):
    if len(key) == 1:
        return F.col(key[0]).cast("string")
    return F.concat_ws("|", *[F.col(k).cast("string") for k in key])


def unique_key_violations(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw key values occurring in more than one row, with row and distinct-version counts.

    Every extract's rows are stacked as (table, key text, SHA-256 of the whole
    row), so that no text is shuffled; rows are reduced to distinct versions with their multiplicity, then to
    keys. Both steps aggregate partially before their shuffle.
    """
    stacked = []
    for name, spec in RAW_TABLES.items():
        nonnull = None
        for k in spec.key:
            nonnull = F.col(k).isNotNull() if nonnull is None else nonnull & F.col(k).isNotNull()
        stacked.append(
            raw[name].where(nonnull).select(
                F.lit(name).alias("table_name"),
                _key_text(spec.key).alias("key_value"),
                F.unhex(F.sha2(F.to_json(F.struct(*spec.column_names)), 256)).alias("_row"),
            )
        )
    versions = union_all(stacked).groupBy("table_name", "key_value", "_row").agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("table_name", "key_value")
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("row_count") > 1)
    )


def null_key_violations(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows with a NULL key column in each raw extract (one row per key column, zeros included)."""
    parts = []
    for name, spec in RAW_TABLES.items():
        counts = raw[name].agg(*[F.count(F.when(F.col(k).isNull(), F.lit(1))).alias(k) for k in spec.key])
        stack = ", ".join(f"'{k}', {k}" for k in spec.key)
        parts.append(
            counts.selectExpr(f"stack({len(spec.key)}, {stack}) AS (column_name, null_rows)").select(
                F.lit(name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint").alias("null_rows")
            )
        )
    return union_all(parts)


def _fk_checks(staged: Mapping[str, DataFrame]) -> list[ForeignKeyCheck]:
    return [
        ForeignKeyCheck(f"{fk.child}.{fk.column}", staged[fk.child], fk.column, staged[fk.parent], fk.parent_key)
        for fk in FOREIGN_KEYS
    ]


def orphan_foreign_keys(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Foreign-key values of the staged tables with no parent row (14 keys)."""
    split = F.split(F.col("test"), r"\.")
    return orphans(_fk_checks(staged)).select(
        split[0].alias("child_table"), split[1].alias("fk_column"), "fk_value", "row_count"
    )


def unaccepted_values(stg_patients: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Patient sex outside M/F and age bands outside the five labels."""
    return union_all(
        [
            unaccepted(stg_patients, "sex", ACCEPTED_SEX).select(
                F.lit("stg_patients").alias("model"), F.lit("sex").alias("column_name"), "value", "row_count"
            ),
            unaccepted(dim_patient, "age_group", list(AGE_BANDS)).select(
                F.lit("dim_patient").alias("model"), F.lit("age_group").alias("column_name"), "value", "row_count"
            ),
        ]
    )


_MONEY_LIMIT = 10**10


def contract_violations(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Staged rows breaking the warehouse contract, per (table, column, rule), counts above zero.

    Rules: not_null (NULL key column), unique (rows whose non-NULL key occurs
    more than once), foreign_key (rows with a non-NULL value lacking a
    parent), width (strings longer than the declared width, in characters)
    and precision (money outside decimal(12,2)). Row-level rules of a table
    are one aggregate over it; keys and foreign keys of all tables share one
    shuffle each.
    """
    parts = []
    single_keys = []
    for name, spec in STAGED_TABLES.items():
        df = staged[name]
        aggs, labels = [], []
        if len(spec.key) > 1:
            for k in spec.key:
                aggs.append(F.count(F.when(F.col(k).isNull(), F.lit(1))))
                labels.append((k, "not_null"))
            dup = duplicated_values(df, list(spec.key)).agg(F.sum("row_count").alias("violating_rows"))
            parts.append(
                dup.select(
                    F.lit(name).alias("table_name"), F.lit("|".join(spec.key)).alias("column_name"),
                    F.lit("unique").alias("rule"),
                    F.coalesce(F.col("violating_rows"), F.lit(0)).cast("bigint").alias("violating_rows"),
                )
            )
        else:
            single_keys.append(KeyCheck(f"{name}.{spec.key[0]}", df, spec.key[0]))
        for c, width in spec.widths.items():
            aggs.append(F.count(F.when(F.char_length(c) > width, F.lit(1))))
            labels.append((c, "width"))
        for c in MONEY_COLUMNS.get(name, ()):
            aggs.append(F.count(F.when(F.abs(F.col(c)) >= _MONEY_LIMIT, F.lit(1))))
            labels.append((c, "precision"))
        if aggs:
            row = df.agg(*[a.alias(f"_{i}") for i, a in enumerate(aggs)])
            stack = ", ".join(f"'{c}', '{rule}', _{i}" for i, (c, rule) in enumerate(labels))
            parts.append(
                row.selectExpr(f"stack({len(labels)}, {stack}) AS (column_name, rule, violating_rows)").select(
                    F.lit(name).alias("table_name"), "column_name", "rule",
                    F.col("violating_rows").cast("bigint").alias("violating_rows"),
                )
            )
    split = F.split(F.col("test"), r"\.")
    profiles = key_profiles(single_keys)
    for rule, col in (("not_null", "null_rows"), ("unique", "duplicated_rows")):
        parts.append(
            profiles.select(
                split[0].alias("table_name"), split[1].alias("column_name"), F.lit(rule).alias("rule"),
                F.col(col).cast("bigint").alias("violating_rows"),
            )
        )
    parts.append(
        orphans(_fk_checks(staged))
        .groupBy("test")
        .agg(F.sum("row_count").alias("violating_rows"))
        .select(
            split[0].alias("table_name"), split[1].alias("column_name"), F.lit("foreign_key").alias("rule"),
            F.col("violating_rows").cast("bigint").alias("violating_rows"),
        )
    )
    return union_all(parts).where(F.col("violating_rows") > 0)


# The declared data tests: (model, column) pairs per test type.
KEY_TESTS: tuple[tuple[str, str], ...] = (
    ("stg_states", "state_id"), ("stg_cities", "city_id"), ("stg_addresses", "address_id"),
    ("stg_hospitals", "hospital_id"), ("stg_doctors", "doctor_id"), ("stg_medications", "medication_id"),
    ("stg_procedures", "procedure_id"), ("stg_insurance_providers", "insurance_provider_id"),
    ("stg_patients", "patient_id"), ("stg_prescriptions", "prescription_id"), ("stg_hospital_visits", "visit_id"),
    ("dim_date", "julian_day"), ("dim_medication", "medication_id"), ("dim_procedure", "procedure_id"),
    ("dim_doctor", "doctor_id"), ("dim_patient", "patient_id"), ("fact_prescription", "prescription_id"),
    ("fact_hospital_visit", "visit_id"),
)

RELATIONSHIP_TESTS: tuple[tuple[str, str, str, str], ...] = (
    ("stg_cities", "state_id", "stg_states", "state_id"),
    ("stg_addresses", "city_id", "stg_cities", "city_id"),
    ("stg_hospitals", "address_id", "stg_addresses", "address_id"),
    ("stg_doctors", "hospital_affi", "stg_hospitals", "hospital_id"),
    ("stg_patient_insurance", "patient_id", "stg_patients", "patient_id"),
    ("stg_patient_insurance", "insurance_provider_id", "stg_insurance_providers", "insurance_provider_id"),
    ("stg_prescriptions", "patient_id", "stg_patients", "patient_id"),
    ("stg_prescriptions", "doctor_id", "stg_doctors", "doctor_id"),
    ("stg_prescriptions", "medication_id", "stg_medications", "medication_id"),
    ("stg_hospital_visits", "patient_id", "stg_patients", "patient_id"),
    ("stg_hospital_visits", "doctor_id", "stg_doctors", "doctor_id"),
    ("stg_hospital_visits", "hospital_id", "stg_hospitals", "hospital_id"),
    ("stg_hospital_visits", "procedure_id", "stg_procedures", "procedure_id"),
    ("fact_prescription", "patient_id", "dim_patient", "patient_id"),
    ("fact_prescription", "doctor_id", "dim_doctor", "doctor_id"),
    ("fact_prescription", "medication_id", "dim_medication", "medication_id"),
    ("fact_prescription", "prescribed_date", "dim_date", "julian_day"),
    ("fact_hospital_visit", "patient_id", "dim_patient", "patient_id"),
    ("fact_hospital_visit", "doctor_id", "dim_doctor", "doctor_id"),
    ("fact_hospital_visit", "procedure_id", "dim_procedure", "procedure_id"),
    ("fact_hospital_visit", "admission_date", "dim_date", "julian_day"),
    ("fact_hospital_visit", "discharge_date", "dim_date", "julian_day"),
)

ACCEPTED_VALUE_TESTS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_patients", "sex", tuple(ACCEPTED_SEX)),
    ("dim_patient", "age_group", AGE_BANDS),
)


def quality_suite(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the 60 declared tests; one row per test with its failure count and pass flag.

    unique: non-NULL values occurring more than once; not_null: NULL rows;
    relationships: child rows whose non-NULL value has no parent;
    accepted_values: distinct non-NULL values outside the list. All key tests
    share one aggregate and all relationship tests one anti join.
    """
    split = F.split(F.col("test"), "/")
    spark = models[KEY_TESTS[0][0]].sparkSession
    key_names = spark.createDataFrame([(f"{m}/{c}",) for m, c in KEY_TESTS], "test string")
    # An empty table has no profile, and its tests pass.
    profiles = key_names.join(key_profiles([KeyCheck(f"{m}/{c}", models[m], c) for m, c in KEY_TESTS]), "test", "left")
    parts = [
        profiles.select(split[0].alias("model"), split[1].alias("column_name"), F.lit(t).alias("test_type"),
                        F.col(c).alias("failures"))
        for t, c in (("unique", "duplicated_values"), ("not_null", "null_rows"))
    ]
    rel_checks = [
        ForeignKeyCheck(f"{child}/{col}", models[child], col, models[parent], key)
        for child, col, parent, key in RELATIONSHIP_TESTS
    ]
    failing = orphans(rel_checks).groupBy("test").agg(F.sum("row_count").alias("failures"))
    rel_names = spark.createDataFrame(
        [(f"{c}/{col}",) for c, col, _, _ in RELATIONSHIP_TESTS], "test string"
    )
    parts.append(
        rel_names.join(failing, "test", "left").select(
            split[0].alias("model"), split[1].alias("column_name"), F.lit("relationships").alias("test_type"),
            F.coalesce(F.col("failures"), F.lit(0)).alias("failures"),
        )
    )
    for model, col, values in ACCEPTED_VALUE_TESTS:
        bad = unaccepted(models[model], col, list(values))
        parts.append(
            bad.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                F.lit("accepted_values").alias("test_type"), "failures",
            )
        )
    out = union_all(parts).select(
        "model", "column_name", "test_type", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")
    )
    return out.withColumn("passed", F.col("failures") == 0)


def layer_row_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per labelled table, sorted by label."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("table_name"), "row_count")
             for label, df in layers.items()]
    return union_all(parts).orderBy("table_name")
