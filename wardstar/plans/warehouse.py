"""Warehouse jobs: all-or-nothing raw load, CSV export, and the full daily refresh.

Each layer is written as a new version and published only when every table
of the step has been written (see sources.layers). A refresh therefore never
deletes earlier output, a failed step leaves the previous publication in
place, and a rerun on the same inputs publishes the same contents.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.checks import union_all
from wardstar.plans import marts
from wardstar.plans.quality import contract_violations, layer_row_counts, quality_suite
from wardstar.plans.staging import Staging
from wardstar.sources.extracts import extract_path, inferred_types, read_csv_extract, read_csv_text, read_extract, write_csv_extract
from wardstar.sources.layers import new_run_dir, publish, published_locations, write_tables
from wardstar.sources.schemas import RAW_TABLES, STAGED_TABLES


class LoadFailed(RuntimeError):
    """A raw extract could not be loaded; nothing of the run was published."""


class ContractViolation(RuntimeError):
    """Staged tables break the table contract; staging was not published."""


class DataTestsFailed(RuntimeError):
    """Declared data tests failed; the run's marts were not published."""


def _counts(spark: SparkSession, written: dict[str, str], fmt: str = "parquet") -> DataFrame:
    parts = []
    for name, loc in written.items():
        df = spark.read.parquet(loc) if fmt == "parquet" else spark.read.format(fmt).load(loc)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_raw_layer(
    spark: SparkSession, source: str, raw_root: str, fmt: str = "parquet", tables: list[str] | None = None
) -> DataFrame:
    """Load every raw extract with its declared schema into a new run folder, all or nothing.

    Writing parses every value, so a value that does not parse fails the load
    before anything is published. Returns table_name and row_count per table.
    """
    run = new_run_dir(raw_root)
    names = tables or list(RAW_TABLES)
    try:
        for name in names if fmt == "parquet" else []:
            lost = set(read_extract(spark, source, name).columns) - set(spark.read.parquet(extract_path(source, name)).columns)
            if lost:
                raise ValueError(f"{name} lacks the columns {sorted(lost)}")
        exports = published_locations(spark, source) if fmt == "csv" else {}
        written = write_tables(
            {
                name: (
                    read_csv_extract(spark, exports[name], RAW_TABLES[name])
                    if name in exports
                    else read_extract(spark, source, name, fmt),
                    f"{run}/{name}",
                )
                for name in names
            }
        )
    except Exception as err:
        raise LoadFailed(f"raw load failed; previous raw layer left in place: {err}") from err
    publish(spark, raw_root, written)
    return _counts(spark, written)


def published_raw(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    locations = published_locations(spark, raw_root)
    return {name: spark.read.parquet(loc) for name, loc in locations.items() if name in RAW_TABLES}


def export_raw_extracts(spark: SparkSession, raw: dict[str, DataFrame], export_root: str) -> DataFrame:
    """Write each table as headed UTF-8 CSV under `<export_root>/raw/<table>/`.

    Each export is a new folder; publishing it replaces the earlier export of
    that table for readers. `load_raw_layer` takes `<export_root>/raw` as a source of CSV. Returns table_name and row_count written.
    """
    base = f"{export_root.rstrip('/')}/raw"
    written = {}
    for name, df in raw.items():
        loc = new_run_dir(f"{base}/{name}", "export")
        write_csv_extract(df, loc)
        written[name] = loc
    publish(spark, base, written)
    parts = [
        read_csv_extract(spark, loc, RAW_TABLES[name])
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, loc in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_exports(export_root: str, spark: SparkSession) -> dict[str, str]:
    """Folder of the current CSV export of each table."""
    return published_locations(spark, f"{export_root.rstrip('/')}/raw")


def inferred_schemas(spark: SparkSession, export_root: str) -> DataFrame:
    """Each exported column's declared type beside the one that its values suggest.

    Types are 'whole', 'decimal', 'date', 'boolean' and 'text'; see `sources.extracts.inferred_types`.
    """
    kinds = {"bigint": "whole", "int": "whole", "date": "date", "boolean": "boolean", "string": "text"}
    parts = []
    for name, path in published_exports(export_root, spark).items():
        declared = [(column, kinds.get(kind, "decimal")) for column, kind in RAW_TABLES[name].columns]
        declared = spark.createDataFrame(declared, "column_name string, declared_type string")
        found = declared.join(inferred_types(read_csv_text(spark, path)), "column_name", "left")
        parts.append(found.select(F.lit(name).alias("table_name"), "column_name", "declared_type", F.coalesce("inferred_type", F.lit("text")).alias("inferred_type")))
    return union_all(parts).withColumn("differs", F.col("declared_type") != F.col("inferred_type"))


def publish_catalog(spark: SparkSession, raw: dict[str, DataFrame], run: str, as_of: dt.date | None = None) -> DataFrame:
    """Publish staging as views (schema staging) and the star schema as tables (schema analytics).

    Every name ends up on the files just written to the new folder `run`, so publishing again
    replaces each model and deletes no file. Returns the rows found under each name.
    """
    _, _, staged, built = build_layers(spark, raw, run, as_of)
    for schema in ("staging", "analytics"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    models = []
    for name, path in staged.items():
        spark.sql(f"CREATE OR REPLACE VIEW staging.stg_{name} AS SELECT * FROM parquet.`{path}`")
        models.append(("staging", f"stg_{name}", "view"))
    for name, path in built.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS analytics.{name} USING parquet LOCATION '{path}'")
        spark.sql(f"ALTER TABLE analytics.{name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"analytics.{name}")
        models.append(("analytics", name, "table"))
    return union_all(
        [
            spark.table(f"{schema}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(schema).alias("schema_name"), F.lit(name).alias("model_name"), F.lit(kind).alias("kind"), "row_count"
            )
            for schema, name, kind in models
        ]
    )


@dataclass
class RefreshResult:
    run_dir: str
    row_counts: DataFrame
    tests: DataFrame
    violations: DataFrame
    published: bool


def build_marts(spark: SparkSession, staged: dict[str, DataFrame], as_of: dt.date | None) -> dict[str, DataFrame]:
    return {
        "dim_date": marts.dim_date(spark),
        "dim_medication": marts.dim_medication(staged["medications"]),
        "dim_procedure": marts.dim_procedure(staged["procedures"]),
        "dim_doctor": marts.dim_doctor(staged["doctors"], staged["hospitals"], staged["addresses"],
                                       staged["cities"], staged["states"]),
        "dim_patient": marts.dim_patient(staged["patients"], staged["patient_insurance"],
                                         staged["insurance_providers"], as_of),
        "fact_prescription": marts.fact_prescription(staged["prescriptions"], staged["medications"]),
        "fact_hospital_visit": marts.fact_hospital_visit(staged["hospital_visits"], staged["hospitals"],
                                                         staged["insurance_providers"], staged["procedures"]),
    }


def build_layers(
    spark: SparkSession, raw: dict[str, DataFrame], run: str, as_of: dt.date | None = None
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], dict[str, str], dict[str, str]]:
    """Write the twelve staged tables, then the marts built from the written staging.

    Returns the staged and mart DataFrames read back from their files, and
    their locations. Marts never recompute the staging deduplication.
    """
    staging = Staging(raw)
    staged_locs = write_tables({name: (staging[name], f"{run}/staging/{name}") for name in STAGED_TABLES})
    staged = {name: spark.read.parquet(loc) for name, loc in staged_locs.items()}
    mart_locs = write_tables(
        {name: (df, f"{run}/analytics/{name}") for name, df in build_marts(spark, staged, as_of).items()}
    )
    built = {name: spark.read.parquet(loc) for name, loc in mart_locs.items()}
    return staged, built, staged_locs, mart_locs


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    root: str,
    as_of: dt.date | None = None,
    fmt: str = "parquet",
    raise_on_failure: bool = True,
) -> RefreshResult:
    """Daily full refresh: load, stage, build the star schema, test, count.

    Steps, each written as a new version under `root`:
      1. load the eleven raw extracts (all or nothing) and publish the raw layer;
      2. stage twelve tables from the published raw layer and check the table contract;
      3. build five dimensions and two facts from the written staging tables;
      4. run the 60 declared data tests on the written staging tables and marts;
      5. publish staging and marts only when the contract holds and every test
         passes; a failure stops the run before publication and leaves the
         previous publication in place. With `raise_on_failure` the failure
         is raised; otherwise the unpublished result is returned with
         `published=False` so the caller can inspect the failed tests.
    The returned row counts cover this run's raw, staging and mart tables.
    """
    root = root.rstrip("/")
    load_raw_layer(spark, source, f"{root}/raw", fmt)
    raw = published_raw(spark, f"{root}/raw")
    run = new_run_dir(f"{root}/runs")

    staged, built, staged_locs, mart_locs = build_layers(spark, raw, run, as_of)
    models = {f"stg_{n}": df for n, df in staged.items()}
    models.update(built)
    checks = write_tables(
        {
            "tests": (quality_suite(models), f"{run}/tests"),
            "violations": (contract_violations(staged), f"{run}/violations"),
        }
    )
    tests = spark.read.parquet(checks["tests"])
    violations = spark.read.parquet(checks["violations"])
    tests_loc = checks["tests"]

    counts = layer_row_counts(
        {
            "raw.patients": raw["patients"],
            "staging.patients": staged["patients"],
            "analytics.patient_dim": built["dim_patient"],
            "raw.hospital_visits": raw["hospital_visits"],
            "staging.hospital_visits": staged["hospital_visits"],
            "analytics.hospital_visit_fact": built["fact_hospital_visit"],
            "raw.prescriptions": raw["prescriptions"],
            "staging.prescriptions": staged["prescriptions"],
            "analytics.prescription_fact": built["fact_prescription"],
        }
    )
    failed_tests = tests.where(~F.col("passed")).count()
    broken = violations.count()
    ok = failed_tests == 0 and broken == 0
    if ok:
        publish(spark, f"{root}/staging", staged_locs)
        publish(spark, f"{root}/analytics", mart_locs)
    elif raise_on_failure:
        raise DataTestsFailed(
            f"{failed_tests} data tests failed and {broken} contract rules were broken; "
            f"run {run} was not published (results in {tests_loc})"
        )
    return RefreshResult(run, counts, tests, violations, ok)
