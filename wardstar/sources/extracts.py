"""Reading and writing raw hospital extracts.

A source folder holds one dataset per raw table: `<folder>/<table>.parquet`
for Parquet extracts, or headed CSV files as `<folder>/<table>.csv` or in
`<folder>/<table>/`; a folder of exports that this library wrote reads as it lies. Every
reader projects the declared columns in declared order and types, so a scan
reads only the columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.sources.schemas import EVENT_MESSAGE_DDL, RAW_TABLES, TableSpec

# CSV dialect of exported and loaded extracts: quotes are doubled, values keep
# their spaces and tabs, an unquoted empty field is NULL and a quoted empty
# field is the empty string.
CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "nullValue": "\u0000null\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "enforceSchema": "true",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}


def extract_path(folder: str, table: str, fmt: str = "parquet") -> str:
    folder = folder.rstrip("/")
    return f"{folder}/{table}.parquet" if fmt == "parquet" else f"{folder}/{table}{{,.csv}}"


def read_csv_extract(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Typed CSV load with the declared schema; columns bind by position.

    A value that does not parse as its declared type fails the read when the
    rows are materialized (FAILFAST).
    """
    return spark.read.schema(spec.schema).options(**CSV_READ_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV without a declared schema: every column is text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def _column(name: str) -> Column:
    quoted = name.replace("`", "``")
    return F.col(f"`{quoted}`")


def inferred_types(text: DataFrame) -> DataFrame:
    """(column_name, inferred_type) of the text columns of `text`, from all their values, in one pass.

    The type is the first that fits every value that is neither NULL nor empty: 'whole'
    (of 64 bits), 'decimal', 'date' (yyyy-mm-dd), 'boolean', else 'text', also for a column
    without values. So codes with leading zeros (zip 00501) look whole.
    """

    def profile(name: str) -> Column:
        value = F.nullif(_column(name), F.lit(""))
        fits = {
            "whole": value.rlike(r"^[+-]?\d+$") & value.try_cast("bigint").isNotNull(),
            "decimal": value.rlike(r"^[ \t]*[+-]?(\d+\.?\d*|\.\d+)[ \t]*$"),
            "date": value.rlike(r"^\d{4}-\d{2}-\d{2}$") & value.try_cast("date").isNotNull(),
            "boolean": F.lower(value).isin("true", "false"),
        }
        # No type fits a column without values, as bool_and is then NULL.
        fits_all = {kind: F.bool_and(F.when(value.isNotNull(), fit)) for kind, fit in fits.items()}
        first = F.coalesce(*[F.when(fit, F.lit(kind)) for kind, fit in fits_all.items()], F.lit("text"))
        return F.struct(F.lit(name).alias("column_name"), first.alias("inferred_type"))

    return text.agg(F.array(*map(profile, text.columns)).alias("columns")).select(F.inline("columns"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with column names from the header and types inferred from all values, which takes a pass of its own.

    Prefer the declared-schema readers for warehouse loads.
    """
    text = read_csv_text(spark, path)
    kinds = {"whole": "bigint", "decimal": "double", "date": "date", "boolean": "boolean", "text": "string"}
    types = {row.column_name: kinds[row.inferred_type] for row in inferred_types(text).collect()}
    return text.select(
        [
            _column(name) if types[name] == "string" else F.nullif(_column(name), F.lit("")).cast(types[name]).alias(name)
            for name in text.columns
        ]
    )


def read_extract(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its declared schema."""
    spec = RAW_TABLES[table]
    path = extract_path(folder, table, fmt)
    if fmt == "parquet":
        # The declared schema spares a footer read per file to infer one, and
        # already gives the declared names, order and types.
        return spark.read.schema(spec.schema).parquet(path)
    if fmt == "csv":
        return read_csv_extract(spark, path, spec)
    raise ValueError(f"unsupported extract format: {fmt}")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the patient-event topic captured as a table of messages."""
    path = f"{folder.rstrip('/')}/patient_event_messages.parquet"
    return spark.read.schema(EVENT_MESSAGE_DDL).parquet(path).select(
        F.col("msg_partition").cast("int"),
        F.col("msg_offset").cast("bigint"),
        F.col("received_at").cast("timestamp"),
        F.col("value").cast("string"),
    )


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write a table as headed UTF-8 CSV into a new folder (fails if it exists)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
