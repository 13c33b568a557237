"""Versioned layers with an append-only publication log.

A refresh never deletes or overwrites what an earlier run wrote. Each run
writes its tables under a new run folder; once everything in the run has
succeeded, it appends one row per table to `<base>/_published`, naming the
folder that now holds the current version. Readers resolve the latest
publication. A failed run therefore leaves the previously published tables
in place, and a rerun on the same inputs publishes identical contents.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PUBLISH_LOG = "_published"


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output: the session's `spark.checkpoint.dir`.

    Raises ValueError when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def new_run_dir(base: str, prefix: str = "run") -> str:
    """A folder name no earlier run has used."""
    return f"{base.rstrip('/')}/{prefix}={new_run_id()}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one invocation of a job under the shared work root."""
    return new_run_dir(f"{work_root(spark)}/wardstar/{job}")


def publish(spark: SparkSession, base: str, locations: dict[str, str]) -> None:
    """Record `name -> location` publications in one append to the log."""
    now = time.time()
    rows = [(name, loc, now) for name, loc in sorted(locations.items())]
    (
        spark.createDataFrame(rows, "name string, location string, published_at double")
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{base.rstrip('/')}/{_PUBLISH_LOG}")
    )


def published_locations(spark: SparkSession, base: str) -> dict[str, str]:
    """The latest published location of every table under `base` (empty if none)."""
    log = f"{base.rstrip('/')}/{_PUBLISH_LOG}"
    try:
        df = spark.read.parquet(log)
    except Exception as err:  # no publication yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return {}
        raise
    latest = df.groupBy("name").agg(F.max_by("location", F.struct("published_at", "location")).alias("location"))
    return {r["name"]: r["location"] for r in latest.collect()}


def read_published(spark: SparkSession, base: str, name: str) -> DataFrame:
    locations = published_locations(spark, base)
    if name not in locations:
        raise FileNotFoundError(f"no published version of {name!r} under {base}")
    return spark.read.parquet(locations[name])


def register_views(spark: SparkSession, base: str, prefix: str = "") -> list[str]:
    """Expose the current version of every table published under `base` as a temporary view.

    Views are named `<prefix><table>`, so a layer can be queried with SQL,
    for example `register_views(spark, root + "/analytics")` then
    `spark.sql("SELECT * FROM dim_patient")`.
    """
    names = []
    for name, location in sorted(published_locations(spark, base).items()):
        spark.read.parquet(location).createOrReplaceTempView(f"{prefix}{name}")
        names.append(f"{prefix}{name}")
    return names


def write_tables(
    tables: dict[str, tuple[DataFrame, str]], parallelism: int = 8, mode: str = "errorifexists"
) -> dict[str, str]:
    """Write independent tables concurrently, each as Parquet into its own folder.

    Spark runs jobs submitted from several threads side by side, so many
    small tables keep the cluster busy instead of queueing one after another.
    By default every folder must be new; `mode="overwrite"` is for folders the
    caller owns (a micro-batch rewriting its own output on retry).
    Returns name -> location; the first failure is raised after all writes end.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, (df, path) = item
        df.write.mode(mode).parquet(path)
        return name, path

    errors, written = [], {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(write, item) for item in tables.items()]
        for f in futures:
            try:
                name, path = f.result()
                written[name] = path
            except Exception as err:
                errors.append(err)
    if errors:
        raise errors[0]
    return written
