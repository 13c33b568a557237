"""Exactly-once ingestion of the patient-event topic.

One streaming query reads the topic (Kafka, or a folder of captured message files). Its state
counts the deliveries of every event_id, so whether an id is new never takes a look at the
stored events. Each micro-batch goes to `EventIngest`, which:

  1. decodes every message; invalid ones go to the quarantine table with
     their partition, offset and reason, and the stream keeps running;
  2. keeps the first received copy of each event_id whose deliveries are all in this batch;
  3. appends these new events to the insert-only event table;
  4. appends mergeable partial aggregates of the batch (consumed counts,
     hourly counts, per-patient latest vitals and hourly vitals);
  5. marks the batch as finished, from when on readers see its events.

Every write of a batch goes to a folder named after the stream and batch id.
Spark commits a batch to the checkpoint only after all this, so a batch that failed half-way
is re-run with the same id and rewrites its own folders; one that had finished is left as it
is. A new checkpoint counts the ids already stored as delivered, so a replay adds nothing.
Readers merge the partial aggregates, so a late event of any age lands in its own hour.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardstar.functions import utc_date, utc_hour_start
from wardstar.operators.dedup import latest_row_per_key
from wardstar.plans import events
from wardstar.sources.layers import new_run_dir, publish, published_locations, write_tables
from wardstar.sources.schemas import EVENT_MESSAGE_DDL

BATCH_COLUMN = "batch"

STORED_DDL = (
    "event_id string, event_type string, patient_id bigint, event_time timestamp, payload string, "
    "consumed_at timestamp, received_at timestamp"
)
FINISHED_DDL = "stored bigint, stream string"
DELIVERY_KEYS = ["event_id", "msg_partition", "msg_offset"]
DELIVERY_DDL = "event_id string, msg_partition int, msg_offset bigint"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows of the state would look up each key once more when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
QUARANTINE_DDL = "msg_partition int, msg_offset bigint, received_at timestamp, value string, reason string"


def file_message_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages captured as Parquet files in `folder` (msg_partition, msg_offset, received_at, value)."""
    reader = spark.readStream.schema(EVENT_MESSAGE_DDL)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_message_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Messages of a Kafka topic, from the earliest offset on the first run."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )


@dataclass(frozen=True)
class EventTables:
    """Folders of the event table, the quarantine and the partial aggregates under one root."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def optimized(self) -> str:
        return f"{self.root}/events_optimized"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def finished(self) -> str:
        return f"{self.root}/finished"

    @property
    def delivered(self) -> str:
        return f"{self.root}/delivered"

    def partials(self, name: str) -> str:
        return f"{self.root}/partials/{name}"


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """What lies in the batch folders under `path`, with the batch; no rows where there is none yet."""
    schema = f"{ddl}, {BATCH_COLUMN} string"
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            fields = StructType.fromDDL(schema)
            return spark.range(0).where(F.lit(False)).select([F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        raise


def with_deliveries(messages: DataFrame, delivered: DataFrame) -> DataFrame:
    """The decoded messages, and a row for each key among them with how often it came, in this batch and before.

    A valid message is known by its event_id, any other by its place in the topic.
    `delivered` holds keys that count as delivered before. In a stream, the counts are its state.
    """
    decoded = events.decode_messages(messages).drop("payload")  # the same text as value
    decoded = decoded.withColumn("event_id", F.when(F.col("reject_reason").isNull(), F.col("event_id")))
    place = [F.when(F.col("event_id").isNull(), F.col(name)).alias(name) for name in DELIVERY_KEYS[1:]]
    keys = decoded.select("event_id", *place).unionByName(delivered)
    counts = keys.groupBy(*DELIVERY_KEYS).agg(F.count(F.lit(1)).alias("deliveries"))
    return decoded.unionByName(counts, allowMissingColumns=True)


def _new_messages(batch: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The earliest message of each key whose deliveries are all in this batch."""
    order = [name for name in ("received_at", "msg_partition", "msg_offset") if name not in keys]
    message = F.struct(*order, *[name for name in columns if name not in [*keys, *order]])
    here = F.col("deliveries").isNull()
    found = batch.groupBy(*keys).agg(F.min(F.when(here, message)).alias("first"), F.count_if(here).alias("here"), F.max("deliveries").alias("all"))
    return found.where("here = all").select(*[name if name in keys else f"first.{name}" for name in columns])


class EventIngest:
    """Writes the event table, quarantine and partial aggregates, one micro-batch at a time."""

    def __init__(self, tables: EventTables, stream_id: str):
        self.tables = tables
        self.stream_id = stream_id

    def _batch_key(self, epoch_id: int) -> str:
        return f"{self.stream_id}-{epoch_id:012d}"

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Stores a batch of messages outside a stream with state: what was delivered is read from the tables."""
        self.process_counted_batch(with_deliveries(batch, stored_keys(batch.sparkSession, self.tables)), epoch_id)

    def process_counted_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Stores a batch of `with_deliveries`."""
        spark = batch.sparkSession
        key = self._batch_key(epoch_id)
        folder = f"{BATCH_COLUMN}={key}"
        if not read_or_empty(spark, self.tables.finished, FINISHED_DDL).where(F.col(BATCH_COLUMN) == key).isEmpty():
            # Nothing is left to store, but the stream's state must still be computed.
            batch.write.format("noop").mode("append").save()
            return
        batch = batch.persist()
        try:
            valid = batch.where("event_id IS NOT NULL")
            fresh = _new_messages(valid, ["event_id"], ["event_id", "event_type", "patient_id", "event_time", "value", "received_at"])
            fresh = fresh.withColumnRenamed("value", "payload").withColumn("consumed_at", F.current_timestamp())
            # Only this batch's own folders are replaced, which makes a retried batch idempotent.
            fresh.select(*events.STORED_COLUMNS, "received_at").write.mode("overwrite").parquet(f"{self.tables.events}/{folder}")
            rejected = _new_messages(
                batch.where("event_id IS NULL"), DELIVERY_KEYS[1:], [*DELIVERY_KEYS[1:], "received_at", "value", "reject_reason"]
            ).withColumnRenamed("reject_reason", "reason")
            new_rows = spark.read.schema(STORED_DDL).parquet(f"{self.tables.events}/{folder}")
            vitals = events.typed_events(new_rows, "vital_sign")
            consumed = events.consumed_counts(valid.where("deliveries IS NULL"))
            # These outputs depend only on this batch and are written side by side.
            write_tables(
                {
                    "quarantine": (rejected, f"{self.tables.quarantine}/{folder}"),
                    "consumed": (consumed, f"{self.tables.partials('consumed')}/{folder}"),
                    "hourly": (events.hourly_counts(new_rows), f"{self.tables.partials('hourly')}/{folder}"),
                    "latest_vitals": (
                        events.latest_vitals(vitals),
                        f"{self.tables.partials('latest_vitals')}/{folder}",
                    ),
                    "vitals_hourly": (_vitals_partial(vitals), f"{self.tables.partials('vitals_hourly')}/{folder}"),
                    "admissions": (
                        events.admissions_by_day(events.typed_events(new_rows, "admission")),
                        f"{self.tables.partials('admissions')}/{folder}",
                    ),
                },
                mode="overwrite",
            )
            stored = new_rows.agg(F.count(F.lit(1)).alias("stored")).withColumn("stream", F.lit(self.stream_id))
            stored.write.mode("overwrite").parquet(f"{self.tables.finished}/{folder}")
        finally:
            batch.unpersist()


def _vitals_partial(vitals: DataFrame) -> DataFrame:
    return vitals.groupBy("patient_id", utc_hour_start("event_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("heart_rate_bpm").alias("hr_sum"),
        F.count("heart_rate_bpm").alias("hr_n"),
        F.min("spo2_pct").alias("min_spo2_pct"),
        F.max("temperature_f").alias("max_temperature_f"),
    )


def stream_id_for(checkpoint: str) -> str:
    """Stable id of a stream: the same checkpoint always maps to the same id."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def stored_keys(spark: SparkSession, tables: EventTables) -> DataFrame:
    """What every stored or quarantined message is known by."""
    places = DELIVERY_KEYS[1:]
    stored = read_event_table(spark, tables).select("event_id", *[F.lit(None).alias(name) for name in places])
    return stored.unionByName(read_quarantine(spark, tables).select(F.lit(None).alias("event_id"), *places))


def _stored_by_others(spark: SparkSession, tables: EventTables, stream_id: str) -> int:
    """Events that other streams have stored."""
    finished = read_or_empty(spark, tables.finished, FINISHED_DDL)
    return finished.where(F.col("stream") != stream_id).agg(F.sum("stored")).first()[0] or 0


def _delivered_before(spark: SparkSession, tables: EventTables, stream_id: str) -> DataFrame:
    """A stream of what was stored before this stream's first start, written at that start.

    Raises ValueError if other streams have stored events since, which this one wouldn't know.
    """
    others = _stored_by_others(spark, tables, stream_id)
    log = f"{tables.delivered}/{stream_id}"
    start = published_locations(spark, log)
    if not start:
        start = {f"{others}": new_run_dir(log, "start")}
        stored_keys(spark, tables).write.parquet(start[f"{others}"])
        publish(spark, log, start)
    if f"{others}" not in start:
        raise ValueError("another stream has stored events since this checkpoint's first use: go on with that one's, or with a new one")
    return spark.readStream.schema(DELIVERY_DDL).parquet(start[f"{others}"])


def start_event_ingest(
    messages: DataFrame,
    tables: EventTables,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingestion query: a bounded drain (availableNow) or a continuous run.

    One stream at a time may write to the tables. The state lies in RocksDB on the executors'
    disks, with its changes kept in the checkpoint, unless the session names another store.
    """
    spark, stream_id = messages.sparkSession, stream_id_for(checkpoint)
    handler = EventIngest(tables, stream_id)
    counted = with_deliveries(messages, _delivered_before(spark, tables, stream_id))
    writer = counted.writeStream.outputMode("update").foreachBatch(handler.process_counted_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_with_state(spark, writer)


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a query whose state lies in RocksDB, unless the session names another store."""
    # A query takes its settings from the session when it starts.
    unset = {name: value for name, value in STATE_STORE.items() if name not in spark.conf.getAll}
    for name, value in unset.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name in unset:
            spark.conf.unset(name)


def drain(messages: DataFrame, tables: EventTables, checkpoint: str) -> None:
    """Consume everything available, then stop (resumes from the checkpoint next time)."""
    query = start_event_ingest(messages, tables, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Readers of the tables the ingestion maintains.


def _within(newest: dict[str, str]) -> Column:
    """Whether a batch is one of the given streams', up to the given one."""
    column = F.col(BATCH_COLUMN)
    return reduce(Column.__or__, [column.between(f"{stream}-", last) for stream, last in sorted(newest.items())], F.lit(False))


def _event_table(spark: SparkSession, tables: EventTables) -> tuple[DataFrame, dict[str, str]]:
    """The event table, and the newest batch of each stream in it."""
    location = published_locations(spark, tables.optimized).get("events")
    rewritten = {row["stream"]: row["newest"] for row in spark.read.parquet(f"{location}/newest").collect()} if location else {}
    # Conditions on the batch column leave out whole folders, here and below.
    finished = read_or_empty(spark, tables.finished, FINISHED_DDL).where(~_within(rewritten))
    newest = {row["stream"]: row["newest"] for row in finished.groupBy("stream").agg(F.max(BATCH_COLUMN).alias("newest")).collect()}
    written = read_or_empty(spark, tables.events, STORED_DDL).withColumn("event_date", utc_date("event_time"))
    table = written.where(_within(newest) & ~_within(rewritten))
    if location:
        table = spark.read.schema(written.schema).parquet(f"{location}/rows").unionByName(table)
    return table, rewritten | newest


def read_event_table(spark: SparkSession, tables: EventTables) -> DataFrame:
    """Every stored event of the finished batches once, with its batch and `event_date`, the UTC date of event_time.

    After `optimize_events`, filters on event_type, event_date and patient_id skip most of the table.
    """
    return _event_table(spark, tables)[0]


def optimize_events(spark: SparkSession, tables: EventTables) -> None:
    """Rewrites the many small files of the event table as few, ordered by type, month, patient and time.

    The Parquet statistics of each file and page then tell which hold a type, a patient or a
    span of days. Finished batches never change, so it is enough to note the newest of each stream;
    later ones are read beside the rewritten rows. Readers take the rewritten rows only once all are written, so a run that stops
    halfway changes nothing. The batches' own files stay, since running queries may read them.
    """
    rows, newest = _event_table(spark, tables)
    location = new_run_dir(tables.optimized, "version")
    order = ["event_type", F.trunc("event_date", "month"), "patient_id", "event_time"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{location}/rows")
    spark.createDataFrame(list(newest.items()), "stream string, newest string").coalesce(1).write.parquet(f"{location}/newest")
    publish(spark, tables.optimized, {"events": location})


def read_stored_events(spark: SparkSession, tables: EventTables) -> DataFrame:
    return read_event_table(spark, tables).select(*events.STORED_COLUMNS)


def read_stored_with_delivery(spark: SparkSession, tables: EventTables) -> DataFrame:
    return read_event_table(spark, tables).drop(BATCH_COLUMN, "event_date")


def read_quarantine(spark: SparkSession, tables: EventTables) -> DataFrame:
    return read_or_empty(spark, tables.quarantine, QUARANTINE_DDL).drop(BATCH_COLUMN)


# Partial aggregates: their schema, how partials merge, and how a merged partial is reported.
PARTIAL_DDL = {
    "consumed": "event_type string, consumed bigint",
    "hourly": "window_start timestamp, event_type string, events bigint",
    "latest_vitals": (
        "patient_id bigint, event_id string, event_time timestamp, heart_rate_bpm int, systolic_bp int, "
        "diastolic_bp int, temperature_f double, spo2_pct int"
    ),
    "vitals_hourly": (
        "patient_id bigint, window_start timestamp, readings bigint, hr_sum bigint, hr_n bigint, "
        "min_spo2_pct int, max_temperature_f double"
    ),
    "admissions": "admission_date date, admission_type string, admissions bigint",
}


def _merge(name: str, parts: DataFrame) -> DataFrame:
    """Merge partials of one aggregate into a partial of the same schema."""
    if name == "consumed":
        return parts.groupBy("event_type").agg(F.sum("consumed").cast("bigint").alias("consumed"))
    if name == "hourly":
        return parts.groupBy("window_start", "event_type").agg(F.sum("events").cast("bigint").alias("events"))
    if name == "admissions":
        return parts.groupBy("admission_date", "admission_type").agg(F.sum("admissions").cast("bigint").alias("admissions"))
    if name == "latest_vitals":
        return latest_row_per_key(parts, ["patient_id"], ["event_time"])
    if name == "vitals_hourly":
        return parts.groupBy("patient_id", "window_start").agg(
            F.sum("readings").cast("bigint").alias("readings"),
            F.sum("hr_sum").cast("bigint").alias("hr_sum"),
            F.sum("hr_n").cast("bigint").alias("hr_n"),
            F.min("min_spo2_pct").alias("min_spo2_pct"),
            F.max("max_temperature_f").alias("max_temperature_f"),
        )
    raise ValueError(f"unknown partial aggregate: {name}")


def _coverage(spark: SparkSession, tables: EventTables, name: str) -> DataFrame:
    return read_or_empty(
        spark, f"{tables.partials(name)}_snapshots", "snapshot string, covered string, made_at double"
    )


def _visible_partials(spark: SparkSession, tables: EventTables, name: str) -> tuple[DataFrame, DataFrame]:
    """All partial folders of one listing, and those not covered by the latest snapshot.

    A snapshot covers every folder of the listing it was built from, including
    earlier snapshots and the folders they covered, so coverage is cumulative.
    """
    parts = read_or_empty(spark, tables.partials(name), PARTIAL_DDL[name])
    cov = _coverage(spark, tables, name)
    # A snapshot counts only once the list of what it covers is written.
    whole = F.col(BATCH_COLUMN).startswith("snapshot-")
    finished = cov.select(F.col("snapshot").alias(BATCH_COLUMN)).distinct()
    parts = parts.where(~whole).unionByName(parts.where(whole).join(finished, BATCH_COLUMN, "left_semi").select(parts.columns))
    latest = cov.agg(F.max_by("snapshot", "made_at").alias("snapshot"))
    covered = cov.join(latest, "snapshot", "left_semi").select(F.col("covered").alias(BATCH_COLUMN))
    return parts, parts.join(covered, BATCH_COLUMN, "left_anti")


def read_partials(spark: SparkSession, tables: EventTables, name: str) -> DataFrame:
    """The current merged value of one partial aggregate."""
    _, visible = _visible_partials(spark, tables, name)
    return _merge(name, visible.drop(BATCH_COLUMN))


def compact_partials(spark: SparkSession, tables: EventTables, names: list[str] | None = None) -> None:
    """Roll every visible partial of each aggregate into one snapshot folder.

    The snapshot and the list of batch folders it covers come from one file
    listing, so batches written meanwhile stay visible on their own. Covered
    folders are left in place (readers skip them); nothing is deleted.
    """
    import time
    import uuid

    for name in names or list(PARTIAL_DDL):
        listed, visible = _visible_partials(spark, tables, name)
        visible = visible.persist()
        try:
            key = f"snapshot-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
            _merge(name, visible.drop(BATCH_COLUMN)).write.mode("errorifexists").parquet(
                f"{tables.partials(name)}/{BATCH_COLUMN}={key}"
            )
            (
                listed.select(F.col(BATCH_COLUMN).alias("covered"))
                .distinct()
                .select(F.lit(key).alias("snapshot"), "covered", F.lit(time.time()).alias("made_at"))
                .coalesce(1)
                .write.mode("append")
                .parquet(f"{tables.partials(name)}_snapshots")
            )
        finally:
            visible.unpersist()


def read_consumed_counts(spark: SparkSession, tables: EventTables) -> DataFrame:
    return read_partials(spark, tables, "consumed")


def read_hourly_counts(spark: SparkSession, tables: EventTables) -> DataFrame:
    return read_partials(spark, tables, "hourly")


def read_daily_admissions(spark: SparkSession, tables: EventTables) -> DataFrame:
    return read_partials(spark, tables, "admissions")


def read_latest_vitals(spark: SparkSession, tables: EventTables) -> DataFrame:
    return read_partials(spark, tables, "latest_vitals")


def read_vitals_hourly(spark: SparkSession, tables: EventTables) -> DataFrame:
    merged = read_partials(spark, tables, "vitals_hourly")
    return merged.select(
        "patient_id",
        "window_start",
        "readings",
        F.try_divide(F.col("hr_sum"), F.col("hr_n")).cast("double").alias("mean_heart_rate"),
        "min_spo2_pct",
        "max_temperature_f",
    )
