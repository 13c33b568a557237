"""Publishing stored events back to a topic or a file sink, one flat JSON message each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_messages(stored: DataFrame) -> DataFrame:
    """One message per stored event: no key, value = the stored JSON object."""
    return stored.select("event_id", F.col("payload").alias("value"))


def publish_to_files(stored: DataFrame, path: str) -> None:
    """Write the messages as Parquet (event_id, value) into a new folder."""
    event_messages(stored).write.mode("errorifexists").parquet(path)


def publish_to_kafka(stored: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send every stored event once to a Kafka topic, without a message key."""
    (
        event_messages(stored)
        .select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
