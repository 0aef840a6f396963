"""Read log lines from a Kafka topic. Reading requires the ``spark-sql-kafka-0-10`` package."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, is_valid_utf8, lit, when

# The Kafka connector columns used during ingestion.
RECORD_SCHEMA = "value binary, topic string, partition int, offset bigint"


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic, starting at the earliest offset or resuming from the query's checkpoint.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **(options or {}),
    }
    return spark.readStream.format("kafka").options(**kafka_options).load()


def records_as_lines(records: DataFrame) -> DataFrame:
    """Convert each record's value to a log line identified by topic, partition and offset.

    Invalid UTF-8 could still parse and yield corrupted strings. Such values are replaced with an
    unparseable hex-encoded line, so they are quarantined with every byte preserved.
    """
    text = col("value").cast("string")
    hex_fallback = concat(lit("not UTF-8: "), F.hex("value"))
    return records.where(col("value").isNotNull()).select(
        col("offset").alias("line_id"),
        concat_ws("-", "topic", "partition").alias("file_name"),
        when(is_valid_utf8(text), text).otherwise(hex_fallback).alias("line"),
    )
