"""Message topics: subscribing to a topic as a stream and publishing a table to a topic.

Records carry the standard topic columns (topic, partition, offset, timestamp,
timestampType, key, value), the same columns the ``review_messages`` table holds, so
the streaming jobs accept either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic``; each micro-batch reads the records that arrived since the last."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def encode_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """One JSON message value per row, every column as text."""
    return df.select(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])).alias("value"))


def publish_table(df: DataFrame, servers: str, topic: str, columns: list[str]) -> None:
    """Send one JSON message per row of ``df`` to ``topic`` (no message key)."""
    (
        encode_rows(df, columns)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
