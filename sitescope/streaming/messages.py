"""Review messages: decoding, the quarantine of bad records and removal of producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.messages import integer_member, message_text, parsed_object, string_member, utc_time_member

DECODED_COLUMNS = ["partition", "offset", "review_id", "business_id", "star", "text", "event_time"]


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``payload``: the value as a JSON object VARIANT, NULL when it does not decode."""
    return messages.withColumn("payload", parsed_object(message_text(F.col("value"))))


def decode_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """One row per decodable message, retries included."""
    v = F.col("payload")
    return with_payload(messages).where(v.isNotNull()).select(
        "partition", "offset", *keep,
        string_member(v, "review_id").alias("review_id"),
        string_member(v, "business_id").alias("business_id"),
        integer_member(v, "star").alias("star"),
        string_member(v, "text").alias("text"),
        utc_time_member(v, "date").alias("event_time"),
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with value as given: the quarantine."""
    return with_payload(messages).where(F.col("payload").isNull()).select("partition", "offset", "value")


DEDUP_FIELDS = ["business_id", "star", "text", "event_time"]


COPY_ORDER = ["first_seen", "partition", "offset"]


def first_copies(decoded: DataFrame) -> DataFrame:
    """One row per review_id from its earliest copy (timestamp, partition, offset), with the copy count."""
    first = F.min(F.struct(F.col("timestamp").alias("first_seen"), "partition", "offset", *DEDUP_FIELDS))
    return decoded.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(
        first.alias("first"), F.count(F.lit(1)).alias("copies")
    ).select("review_id", *[F.col(f"first.{c}").alias(c) for c in COPY_ORDER + DEDUP_FIELDS], "copies")


def dedup_batch(decoded: DataFrame) -> DataFrame:
    """Each review once, from its earliest copy, with when it was first seen and its copy count."""
    return first_copies(decoded).drop("partition", "offset")
