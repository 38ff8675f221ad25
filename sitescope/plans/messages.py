"""Queries of the review message topic.

The ``*_stream`` functions run the streaming job over the topic table to completion
(new folders below the checkpoint root) and return its final output; the ``*_batch``
functions compute the same result from one batch read, which the stream must equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitescope.operators.sentiment import positive_probability
from sitescope.plans.sentiment import saved_model, trained_model
from sitescope.session import fresh_path
from sitescope.sources.tables import read_table
from sitescope.streaming import jobs
from sitescope.streaming import messages as msg
from sitescope.streaming.sinks import ReviewLog

DECODED_SCHEMA = (
    "partition int, offset long, review_id string, business_id string, star int, text string, event_time timestamp"
)
SCORE_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def _messages(spark, data_dir):
    return read_table(spark, data_dir, "review_messages")


def _paths(spark, kind: str) -> jobs.StreamPaths:
    root = fresh_path(spark, kind)
    return jobs.StreamPaths(f"{root}/output", f"{root}/quarantine", f"{root}/checkpoint")


def _model_path(spark, data_dir) -> str:
    return saved_model(spark, data_dir)[1]


# Batch forms.

def review_message_decode_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.decode_messages(_messages(spark, data_dir))


def review_message_rejects_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.rejected_messages(_messages(spark, data_dir))


def review_message_dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.dedup_batch(msg.decode_messages(_messages(spark, data_dir), "timestamp"))


def review_stream_scoring_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.score_messages(trained_model(spark, data_dir), msg.decode_messages(_messages(spark, data_dir)))


def _scored_distinct_batch(spark, data_dir) -> DataFrame:
    reviews = msg.dedup_batch(msg.decode_messages(_messages(spark, data_dir), "timestamp"))
    return trained_model(spark, data_dir).transform(reviews).select(
        "review_id", "business_id", positive_probability().alias("probability_positive")
    )


def stream_business_sentiment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.business_sentiment(_scored_distinct_batch(spark, data_dir))


def stream_location_sentiment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.location_sentiment(_scored_distinct_batch(spark, data_dir), read_table(spark, data_dir, "businesses"))


# Streaming forms: run the job over the table to completion and read its output.

def review_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded review messages, produced by the decoding stream."""
    paths = _paths(spark, "review-decode")
    jobs.run_decode(spark, data_dir, paths)
    return spark.read.schema(DECODED_SCHEMA).parquet(paths.output)


def review_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoding stream's quarantine of undecodable messages."""
    paths = _paths(spark, "review-decode")
    jobs.run_decode(spark, data_dir, paths)
    return spark.read.schema("partition int, offset long, value binary").parquet(paths.quarantine)


def review_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review once, from its earliest copy, as the dedup stream leaves it."""
    paths = _paths(spark, "review-dedup")
    jobs.run_dedup(spark, data_dir, paths)
    return ReviewLog(paths.output).current(spark)


def review_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key/value score messages of the scoring stream."""
    paths = _paths(spark, "review-scoring")
    jobs.run_scoring(spark, data_dir, _model_path(spark, data_dir), paths)
    return spark.read.schema(SCORE_SCHEMA).json(paths.output)


def _scored_by_stream(spark: SparkSession, data_dir: str, model_path: str | None = None, state: str | None = None) -> DataFrame:
    """Reviews of the topic with their scores; with ``state``, a folder that is kept, a later run scores new messages only."""
    paths = jobs.StreamPaths(f"{state}/output", f"{state}/quarantine", f"{state}/checkpoint") if state else _paths(spark, "review-sentiment")
    jobs.run_review_sentiment(spark, data_dir, model_path or _model_path(spark, data_dir), paths)
    return ReviewLog(paths.output).current(spark)


def stream_business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-business sentiment, as the stream leaves it."""
    return jobs.business_sentiment(_scored_by_stream(spark, data_dir))


def stream_location_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-location sentiment, as the stream leaves it."""
    return jobs.location_sentiment(_scored_by_stream(spark, data_dir), read_table(spark, data_dir, "businesses"))


def sentiment_drift(spark: SparkSession, data_dir: str, model_path: str | None = None, state: str | None = None) -> DataFrame:
    """Agreement of the saved model with the stars of incoming reviews, day by day: when to train again."""
    return jobs.daily_accuracy(_scored_by_stream(spark, data_dir, model_path, state))


def incoming_reviews(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    """Each review of the topic once; ``state`` keeps the log, so a later run reads new messages only."""
    paths = jobs.StreamPaths(f"{state}/output", f"{state}/quarantine", f"{state}/checkpoint")
    jobs.run_dedup(spark, data_dir, paths)
    return ReviewLog(paths.output).current(spark)
