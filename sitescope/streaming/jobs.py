"""The streaming jobs, each runnable on its own with input and output locations as parameters.

Every job reads ``review_messages`` from its folder as a file stream, or any stream
with the same columns passed as ``messages`` (``sources.topics.read_topic_stream``), checkpoints its progress so that a restart neither loses nor repeats
output, and sets undecodable messages aside in a quarantine folder while the stream
goes on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.functions.dates import utc_date
from sitescope.operators.locations import located_categories
from sitescope.operators.sentiment import positive_probability
from sitescope.sources.models import load_model
from sitescope.sources.tables import read_table_stream
from sitescope.streaming import messages as msg
from sitescope.streaming.sinks import ReviewLog, start_folder_sink, start_topic_sink


@dataclass
class StreamPaths:
    """Output folder, quarantine folder and checkpoint folder of one streaming job."""

    output: str
    quarantine: str
    checkpoint: str


def _source(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None,
            messages: DataFrame | None = None) -> DataFrame:
    """The message stream: ``messages`` when given (e.g. a topic subscription), else the table folder."""
    if messages is not None:
        return messages
    return read_table_stream(spark, data_dir, "review_messages", max_files_per_trigger)


def _start_quarantine(messages: DataFrame, paths: StreamPaths, available_now: bool):
    return start_folder_sink(
        msg.rejected_messages(messages), paths.quarantine, f"{paths.checkpoint}/quarantine", available_now=available_now
    )


def _finish(queries, available_now: bool):
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def run_decode(spark: SparkSession, data_dir: str, paths: StreamPaths, available_now: bool = True,
               max_files_per_trigger: int | None = None, messages: DataFrame | None = None):
    """Decode review messages to ``paths.output``; undecodable ones to ``paths.quarantine``."""
    messages = _source(spark, data_dir, max_files_per_trigger, messages)
    decoded = start_folder_sink(msg.decode_messages(messages), paths.output, f"{paths.checkpoint}/decoded", available_now=available_now)
    return _finish([decoded, _start_quarantine(messages, paths, available_now)], available_now)


def run_dedup(spark: SparkSession, data_dir: str, paths: StreamPaths, available_now: bool = True,
              max_files_per_trigger: int | None = None, messages: DataFrame | None = None):
    """Log reviews at ``paths.output``; ``ReviewLog.current`` gives each once, from its earliest copy."""
    messages = _source(spark, data_dir, max_files_per_trigger, messages)
    decoded = msg.decode_messages(messages, "timestamp")
    dedup = ReviewLog(paths.output).start(decoded, f"{paths.checkpoint}/dedup", available_now=available_now)
    return _finish([dedup, _start_quarantine(messages, paths, available_now)], available_now)


def score_messages(model: PipelineModel, decoded: DataFrame) -> DataFrame:
    """Score message text (NULL as empty); key is {"business_id": ...}, value the probability vector."""
    scored = model.transform(decoded.select("business_id", "text"))
    return scored.select(
        F.to_json(F.struct("business_id")).alias("key"),
        F.col("probability").cast("string").alias("value"),
    )


def run_scoring(spark: SparkSession, data_dir: str, model_path: str, paths: StreamPaths, available_now: bool = True,
                max_files_per_trigger: int | None = None, kafka_servers: str | None = None, topic: str | None = None,
                messages: DataFrame | None = None):
    """Score every decodable message with the model loaded once at start; publish key/value rows.

    Rows go to ``topic`` when ``kafka_servers`` is given, else to the folder ``paths.output``.
    """
    model = load_model(model_path)
    messages = _source(spark, data_dir, max_files_per_trigger, messages)
    scores = score_messages(model, msg.decode_messages(messages))
    if kafka_servers:
        out = start_topic_sink(scores, kafka_servers, topic, f"{paths.checkpoint}/scores", available_now)
    else:
        out = start_folder_sink(scores, paths.output, f"{paths.checkpoint}/scores", fmt="json", available_now=available_now)
    return _finish([out, _start_quarantine(messages, paths, available_now)], available_now)


def run_review_sentiment(spark: SparkSession, data_dir: str, model_path: str, paths: StreamPaths,
                         available_now: bool = True, max_files_per_trigger: int | None = None, messages: DataFrame | None = None):
    """Log reviews with their positive probability; ``business_sentiment`` and ``location_sentiment`` read the log."""
    model = load_model(model_path)
    messages = _source(spark, data_dir, max_files_per_trigger, messages)

    def score(reviews: DataFrame) -> DataFrame:
        columns = [c for c in reviews.columns if c != "text"]
        return model.transform(reviews).select(*columns, positive_probability().alias("probability_positive"))

    log = ReviewLog(paths.output).start(msg.decode_messages(messages, "timestamp"), f"{paths.checkpoint}/reviews", score, available_now)
    return _finish([log, _start_quarantine(messages, paths, available_now)], available_now)


def _per_business(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("probability_positive").alias("total"))


def business_sentiment(scored: DataFrame) -> DataFrame:
    """Count and mean positive probability of the reviews of each business."""
    return _per_business(scored).select("business_id", "reviews", (F.col("total") / F.col("reviews")).alias("sentiment"))


def location_sentiment(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count and mean positive probability of the reviews of each location, summed up per business first."""
    places = located_categories(businesses).select("business_id", "postal_code", "category")
    sums = _per_business(scored).join(places, "business_id").groupBy("postal_code", "category").agg(
        F.sum("reviews").alias("reviews"), F.sum("total").alias("total"))
    return sums.select("postal_code", "category", "reviews", (F.col("total") / F.col("reviews")).alias("sentiment"))


def daily_accuracy(scored: DataFrame) -> DataFrame:
    """Per UTC day of arrival, how well the scores of reviews with 1 to 5 stars agree with these."""
    liked, right = F.col("star") >= 4, (F.col("probability_positive") > 0.5) == (F.col("star") >= 4)
    return scored.where(F.col("star").between(1, 5)).groupBy(utc_date(F.col("first_seen")).alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(liked).alias("positives"), F.count_if(right).alias("correct"),
        (F.count_if(right) / F.count(F.lit(1))).alias("accuracy"), F.avg("probability_positive").alias("mean_probability"))
