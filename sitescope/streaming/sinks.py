"""Stream outputs: exactly-once folders, topics, and a log of reviews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitescope.streaming.messages import COPY_ORDER, first_copies


def start_folder_sink(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True,
                      processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a folder; the file sink's log makes output exactly-once across restarts."""
    writer = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def start_topic_sink(stream: DataFrame, servers: str, topic: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Publish ``key``/``value`` rows to a message topic (at-least-once)."""
    writer = (
        stream.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class ReviewLog:
    """A folder of reviews, each once for every micro-batch that held a copy of it.

    Each micro-batch is reduced to the first copy and the number of copies per review and appended
    with its batch id; reading merges the batches. No state is held and no message is too late, however
    far a topic partition lags. A replayed micro-batch appends the same rows again, which reading absorbs.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def start(self, decoded: DataFrame, checkpoint: str, score: Callable[[DataFrame], DataFrame] | None = None,
              available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Log the stream's decoded messages; ``score`` may add columns to each batch's reviews."""
        def write(batch: DataFrame, batch_id: int) -> None:
            reviews = first_copies(batch)
            reviews = score(reviews) if score else reviews
            reviews.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.path)

        writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
        return writer.start()

    def current(self, spark: SparkSession) -> DataFrame:
        """Each review once: the columns of its first copy, and its copies over all batches."""
        log = spark.read.parquet(self.path)
        once = log.groupBy("review_id", "batch_id").agg(F.min(F.struct(*COPY_ORDER, *[c for c in log.columns if c not in (*COPY_ORDER, "review_id", "batch_id")])).alias("row"))
        values = [c for c in log.columns if c not in ("review_id", "batch_id", "copies", "partition", "offset")]
        return once.groupBy("review_id").agg(F.min("row").alias("first"), F.sum("row.copies").alias("copies")).select(
            "review_id", *[F.col(f"first.{c}").alias(c) for c in values], "copies")
