"""The positional business CSV feed: parsing, current positions and replay messages.

Fields by position: key, name, longitude, latitude (longitude first); more fields are
ignored. Header lines (first field ``business_id``), empty lines and lines with fewer
than four fields are skipped and counted per reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.csvline import csv_fields
from sitescope.functions.numbers import parse_decimal

FEED_FIELDS = ["key", "name", "longitude", "latitude"]


def classify_lines(feed: DataFrame) -> DataFrame:
    """Add ``fields`` (parsed) and ``skip`` (NULL, 'empty', 'short' or 'header') to each feed line."""
    fields = csv_fields(F.col("line"))
    with_fields = feed.withColumn("fields", fields)
    skip = (
        F.when(F.col("line").isNull() | (F.col("line") == ""), F.lit("empty"))
        .when(F.size("fields") < 4, F.lit("short"))
        .when(F.col("fields")[0] == "business_id", F.lit("header"))
    )
    return with_fields.withColumn("skip", skip)


def parse_feed(feed: DataFrame) -> DataFrame:
    """One row per business line: key and name as parsed, coordinates as DOUBLE when plain decimals."""
    lines = classify_lines(feed).where(F.col("skip").isNull())
    return lines.select(
        "source_file",
        "line_number",
        F.col("fields")[0].alias("key"),
        F.col("fields")[1].alias("name"),
        parse_decimal(F.col("fields")[2], trim=False).alias("longitude"),
        parse_decimal(F.col("fields")[3], trim=False).alias("latitude"),
    )


def skipped_lines(feed: DataFrame) -> DataFrame:
    """Skipped lines per reason."""
    return classify_lines(feed).where(F.col("skip").isNotNull()).groupBy(F.col("skip").alias("reason")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def replay_messages(feed: DataFrame) -> DataFrame:
    """One JSON message per business line with fields 1 to 4 as text, exactly as parsed."""
    lines = classify_lines(feed).where(F.col("skip").isNull())
    payload = F.struct(*[F.col("fields")[i].alias(name) for i, name in enumerate(FEED_FIELDS)])
    return lines.select(F.to_json(payload).alias("value"))


def feed_positions(parsed: DataFrame) -> DataFrame:
    """Per key and source file: fields of its last line there, and its number of lines.

    One aggregation with a max over a struct, so a key with many lines is combined map-side.
    """
    last = F.max(F.struct("line_number", "name", "longitude", "latitude"))
    return parsed.groupBy("key", "source_file").agg(last.alias("last"), F.count(F.lit(1)).alias("lines")).select(
        "key", "source_file", "last.line_number", "last.name", "last.longitude", "last.latitude", "lines")


def current_positions(positions: DataFrame) -> DataFrame:
    """Per key: fields of its last line by (source_file, line_number), and its lines over all files."""
    last = F.max(F.struct("source_file", "line_number", "name", "longitude", "latitude"))
    return positions.groupBy("key").agg(last.alias("last"), F.sum("lines").alias("lines")).select(
        "key", "last.name", "last.longitude", "last.latitude", "lines")
