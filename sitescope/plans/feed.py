"""Queries of the business CSV feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitescope.operators import feed as fd
from sitescope.session import fresh_path
from sitescope.sources.tables import read_table
from sitescope.sources.merged import MergedTable


def business_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business lines of the feed parsed into key, name, longitude and latitude."""
    return fd.parse_feed(read_table(spark, data_dir, "business_feed"))


def feed_skip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped feed lines per reason: empty, short (fewer than four fields) or header."""
    return fd.skipped_lines(read_table(spark, data_dir, "business_feed"))


def business_feed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay messages of the feed, one per business line."""
    return fd.replay_messages(read_table(spark, data_dir, "business_feed"))


def apply_feed(spark: SparkSession, table_root: str, parsed: DataFrame) -> DataFrame:
    """Merge parsed feed lines into the table at ``table_root``; return the positions per key and file.

    Lines are stored by file and line number, so a line that comes again changes nothing.
    """
    return fd.feed_positions(MergedTable(table_root, ["source_file", "line_number"]).merge(spark, parsed))


def business_feed_latest(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Apply the whole feed to a position table and return the current position per key."""
    root = table_root or fresh_path(spark, "business_positions")
    current = apply_feed(spark, root, business_feed_parse(spark, data_dir))
    return fd.current_positions(current)

