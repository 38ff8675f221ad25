"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, sort_key: str | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` to a new folder ``path`` (never over an existing one).

    With ``sort_key`` rows are range-partitioned and sorted by that key, so each file
    covers a narrow key range and lookups by key skip files and row groups by their
    statistics.
    """
    if sort_key:
        keys = [sort_key, *(c for c in ("business_id",) if c in df.columns)]  # splits a key with many businesses
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    df.write.mode("errorifexists").format(fmt).save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, sort_key: str | None = None) -> DataFrame:
    write_table(df, path, sort_key)
    return spark.read.parquet(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` and return it as read through SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(f"SELECT * FROM `{name}`")
