"""Declared schemas of the input tables and readers that never infer a schema.

Every input is addressed as ``<folder>/<name>.parquet``. A declared schema skips
the inference pass and makes a drifted input fail at the scan instead of deep in
a job. Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("categories", T.StringType()),
])

REVIEW_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

BUSINESS_FEED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

LOCATION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("category", T.StringType()),
])

# The census extract and the zip code list arrive as text, exactly as read from CSV.
ZIP_COUNTY = T.StructType([
    T.StructField("zip_code", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("city", T.StringType()),
])

CENSUS_COUNTY = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("State", "County", "Income", "Hispanic", "White", "Black", "Native", "Asian", "Pacific")
])

STATE_NAMES = T.StructType([
    T.StructField("State", T.StringType()),
    T.StructField("state_code", T.StringType()),
])

SCHEMAS = {
    "reviews": REVIEWS,
    "businesses": BUSINESSES,
    "review_messages": REVIEW_MESSAGES,
    "business_feed": BUSINESS_FEED,
    "location_requests": LOCATION_REQUESTS,
    "zip_county": ZIP_COUNTY,
    "census_county": CENSUS_COUNTY,
    "state_names": STATE_NAMES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` as a file stream: new files in ``folder`` become new micro-batches.

    The file source needs a folder, so the table is selected inside ``folder`` by file name;
    a table stored as a folder of part files is read as such.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """The review export as JSON lines, read with the declared schema (no inference pass)."""
    return spark.read.schema(REVIEWS).json(path)


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """The census extract: CSV with a header, every column as text, bound by header name."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def read_zipcodes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zip-to-county list: CSV with a header, read as text so leading zeros stay."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def read_businesses_json(spark: SparkSession, path: str) -> DataFrame:
    """The business listing as JSON lines, read with the declared schema."""
    return spark.read.schema(BUSINESSES).json(path)


BUSINESS_FEED_FIELDS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("latitude", T.StringType()),
])


def read_business_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Business CSV files read by position: key, name, longitude, latitude as text; later fields ignored.

    Header lines come through as data rows, as with any positional reader; the line
    parser in ``operators.feed`` skips them and counts them instead.
    """
    return spark.read.schema(BUSINESS_FEED_FIELDS).option("header", "false").option("mode", "PERMISSIVE").csv(path)
