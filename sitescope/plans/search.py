"""Location search queries, single and in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.operators import businesses as biz
from sitescope.operators import search as srch
from sitescope.plans.locations import business_rank
from sitescope.sources.tables import read_table


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "location_requests")


def _attr(spark, data_dir):
    return biz.business_attr(read_table(spark, data_dir, "businesses"))


def category_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose category list matches each distinct search term."""
    return srch.category_match(_requests(spark, data_dir), read_table(spark, data_dir, "businesses"))


# A search term as a LIKE pattern: lower-cased, any text before and after; backslash is literal.
MATCH_SQL = "lower({text}) LIKE '%' || lower({term}) || '%'"

CATEGORY_MATCH_SQL = f"""
SELECT t.category, b.business_id
FROM (SELECT DISTINCT category FROM location_requests WHERE category IS NOT NULL) t
JOIN businesses b ON {MATCH_SQL.format(text='b.categories', term='t.category')}
"""


def find_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat map results: one row per request and matching business."""
    return srch.find_businesses(_requests(spark, data_dir), _attr(spark, data_dir))


FIND_BUSINESSES_SQL = f"""
SELECT r.request_id, b.business_id, b.name, b.stars, b.latitude, b.longitude
FROM location_requests r JOIN businesses b
  ON b.postal_code = r.zipcode AND {MATCH_SQL.format(text='b.categories', term='r.category')}
"""


def result_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: number of map markers and their bounding box."""
    return srch.result_bounds(_requests(spark, data_dir), _attr(spark, data_dir))


RESULT_BOUNDS_SQL = f"""
SELECT r.request_id, count(b.business_id) AS markers,
       min(b.latitude) AS min_latitude, max(b.latitude) AS max_latitude,
       min(b.longitude) AS min_longitude, max(b.longitude) AS max_longitude
FROM location_requests r LEFT JOIN businesses b
  ON b.postal_code = r.zipcode AND {MATCH_SQL.format(text='b.categories', term='r.category')}
  AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
GROUP BY r.request_id
"""


def find_location_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat table results: one row per request and matching business_rank row."""
    return srch.find_location_scores(_requests(spark, data_dir), business_rank(spark, data_dir))


def location_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request answered with nested map and table results."""
    return srch.search_responses(_requests(spark, data_dir), _attr(spark, data_dir), business_rank(spark, data_dir))


def location_lookup(spark: SparkSession, data_dir: str, zipcode: str | None, category: str | None,
                    business_attr: str | None = None, business_rank_table: str | None = None) -> DataFrame:
    """One search answered: exactly one row of table and map results.

    ``business_attr`` and ``business_rank_table`` name the stored serving tables, of which only the rows of the zip
    code are read; without them both are built from the inputs.
    """
    attr = spark.read.parquet(business_attr) if business_attr else _attr(spark, data_dir)
    rank = spark.read.parquet(business_rank_table) if business_rank_table else business_rank(spark, data_dir)
    here = F.col("postal_code") == F.lit(zipcode)
    request = spark.createDataFrame([(0, zipcode, category)], "request_id bigint, zipcode string, category string")
    return srch.search_responses(request, attr.where(here), rank.where(here), bulk=False).drop("request_id")


def busiest_request(spark: SparkSession, data_dir: str) -> tuple[str | None, str | None]:
    """The (zip code, category) pair requested most often, ties by zip code and category."""
    asked = _requests(spark, data_dir).where(F.col("zipcode").isNotNull() & F.col("category").isNotNull())
    top = asked.groupBy("zipcode", "category").count().orderBy(F.desc("count"), "zipcode", "category").first()
    return (top["zipcode"], top["category"]) if top else (None, None)


def location_lookup_busiest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search that is asked most often, answered with map and table results."""
    return location_lookup(spark, data_dir, *busiest_request(spark, data_dir))


def search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people search for: requests per zip code, term and month."""
    return srch.search_demand(_requests(spark, data_dir))


SEARCH_DEMAND_SQL = """
SELECT zipcode, lower(trim(category)) AS term, date_trunc('month', requested_at) AS month, count(*) AS requests
FROM location_requests WHERE zipcode IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3
"""
