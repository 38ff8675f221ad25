"""Queries over the business listing and the location measures derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.operators import businesses as biz
from sitescope.operators import demographics as demo
from sitescope.operators import locations as loc
from sitescope.plans import sql
from sitescope.plans.demographics import zipcode_income_rows
from sitescope.sources.tables import read_table

# Default weights of the score without the model-based sentiment.
STRUCTURAL_WEIGHTS = {"affordability": 0.0, "accessibility": 1.0, "availability": 1.0}


def _businesses(spark, data_dir):
    return read_table(spark, data_dir, "businesses")


def business_attr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business_attr serving table that map lookups read."""
    return biz.business_attr(_businesses(spark, data_dir))


BUSINESS_ATTR_SQL = "SELECT business_id, name, stars, latitude, longitude, postal_code, categories FROM businesses"


def business_geo_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement checks of every business against the zip code list."""
    return biz.business_geo_check(_businesses(spark, data_dir), read_table(spark, data_dir, "zip_county"))


BUSINESS_GEO_CHECK_SQL = """
WITH zs AS (SELECT zip_code, min(state) AS zip_state FROM zip_county GROUP BY zip_code),
b AS (SELECT b.*, zs.zip_state, zs.zip_code AS matched FROM businesses b
      LEFT JOIN zs ON regexp_full_match(b.postal_code, '[0-9]{5}') AND zs.zip_code = b.postal_code)
SELECT business_id,
       matched IS NOT NULL AS postal_ok,
       coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
                AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0), false) AS coords_ok,
       zip_state,
       coalesce(lower(trim(state)) = lower(zip_state), false) AS state_ok
FROM b
"""


def business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses and open businesses per postal code."""
    return biz.business_counts(_businesses(spark, data_dir))


BUSINESS_COUNTS_SQL = """
SELECT postal_code, count(*) AS business_count, count(*) FILTER (WHERE is_open = 1) AS open_count
FROM businesses WHERE postal_code IS NOT NULL AND postal_code <> '' GROUP BY postal_code
"""


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business and category."""
    return biz.explode_categories(_businesses(spark, data_dir))


EXPLODE_CATEGORIES_SQL = sql.BUSINESS_CATEGORIES


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses and zip codes per category."""
    return biz.category_counts(biz.explode_categories(_businesses(spark, data_dir)))


CATEGORY_COUNTS_SQL = f"""
SELECT category, count(DISTINCT business_id) AS businesses,
       count(DISTINCT CASE WHEN postal_code <> '' THEN postal_code END) AS zipcodes
FROM ({sql.BUSINESS_CATEGORIES}) GROUP BY category
"""

LOCATIONS_SQL = f"SELECT * FROM ({sql.BUSINESS_CATEGORIES}) WHERE postal_code IS NOT NULL AND postal_code <> ''"


def location_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses of each category per zip code."""
    return loc.location_availability(_businesses(spark, data_dir))


LOCATION_AVAILABILITY_SQL = f"""
SELECT postal_code, category, count(*) AS business_count FROM ({LOCATIONS_SQL}) GROUP BY 1, 2
"""


def location_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance of a location's businesses to its zip code's centre."""
    return loc.location_accessibility(_businesses(spark, data_dir))


LOCATION_ACCESSIBILITY_SQL = f"""
WITH c AS (SELECT postal_code, avg(latitude) AS clat, avg(longitude) AS clon FROM businesses
           WHERE postal_code IS NOT NULL AND postal_code <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
           GROUP BY postal_code),
l AS (SELECT l.postal_code, l.category, b.latitude AS lat, b.longitude AS lon
      FROM ({LOCATIONS_SQL}) l JOIN businesses b USING (business_id)),
d AS (SELECT l.postal_code, l.category,
        CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN
          2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(c.clat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(c.clat)) * pow(sin(radians(c.clon - lon) / 2), 2)))) END AS km
      FROM l LEFT JOIN c USING (postal_code))
SELECT postal_code, category, count(km) AS located, avg(km) AS mean_km FROM d GROUP BY 1, 2
"""


def raw_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    businesses = _businesses(spark, data_dir)
    afford = demo.location_affordability(zipcode_income_rows(spark, data_dir))
    return loc.raw_dimensions(businesses, afford)


def normalize_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affordability, accessibility and availability scaled 0 to 1 within each category."""
    return loc.normalize_dimensions(raw_dimensions(spark, data_dir)).select(
        "postal_code", "category", "affordability", "accessibility", "availability"
    )


RAW_DIMENSIONS_SQL = f"""
SELECT a.postal_code, a.category, i.mean_income AS affordability, x.mean_km AS accessibility,
       CAST(a.business_count AS DOUBLE) AS availability
FROM ({LOCATION_AVAILABILITY_SQL}) a
LEFT JOIN ({LOCATION_ACCESSIBILITY_SQL}) x USING (postal_code, category)
LEFT JOIN (SELECT zipcode, avg(Income) AS mean_income FROM ({sql.ZIPCODE_INCOME}) GROUP BY zipcode) i
  ON i.zipcode = a.postal_code
"""


def _scaled_sql(col: str) -> str:
    lo = f"min({col}) OVER (PARTITION BY category)"
    hi = f"max({col}) OVER (PARTITION BY category)"
    return f"1 - CASE WHEN {col} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.5 ELSE ({col} - {lo}) / ({hi} - {lo}) END"


NORMALIZE_DIMENSIONS_SQL = f"""
SELECT postal_code, category, {_scaled_sql('affordability')} AS affordability,
       {_scaled_sql('accessibility')} AS accessibility, {_scaled_sql('availability')} AS availability
FROM ({RAW_DIMENSIONS_SQL})
"""


def composite_score(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted mean of the scaled dimensions present, without the model-based sentiment."""
    weights = weights or STRUCTURAL_WEIGHTS
    return loc.composite_score(loc.normalize_dimensions(raw_dimensions(spark, data_dir)), weights).select(
        "postal_code", "category", "dimensions", "score"
    )


COMPOSITE_SCORE_SQL = f"""
SELECT postal_code, category,
  CAST((accessibility IS NOT NULL)::INT + (availability IS NOT NULL)::INT AS INT) AS dimensions,
  CASE WHEN (accessibility IS NOT NULL)::INT + (availability IS NOT NULL)::INT = 0 THEN NULL
       ELSE (coalesce(accessibility, 0) + coalesce(availability, 0))
            / ((accessibility IS NOT NULL)::INT + (availability IS NOT NULL)::INT) END AS score
FROM ({NORMALIZE_DIMENSIONS_SQL})
"""


def rank_locations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best zip codes per category by the structural score."""
    scores = composite_score(spark, data_dir)
    return loc.rank_within(scores, "category", k).select(
        "category", F.col("rank").cast("int").alias("rank"), "postal_code", "score"
    )


RANK_LOCATIONS_SQL = f"""
SELECT category, CAST(rk AS INT) AS rank, postal_code, score FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY round(score, 6) DESC NULLS LAST, postal_code) AS rk
  FROM ({COMPOSITE_SCORE_SQL})) WHERE rk <= 10
"""
