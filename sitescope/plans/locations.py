"""Location score queries that use the sentiment model: sentiment, rank and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.functions.dates import utc_date
from sitescope.operators import demographics as demo
from sitescope.operators import keywords as kw
from sitescope.operators import locations as loc
from sitescope.operators import reviews as rv
from sitescope.operators.businesses import business_geo_check
from sitescope.plans.demographics import zipcode_income_rows
from sitescope.operators.sentiment import business_rollup, score
from sitescope.operators.unserved import unserved_locations as unserved
from sitescope.operators.weights import score_weights as learned_weights
from sitescope.plans import sql
from sitescope.plans.businesses import BUSINESS_GEO_CHECK_SQL
from sitescope.plans.sentiment import business_sentiment_rollup, trained_model
from sitescope.sources.tables import read_table


def location_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive probability of each location's reviews."""
    return loc.location_sentiment(read_table(spark, data_dir, "businesses"), business_sentiment_rollup(spark, data_dir))


def business_rank(spark: SparkSession, data_dir: str, review_scores: DataFrame | None = None,
                  zip_income: DataFrame | None = None, weights: dict[str, float] | None = None) -> DataFrame:
    """The business_rank table: per zip code and category, scaled measures, score and rank.

    ``review_scores`` (the business_sentiment table of the scoring job) and
    ``zip_income`` (the zipcode_income table) are computed from the inputs when absent.
    ``weights`` of the measures in the score replace the usual ones.
    """
    zip_income = zip_income if zip_income is not None else zipcode_income_rows(spark, data_dir)
    rollup = business_rollup(review_scores) if review_scores is not None else business_sentiment_rollup(spark, data_dir)
    return loc.location_rank(
        read_table(spark, data_dir, "businesses"),
        rollup,
        demo.location_affordability(zip_income),
        demo.location_highest_pop(zip_income),
        weights,
    )


def score_weights(spark: SparkSession, data_dir: str, penalty: float = 0.005, rank: DataFrame | None = None) -> DataFrame:
    """How much each location measure should weigh, learned from which businesses stayed open.

    ``rank`` (the business_rank table) is computed from the inputs when absent.
    """
    return learned_weights(read_table(spark, data_dir, "businesses"), rank if rank is not None else business_rank(spark, data_dir), penalty)


def location_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business_rank table as it stood at the end of each month of review dates."""
    reviews = rv.distinct_reviews(read_table(spark, data_dir, "reviews").where("date is not null"), "business_id", "text", "date")
    dated = reviews.withColumn("month", F.trunc(utc_date(F.col("date")), "month"))
    months = [r["month"] for r in dated.select("month").distinct().orderBy("month").collect()]  # a few hundred at most
    zip_income = zipcode_income_rows(spark, data_dir)
    return loc.location_rank_history(
        read_table(spark, data_dir, "businesses"), score(trained_model(spark, data_dir), dated, "business_id", "month"), months,
        demo.location_affordability(zip_income), demo.location_highest_pop(zip_income),
    )


def unserved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category, the zip codes with businesses but none of it: sites that the location ranks can't show."""
    keep = ["postal_code", "latitude", "longitude", "categories"]
    checked = business_geo_check(read_table(spark, data_dir, "businesses"), read_table(spark, data_dir, "zip_county"), *keep)
    return unserved(checked, demo.location_affordability(zipcode_income_rows(spark, data_dir)))


UNSERVED_LOCATIONS_SQL = f"""
WITH checks AS (SELECT DISTINCT business_id, postal_ok, coords_ok FROM ({BUSINESS_GEO_CHECK_SQL})),
b AS (SELECT b.*, postal_ok, coords_ok FROM businesses b JOIN checks USING (business_id)),
listed AS (SELECT DISTINCT postal_code, lower(trim(category)) AS category, CASE WHEN coords_ok THEN latitude END AS lat, CASE WHEN coords_ok THEN longitude END AS lon
           FROM (SELECT *, unnest(string_split(categories, ',')) AS category FROM b) WHERE trim(category) <> ''),
zips AS (SELECT postal_code, count(*) AS business_count, avg(latitude) FILTER (WHERE coords_ok) AS lat, avg(longitude) FILTER (WHERE coords_ok) AS lon
         FROM b WHERE postal_ok GROUP BY postal_code),
unserved AS (SELECT * FROM zips, (SELECT DISTINCT category FROM listed) c
             WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.postal_code = zips.postal_code AND l.category = c.category)),
income AS (SELECT zipcode, avg(Income) AS mean_income FROM ({sql.ZIPCODE_INCOME}) GROUP BY zipcode)
SELECT u.category, u.postal_code, any_value(u.business_count) AS business_count,
       min(2 * 6371 * asin(sqrt(least(1, sin(radians(l.lat - u.lat) / 2) ** 2 + cos(radians(u.lat)) * cos(radians(l.lat)) * sin(radians(l.lon - u.lon) / 2) ** 2))))
         FILTER (WHERE u.lat IS NOT NULL AND l.lat IS NOT NULL) AS nearest_km,
       any_value(i.mean_income) AS mean_income
FROM unserved u LEFT JOIN listed l ON l.category = u.category LEFT JOIN income i ON i.zipcode = u.postal_code
GROUP BY u.category, u.postal_code
"""


def negative_keywords(spark: SparkSession, data_dir: str, k: int = kw.KEYWORDS) -> DataFrame:
    """The words found in most of each location's negative reviews."""
    labelled = rv.labelled_reviews(read_table(spark, data_dir, "reviews"), "business_id")
    return kw.negative_keywords(labelled, read_table(spark, data_dir, "businesses"), k)


def location_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reviews and mean stars of each location: how demand and satisfaction move."""
    return loc.location_review_trend(read_table(spark, data_dir, "businesses"), read_table(spark, data_dir, "reviews"))


LOCATION_REVIEW_TREND_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, stars, date_trunc('month', date) AS month FROM reviews),
l AS (SELECT DISTINCT business_id, trim(unnest(string_split(categories, ','))) AS category, postal_code
      FROM businesses WHERE categories IS NOT NULL AND postal_code IS NOT NULL AND postal_code <> '')
SELECT l.postal_code, l.category, r.month, count(*) AS reviews, avg(r.stars) AS mean_stars
FROM r JOIN l ON l.business_id = r.business_id WHERE l.category <> ''
GROUP BY 1, 2, 3
"""


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of each category over all zip codes."""
    return loc.category_sentiment(read_table(spark, data_dir, "businesses"), business_sentiment_rollup(spark, data_dir))
