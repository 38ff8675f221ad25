"""Queries on who visits the businesses of a location, and from where; and on businesses whose postal code can't place them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitescope.operators import customers as cust
from sitescope.operators.placement import repair_postal_codes as repaired
from sitescope.plans import sql
from sitescope.sources.tables import read_table

HAS_COORDINATES = "coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0), false)"


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL for the great-circle distance."""
    return (f"2 * 6371 * asin(sqrt(least(1, sin(radians({lat2} - {lat1}) / 2) ** 2"
            f" + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2)))")


def shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories with customers in common, and how far these exceed chance."""
    return cust.shared_customers(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"))


SHARED_CUSTOMERS_SQL = """
WITH listed AS (SELECT DISTINCT business_id, lower(trim(category)) AS category
                FROM (SELECT business_id, unnest(string_split(categories, ',')) AS category FROM businesses) WHERE trim(category) <> ''),
been AS (SELECT DISTINCT user_id, business_id, category FROM reviews JOIN listed USING (business_id)),
users AS (SELECT user_id FROM been GROUP BY user_id HAVING count(DISTINCT business_id) > 1),
counted AS (SELECT * FROM been WHERE user_id IN (SELECT user_id FROM users)),
sizes AS (SELECT category, count(DISTINCT user_id) AS customers FROM counted GROUP BY category),
pairs AS (SELECT a.category, b.category AS other_category, count(DISTINCT a.user_id) AS shared
          FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.category < b.category AND a.business_id <> b.business_id GROUP BY 1, 2)
SELECT category, other_category, s.customers, o.customers AS other_customers, shared,
       shared::DOUBLE * (SELECT count(*) FROM users) / (s.customers::DOUBLE * o.customers) AS lift
FROM pairs JOIN sizes s USING (category) JOIN sizes o ON o.category = other_category
"""


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade area of each zip code and category: how far from it four fifths of its customers live."""
    return cust.customer_reach(read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses"))


CUSTOMER_REACH_SQL = f"""
WITH placed AS (SELECT business_id, latitude AS lat, longitude AS lon FROM businesses WHERE {HAS_COORDINATES}),
been AS (SELECT DISTINCT user_id, business_id FROM reviews),
homes AS (SELECT user_id, median(lat) AS home_lat, median(lon) AS home_lon FROM been JOIN placed USING (business_id) GROUP BY user_id HAVING count(*) > 1),
listed AS (SELECT * FROM ({sql.BUSINESS_CATEGORIES}) WHERE postal_code <> ''),
centres AS (SELECT postal_code, category, avg(lat) AS lat, avg(lon) AS lon FROM listed LEFT JOIN placed USING (business_id) GROUP BY 1, 2),
customers AS (SELECT DISTINCT postal_code, category, user_id FROM listed JOIN been USING (business_id)),
away AS (SELECT c.postal_code, c.category, home_lat IS NOT NULL AS located,
                CASE WHEN home_lat IS NOT NULL AND p.lat IS NOT NULL THEN {_km('p.lat', 'p.lon', 'home_lat', 'home_lon')} END AS km
         FROM customers c JOIN centres p USING (postal_code, category) LEFT JOIN homes USING (user_id)),
ordered AS (SELECT *, row_number() OVER (PARTITION BY postal_code, category ORDER BY km NULLS LAST) AS position,
            count(km) OVER (PARTITION BY postal_code, category) AS total FROM away)
SELECT postal_code, category, count(located) AS customers, count(*) FILTER (WHERE located) AS located,
       max(CASE WHEN km < 0.001 THEN 0 ELSE km END) FILTER (WHERE position = (4 * total + 4) // 5) AS reach_km
FROM centres LEFT JOIN ordered USING (postal_code, category) GROUP BY 1, 2
"""


def repaired_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business listing with usable postal codes, and how each was found."""
    return repaired(read_table(spark, data_dir, "businesses"), read_table(spark, data_dir, "zip_county"))


POSTAL_CODE_REPAIR_SQL = f"""
WITH listed AS (SELECT * FROM zip_county WHERE regexp_full_match(zip_code, '[0-9]{{5}}')),
codes AS (SELECT DISTINCT zip_code FROM listed),
cities AS (SELECT lower(trim(city)) AS city_key, lower(trim(state)) AS state_key, min(zip_code) AS city_code
           FROM listed GROUP BY 1, 2 HAVING count(DISTINCT zip_code) = 1),
written AS (SELECT *, {HAS_COORDINATES} AS placed, CASE WHEN regexp_full_match(trim(postal_code), '[0-9]{{5}}-[0-9]{{4}}') THEN left(trim(postal_code), 5)
                             WHEN regexp_full_match(trim(postal_code), '[0-9]{{3,4}}') THEN lpad(trim(postal_code), 5, '0') ELSE trim(postal_code) END AS code FROM businesses),
ruled AS (SELECT business_id, latitude, longitude, placed,
                 CASE WHEN postal_code IN (FROM codes) THEN 'given' WHEN code IN (FROM codes) THEN 'format' WHEN city_code IS NOT NULL THEN 'city' END AS source,
                 CASE WHEN code IN (FROM codes) THEN code ELSE city_code END AS code
          FROM written LEFT JOIN cities ON city_key = lower(trim(city)) AND state_key = lower(trim(state))),
near AS (SELECT a.business_id, {_km('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS km, b.code AS near_code
         FROM ruled a JOIN ruled b ON a.source IS NULL AND b.source IS NOT NULL AND a.placed AND b.placed),
nearest AS (SELECT business_id, min(km) AS near_km, arg_min(near_code, (km, near_code)) AS near_code FROM near WHERE km <= 10 GROUP BY business_id)
SELECT business_id, coalesce(code, near_code) AS postal_code, coalesce(source, CASE WHEN near_code IS NOT NULL THEN 'near' END, 'none') AS source, near_km
FROM ruled LEFT JOIN nearest USING (business_id)
"""
