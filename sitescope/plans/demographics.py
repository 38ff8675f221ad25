"""Queries of the census and zip code enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitescope.operators import demographics as demo
from sitescope.plans import sql
from sitescope.sources.tables import read_table


def _census(spark, data_dir):
    return read_table(spark, data_dir, "census_county")


def _zips(spark, data_dir):
    return read_table(spark, data_dir, "zip_county")


def _states(spark, data_dir):
    return read_table(spark, data_dir, "state_names")


def zipcode_income_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census joined to zip codes by county and state, with income and the largest group."""
    return demo.zipcode_income(_census(spark, data_dir), _zips(spark, data_dir), _states(spark, data_dir))


def census_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census extract with income and the six shares as numbers."""
    return demo.census_typed(_census(spark, data_dir))


CENSUS_TYPED_SQL = sql.CENSUS_TYPED


def zipcode_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zip code list renamed to zipcode, state_code, County, City, as text."""
    return demo.zipcode_projection(_zips(spark, data_dir))


ZIPCODE_PROJECTION_SQL = "SELECT zip_code AS zipcode, state AS state_code, county AS County, city AS City FROM zip_county"


def largest_population_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per census row, the largest share and the group holding it."""
    return demo.largest_population_group(_census(spark, data_dir))


LARGEST_POPULATION_GROUP_SQL = f"SELECT State, County, max_value, MAX_Racial FROM ({sql.LARGEST_GROUP})"


def join_census_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows joined to zip codes by county name alone."""
    return demo.join_census_zipcodes(_census(spark, data_dir), _zips(spark, data_dir))


JOIN_CENSUS_ZIPCODES_SQL = f"""
SELECT z.zip_code AS zipcode, z.state AS state_code, c.State, z.county AS County, z.city AS City,
       c.Income, c.max_value, c.MAX_Racial
FROM ({sql.LARGEST_GROUP}) c JOIN zip_county z ON z.county = c.County
"""

ZIPCODE_INCOME_SQL = sql.ZIPCODE_INCOME


def location_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean county median income per zip code."""
    return demo.location_affordability(zipcode_income_rows(spark, data_dir))


LOCATION_AFFORDABILITY_SQL = f"""
SELECT zipcode, avg(Income) AS mean_income, count(Income) AS income_rows
FROM ({sql.ZIPCODE_INCOME}) GROUP BY zipcode
"""


def location_highest_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent largest population group per zip code."""
    return demo.location_highest_pop(zipcode_income_rows(spark, data_dir))


LOCATION_HIGHEST_POP_SQL = f"""
WITH zi AS ({sql.ZIPCODE_INCOME}),
g AS (SELECT zipcode, MAX_Racial, count(*) AS n FROM zi WHERE MAX_Racial IS NOT NULL GROUP BY 1, 2),
r AS (SELECT zipcode, MAX_Racial, row_number() OVER (PARTITION BY zipcode ORDER BY n DESC, MAX_Racial) AS rk FROM g)
SELECT DISTINCT zi.zipcode, r.MAX_Racial AS highest_pop
FROM zi LEFT JOIN r ON r.zipcode = zi.zipcode AND r.rk = 1
"""


def census_join_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the income join: unmatched zip code rows and unmatched census counties."""
    return demo.census_join_gaps(_census(spark, data_dir), _zips(spark, data_dir), _states(spark, data_dir))


CENSUS_JOIN_GAPS_SQL = """
WITH c AS (SELECT c.State, c.County, s.state_code FROM census_county c LEFT JOIN state_names s ON s.State = c.State)
SELECT DISTINCT 'zip' AS side, z.state, z.county, z.zip_code AS zipcode FROM zip_county z
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.County = z.county AND c.state_code = z.state)
UNION
SELECT DISTINCT 'census' AS side, c.State AS state, c.County AS county, CAST(NULL AS VARCHAR) AS zipcode FROM c
WHERE NOT EXISTS (SELECT 1 FROM zip_county z WHERE c.County = z.county AND c.state_code = z.state)
"""


def zipcode_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zip code: businesses, counties, mean income and largest population group."""
    return demo.zipcode_overview(
        _zips(spark, data_dir), read_table(spark, data_dir, "businesses"), zipcode_income_rows(spark, data_dir)
    )


ZIPCODE_OVERVIEW_SQL = f"""
WITH zi AS ({sql.ZIPCODE_INCOME}),
inc AS (SELECT zipcode, avg(Income) AS mean_income FROM zi GROUP BY zipcode),
g AS (SELECT zipcode, MAX_Racial, count(*) AS n FROM zi WHERE MAX_Racial IS NOT NULL GROUP BY 1, 2),
pop AS (SELECT zipcode, MAX_Racial AS highest_pop FROM
        (SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY n DESC, MAX_Racial) AS rk FROM g) WHERE rk = 1),
bc AS (SELECT postal_code, count(*) AS business_count FROM businesses GROUP BY postal_code),
z AS (SELECT zip_code, count(DISTINCT county) AS county_count FROM zip_county GROUP BY zip_code)
SELECT z.zip_code AS zipcode, CAST(coalesce(bc.business_count, 0) AS BIGINT) AS business_count,
       CAST(z.county_count AS BIGINT) AS county_count, inc.mean_income, pop.highest_pop
FROM z LEFT JOIN bc ON bc.postal_code = z.zip_code
LEFT JOIN inc ON inc.zipcode = z.zip_code LEFT JOIN pop ON pop.zipcode = z.zip_code
"""
