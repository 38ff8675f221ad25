"""Census and zip code enrichment: income and the largest population group per zip code.

The census extract arrives as text; numbers are parsed so that shares compare as
numbers (75.2 beats 9.5). Census rows meet zip codes on the county name and, when a
state table is given, on the state too, so that same-named counties of different
states do not mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.numbers import parse_decimal

# The population groups of the census extract, in its column order; ties go to the first.
POPULATION_GROUPS = ["Hispanic", "White", "Black", "Native", "Asian", "Pacific"]
NUMERIC_CENSUS_COLUMNS = ["Income"] + POPULATION_GROUPS

ZIPCODE_INCOME_COLUMNS = ["zipcode", "state_code", "State", "County", "City", "Income", "max_value", "MAX_Racial"]


def census_typed(census: DataFrame) -> DataFrame:
    """Type the census text: income and the six shares become DOUBLE, non-numbers NULL."""
    return census.select(
        "State", "County", *[parse_decimal(c).alias(c) for c in NUMERIC_CENSUS_COLUMNS]
    )


def zipcode_projection(zip_county: DataFrame) -> DataFrame:
    """The zip code list under the names the income job uses; text kept exactly as given."""
    return zip_county.select(
        F.col("zip_code").alias("zipcode"),
        F.col("state").alias("state_code"),
        F.col("county").alias("County"),
        F.col("city").alias("City"),
    )


def with_largest_group(typed: DataFrame) -> DataFrame:
    """Add ``max_value`` (largest non-NULL share) and ``MAX_Racial`` (first group holding it)."""
    max_value = F.greatest(*[F.col(c) for c in POPULATION_GROUPS])
    named = F.coalesce(*[F.when(F.col(c) == F.col("max_value"), F.lit(c)) for c in POPULATION_GROUPS])
    return typed.withColumn("max_value", max_value).withColumn("MAX_Racial", named)


def largest_population_group(census: DataFrame) -> DataFrame:
    """Per census row, the largest population share and the group that holds it."""
    return with_largest_group(census_typed(census)).select("State", "County", "max_value", "MAX_Racial")


def census_with_state_code(typed: DataFrame, state_names: DataFrame) -> DataFrame:
    """Attach the two-letter state code to census rows; rows of unknown states get NULL."""
    codes = state_names.select("State", "state_code")
    return typed.join(codes, "State", "left")


def join_census_zipcodes(census: DataFrame, zip_county: DataFrame, state_names: DataFrame | None = None) -> DataFrame:
    """Census rows joined to zip codes: by county name, and by state code when ``state_names`` is given.

    Exact, case-sensitive equality; NULL keys never match; repeated inputs repeat in the output.
    The zip code and county come from the zip code list, state name and income from the census.
    """
    typed = with_largest_group(census_typed(census))
    zips = zipcode_projection(zip_county).withColumnRenamed("County", "zip_county")
    if state_names is None:
        cond = typed["County"] == zips["zip_county"]
        joined = typed.join(zips, cond, "inner")
    else:
        typed = census_with_state_code(typed, state_names).withColumnRenamed("state_code", "census_state_code")
        cond = (typed["County"] == zips["zip_county"]) & (typed["census_state_code"] == zips["state_code"])
        joined = typed.join(zips, cond, "inner")
    return joined.select(
        "zipcode", "state_code", "State", F.col("zip_county").alias("County"), "City",
        "Income", "max_value", "MAX_Racial",
    )


def zipcode_income(census: DataFrame, zip_county: DataFrame, state_names: DataFrame) -> DataFrame:
    """The zipcode_income table: one row per matching census and zip code pair, state-aware."""
    return join_census_zipcodes(census, zip_county, state_names)


def location_affordability(zip_income: DataFrame) -> DataFrame:
    """Mean county median income per zip code over the zipcode_income rows (each row counts once)."""
    return zip_income.groupBy("zipcode").agg(
        F.avg("Income").alias("mean_income"),
        F.count("Income").alias("income_rows"),
    )


def location_highest_pop(zip_income: DataFrame) -> DataFrame:
    """The most frequent largest group per zip code, ties to the alphabetically smallest name.

    Two small aggregations, no window: counts per (zip code, group), then the minimum
    of (-count, name) per zip code. A zip code whose rows all lack a group gets NULL.
    """
    per_group = zip_income.groupBy("zipcode", "MAX_Racial").agg(F.count(F.lit(1)).alias("rows"))
    best = F.min(
        F.when(F.col("MAX_Racial").isNotNull(), F.struct((-F.col("rows")).alias("neg_rows"), F.col("MAX_Racial").alias("name")))
    )
    return per_group.groupBy("zipcode").agg(best.alias("best")).select(
        "zipcode", F.col("best.name").alias("highest_pop")
    )


def census_join_gaps(census: DataFrame, zip_county: DataFrame, state_names: DataFrame) -> DataFrame:
    """Zip code rows that meet no census county, and census counties that no zip code reaches."""
    typed = census_with_state_code(census.select("State", "County"), state_names)
    census_keys = typed.select(F.col("County").alias("k_county"), F.col("state_code").alias("k_state")).where(
        F.col("k_county").isNotNull() & F.col("k_state").isNotNull()
    ).distinct()
    zip_keys = zip_county.select(F.col("county").alias("k_county"), F.col("state").alias("k_state")).where(
        F.col("k_county").isNotNull() & F.col("k_state").isNotNull()
    ).distinct()
    zip_side = (
        zip_county.join(census_keys, (zip_county["county"] == census_keys["k_county"]) & (zip_county["state"] == census_keys["k_state"]), "left_anti")
        .select(F.lit("zip").alias("side"), F.col("state"), F.col("county"), F.col("zip_code").alias("zipcode"))
    )
    census_side = (
        typed.join(zip_keys, (typed["County"] == zip_keys["k_county"]) & (typed["state_code"] == zip_keys["k_state"]), "left_anti")
        .select(F.lit("census").alias("side"), F.col("State").alias("state"), F.col("County").alias("county"), F.lit(None).cast("string").alias("zipcode"))
    )
    return zip_side.unionByName(census_side).distinct()


def zipcode_overview(zip_county: DataFrame, businesses: DataFrame, zip_income: DataFrame) -> DataFrame:
    """Per zip code of the zip list: businesses there, county count, mean income, largest group."""
    zips = zip_county.groupBy(F.col("zip_code").alias("zipcode")).agg(
        F.count_distinct("county").alias("county_count")
    )
    counts = businesses.where(F.col("postal_code").isNotNull()).groupBy(F.col("postal_code").alias("zipcode")).agg(
        F.count(F.lit(1)).alias("business_count")
    )
    income = location_affordability(zip_income).select("zipcode", "mean_income")
    pop = location_highest_pop(zip_income)
    return (
        zips.join(counts, "zipcode", "left")
        .join(income, "zipcode", "left")
        .join(pop, "zipcode", "left")
        .select(
            "zipcode",
            F.coalesce(F.col("business_count"), F.lit(0)).cast("bigint").alias("business_count"),
            F.col("county_count").cast("bigint").alias("county_count"),
            "mean_income",
            "highest_pop",
        )
    )
