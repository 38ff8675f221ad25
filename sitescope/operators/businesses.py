"""The business listing: serving projection, placement checks, categories and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUSINESS_ATTR_COLUMNS = ["business_id", "name", "stars", "latitude", "longitude", "postal_code", "categories"]


def business_attr(businesses: DataFrame) -> DataFrame:
    """The business_attr serving table: values copied as given, NULLs kept."""
    return businesses.select(*BUSINESS_ATTR_COLUMNS)


def has_postal_code(col: str = "postal_code"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def category_list(categories) -> "F.Column":
    """Distinct trimmed, non-empty pieces of a comma-separated list; case is kept."""
    pieces = F.transform(F.split(categories, ",", -1), lambda p: F.trim(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def explode_categories(businesses: DataFrame, *keep: str) -> DataFrame:
    """One row per business and distinct category, with its postal code (and any ``keep`` columns)."""
    return businesses.select(
        "business_id",
        F.explode(category_list(F.col("categories"))).alias("category"),
        "postal_code",
        *keep,
    )


def business_counts(businesses: DataFrame) -> DataFrame:
    """Businesses, and open businesses, per postal code exactly as given."""
    return businesses.where(has_postal_code()).groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("business_count"),
        F.count(F.when(F.col("is_open") == 1, True)).alias("open_count"),
    )


def category_counts(categories: DataFrame) -> DataFrame:
    """Per category: businesses listing it and distinct postal codes among them."""
    return categories.groupBy("category").agg(
        F.count_distinct("business_id").alias("businesses"),
        F.count_distinct(F.when(has_postal_code(), F.col("postal_code"))).alias("zipcodes"),
    )


def has_coordinates():
    """Whether ``latitude`` and ``longitude`` are a place on the globe; 0/0 stands for an unknown one."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0) & ~((lat == 0.0) & (lon == 0.0)), F.lit(False))


def business_geo_check(businesses: DataFrame, zip_county: DataFrame, *keep: str) -> DataFrame:
    """Flag businesses whose postal code, coordinates or state cannot place them; ``keep`` names columns to pass on.

    The zip code list is reduced to one row per zip code (its smallest state) before the
    join, so the join cannot fan out.
    """
    zip_states = zip_county.groupBy("zip_code").agg(F.min("state").alias("zip_state"))
    b = businesses.select(*dict.fromkeys(["business_id", "postal_code", "latitude", "longitude", "state", *keep]))
    joined = b.join(
        zip_states,
        b["postal_code"].rlike("^[0-9]{5}$") & (b["postal_code"] == zip_states["zip_code"]),
        "left",
    )
    state_ok = F.coalesce(F.lower(F.trim(F.col("state"))) == F.lower(F.col("zip_state")), F.lit(False))
    return joined.select(
        "business_id",
        F.col("zip_code").isNotNull().alias("postal_ok"),
        has_coordinates().alias("coords_ok"),
        "zip_state",
        state_ok.alias("state_ok"),
        *keep,
    )


def failing_geo_checks(checks: DataFrame) -> DataFrame:
    """The businesses that fail any placement check, for the quarantine."""
    return checks.where(~(F.col("postal_ok") & F.col("coords_ok") & F.col("state_ok")))
