"""Postal codes for businesses whose own code is missing, badly written or unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.operators.businesses import has_coordinates
from sitescope.operators.unserved import nearest_km
from sitescope.session import cut_lineage

#: A business further than this from every placed one gets no code from its neighbours.
NEAR_KM = 10.0
#: Width of the first cells searched for a neighbour, as a part of the earth's radius: about 800 m, as businesses lie close together.
FIRST_CELL = 1 / 8192


def repair_postal_codes(businesses: DataFrame, zip_county: DataFrame) -> DataFrame:
    """``businesses`` with repaired ``postal_code``, and with ``source`` and ``near_km``.

    ``source`` names the first rule that gives a code of the zip code list: ``given`` (as it stands), ``format`` (without spaces, the
    last four digits of a long code, or with its leading zeros again), ``city`` (the city has one code only), ``near`` (that of the nearest
    business placed by the other rules, ``near_km`` away) or ``none``, which leaves NULL.
    """
    listed = zip_county.where(F.col("zip_code").rlike(r"\A[0-9]{5}\z"))
    codes = listed.select(F.col("zip_code").alias("known")).distinct()
    place = [F.lower(F.trim(c)).alias(f"{c}_key") for c in ("city", "state")]
    cities = listed.groupBy(*place).agg(F.min("zip_code").alias("city_code"), F.max("zip_code").alias("last")).where("city_code = last").drop("last")

    trimmed = F.trim("postal_code")
    written = F.when(trimmed.rlike(r"\A[0-9]{5}-[0-9]{4}\z"), F.substring(trimmed, 1, 5)).when(trimmed.rlike(r"\A[0-9]{3,4}\z"), F.lpad(trimmed, 5, "0")).otherwise(trimmed)
    # A code that is known as it stands is also what the rules of writing give, so one lookup serves both.
    rows = businesses.withColumn("written", written).join(codes, F.col("written") == F.col("known"), "left")
    rows = rows.select("*", *place).join(cities, ["city_key", "state_key"], "left")
    source = F.when(F.col("known") == F.col("postal_code"), "given").when(F.col("known").isNotNull(), "format").when(F.col("city_code").isNotNull(), "city")
    rows = cut_lineage(rows.select(*businesses.columns, F.coalesce("known", "city_code").alias("code"), source.alias("source"), F.lit("business").alias("kind")))

    searches = rows.where(F.col("code").isNull() & has_coordinates()).withColumn("search", F.col("business_id"))
    near = nearest_km(searches, rows.where(F.col("code").isNotNull() & has_coordinates()), "kind", "code", NEAR_KM, FIRST_CELL)
    near = near.select(F.col("search").alias("business_id"), F.col("nearest_km").alias("near_km"), F.col("code").alias("near_code"))
    return rows.join(near, "business_id", "left").withColumns({
        "postal_code": F.coalesce("code", "near_code"),
        "source": F.coalesce("source", F.when(F.col("near_code").isNotNull(), "near"), F.lit("none")),
    }).select(*businesses.columns, "source", "near_km")
