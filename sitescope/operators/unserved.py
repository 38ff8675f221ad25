"""Zip codes without a business of some category, and how far the nearest one is.

The nearest business is searched in cells of space, not of the map: positions become points on the unit sphere, so neither the
date line nor the poles need a rule of their own. A search looks at the eight cells around its centre. What it finds within half a
cell's width is the nearest there is; the searches without such a find go on with cells four times as wide. Most end in
the first rounds, so a search meets the businesses around it and never all of its category.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.functions.geo import EARTH_RADIUS_KM, haversine_km
from sitescope.operators.businesses import category_list
from sitescope.session import cut_lineage

#: Width of the first cells as a part of the earth's radius, about 25 km, and the growth of later ones.
FIRST_CELL = 1 / 256
GROWTH = 4


def _point(latitude: Column, longitude: Column) -> list[Column]:
    """Position on the unit sphere."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _cells_around(point: list[Column], width: float) -> Column:
    """The eight cells that hold everything within half a ``width`` of the point."""
    low = [F.floor(c / width - 0.5) for c in point]
    return F.array(*[F.struct(*[(low[i] + (corner >> i & 1)).alias(axis) for i, axis in enumerate("xyz")]) for corner in range(8)])


def nearest_km(searches: DataFrame, places: DataFrame, group: str, label: str | None = None,
               within_km: float = math.inf, first_cell: float = FIRST_CELL) -> DataFrame:
    """Distance from each search to the nearest place of its ``group``: ``search`` and ``nearest_km``.

    ``searches`` has a key ``search``, ``group``, ``latitude`` and ``longitude``; ``places`` has the last three. Searches of a
    group without places are left out, and those without a place ``within_km``. ``label`` names a column of the nearest place to return; of
    equally near places it is the smallest. Smaller first cells suit places that lie closer together.
    """
    labels = [label] if label else []
    places = cut_lineage(places.select(group, "latitude", "longitude", *labels).distinct())
    left = cut_lineage(searches.select("search", group, "latitude", "longitude").join(places.select(group).distinct(), group, "left_semi"))
    width, found = first_cell, None
    while not left.isEmpty():
        cell = F.struct(*[F.floor(c / width).alias(axis) for c, axis in zip(_point(F.col("latitude"), F.col("longitude")), "xyz")])
        there = places.select(group, cell.alias("cell"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *labels)
        around = left.withColumn("cell", F.explode(_cells_around(_point(F.col("latitude"), F.col("longitude")), width)))
        km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        near = around.join(there, [group, "cell"]).groupBy("search").agg(F.min(F.struct(km.alias("nearest_km"), *labels)).alias("near")).select("search", "near.*")
        # Half a cell as a chord, and the distance along the ground that it spans; a chord of 2 spans half the globe.
        certain = 2 * EARTH_RADIUS_KM * math.asin(min(1.0, width / 4))
        near = cut_lineage(near if width >= 4 else near.where(F.col("nearest_km") <= certain))
        found = near if found is None else found.unionByName(near)
        if width >= 4 or certain >= within_km:
            break
        left, width = cut_lineage(left.join(near, "search", "left_anti")), width * GROWTH
    if found is None:
        return left.join(places.select(group, *labels), group).select("search", F.lit(None).cast("double").alias("nearest_km"), *labels)
    return found.where(F.col("nearest_km") <= within_km)


def unserved_locations(checked: DataFrame, affordability: DataFrame) -> DataFrame:
    """For each category, the zip codes that have businesses but none of it.

    ``checked`` is the geo check of the businesses with their postal code, position and categories. Categories are compared in lower case; closed businesses count. Every pair of a category and a zip code with
    a placed business is either in the result or served. ``nearest_km`` is NULL where the zip code has no centre or no business of the category a position.
    """
    listed = checked.select("postal_code", "latitude", "longitude", "coords_ok", F.explode(F.array_distinct(F.transform(category_list(F.col("categories")), F.lower))).alias("category"))
    centre = [F.avg(F.when(F.col("coords_ok"), F.col(c))).alias(c) for c in ("latitude", "longitude")]
    zips = checked.where("postal_ok").groupBy("postal_code").agg(F.count(F.lit(1)).alias("business_count"), *centre)
    zips = zips.join(affordability.select(F.col("zipcode").alias("postal_code"), "mean_income"), "postal_code", "left")
    # All pairs are wanted but for those served; both sides are short lists of names.
    pairs = zips.crossJoin(listed.select("category").distinct()).join(listed.select("postal_code", "category").distinct(), ["postal_code", "category"], "left_anti")
    pairs = cut_lineage(pairs.withColumn("search", F.struct("category", "postal_code")))
    nearest = nearest_km(pairs.where("latitude is not null"), listed.where("coords_ok"), "category")
    return pairs.join(nearest, "search", "left").select("category", "postal_code", "business_count", "nearest_km", "mean_income")
