"""Where the customers of a location come from, and which categories share them.

A customer is a user who has reviewed a business; how often, and with how many stars, doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.functions.geo import haversine_km
from sitescope.operators.businesses import category_list, has_coordinates
from sitescope.operators.locations import located_categories
from sitescope.session import cut_lineage

#: Width in km of the rings in which customers are counted before the one that holds the answer is looked at closely.
RING_KM = 0.1


def visits(reviews: DataFrame) -> DataFrame:
    """The distinct pairs of ``user_id`` and ``business_id``."""
    return reviews.select("user_id", "business_id").distinct()


def shared_customers(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """For each two categories with customers in common: how many, and the ``lift`` over what chance would give.

    Only users of two or more businesses with a category count. Two categories share a user who has been at two different businesses, one of each;
    one business that lists both is not enough. Categories are compared in lower case.
    """
    listed = businesses.select("business_id", F.array_distinct(F.transform(category_list(F.col("categories")), F.lower)).alias("categories"))
    been = visits(reviews).join(listed, "business_id").select("user_id", "business_id", F.explode("categories").alias("category"))
    # Of a user's businesses of a category, the first and the last tell whether there are several.
    been = been.groupBy("user_id", "category").agg(F.min("business_id").alias("first"), F.max("business_id").alias("last"))
    only = F.when(F.col("first") == F.col("last"), F.col("first")).alias("only")
    users = been.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("category", only))).alias("been"), F.min("first").alias("first"), F.max("last").alias("last"))
    users = cut_lineage(users.where("first <> last").select("been"))

    sizes = cut_lineage(users.select(F.explode("been.category").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("customers")))
    # A user has at most as many entries as there are categories, and pairs are summed before the shuffle.
    pairs = users.select("been", F.posexplode("been").alias("at", "one")).select("one", F.explode(F.slice("been", F.col("at") + 2, F.size("been"))).alias("other"))
    pairs = pairs.where(~F.coalesce(F.col("one.only") == F.col("other.only"), F.lit(False)))
    pairs = pairs.groupBy(F.col("one.category").alias("category"), F.col("other.category").alias("other_category")).agg(F.count(F.lit(1)).alias("shared"))
    others = sizes.select(F.col("category").alias("other_category"), F.col("customers").alias("other_customers"))
    lift = F.col("shared") * F.lit(float(users.count())) / (F.col("customers").cast("double") * F.col("other_customers"))
    return pairs.join(sizes, "category").join(others, "other_category").select("category", "other_category", "customers", "other_customers", "shared", lift.alias("lift"))


def customer_homes(been: DataFrame, businesses: DataFrame) -> DataFrame:
    """``user_id``, ``home_lat`` and ``home_lon``: the median position of the businesses a user has been at, if two or more have a position."""
    placed = been.join(businesses.where(has_coordinates()).select("business_id", "latitude", "longitude"), "business_id")
    homes = placed.groupBy("user_id").agg(F.count(F.lit(1)).alias("places"), F.median("latitude").alias("home_lat"), F.median("longitude").alias("home_lon"))
    return homes.where("places > 1").drop("places")


def customer_reach(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """For each location: its customers, how many of them have a home, and the distance ``reach_km`` within which four fifths of these live.

    The distance is from the mean position of the location's businesses; under 1 m counts as 0.
    """
    location = ["postal_code", "category"]
    been = cut_lineage(visits(reviews))
    rows = located_categories(businesses, "latitude", "longitude")
    centre = [F.avg(F.when(has_coordinates(), F.col(c))).alias(f"centre_{c[:3]}") for c in ("latitude", "longitude")]
    centres = cut_lineage(rows.groupBy(*location).agg(*centre))
    # The centre goes to the businesses, not to the visits: a busy location has far more of these.
    places = rows.select("business_id", *location).join(centres, location)
    customers = been.join(places, "business_id").groupBy(*location, "user_id").agg(F.first("centre_lat").alias("centre_lat"), F.first("centre_lon").alias("centre_lon"))
    km = haversine_km(F.col("centre_lat"), F.col("centre_lon"), F.col("home_lat"), F.col("home_lon"))
    customers = customers.join(customer_homes(been, businesses), "user_id", "left").select(
        *location, F.col("home_lat").isNotNull().alias("located"), F.when(km < 0.001, 0.0).otherwise(km).alias("km"))
    customers = cut_lineage(customers)

    counts = customers.groupBy(*location).agg(F.count(F.lit(1)).alias("customers"), F.count_if("located").alias("located"))
    # First by rings, then by exact distance within one ring, so no task sorts all customers of a busy location.
    ring = F.floor(F.col("km") / RING_KM)
    rings = customers.where("km is not null").groupBy(*location, ring.alias("ring")).agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy(*location)
    rings = rings.select("*", F.sum("n").over(ordered.orderBy("ring")).alias("upto"), F.sum("n").over(ordered).alias("total"))
    wanted = F.expr("(4 * total + 4) div 5")
    rings = rings.where((F.col("upto") >= wanted) & (F.col("upto") - F.col("n") < wanted)).select(*location, "ring", (wanted - F.col("upto") + F.col("n")).alias("left"))
    inside = customers.where("km is not null").withColumn("ring", ring).join(rings, [*location, "ring"]).groupBy(*location, "left", "km").agg(F.count(F.lit(1)).alias("n"))
    inside = inside.withColumn("upto", F.sum("n").over(ordered.orderBy("km"))).where("upto >= left")
    reach = inside.groupBy(*location).agg(F.min("km").alias("reach_km"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return centres.select(*location).join(counts, location, "left").join(reach, location, "left").select(*location, zero("customers"), zero("located"), "reach_km")
