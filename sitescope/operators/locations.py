"""Location scores: one location is a (postal code, category) pair of the business listing.

Measures are aggregated before any join, so a busy zip code or a popular business adds
rows to partial aggregates rather than to join fan-out. Scaling within a category uses a
grouped min/max joined back (not a window), so one large category never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.functions.dates import utc_month_start

from sitescope.functions.geo import haversine_km
from sitescope.operators.businesses import explode_categories, has_postal_code
from sitescope.session import cut_lineage

DIMENSIONS = ["sentiment", "affordability", "accessibility", "availability"]
# Dimensions where a lower raw value is better (cheaper, closer, fewer competitors).
LOWER_IS_BETTER = {"affordability", "accessibility", "availability"}


def located_categories(businesses: DataFrame, *keep: str) -> DataFrame:
    """Business categories of businesses with a non-empty postal code: the rows behind every location."""
    return explode_categories(businesses.where(has_postal_code()), *keep)


def location_availability(businesses: DataFrame) -> DataFrame:
    """Businesses of each category in each postal code: the competition a new business meets."""
    return located_categories(businesses).groupBy("postal_code", "category").agg(
        F.count(F.lit(1)).alias("business_count")
    )


def zip_centres(businesses: DataFrame) -> DataFrame:
    """Mean position of all located businesses of each postal code."""
    return (
        businesses.where(has_postal_code() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("postal_code")
        .agg(F.avg("latitude").alias("centre_lat"), F.avg("longitude").alias("centre_lon"))
    )


def location_accessibility(businesses: DataFrame) -> DataFrame:
    """Mean great-circle distance from a location's businesses to its zip code's centre."""
    return location_measures(businesses).select("postal_code", "category", "located", "mean_km")


def scale_within(df: DataFrame, group: str, columns: list[str], invert: set[str] = frozenset()) -> DataFrame:
    """Scale each column to (x - min) / (max - min) within ``group``; 0.5 when max = min; NULL stays.

    Columns in ``invert`` become 1 - x', so that higher always means better. Groups are as few as categories, or categories
    and months, so their bounds go to the rows, which stay where they are.
    """
    stats = df.groupBy(group).agg(
        *[F.min(c).alias(f"__min_{c}") for c in columns],
        *[F.max(c).alias(f"__max_{c}") for c in columns],
    )
    out = df.join(F.broadcast(stats), group, "left")
    for c in columns:
        lo, hi = F.col(f"__min_{c}"), F.col(f"__max_{c}")
        scaled = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.5)).otherwise(
            (F.col(c) - lo) / (hi - lo)
        )
        if c in invert:
            scaled = 1 - scaled
        out = out.withColumn(c, scaled.cast("double"))
    return out.drop(*[f"__min_{c}" for c in columns], *[f"__max_{c}" for c in columns])


def location_measures(businesses: DataFrame, business_rollup: DataFrame | None = None) -> DataFrame:
    """Business count, mean distance to the zip code's centre and review sums of every location.

    One aggregation over the located business categories. The centres and the business
    roll-up are one row per key, so their joins cannot fan out.
    """
    rows = located_categories(businesses, "latitude", "longitude").join(zip_centres(businesses), "postal_code", "left")
    sums = []
    if business_rollup is not None:
        rows = rows.join(business_rollup.select("business_id", "review_count", "sum_probability"), "business_id", "left")
        sums = [
            F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
            F.sum("sum_probability").alias("sum_probability"),
        ]
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("centre_lat"), F.col("centre_lon"))
    rows = rows.withColumn("km", F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), dist))
    return rows.groupBy("postal_code", "category").agg(
        F.count(F.lit(1)).alias("business_count"), F.count("km").alias("located"), F.avg("km").alias("mean_km"), *sums
    )


def raw_dimensions(businesses: DataFrame, affordability: DataFrame) -> DataFrame:
    """Raw affordability, accessibility and availability of every location."""
    income = affordability.select(F.col("zipcode").alias("postal_code"), F.col("mean_income").alias("affordability"))
    return location_measures(businesses).join(income, "postal_code", "left").select(
        "postal_code", "category", "affordability", F.col("mean_km").alias("accessibility"),
        F.col("business_count").cast("double").alias("availability"),
    )


def normalize_dimensions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Put each dimension on a 0 to 1 scale within its category, higher meaning better."""
    columns = columns or ["affordability", "accessibility", "availability"]
    return scale_within(raw, "category", columns, invert=LOWER_IS_BETTER & set(columns))


def composite_score(df: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Weighted mean of the non-NULL dimensions; NULL when their weights sum to 0.

    Adds ``dimensions`` (non-NULL dimensions with non-zero weight) and ``score``.
    """
    num = F.lit(0.0)
    den = F.lit(0.0)
    present = F.lit(0)
    for name, w in weights.items():
        has = F.col(name).isNotNull()
        num = num + F.when(has, F.col(name) * F.lit(float(w))).otherwise(0.0)
        den = den + F.when(has, F.lit(float(w))).otherwise(0.0)
        if w != 0:
            present = present + F.when(has, 1).otherwise(0)
    return df.withColumn("dimensions", present.cast("int")).withColumn(
        "score", F.when(den != 0, num / den).cast("double")
    )


def rank_order(score: str = "score", key: str = "postal_code"):
    """Score rounded to six places descending, NULL scores last, then postal code."""
    return [F.round(F.col(score), 6).desc_nulls_last(), F.col(key).asc()]


def rank_within(df: DataFrame, group: str, k: int | None = None, partitions: int | None = None) -> DataFrame:
    """Number rows from 1 within ``group`` by ``rank_order``; keep the first ``k`` when given.

    With ``k`` Spark plans a partial per-group limit before the shuffle, so only k rows
    per group and map task move. Without ``k`` every row is ranked by ``rank_all``, which
    never puts a whole group in one task.
    """
    if k is None:
        return rank_all(df, group, rank_order(), partitions)
    w = Window.partitionBy(group).orderBy(*rank_order())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# monotonically_increasing_id keeps the partition index above this bit and the row's
# position within the partition below it.
_ROW_BITS = 33


def rank_all(df: DataFrame, group: str, order: list, partitions: int | None = None) -> DataFrame:
    """Add ``rank``: the row's position from 1 within ``group`` under ``order`` (a total order).

    A distributed sort: rows are range-partitioned and sorted by (group, order), so a
    group may span several partitions, each holding a contiguous run of it. Every row
    takes its position within its partition; a small table of per-(partition, group)
    counts, at most partitions + groups rows, gives the number of the group's rows in
    earlier partitions. No task ever holds a whole group. The numbered rows are
    checkpointed so the positions are fixed before the counts are taken from them, and
    only the counts are moved to add them.
    """
    keys = [F.col(group).asc(), *order]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    numbered = cut_lineage(ranged.sortWithinPartitions(*keys).withColumn("__pos", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("__part", F.shiftright("__pos", _ROW_BITS)).withColumn(
        "__row", F.col("__pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    runs = numbered.groupBy("__part", group).agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return (
        numbered.join(F.broadcast(runs), ["__part", group])
        .withColumn("rank", (F.col("__row") - F.col("__first") + F.col("__offset") + 1).cast("int"))
        .drop("__pos", "__part", "__row", "__first", "__n", "__offset")
    )


def location_sentiment(businesses: DataFrame, business_rollup: DataFrame) -> DataFrame:
    """Mean positive probability over all reviews of each location's businesses.

    Reviews are first rolled up per business (count and sum), then spread over the
    business's locations and summed, so each review weighs the same and the join
    carries one row per business instead of one per review.
    """
    per_business = business_rollup.select("business_id", "review_count", "sum_probability")
    return (
        located_categories(businesses)
        .join(per_business, "business_id", "left")
        .groupBy("postal_code", "category")
        .agg(
            F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
            F.sum("sum_probability").alias("sum_probability"),
        )
        .withColumn(
            "sentiment",
            F.when(F.col("review_count") > 0, F.col("sum_probability") / F.col("review_count")).cast("double"),
        )
        .drop("sum_probability")
    )


def most_frequent(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Per ``keys``: the most frequent non-NULL ``value``, ties to the smallest."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    best = F.min(F.struct((-F.col("__n")).alias("neg"), F.col(value).alias("v")))
    return counts.groupBy(*keys).agg(best.alias("__best")).select(*keys, F.col("__best.v").alias(alias))


# Weights of the location score: affordability is reported but does not count.
RANK_WEIGHTS = {"sentiment": 1.0, "affordability": 0.0, "accessibility": 1.0, "availability": 1.0}


def location_rank(
    businesses: DataFrame,
    business_rollup: DataFrame,
    affordability: DataFrame,
    highest_pop: DataFrame,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """The business_rank table: scaled dimensions, combined score and rank per location."""
    raw = _unscaled(businesses, affordability, highest_pop, business_rollup)
    return _ranked(raw, "category", weights)


def _unscaled(businesses: DataFrame, affordability: DataFrame, highest_pop: DataFrame, business_rollup: DataFrame | None = None) -> DataFrame:
    """Measures, place names and income of every location, before scaling; review sums if there is a roll-up."""
    keys = ["postal_code", "category"]
    rows = located_categories(businesses, "city", "state")
    measures = (
        location_measures(businesses, business_rollup)
        .withColumn("availability", F.col("business_count").cast("double"))
        .withColumnRenamed("mean_km", "accessibility")
    )
    places = most_frequent(rows, keys, "city", "city").join(most_frequent(rows, keys, "state", "state"), keys, "left")
    income = affordability.select(F.col("zipcode").alias("postal_code"), F.col("mean_income").alias("affordability"))
    return (
        measures.join(income, "postal_code", "left")
        .join(places, keys, "left")
        .join(highest_pop.select(F.col("zipcode").alias("postal_code"), "highest_pop"), "postal_code", "left")
    )


def _ranked(raw: DataFrame, group: str, weights: dict[str, float] | None, *keep: str) -> DataFrame:
    """Scale, score and rank locations within ``group``; ``keep`` names columns to put in front."""
    mean = F.when(F.col("review_count") > 0, F.col("sum_probability") / F.col("review_count")).cast("double")
    scaled = scale_within(raw.withColumn("sentiment", mean), group, DIMENSIONS, invert=LOWER_IS_BETTER)
    columns = [
        *keep,
        "postal_code",
        F.col("category").alias("categories"),
        "city",
        "state",
        "review_count",
        "business_count",
        "sentiment",
        "affordability",
        "accessibility",
        "availability",
        "highest_pop",
        "score",
    ]
    scored = composite_score(scaled, weights or RANK_WEIGHTS).select(*columns, F.col(group).alias("__group"))
    return rank_within(scored, "__group").drop("__group")


def location_rank_history(businesses: DataFrame, scores: DataFrame, months: list, affordability: DataFrame,
                          highest_pop: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The business_rank table at the end of each of ``months``, from the reviews dated until then.

    ``scores`` has business_id, month and probability_positive. Reviews are summed per business and month, then per
    location and month, and added up over time; no month reads the reviews again. A location's months are in one row until
    all is joined to it, so that its many copies are only moved to be scaled and ranked.
    """
    keys = ["postal_code", "category"]
    per_business = scores.groupBy("business_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("probability_positive").alias("p"))
    added = located_categories(businesses).join(per_business, "business_id").groupBy(*keys, "month").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    reviewed = added.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("month", "n", "p"))).alias("reviewed"))

    def at_end_of(month):
        until = F.filter(F.coalesce("reviewed", F.array()), lambda r: r["month"] <= month)
        return F.struct(
            month.alias("month"),
            F.aggregate(until, F.lit(0).cast("bigint"), lambda total, r: total + r["n"]).alias("review_count"),
            F.aggregate(until, F.lit(0.0), lambda total, r: total + r["p"]).alias("sum_probability"),
        )

    every = _unscaled(businesses, affordability, highest_pop).join(reviewed, keys, "left")
    ends = F.transform(F.array(*map(F.lit, months)).cast("array<date>"), at_end_of)
    raw = every.select(*[c for c in every.columns if c != "reviewed"], F.inline(ends))
    return _ranked(raw.withColumn("month_category", F.struct("month", "category")), "month_category", weights, "month")


def location_review_trend(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews and mean stars per location and calendar month of the review date.

    Reviews are counted per (business, month) first, so the spread over a business's
    locations carries one row per business and month.
    """
    per_business = (
        reviews.select("review_id", "business_id", "stars", utc_month_start(F.col("date")).alias("month"))
        .distinct()
        .groupBy("business_id", "month")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("sum_stars"), F.count("stars").alias("rated"))
    )
    places = located_categories(businesses).select("business_id", "postal_code", "category")
    return (
        per_business.join(places, "business_id")
        .groupBy("postal_code", "category", "month")
        .agg(F.sum("reviews").alias("reviews"), F.sum("sum_stars").alias("sum_stars"), F.sum("rated").alias("rated"))
        .select(
            "postal_code", "category", "month", F.col("reviews").cast("bigint").alias("reviews"),
            F.when(F.col("rated") > 0, F.col("sum_stars") / F.col("rated")).alias("mean_stars"),
        )
    )


def category_sentiment(businesses: DataFrame, business_rollup: DataFrame) -> DataFrame:
    """Per category over all zip codes: reviewed businesses, scored reviews and their mean probability."""
    per_business = business_rollup.select("business_id", "review_count", "sum_probability")
    return (
        explode_categories(businesses)
        .join(per_business, "business_id")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("businesses"),
            F.sum("review_count").cast("bigint").alias("reviews"),
            (F.sum("sum_probability") / F.sum("review_count")).alias("sentiment"),
        )
    )
