"""Negative-sentiment keywords: the words found in most of a location's negative reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.functions.text import STOP_WORDS, clean_text
from sitescope.operators.locations import located_categories
from sitescope.operators.reviews import tokenize

KEYWORDS = 5


def negative_keywords(labelled: DataFrame, businesses: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """Per location with a negative review: their number and the k words in most of them.

    ``labelled`` has review_id, business_id, raw text and target. Words are counted once
    per review and first per business, so a busy business contributes one partial count
    per word before the spread over its locations.
    """
    negative = labelled.where(F.col("target") == 0).select("review_id", "business_id", clean_text("text").alias("text"))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    words = tokenize(negative).select(
        "business_id",
        F.explode(
            F.array_distinct(F.filter("words", lambda w: (w != "") & ~F.array_contains(stop, w)))
        ).alias("word"),
    )
    per_business = words.groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("reviews"))
    negatives = negative.groupBy("business_id").agg(F.count(F.lit(1)).alias("negative_reviews"))
    places = located_categories(businesses).select("business_id", "postal_code", "category")
    keys = ["postal_code", "category"]
    per_location = per_business.join(places, "business_id").groupBy(*keys, "word").agg(F.sum("reviews").alias("reviews"))
    w = Window.partitionBy(*keys).orderBy(F.col("reviews").desc(), F.col("word").asc())
    top = (
        per_location.withColumn("rk", F.row_number().over(w))
        .where(F.col("rk") <= k)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("rk", "word"))).alias("ranked"))
        .select(*keys, F.transform("ranked", lambda s: s["word"]).alias("keywords"))
    )
    counts = negatives.join(places, "business_id").groupBy(*keys).agg(
        F.sum("negative_reviews").cast("bigint").alias("negative_reviews")
    )
    return counts.join(top, keys, "left").select(
        *keys, "negative_reviews", F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords")
    )
