"""Location search: zip code and category term against business and score tables.

A row matches a search when its postal code equals the zip code exactly and its
category text contains the term as a case-insensitive LIKE pattern (see
``functions.patterns``). Matching is an equi-join, never a cross product: each term
carries one probe key (up to three lower-cased characters every match must contain)
and each distinct category text carries all its substrings of one to three characters,
so the join only pairs a term with texts that can match; the pattern then filters those
candidates. Substrings that no term asks for are dropped before they are moved. Only a term without any literal character (empty, or wildcards only)
meets every text of its zip code, in many tasks, and it matches nearly all of them.
Searches are reduced to distinct (zip code, term) pairs before matching, so a
popular search is matched once however many requests repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.dates import utc_month_start

from sitescope.functions.patterns import category_matches, probe_keys, text_keys
from sitescope.session import cut_lineage

MAP_FIELDS = ["name", "stars", "latitude", "longitude"]


#: Rows of one key that a task joins; keys with more are spread over several.
ROWS_PER_TASK = 20_000


def spread_join(many: DataFrame, few: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join where a key can have very many rows on the first side and few on the second.

    A key's rows are spread over as many tasks as their number asks for, and its rows of the second side are
    copied to each. Keys that need more than one task are at most one in ROWS_PER_TASK rows, so that list is broadcast.
    """
    crowded = many.groupBy(*keys).count().where(F.col("count") > ROWS_PER_TASK)
    crowded = F.broadcast(crowded.select(*keys, F.ceil(F.col("count") / ROWS_PER_TASK).alias("__tasks")))
    tasks = F.coalesce("__tasks", F.lit(1).cast("long"))
    dealt = many.join(crowded, keys, "left").withColumn("__task", F.pmod(F.xxhash64(*many.columns), tasks)).drop("__tasks")
    copies = few.join(crowded, keys, "left").withColumn("__task", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))).drop("__tasks")
    return dealt.join(copies, [*keys, "__task"], how).drop("__task")


def pattern_join(terms: DataFrame, term_col: str, rows: DataFrame, text_col: str,
                 keys: list[tuple[str, str]] = ()) -> DataFrame:
    """Pairs of ``terms`` and ``rows`` where ``rows[text_col]`` matches ``terms[term_col]``.

    ``keys`` lists (term-side column, row-side column) pairs that must also be equal.
    NULL terms, texts and keys never match. Only distinct texts (for each key) are indexed
    and matched; the rows are joined to the texts that match.
    """
    t = terms.where(F.col(term_col).isNotNull())
    for left, _ in keys:
        t = t.where(F.col(left).isNotNull())
    t = t.withColumn("__probe", F.explode(probe_keys(F.col(term_col))))
    text_columns = [*[right for _, right in keys], text_col]
    texts = rows.where(F.col(text_col).isNotNull()).select(*text_columns).distinct()
    # A text has about a hundred substrings, and terms ask for few: at most one for each three characters in use.
    asked = F.broadcast(t.select("__probe").distinct())
    index = texts.withColumn("__probe", F.explode(text_keys(F.col(text_col)))).join(asked, "__probe", "left_semi")
    cond = t["__probe"] == index["__probe"]
    for left, right in keys:
        cond = cond & (t[left] == index[right])
    matched = t.join(index, cond, "inner").where(category_matches(index[text_col], t[term_col]))
    return spread_join(rows, matched.drop(t["__probe"]).drop(index["__probe"]), text_columns)


def search_pairs(requests: DataFrame) -> DataFrame:
    """Distinct searchable (zipcode, category) pairs of the requests."""
    return requests.where(F.col("zipcode").isNotNull() & F.col("category").isNotNull()).select("zipcode", "category").distinct()


def category_match(requests: DataFrame, businesses: DataFrame) -> DataFrame:
    """Distinct search terms against every business's category list."""
    terms = requests.where(F.col("category").isNotNull()).select("category").distinct()
    rows = businesses.select("business_id", F.col("categories").alias("__text"))
    return pattern_join(terms, "category", rows, "__text").select("category", "business_id")


def map_matches(pairs: DataFrame, business_attr: DataFrame) -> DataFrame:
    """business_attr rows matching each search pair."""
    rows = business_attr.select("business_id", F.col("postal_code").alias("__zip"), F.col("categories").alias("__text"), *MAP_FIELDS)
    matched = pattern_join(pairs, "category", rows, "__text", [("zipcode", "__zip")])
    return matched.select("zipcode", "category", "business_id", *MAP_FIELDS)


def table_matches(pairs: DataFrame, business_rank: DataFrame) -> DataFrame:
    """business_rank rows matching each search pair, with the table's field names."""
    rows = business_rank.select(
        F.col("postal_code").alias("__zip"), F.col("categories").alias("__text"),
        "city", "state", "sentiment", "affordability", "accessibility", "highest_pop",
    )
    matched = pattern_join(pairs, "category", rows, "__text", [("zipcode", "__zip")])
    return matched.select(
        "zipcode", F.col("category").alias("term"), "city", "state",
        F.col("__zip").alias("row_zipcode"), F.col("__text").alias("row_category"),
        "sentiment", "affordability", "accessibility", "highest_pop",
    )


#: Result rows, or entries of result arrays, that one task joins.
RESULTS_PER_TASK = 2_000_000


def _answered(requests: DataFrame, matches: DataFrame, how: str = "inner", results: str = "1") -> DataFrame:
    """Requests joined with what their search matches, in as many tasks as the results ask for.

    Both tables are small beside their results, as each of a popular search's requests repeats all that it matches. So a search's
    requests are spread by the number of ``results`` that its matches give to each of them.
    """
    keys = ["zipcode", "category"]
    asked = requests.select("request_id", *keys)
    matches = cut_lineage(matches)  # matched once, for the numbers and the results
    each = matches.groupBy(*keys).agg(F.sum(F.expr(results)).alias("__each"))
    sizes = asked.groupBy(*keys).count().join(each, keys).withColumn("__results", F.col("count") * F.col("__each"))
    tasks = F.least("count", F.ceil(F.col("__results") / RESULTS_PER_TASK))
    crowded = F.broadcast(sizes.where(F.col("__results") > RESULTS_PER_TASK).select(*keys, tasks.alias("__tasks")))
    parts = max(requests.sparkSession.sparkContext.defaultParallelism, 2 * (sizes.agg(F.sum("__results")).first()[0] or 0) // RESULTS_PER_TASK)

    tasks = F.coalesce("__tasks", F.lit(1).cast("long"))
    dealt = asked.join(crowded, keys, "left").withColumn("__task", F.pmod(F.xxhash64("request_id"), tasks)).drop("__tasks")
    copies = matches.join(crowded, keys, "left").withColumn("__task", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))).drop("__tasks")
    keys = [*keys, "__task"]
    return dealt.repartition(parts, *keys).join(copies.repartition(parts, *keys), keys, how).drop("__task")


def find_businesses(requests: DataFrame, business_attr: DataFrame) -> DataFrame:
    """One row per request and matching business."""
    matches = map_matches(search_pairs(requests), business_attr)
    return _answered(requests, matches).select(
        "request_id", "business_id", *MAP_FIELDS
    )


def find_location_scores(requests: DataFrame, business_rank: DataFrame) -> DataFrame:
    """One row per request and matching business_rank row."""
    matches = table_matches(search_pairs(requests), business_rank).withColumnRenamed("term", "category")
    return _answered(requests, matches).select(
        "request_id", "city", "state", F.col("row_zipcode").alias("zipcode"), F.col("row_category").alias("category"),
        "sentiment", "affordability", "accessibility", "highest_pop",
    )


def result_bounds(requests: DataFrame, business_attr: DataFrame) -> DataFrame:
    """Per request: markers with coordinates and their bounding box (no wrap at 180 degrees)."""
    matches = map_matches(search_pairs(requests), business_attr).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    boxes = matches.groupBy("zipcode", "category").agg(
        F.count(F.lit(1)).alias("markers"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
    )
    return requests.select("request_id", "zipcode", "category").join(boxes, ["zipcode", "category"], "left").select(
        "request_id", F.coalesce("markers", F.lit(0)).cast("bigint").alias("markers"),
        "min_latitude", "max_latitude", "min_longitude", "max_longitude",
    )


def search_responses(requests: DataFrame, business_attr: DataFrame, business_rank: DataFrame, bulk: bool = True) -> DataFrame:
    """Per request: map and table results nested in one row; no match gives two empty arrays.

    Arrays are built once per distinct (zipcode, category) pair and joined to the requests. A few requests, not in ``bulk``, are
    answered by one plan, without counting results first.
    """
    pairs = search_pairs(requests)
    maps = map_matches(pairs, business_attr).groupBy("zipcode", "category").agg(
        F.collect_list(F.struct(*MAP_FIELDS)).alias("map_results")
    )
    tables = (
        table_matches(pairs, business_rank)
        .groupBy("zipcode", F.col("term").alias("category"))
        .agg(
            F.collect_list(
                F.struct(
                    "city", "state", F.col("row_zipcode").alias("zipcode"), F.col("row_category").alias("category"),
                    "sentiment", "affordability", "accessibility", "highest_pop",
                )
            ).alias("table_results")
        )
    )
    empty_map = F.array().cast("array<struct<name:string,stars:double,latitude:double,longitude:double>>")
    empty_table = F.array().cast(
        "array<struct<city:string,state:string,zipcode:string,category:string,sentiment:double,"
        "affordability:double,accessibility:double,highest_pop:string>>"
    )
    keys = ["zipcode", "category"]
    found = tables.join(maps, keys, "full_outer")
    entries = "ifnull(array_size(table_results), 0) + ifnull(array_size(map_results), 0)"
    answered = _answered(requests, found, "left", entries) if bulk else requests.join(found, keys, "left")
    return answered.select(
        "request_id",
        F.coalesce("table_results", empty_table).alias("table_results"),
        F.coalesce("map_results", empty_map).alias("map_results"),
    )


def search_demand(requests: DataFrame) -> DataFrame:
    """Searches per zip code, normalised term (trimmed, lower case) and month of the request."""
    term = F.lower(F.trim(F.col("category")))
    return (
        requests.where(F.col("zipcode").isNotNull() & F.col("category").isNotNull())
        .groupBy("zipcode", term.alias("term"), utc_month_start(F.col("requested_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
