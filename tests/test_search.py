import re
from collections import Counter, defaultdict

import pytest

from sitescope.operators import search as srch
from sitescope.plans import search as q
from sitescope.plans.locations import business_rank
from sitescope.sources.tables import read_table
from tests.oracle import assert_same_rows

CASES = [
    (q.category_match, q.CATEGORY_MATCH_SQL),
    (q.find_businesses, q.FIND_BUSINESSES_SQL),
    (q.result_bounds, q.RESULT_BOUNDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_pattern_rules(spark):
    # Made-up category lists and search terms covering wildcards, case, accents and backslashes.
    rows = spark.createDataFrame(
        [("b1", "Barbers, Beauty"), ("b2", "Cafes"), ("b3", "Café"), ("b4", None), ("b5", r"Odd\Name"), ("b6", "abc")],
        "business_id string, categories string",
    )
    terms = spark.createDataFrame(
        [("bar",), ("caf_",), ("cafe",), ("",), (r"d\n",), ("a_c",), ("%",), (None,), ("BEAU",)], "category string"
    )
    got = Counter((r.category, r.business_id) for r in srch.category_match(terms, rows).collect())
    assert ("bar", "b1") in got and ("caf_", "b2") in got and ("caf_", "b3") in got
    assert ("cafe", "b2") in got and ("cafe", "b3") not in got
    assert ("a_c", "b6") in got and (r"d\n", "b5") in got and ("BEAU", "b1") in got
    assert {b for t, b in got if t == ""} == {"b1", "b2", "b3", "b5", "b6"}
    assert {b for t, b in got if t == "%"} == {"b1", "b2", "b3", "b5", "b6"}
    assert all(c == 1 for c in got.values())


def _expected_scores(spark, data_dir, requests):
    """Every field of the score table's rows, matched in plain Python; city and state counted from the businesses."""
    places = defaultdict(lambda: (Counter(), Counter()))
    for b in read_table(spark, data_dir, "businesses").collect():
        for category in {c.strip(" ") for c in (b.categories or "").split(",")} - {""}:
            for counts, value in zip(places[b.postal_code, category], (b.city, b.state)):
                counts.update([value] if value is not None else [])
    usual = lambda counts: min(counts, key=lambda v: (-counts[v], v)) if counts else None
    by_zip = defaultdict(list)
    for r in business_rank(spark, data_dir).collect():
        city, state = map(usual, places[r.postal_code, r.categories])
        by_zip[r.postal_code].append((city, state, r.postal_code, r.categories, r.sentiment, r.affordability, r.accessibility, r.highest_pop))
    found = Counter()
    for r in requests.where("category is not null").collect():
        pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in r.category.lower())
        found.update((r.request_id, *row) for row in by_zip.get(r.zipcode, ()) if re.search(pattern, row[3].lower(), re.S))
    return found


def test_search_job_agrees_with_flat_results(spark, sf001):
    nested = {r.request_id: r for r in q.location_search(spark, sf001).collect()}
    requests = q._requests(spark, sf001)
    assert len(nested) == requests.count()
    flat = Counter()
    for r in q.find_businesses(spark, sf001).collect():
        flat[(r.request_id, r.name, r.stars, r.latitude, r.longitude)] += 1
    nested_flat = Counter()
    for rid, r in nested.items():
        for m in r.map_results:
            nested_flat[(rid, m.name, m.stars, m.latitude, m.longitude)] += 1
    assert flat == nested_flat
    table_flat = Counter(tuple(r) for r in q.find_location_scores(spark, sf001).collect())
    nested_table = Counter((rid, *t) for rid, r in nested.items() for t in r.table_results)
    assert table_flat == nested_table == _expected_scores(spark, sf001, requests)
    assert nested_table


def test_lookup_gives_one_row_even_without_match(spark, sf0001):
    rows = q.location_lookup(spark, sf0001, "no-such-zip", "pizza").collect()
    assert len(rows) == 1 and rows[0].map_results == [] and rows[0].table_results == []
    rows = q.location_lookup(spark, sf0001, None, None).collect()
    assert len(rows) == 1 and rows[0].map_results == []


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_search_demand_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(q.search_demand(spark, data_dir), data_dir, q.SEARCH_DEMAND_SQL)


def test_popular_searches_and_texts_are_spread_over_tasks(spark, monkeypatch):
    from sitescope.operators import search

    many = spark.createDataFrame([(i, "hot" if i % 4 else f"k{i}") for i in range(100)] + [(200, None)], "id long, key string")
    few = spark.createDataFrame([("hot", 1), ("hot", 2), ("k8", 3), ("none", 4), (None, 5)], "key string, value int")
    want = sorted(many.join(few, ["key"]).collect())
    monkeypatch.setattr(search, "ROWS_PER_TASK", 10)
    assert sorted(search.spread_join(many, few, ["key"]).select("key", "id", "value").collect()) == want


def test_a_popular_search_is_answered_in_many_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(srch, "RESULTS_PER_TASK", 50)
    # Made up: 100 requests for one search, which matches 20 businesses, and one for another.
    requests = spark.range(100).selectExpr("id request_id", "'12345' zipcode", "'bar' category").union(spark.sql("SELECT 100L, '54321', 'spa'"))
    attr = spark.range(21).selectExpr(
        "concat('b', id) business_id", "'' name", "1D stars", "0D latitude", "0D longitude",
        "if(id < 20, '12345', '54321') postal_code", "if(id < 20, 'Bars', 'Spas') categories")
    found = srch.find_businesses(requests, attr)
    assert found.distinct().count() == found.count() == 2001
    assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 500
    nested = srch.search_responses(requests, attr, spark.sql(
        "SELECT '' postal_code, '' categories, '' city, '' state, 0D sentiment, 0D affordability, 0D accessibility, '' highest_pop"))
    assert sorted(r[0] for r in nested.selectExpr("size(map_results)").collect()) == [1] + [20] * 100
    assert nested.groupBy(F.spark_partition_id()).agg(F.sum(F.size("map_results")).alias("n")).agg(F.max("n")).first()[0] <= 500
