"""Plan shape checks: no cross products, no row-at-a-time Python, pruned scans, early top-k limits."""

import pytest

from sitescope.plans import businesses, locations, reviews, search


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


CROSS = ["CartesianProduct", "BroadcastNestedLoopJoin"]
PYTHON_UDF = ["BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize(
    "query",
    [search.category_match, search.find_businesses, search.result_bounds, businesses.location_accessibility,
     businesses.rank_locations, reviews.prepare_reviews, reviews.unknown_business_reviews, locations.negative_keywords],
    ids=lambda f: f.__name__,
)
def test_no_cross_product_or_python_udf(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    assert not [k for k in CROSS + PYTHON_UDF if k in text]


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    for query in (businesses.rank_locations, locations.negative_keywords):
        assert "WindowGroupLimit" in plan_text(query(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(businesses.location_availability(spark, sf0001))
    assert "ReadSchema: struct<postal_code:string,categories:string>" in text
    assert "PushedFilters: [IsNotNull(postal_code), Not(EqualTo(postal_code,))]" in text
    text = plan_text(reviews.rating_label(spark, sf0001))
    assert "ReadSchema: struct<review_id:string,stars:double>" in text
    text = plan_text(search.find_businesses(spark, sf0001))
    assert "PushedFilters: [IsNotNull(zipcode), IsNotNull(category)]" in text
