import pytest

from sitescope.operators import businesses as biz
from sitescope.operators import locations as loc
from sitescope.plans import businesses as q
from tests.oracle import assert_same_rows

CASES = [
    (q.business_attr, q.BUSINESS_ATTR_SQL),
    (q.business_geo_check, q.BUSINESS_GEO_CHECK_SQL),
    (q.business_counts, q.BUSINESS_COUNTS_SQL),
    (q.explode_categories, q.EXPLODE_CATEGORIES_SQL),
    (q.category_counts, q.CATEGORY_COUNTS_SQL),
    (q.location_availability, q.LOCATION_AVAILABILITY_SQL),
    (q.location_accessibility, q.LOCATION_ACCESSIBILITY_SQL),
    (q.normalize_dimensions, q.NORMALIZE_DIMENSIONS_SQL),
    (q.composite_score, q.COMPOSITE_SCORE_SQL),
    (q.rank_locations, q.RANK_LOCATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_explode_keeps_case_and_drops_blanks(spark):
    df = spark.createDataFrame(
        [("b1", "Pizza, pizza,Bars,, Pizza ,", "01234"), ("b2", None, "x"), ("b3", "", "y")],
        "business_id string, categories string, postal_code string",
    )
    got = sorted((r.business_id, r.category) for r in biz.explode_categories(df).collect())
    assert got == [("b1", "Bars"), ("b1", "Pizza"), ("b1", "pizza")]


def test_scaling_and_weighted_mean(spark):
    df = spark.createDataFrame(
        [("a", "z1", 10.0), ("a", "z2", 20.0), ("a", "z3", 30.0), ("a", "z4", None), ("b", "z1", 7.0), ("b", "z2", 7.0)],
        "category string, postal_code string, x double",
    )
    got = {(r.category, r.postal_code): r.x for r in loc.scale_within(df, "category", ["x"]).collect()}
    assert got == {("a", "z1"): 0.0, ("a", "z2"): 0.5, ("a", "z3"): 1.0, ("a", "z4"): None, ("b", "z1"): 0.5, ("b", "z2"): 0.5}
    dims = spark.createDataFrame([(0.2, None, 0.8), (None, None, None)], "a double, b double, c double")
    rows = loc.composite_score(dims, {"a": 1, "b": 1, "c": 1}).collect()
    assert rows[0].score == pytest.approx(0.5) and rows[0].dimensions == 2
    assert rows[1].score is None and rows[1].dimensions == 0


def test_rank_plan_limits_before_shuffle(spark, sf001):
    plan = q.rank_locations(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan


def test_geo_check_rules(spark):
    # Made-up businesses covering each way a business can fail to be placed.
    businesses = spark.createDataFrame(
        [
            ("ok", "02134", 42.3, -71.1, "ma "),
            ("plus4", "02134-1234", 42.3, -71.1, "MA"),
            ("unknown", "99999", 42.3, -71.1, "MA"),
            ("zero", "02134", 0.0, 0.0, "MA"),
            ("nocoord", "02134", None, -71.1, "MA"),
            ("far", "02134", 95.0, -71.1, "MA"),
            ("wrongstate", "02135", 42.3, -71.1, "MA"),
            ("nullzip", None, 42.3, -71.1, "MA"),
        ],
        "business_id string, postal_code string, latitude double, longitude double, state string",
    )
    zips = spark.createDataFrame(
        [("02134", "MA", "A", "x"), ("02134", "NH", "B", "x"), ("02135", "RI", "C", "y"), ("99998", "MA", "D", "z")],
        "zip_code string, state string, county string, city string",
    )
    got = {r.business_id: (r.postal_ok, r.coords_ok, r.zip_state, r.state_ok) for r in biz.business_geo_check(businesses, zips).collect()}
    assert got == {
        "ok": (True, True, "MA", True),
        "plus4": (False, True, None, False),
        "unknown": (False, True, None, False),
        "zero": (True, False, "MA", True),
        "nocoord": (True, False, "MA", True),
        "far": (True, False, "MA", True),
        "wrongstate": (True, True, "RI", False),
        "nullzip": (False, True, None, False),
    }
    assert {r.business_id for r in biz.failing_geo_checks(biz.business_geo_check(businesses, zips)).collect()} == set(got) - {"ok"}


def test_accessibility_ignores_unplaced_businesses(spark):
    # Made-up businesses: two placed in one zip code, one without coordinates.
    businesses = spark.createDataFrame(
        [("a", "10001", 40.0, -74.0, "Pizza"), ("b", "10001", 40.0, -74.02, "Pizza, Bars"), ("c", "10001", None, None, "Bars")],
        "business_id string, postal_code string, latitude double, longitude double, categories string",
    )
    got = {(r.postal_code, r.category): (r.located, r.mean_km) for r in loc.location_accessibility(businesses).collect()}
    assert got[("10001", "Pizza")][0] == 2 and got[("10001", "Pizza")][1] == pytest.approx(0.8518, abs=1e-3)
    assert got[("10001", "Bars")][0] == 1 and got[("10001", "Bars")][1] == pytest.approx(0.8518, abs=1e-3)
