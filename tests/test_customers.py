"""Customers of locations and repaired postal codes, against SQL over the same tables and on small tables made up here."""

import pytest

from sitescope.operators.customers import customer_reach, shared_customers
from sitescope.operators.placement import repair_postal_codes
from sitescope.plans import customers, jobs
from tests.oracle import assert_same_rows

JOBS = [
    (jobs.shared_customers_job, customers.SHARED_CUSTOMERS_SQL),
    (jobs.customer_reach_job, customers.CUSTOMER_REACH_SQL),
    (jobs.postal_code_repair_job, customers.POSTAL_CODE_REPAIR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, request, scratch_dir, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir, f"{scratch_dir}/out"), data_dir, sql)


def listing(spark, rows):
    return spark.createDataFrame(rows, "business_id string, postal_code string, latitude double, longitude double, categories string, city string, state string")


def test_one_business_of_two_categories_shares_nobody(spark):
    businesses = listing(spark, [("a", "1", None, None, "Bar, Café", "", ""), ("b", "1", None, None, "CAFÉ", "", ""), ("c", "1", None, None, "Gym", "", ""), ("d", "1", None, None, None, "", "")])
    reviews = spark.createDataFrame([("u", "a"), ("u", "c"), ("u", "c"), ("v", "a"), ("v", "b"), ("w", "a"), ("w", "d"), ("x", "c"), ("x", "gone")], "user_id string, business_id string")
    got = {(r.category, r.other_category): (r.customers, r.other_customers, r.shared, r.lift) for r in shared_customers(reviews, businesses).collect()}
    assert got == {("bar", "café"): (2, 2, 1, 0.5), ("bar", "gym"): (2, 1, 1, 1.0), ("café", "gym"): (2, 1, 1, 1.0)}


def test_reach_covers_four_fifths_of_the_customers(spark):
    homes = [(f"h{i}", "", float(i), 0.0, None, "", "") for i in range(1, 11)]
    businesses = listing(spark, [("shop", "1", 50.0, 0.0, "Shop", "", ""), ("empty", "2", None, None, "Shop", "", ""), *homes])
    # User i has been at the shop and twice at latitude i, so latitude i is the median of the three.
    again = listing(spark, [(f"k{i}", "", float(i), 0.0, None, "", "") for i in range(1, 11)])
    reviews = spark.createDataFrame([(f"u{i}", b) for i in range(1, 11) for b in ("shop", f"h{i}", f"k{i}")] + [("once", "shop")], "user_id string, business_id string")
    got = {r.postal_code: r for r in customer_reach(reviews, businesses.union(again)).collect()}
    assert (got["1"].customers, got["1"].located) == (11, 10) and got["1"].reach_km == pytest.approx(47 * 6371 * 3.141592653589793 / 180)
    assert (got["2"].customers, got["2"].located, got["2"].reach_km) == (0, 0, None)


def test_repair_rules_come_in_order(spark):
    codes = spark.createDataFrame([("01234", "Onetown", "AA"), ("20000", "Twotown", "AA"), ("20001", "twotown ", "AA"), ("123", "Bad", "AA")], "zip_code string, city string, state string")
    rows = [
        ("given", "20000", 10.0, 10.0, None, "Onetown", "AA"), ("zero", "1234", 10.05, 10.0, None, "Twotown", "AA"), ("long", " 20001-9999", None, None, None, "", ""),
        ("city", "99999", 0.0, 0.0, None, " ONETOWN", "aa"), ("near", None, 10.01, 10.0, None, "Twotown", "AA"), ("middle", "", 10.04, 10.0, None, None, None),
        ("far", "x", 11.0, 10.0, None, "Twotown", "AA"), ("line", "20000\n", None, None, None, "", ""),
    ]
    got = {r.business_id: (r.postal_code, r.source) for r in repair_postal_codes(listing(spark, rows), codes).collect()}
    assert got == {"given": ("20000", "given"), "zero": ("01234", "format"), "long": ("20001", "format"), "city": ("01234", "city"),
                   "near": ("20000", "near"), "middle": ("01234", "near"), "far": (None, "none"), "line": (None, "none")}
