"""Unserved locations against SQL that compares every pair, and the search on the sphere against brute force."""

import math
import random

import pytest

from sitescope.operators.unserved import nearest_km
from sitescope.plans import jobs
from sitescope.plans.locations import UNSERVED_LOCATIONS_SQL
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_dir"])
def test_job_matches_sql(spark, request, scratch_dir, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.unserved_locations_job(spark, data_dir, f"{scratch_dir}/out"), data_dir, UNSERVED_LOCATIONS_SQL)


def km(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2))


def test_nearest_place_anywhere_on_the_globe(spark):
    r = random.Random(3)
    places = [(g, r.uniform(-90, 90), r.uniform(-180, 180)) for g, n in (("many", 300), ("few", 2), ("one", 1)) for _ in range(n)] + [("many", 10.0, 179.99), ("many", 90.0, 0.0)]
    points = [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(40)] + [(10.0, -179.99), (89.99, 120.0), (-90.0, 0.0)]
    searches = [(i * 10 + j, g, *p) for i, p in enumerate(points) for j, g in enumerate(("many", "few", "one", "none"))]
    columns = "string, latitude double, longitude double"
    got = nearest_km(spark.createDataFrame(searches, f"search long, kind {columns}"), spark.createDataFrame(places, f"kind {columns}"), "kind").collect()
    want = {s: min(km(p, place[1:]) for place in places if place[0] == g) for s, g, *p in searches if g != "none"}
    assert len(got) == len(want) and {r.search: r.nearest_km for r in got} == pytest.approx(want)
