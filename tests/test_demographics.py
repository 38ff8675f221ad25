import pytest
from pyspark.sql import Row

from sitescope.operators import demographics as demo
from sitescope.plans import demographics as q
from tests.oracle import assert_same_rows

CASES = [
    (q.census_typed, q.CENSUS_TYPED_SQL),
    (q.zipcode_projection, q.ZIPCODE_PROJECTION_SQL),
    (q.largest_population_group, q.LARGEST_POPULATION_GROUP_SQL),
    (q.join_census_zipcodes, q.JOIN_CENSUS_ZIPCODES_SQL),
    (q.zipcode_income_rows, q.ZIPCODE_INCOME_SQL),
    (q.location_affordability, q.LOCATION_AFFORDABILITY_SQL),
    (q.location_highest_pop, q.LOCATION_HIGHEST_POP_SQL),
    (q.census_join_gaps, q.CENSUS_JOIN_GAPS_SQL),
    (q.zipcode_overview, q.ZIPCODE_OVERVIEW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def _census(spark, rows):
    cols = ["State", "County", "Income", "Hispanic", "White", "Black", "Native", "Asian", "Pacific"]
    return spark.createDataFrame([Row(**dict(zip(cols, r))) for r in rows], ", ".join(f"{c} string" for c in cols))


def test_shares_compare_as_numbers_and_ties_go_first(spark):
    census = _census(spark, [
        ("Aland", "A County", "N/A", "9.5", "75.2", None, None, None, None),
        ("Aland", "B County", "61234.00", "40.0", "40.0", "1", "(X)", "", None),
        ("Aland", "C County", "250,000+", None, None, None, None, None, None),
    ])
    got = {r.County: r for r in demo.largest_population_group(census).collect()}
    assert got["A County"].max_value == 75.2 and got["A County"].MAX_Racial == "White"
    assert got["B County"].MAX_Racial == "Hispanic"
    assert got["C County"].max_value is None and got["C County"].MAX_Racial is None
    typed = {r.County: r for r in demo.census_typed(census).collect()}
    assert typed["A County"].Income is None and typed["B County"].Income == 61234.0
    assert typed["C County"].Income is None and typed["B County"].Native is None


def test_state_keeps_same_named_counties_apart(spark):
    census = _census(spark, [
        ("Aland", "Twin County", "100", "1", None, None, None, None, None),
        ("Beland", "Twin County", "200", "2", None, None, None, None, None),
        ("Aland", None, "300", "3", None, None, None, None, None),
    ])
    zips = spark.createDataFrame(
        [("02134", "AL", "Twin County", "Town"), ("02135", "AL", None, "Town"), ("02136", "AL", "twin county", "Town")],
        "zip_code string, state string, county string, city string",
    )
    states = spark.createDataFrame([("Aland", "AL"), ("Beland", "BE")], "State string, state_code string")
    by_name = demo.join_census_zipcodes(census, zips).collect()
    assert sorted(r.Income for r in by_name) == [100.0, 200.0]
    with_state = demo.zipcode_income(census, zips, states).collect()
    assert [(r.zipcode, r.Income) for r in with_state] == [("02134", 100.0)]
