from concurrent.futures import ThreadPoolExecutor

import pytest

from sitescope.sources.merged import MergedTable
from sitescope.sources.models import load_model, save_model
from sitescope.sources.sinks import register_view, write_table
from sitescope.sources.tables import (
    read_business_feed_csv,
    read_businesses_json,
    read_census_csv,
    read_reviews_json,
    read_table,
    read_zipcodes_csv,
)


def test_json_round_trips_with_declared_schema(spark, sf0001, scratch_dir):
    reviews = read_table(spark, sf0001, "reviews")
    reviews.write.json(f"{scratch_dir}/reviews")
    back = read_reviews_json(spark, f"{scratch_dir}/reviews")
    assert back.schema == reviews.schema
    assert sorted(back.collect()) == sorted(reviews.collect())
    businesses = read_table(spark, sf0001, "businesses")
    businesses.write.json(f"{scratch_dir}/businesses")
    assert sorted(read_businesses_json(spark, f"{scratch_dir}/businesses").collect()) == sorted(businesses.collect())


def test_csv_inputs_stay_text(spark, scratch_dir):
    # Made-up CSV rows: a zip code with a leading zero and a census value that is not a number.
    with open(f"{scratch_dir}/zips.csv", "w") as fh:
        fh.write("zip_code,state,county,city\n02134,MA,Suffolk County,Boston\n")
    with open(f"{scratch_dir}/census.csv", "w") as fh:
        fh.write("State,County,Income,Hispanic,White,Black,Native,Asian,Pacific\nAland,A County,N/A,9.5,75.2,,,,\n")
    assert read_zipcodes_csv(spark, f"{scratch_dir}/zips.csv").collect()[0].zip_code == "02134"
    row = read_census_csv(spark, f"{scratch_dir}/census.csv").collect()[0]
    assert row.Income == "N/A" and row.White == "75.2"


def test_positional_feed_reader(spark, scratch_dir):
    # Made-up feed lines: a header, a quoted name with a comma, extra fields.
    with open(f"{scratch_dir}/feed.csv", "w") as fh:
        fh.write('business_id,name,longitude,latitude\nb1,"A, B",-120.5,35.1,City,ST\n')
    rows = read_business_feed_csv(spark, f"{scratch_dir}/feed.csv").collect()
    assert rows[0].key == "business_id"
    assert (rows[1].key, rows[1].name, rows[1].longitude, rows[1].latitude) == ("b1", "A, B", "-120.5", "35.1")


def test_parquet_sink_never_overwrites(spark, scratch_dir):
    df = spark.range(3)
    write_table(df, f"{scratch_dir}/t")
    with pytest.raises(Exception):
        write_table(df, f"{scratch_dir}/t")
    assert register_view(spark.read.parquet(f"{scratch_dir}/t"), "t_view").count() == 3


def test_merged_table_keeps_the_newest_row_of_each_key(spark, scratch_dir):
    table = MergedTable(f"{scratch_dir}/m", ["id"], combine_after=3)
    assert table.read(spark) is None
    want = {}
    for turn in range(5):
        rows = [(i, f"{turn}") for i in range(turn, turn + 3)]
        want.update(rows)
        merged = table.merge(spark, spark.createDataFrame(rows, "id long, value string"))
        assert dict(map(tuple, merged.collect())) == want and merged.count() == len(want)
        assert len(table._current(spark)) < 3


def test_merges_at_once_lose_nothing_and_write_only_their_rows(spark, scratch_dir):
    table = MergedTable(f"{scratch_dir}/m", ["id"])
    table.merge(spark, spark.range(1000))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: table.merge(spark, spark.range(2000 + i, 2001 + i)), range(4)))
    assert table.read(spark).count() == 1004
    assert sorted(spark.read.parquet(c["path"]).count() for c in table._current(spark)) == [1, 1, 1, 1, 1000]


def test_model_save_refuses_to_replace_unless_asked(spark, scratch_dir):
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import SQLTransformer

    model = PipelineModel([SQLTransformer(statement="SELECT *, 1 AS one FROM __THIS__")])
    path = f"{scratch_dir}/model"
    save_model(model, path)
    with pytest.raises(Exception):
        save_model(model, path)
    save_model(model, path, overwrite=True)
    assert load_model(path).transform(spark.range(1)).collect()[0].one == 1
