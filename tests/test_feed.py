import json

from pyspark.sql import functions as F

from sitescope.operators import feed as fd
from sitescope.plans import feed as q

# Made-up feed lines covering quoting, headers, short lines and bad coordinates.
LINES = [
    ("f1", 1, "business_id,name,longitude,latitude,city,state,postal_code,stars"),
    ("f1", 2, 'b1,"Joe\'s ""Best"", Pizza",-120.5,35.25,Town,AA,01234,4.5'),
    ("f1", 3, ""),
    ("f1", 4, "b2,Only,three"),
    ("f1", 5, "b2,Cafe,NaN,n/a"),
    ("f1", 6, "b3, Spaced ,\"1,5\",+2"),
    ("f1", 7, "b1,Joe,-121,36,extra,fields,here,x,y"),
    ("f2", 1, "business_id,name,longitude,latitude"),
    ("f2", 2, "b2,Cafe Two,,-.5"),
]


def _feed(spark, rows=LINES):
    return spark.createDataFrame(rows, "source_file string, line_number long, line string")


def test_parse_rules(spark):
    got = {(r.source_file, r.line_number): r for r in fd.parse_feed(_feed(spark)).collect()}
    assert set(got) == {("f1", 2), ("f1", 5), ("f1", 6), ("f1", 7), ("f2", 2)}
    assert got[("f1", 2)].name == 'Joe\'s "Best", Pizza' and got[("f1", 2)].longitude == -120.5
    assert got[("f1", 5)].longitude is None and got[("f1", 5)].latitude is None
    assert got[("f1", 6)].name == " Spaced " and got[("f1", 6)].longitude is None and got[("f1", 6)].latitude == 2.0
    assert got[("f2", 2)].longitude is None and got[("f2", 2)].latitude is None
    skipped = {r.reason: r.lines for r in fd.skipped_lines(_feed(spark)).collect()}
    assert skipped == {"header": 2, "empty": 1, "short": 1}


def test_replay_messages_carry_text_fields(spark):
    values = [json.loads(r.value) for r in fd.replay_messages(_feed(spark)).collect()]
    assert {"key": "b3", "name": " Spaced ", "longitude": "1,5", "latitude": "+2"} in values
    assert len(values) == 5


def test_positions_are_idempotent_and_prefix_safe(spark, scratch_dir):
    parsed = fd.parse_feed(_feed(spark))
    whole = {r.key: r for r in fd.current_positions(fd.feed_positions(parsed)).collect()}
    assert whole["b1"].name == "Joe" and whole["b1"].lines == 2 and whole["b2"].name == "Cafe Two"
    root = f"{scratch_dir}/positions"
    q.apply_feed(spark, root, parsed.where(F.col("source_file") == "f1"))
    q.apply_feed(spark, root, parsed)
    after = q.apply_feed(spark, root, parsed)
    got = {r.key: r for r in fd.current_positions(after).collect()}
    assert {k: (r.name, r.longitude, r.latitude, r.lines) for k, r in got.items()} == {
        k: (r.name, r.longitude, r.latitude, r.lines) for k, r in whole.items()
    }


def test_feed_latest_on_tables(spark, sf001):
    rows = q.business_feed_latest(spark, sf001).collect()
    parsed = q.business_feed_parse(spark, sf001).collect()
    assert len(rows) == len({r.key for r in parsed})
    assert sum(r.lines for r in rows) == len(parsed)


def test_parse_matches_python_csv(spark, odd_dir):
    import csv
    import re

    from sitescope.sources.tables import read_table

    plain = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
    want = {}
    for r in read_table(spark, odd_dir, "business_feed").collect():
        if not r.line:
            continue
        fields = next(csv.reader([r.line]))
        if len(fields) < 4 or fields[0] == "business_id":
            continue
        lon = float(fields[2]) if plain.fullmatch(fields[2]) else None
        lat = float(fields[3]) if plain.fullmatch(fields[3]) else None
        want[(r.source_file, r.line_number)] = (fields[0], fields[1], lon, lat)
    got = {
        (r.source_file, r.line_number): (r.key, r.name, r.longitude, r.latitude)
        for r in q.business_feed_parse(spark, odd_dir).collect()
    }
    assert got == want


def test_prefix_then_rest_equals_whole_feed_on_tables(spark, sf001, scratch_dir):
    parsed = q.business_feed_parse(spark, sf001)
    cut = parsed.approxQuantile("line_number", [0.5], 0.0)[0]
    root = f"{scratch_dir}/positions"
    q.apply_feed(spark, root, parsed.where(F.col("line_number") <= cut))
    merged = fd.current_positions(q.apply_feed(spark, root, parsed))
    cols = ["key", "name", "longitude", "latitude", "lines"]
    whole = fd.current_positions(fd.feed_positions(parsed)).select(cols)
    assert sorted(merged.select(cols).collect()) == sorted(whole.collect())


def test_files_may_arrive_in_any_order(spark, scratch_dir):
    parsed, root = fd.parse_feed(_feed(spark)), f"{scratch_dir}/positions"
    q.apply_feed(spark, root, parsed.where("source_file = 'f2'"))
    late = fd.current_positions(q.apply_feed(spark, root, parsed.where("source_file = 'f1'")))
    assert sorted(late.collect()) == sorted(fd.current_positions(fd.feed_positions(parsed)).collect())


def test_an_empty_first_field_keeps_its_place(spark):
    row = fd.parse_feed(_feed(spark, [("f1", 1, ",Name,1,2")])).collect()[0]
    assert (row.key, row.name, row.longitude, row.latitude) == ("", "Name", 1.0, 2.0)
