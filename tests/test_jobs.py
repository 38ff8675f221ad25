import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitescope.plans import demographics, jobs, sentiment
from sitescope.plans import messages as mq
from sitescope.plans import reviews as rq
from sitescope.plans import search as sq
from sitescope.plans.locations import business_rank
from sitescope.sources.tables import read_table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_zipcode_income_job_writes_the_table(spark, sf001, scratch_dir):
    out = jobs.zipcode_income_job(spark, sf001, f"{scratch_dir}/zipcode_income")
    assert _rows(out) == _rows(demographics.zipcode_income_rows(spark, sf001))


def test_zipcode_income_job_reads_csv_as_text(spark, sf0001, scratch_dir):
    # Made-up CSV files: a zip code with a leading zero and numbers that are not plain decimals.
    census = f"{scratch_dir}/census.csv"
    zips = f"{scratch_dir}/zips.csv"
    with open(census, "w") as fh:
        fh.write("State,County,Income,Hispanic,White,Black,Native,Asian,Pacific\n")
        fh.write("Zedland,Twin County,\"250,000+\",9.5,75.2,,,(X),\n")
    with open(zips, "w") as fh:
        fh.write("zip_code,state,county,city\n02134,ZZ,Twin County,Town\n")
    states = f"{scratch_dir}/states"
    spark.createDataFrame([("Zedland", "ZZ")], "State string, state_code string").write.parquet(f"{states}/state_names.parquet")
    out = jobs.zipcode_income_job(spark, states, f"{scratch_dir}/out", census_csv=census, zipcodes_csv=zips).collect()
    assert [(r.zipcode, r.Income, r.max_value, r.MAX_Racial) for r in out] == [("02134", None, 75.2, "White")]


def test_review_ingest_job_quarantines_invalid_rows(spark, odd_dir, scratch_dir):
    out = jobs.review_ingest_job(spark, odd_dir, f"{scratch_dir}/valid", f"{scratch_dir}/quarantine")
    bad = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert out.count() == out.select("review_id").distinct().count()
    assert bad.count() == bad.distinct().count() > 0
    assert bad.where(F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0) & F.col("text").rlike(r"\S")).count() == 0


def test_geo_check_job_quarantines_failures(spark, sf001, scratch_dir):
    out = jobs.business_geo_check_job(spark, sf001, f"{scratch_dir}/checks", f"{scratch_dir}/quarantine")
    bad = spark.read.parquet(f"{scratch_dir}/quarantine")
    failing = out.where(~(F.col("postal_ok") & F.col("coords_ok") & F.col("state_ok")))
    assert bad.count() == failing.count() > 0


def test_training_job_saves_model_and_scores_test_half(spark, sf0001, scratch_dir):
    model_path = f"{scratch_dir}/model"
    out = jobs.sentiment_training_job(spark, sf0001, f"{scratch_dir}/scores", model_path=model_path)
    test_ids = {r.review_id for r in rq.split_reviews(spark, sf0001).where("split = 'test'").collect()}
    assert {r.review_id for r in out.collect()} == test_ids
    scored = jobs.review_scoring_job(spark, sf0001, f"{scratch_dir}/all", model_path=model_path)
    all_scores = {r.review_id: r.probability_positive for r in scored.collect()}
    assert len(all_scores) == read_table(spark, sf0001, "reviews").select("review_id").distinct().count()
    for r in out.collect():
        assert all_scores[r.review_id] == r.probability_positive


def test_upsert_twice_keeps_one_row_per_review(spark, sf0001):
    rows = jobs.business_sentiment_upsert_twice(spark, sf0001)
    ids = read_table(spark, sf0001, "reviews").select("review_id").distinct().count()
    assert rows.count() == ids == rows.select("review_id").distinct().count()
    assert _rows(rows) == _rows(sentiment.review_scores(spark, sf0001).select("review_id", "business_id", "probability_positive"))


def test_upsert_prefers_the_batch(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    first = spark.createDataFrame([("r1", "b1", 0.1), ("r2", "b1", 0.2)], "review_id string, business_id string, probability_positive double")
    second = spark.createDataFrame([("r2", "b1", 0.9), ("r3", "b2", 0.3)], "review_id string, business_id string, probability_positive double")
    jobs.business_sentiment_upsert(spark, root, first)
    got = {r.review_id: r.probability_positive for r in jobs.business_sentiment_upsert(spark, root, second).collect()}
    assert got == {"r1": 0.1, "r2": 0.9, "r3": 0.3}


def test_search_job_writes_one_row_per_request(spark, sf0001, scratch_dir):
    out = jobs.location_search_job(spark, sf0001, f"{scratch_dir}/search")
    assert out.count() == read_table(spark, sf0001, "location_requests").count()
    lookup = sq.location_lookup(spark, sf0001, "x", None).collect()
    assert len(lookup) == 1


def test_feed_replay_job_restart_publishes_once(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/messages"
    ck = f"{scratch_dir}/checkpoint"
    first = jobs.business_feed_replay_job(spark, sf001, out, ck, f"{scratch_dir}/skipped1")
    again = jobs.business_feed_replay_job(spark, sf001, out, ck, f"{scratch_dir}/skipped2")
    assert first.count() == again.count()
    from sitescope.plans import feed

    want = Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in feed.business_feed_replay(spark, sf001).collect())
    got = Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in again.collect())
    assert got == want


def test_feed_replay_publishes_what_is_new(spark, scratch_dir):
    # Made-up feed lines, delivered in two files.
    for number in (1, 2):
        line = spark.createDataFrame([(f"f{number}", 1, f"b{number},Name,1,2")], "source_file string, line_number long, line string")
        line.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/business_feed.parquet")
        assert jobs.business_feed_replay_job(spark, f"{scratch_dir}/in", f"{scratch_dir}/messages").count() == number


def test_a_half_saved_model_is_replaced(spark, sf0001):
    root = sentiment.default_model_path(spark, sf0001, 99)
    spark.createDataFrame([("cut off",)], "value string").write.text(f"{root}/0/metadata")
    model, path = sentiment.saved_model(spark, sf0001, 99)
    assert path == f"{root}/1" and sentiment.saved_model(spark, sf0001, 99)[1] == path


def test_lookup_reads_one_zip_code_of_the_stored_tables(spark, sf0001, scratch_dir):
    jobs.business_attr_job(spark, sf0001, f"{scratch_dir}/attr")
    jobs.location_rank_job(spark, sf0001, f"{scratch_dir}/rank")
    stored = {"business_attr": f"{scratch_dir}/attr", "business_rank_table": f"{scratch_dir}/rank"}
    answers = jobs.location_search_job(spark, sf0001, f"{scratch_dir}/search", **stored).where("size(map_results) > 0").limit(1).collect()[0]
    request = read_table(spark, sf0001, "location_requests").where(f"request_id = {answers.request_id}").collect()[0]
    found = sq.location_lookup(spark, sf0001, request.zipcode, request.category, **stored)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"EqualTo(postal_code,{request.zipcode})") >= 2
    row = found.collect()[0]
    assert sorted(map(str, row.map_results)) == sorted(map(str, answers.map_results))
    assert sorted(map(str, row.table_results)) == sorted(map(str, answers.table_results))


def test_jobs_chain_through_stored_tables(spark, sf0001, scratch_dir):
    income = jobs.zipcode_income_job(spark, sf0001, f"{scratch_dir}/zipcode_income")
    assert income.count() > 0
    jobs.review_scoring_job(spark, sf0001, f"{scratch_dir}/business_sentiment")
    chained = jobs.location_rank_job(
        spark, sf0001, f"{scratch_dir}/business_rank",
        business_sentiment=f"{scratch_dir}/business_sentiment", zipcode_income=f"{scratch_dir}/zipcode_income",
    )
    direct = jobs.location_rank_job(spark, sf0001, f"{scratch_dir}/business_rank_direct")
    cols = ["postal_code", "categories", "review_count", "business_count", "rank"]
    assert _rows(chained.select(cols)) == _rows(direct.select(cols))
    jobs.business_attr_job(spark, sf0001, f"{scratch_dir}/business_attr")
    searched = jobs.location_search_job(
        spark, sf0001, f"{scratch_dir}/search",
        business_attr=f"{scratch_dir}/business_attr", business_rank_table=f"{scratch_dir}/business_rank",
    )
    assert searched.count() == read_table(spark, sf0001, "location_requests").count()


def test_job_runs_from_the_command_line(sf0001, scratch_dir):
    import os
    import subprocess
    import sys

    out = f"{scratch_dir}/cli_income"
    result = subprocess.run(
        [sys.executable, "-m", "sitescope.plans.jobs", "zipcode_income", "--data", sf0001, "--output", out,
         "--master", "local[2]", "--checkpoint-dir", f"{scratch_dir}/ck"],
        capture_output=True, text=True, timeout=600,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert result.returncode == 0, result.stderr[-2000:]
    report = json.loads(result.stdout.strip().splitlines()[-1])
    assert report["job"] == "zipcode_income" and report["rows"] > 0


def test_stream_job_runs_from_the_command_line(spark, sf0001, scratch_dir):
    import os
    import subprocess
    import sys

    from sitescope.plans import messages

    out = f"{scratch_dir}/decode"
    result = subprocess.run(
        [sys.executable, "-m", "sitescope.plans.jobs", "review_decode", "--data", sf0001, "--output", out,
         "--master", "local[2]", "--checkpoint-dir", f"{scratch_dir}/ck"],
        capture_output=True, text=True, timeout=600,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert result.returncode == 0, result.stderr[-2000:]
    report = json.loads(result.stdout.strip().splitlines()[-1])
    decoded = spark.read.schema(messages.DECODED_SCHEMA).parquet(report["output"])
    assert _rows(decoded) == _rows(messages.review_message_decode_batch(spark, sf0001))


def test_rank_history_equals_the_ranks_of_earlier_reviews(spark, sf0001):
    history = jobs.location_rank_history_job(spark, sf0001).persist()
    months = sorted(r.month for r in history.select("month").distinct().collect())
    scores = sentiment.review_scores(spark, sf0001)
    dates = read_table(spark, sf0001, "reviews").select("review_id", "date").distinct()
    for month in (months[len(months) // 2], months[-1]):
        until = scores.join(dates, "review_id").where(F.col("date") < F.add_months(F.lit(month), 1))
        want = {(r.postal_code, r.categories): r for r in business_rank(spark, sf0001, review_scores=until).collect()}
        got = {(r.postal_code, r.categories): r for r in history.where(F.col("month") == month).drop("month").collect()}
        assert got.keys() == want.keys()
        for key, row in want.items():
            assert got[key].asDict() == pytest.approx(row.asDict(), abs=1e-9)


def test_drift_agrees_with_a_batch_count(spark, sf0001):
    from collections import defaultdict

    days = defaultdict(list)
    for r in mq._scored_by_stream(spark, sf0001).collect():
        if r.star in (1, 2, 3, 4, 5):
            days[r.first_seen.date()].append((r.star >= 4, r.probability_positive))
    got = {r.day: r for r in jobs.sentiment_drift_job(spark, sf0001).collect()}
    assert got.keys() == days.keys()
    for day, rows in days.items():
        right = sum(liked == (p > 0.5) for liked, p in rows)
        assert (got[day].reviews, got[day].positives, got[day].correct) == (len(rows), sum(x for x, _ in rows), right)
        assert got[day].accuracy == pytest.approx(right / len(rows))
        assert got[day].mean_probability == pytest.approx(sum(p for _, p in rows) / len(rows))
