"""Jobs that merge incoming reviews, tune the sentiment model and watch it, each against a plain recomputation."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitescope.operators import reviews as rv
from sitescope.operators import sentiment as sm
from sitescope.plans import jobs, sentiment
from sitescope.plans import messages as mq
from sitescope.sources.models import load_model
from sitescope.sources.tables import read_table


def merged_by_hand(stored, incoming):
    rows = {r.review_id: r.asDict() for r in stored}
    for r in incoming:
        if r.business_id is not None and r.text and r.text.strip(" \t\n\r\x0b\x0c") and r.star in (1, 2, 3, 4, 5):
            old = rows.get(r.review_id, dict.fromkeys(("user_id", "useful", "funny", "cool")))
            rows[r.review_id] = {**old, "review_id": r.review_id, "business_id": r.business_id, "stars": float(r.star), "text": r.text, "date": r.event_time or r.first_seen}
    return Counter(tuple(row[c] for c in COLUMNS) for row in rows.values())


COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_merge_is_the_same_in_one_or_several_deliveries(spark, request, scratch_dir, folder):
    data_dir = request.getfixturevalue(folder)
    stored = rv.review_ingest(read_table(spark, data_dir, "reviews"))[0].collect()
    want = merged_by_hand(stored, mq.review_message_dedup_batch(spark, data_dir).collect())
    at_once = jobs.review_merge_job(spark, data_dir)
    assert at_once.columns == COLUMNS and Counter(map(tuple, at_once.collect())) == want

    # The later part of the topic comes in a second delivery; then a run finds nothing new.
    tables = f"{scratch_dir}/tables"
    read_table(spark, data_dir, "reviews").write.parquet(f"{tables}/reviews.parquet")
    messages = read_table(spark, data_dir, "review_messages").withColumn("late", F.col("offset") % 3 == 0)
    for late in (False, True, None):
        if late is not None:
            messages.where(F.col("late") == late).drop("late").coalesce(1).write.mode("append").parquet(f"{tables}/review_messages.parquet")
        table = jobs.review_merge_job(spark, tables, f"{scratch_dir}/reviews-{late}", f"{scratch_dir}/state", f"{scratch_dir}/quarantine-{late}")
        assert (Counter(map(tuple, table.collect())) == want) == (late is not False)
    assert spark.read.parquet(f"{scratch_dir}/quarantine-None").count() > 0


def test_tuning_uses_the_train_half_only(spark, sf0001, scratch_dir):
    out = jobs.sentiment_tuning_job(spark, sf0001, f"{scratch_dir}/out", f"{scratch_dir}/model", ngram_max=(1, 2), reg_param=(0.01, 0.0001)).collect()
    assert {(r.ngram_max, r.reg_param) for r in out} == {(n, reg) for n in (1, 2) for reg in (0.01, 0.0001)}
    (best,) = [r for r in out if r.best]
    assert best.validation_auc == max(r.validation_auc for r in out) > 0.6
    saved = load_model(f"{scratch_dir}/model").stages[-1]
    assert saved.getOrDefault("regParam") == best.reg_param

    # The same settings, one by one, from a table without the test half.
    tables = f"{scratch_dir}/tables"
    read_table(spark, sf0001, "reviews").where(rv.split_side(F.col("review_id")) == "train").write.parquet(f"{tables}/reviews.parquet")
    train = sentiment.labelled_split(spark, tables).drop("split").withColumn("held", rv.is_validation(F.col("review_id")))
    assert 0.1 < train.where("held").count() / train.count() < 0.3
    for r in out[1:3]:
        model = sm.fit_sentiment_model(train.where("not held"), orders=tuple(range(1, r.ngram_max + 1)), reg_param=r.reg_param)
        assert sm.roc_auc(sm.score(model, train.where("held"), "target")) == pytest.approx(r.validation_auc, abs=1e-6)


def test_settings_without_both_classes_have_no_auc(spark):
    # Made-up reviews: all of those held out are positive.
    rows = [(f"r{i}", "good food" if i % 2 else "bad food", i % 2) for i in range(40)]
    train = spark.createDataFrame(rows, "review_id string, text string, target int")
    assert sm.compare_settings(train, train.where("target = 1"), [1], [0.01]) == [(1, 0.01, None)]


def test_drift_scores_only_new_messages_with_the_given_model(spark, sf0001, scratch_dir):
    train = sentiment.labelled_split(spark, sf0001).where("split = 'train'").drop("split")
    sm.fit_sentiment_model(train, orders=(1,), reg_param=0.05).save(f"{scratch_dir}/model")
    first = jobs.sentiment_drift_job(spark, sf0001, f"{scratch_dir}/first", f"{scratch_dir}/model", f"{scratch_dir}/state").collect()
    files = {name for name in os.listdir(f"{scratch_dir}/state/output") if name.endswith(".parquet")}
    again = jobs.sentiment_drift_job(spark, sf0001, f"{scratch_dir}/again", f"{scratch_dir}/model", f"{scratch_dir}/state").collect()
    assert sorted(first) == sorted(again) and files == {name for name in os.listdir(f"{scratch_dir}/state/output") if name.endswith(".parquet")}
    usual = {r.day: r.mean_probability for r in jobs.sentiment_drift_job(spark, sf0001).collect()}
    assert {r.day for r in first} == set(usual) and any(abs(r.mean_probability - usual[r.day]) > 1e-6 for r in first)
