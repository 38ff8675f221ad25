import json
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitescope.plans import messages as q
from sitescope.streaming import jobs
from sitescope.streaming import messages as msg
from sitescope.streaming.sinks import ReviewLog


def _rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_decode_rules(spark):
    # Made-up message values: valid, typed wrongly, broken and not UTF-8.
    values = [
        b'{"review_id":"r1","business_id":"b1","star":4,"text":"caf\\u00e9 ok","date":"2026-11-02 10:00:00"}',
        b'{"review_id":"r2","star":"4","text":5,"date":"2026-11-02"}',
        b'{"review_id":"r3","star":4.0,"extra":[1,2]}',
        b'{bad', b'key=value', None, b'\xff\xfe{}', b'[1,2]', b'{"review_id":"r4","text":null,"star":null}',
        b'{"review_id":"r5"}\n', b'{"review_id":"r6"} trailing',
        b'{"review_id":"r7"} {"review_id":"r8"}', b'{"review_id":"r9"},{"review_id":"r10"}',
    ]
    df = pytest.importorskip("pyspark").sql.SparkSession.getActiveSession().createDataFrame(
        [(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary"
    )
    got = {r.offset: r for r in msg.decode_messages(df).collect()}
    assert set(got) == {0, 1, 2, 8, 9}
    assert got[0].text == "café ok" and got[0].star == 4 and str(got[0].event_time) == "2026-11-02 10:00:00"
    assert got[1].star is None and got[1].text is None and got[1].event_time is None and got[1].business_id is None
    assert got[2].star is None
    assert got[8].text is None and got[8].star is None
    rejected = {r.offset for r in msg.rejected_messages(df).collect()}
    assert rejected == {3, 4, 5, 6, 7, 10, 11, 12}


def test_decode_stream_equals_batch_and_restart_adds_nothing(spark, sf001, scratch_dir):
    paths = jobs.StreamPaths(f"{scratch_dir}/out", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    jobs.run_decode(spark, sf001, paths)
    jobs.run_decode(spark, sf001, paths)
    decoded = spark.read.schema(q.DECODED_SCHEMA).parquet(paths.output)
    assert _rows(decoded) == _rows(q.review_message_decode_batch(spark, sf001))
    rejects = spark.read.parquet(paths.quarantine)
    want = q.review_message_rejects_batch(spark, sf001)
    assert _rows(rejects, ["partition", "offset"]) == _rows(want, ["partition", "offset"])
    total = q._messages(spark, sf001).count()
    assert decoded.count() + rejects.count() == total


def test_dedup_stream_equals_batch(spark, sf001):
    stream = q.review_message_dedup(spark, sf001)
    batch = q.review_message_dedup_batch(spark, sf001)
    assert _rows(stream, batch.columns) == _rows(batch)


def test_dedup_across_micro_batches(spark, sf001, scratch_dir):
    # Split the topic into several files in arrival order, so retries land in different micro-batches.
    src = f"{scratch_dir}/topic"
    messages = q._messages(spark, sf001).withColumn("slice", F.ntile(4).over(Window.orderBy("timestamp", "partition", "offset")))
    for part in range(1, 5):
        messages.where(F.col("slice") == part).drop("slice").coalesce(1).write.mode("append").parquet(
            f"{src}/review_messages.parquet"
        )
    paths = jobs.StreamPaths(f"{scratch_dir}/out", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    jobs.run_dedup(spark, src, paths, max_files_per_trigger=1)
    stream = ReviewLog(paths.output).current(spark)
    batch = q.review_message_dedup_batch(spark, sf001)
    assert _rows(stream, batch.columns) == _rows(batch)


def test_scoring_stream_equals_batch(spark, sf0001):
    stream = q.review_stream_scoring(spark, sf0001)
    batch = q.review_stream_scoring_batch(spark, sf0001)
    assert _rows(stream) == _rows(batch)
    for r in stream.limit(20).collect():
        p = json.loads(r.value)
        assert len(p) == 2 and abs(sum(p) - 1) < 1e-9


def test_sentiment_streams_equal_batch(spark, sf0001):
    for stream_fn, batch_fn in [
        (q.stream_business_sentiment, q.stream_business_sentiment_batch),
        (q.stream_location_sentiment, q.stream_location_sentiment_batch),
    ]:
        stream = stream_fn(spark, sf0001)
        batch = batch_fn(spark, sf0001)
        cols = batch.columns
        got = {tuple(r[c] for c in cols[:-1]): r for r in stream.collect()}
        want = {tuple(r[c] for c in cols[:-1]): r for r in batch.collect()}
        assert got.keys() == want.keys()
        for k in want:
            assert got[k].reviews == want[k].reviews
            assert got[k].sentiment == pytest.approx(want[k].sentiment, abs=1e-12)


def test_scoring_and_sentiment_streams_survive_restart(spark, sf0001, scratch_dir):
    from sitescope.plans.sentiment import saved_model

    model_path = saved_model(spark, sf0001)[1]
    paths = jobs.StreamPaths(f"{scratch_dir}/scores", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    jobs.run_scoring(spark, sf0001, model_path, paths)
    first = _rows(spark.read.schema(q.SCORE_SCHEMA).json(paths.output))
    jobs.run_scoring(spark, sf0001, model_path, paths)
    assert _rows(spark.read.schema(q.SCORE_SCHEMA).json(paths.output)) == first
    rpaths = jobs.StreamPaths(f"{scratch_dir}/reviews", f"{scratch_dir}/rq", f"{scratch_dir}/rck")
    jobs.run_review_sentiment(spark, sf0001, model_path, rpaths)
    before = _rows(ReviewLog(rpaths.output).current(spark))
    jobs.run_review_sentiment(spark, sf0001, model_path, rpaths)
    assert _rows(ReviewLog(rpaths.output).current(spark)) == before


def test_dedup_batch_matches_brute_force(spark, odd_dir):
    decoded = msg.decode_messages(q._messages(spark, odd_dir), "timestamp").collect()
    groups = {}
    for r in decoded:
        if r.review_id is None:
            continue
        groups.setdefault(r.review_id, []).append(r)
    got = {r.review_id: r for r in q.review_message_dedup_batch(spark, odd_dir).collect()}
    assert got.keys() == groups.keys()
    for rid, copies in groups.items():
        first = min(copies, key=lambda r: (r.timestamp, r.partition, r.offset))
        row = got[rid]
        assert row.copies == len(copies) and row.first_seen == first.timestamp
        assert (row.business_id, row.star, row.text, row.event_time) == (first.business_id, first.star, first.text, first.event_time)


def test_score_message_keys(spark, sf0001):
    from sitescope.plans.sentiment import trained_model

    # Made-up decoded messages: one with a business id, one without, one without text.
    decoded = spark.createDataFrame(
        [("B1", "great food"), (None, "cold and rude"), ("B2", None)], "business_id string, text string"
    )
    rows = jobs.score_messages(trained_model(spark, sf0001), decoded).collect()
    assert [r.key for r in rows] == ['{"business_id":"B1"}', "{}", '{"business_id":"B2"}']
    for r in rows:
        p = json.loads(r.value)
        assert len(p) == 2 and abs(sum(p) - 1) < 1e-9


def test_a_lagging_partition_loses_nothing(spark, sf0001, scratch_dir):
    import datetime as dt

    from sitescope.plans.sentiment import saved_model
    from sitescope.sources.tables import REVIEW_MESSAGES

    def message(partition, offset, ts, rid, business):
        # Made-up topic records; partition 1 runs hours behind partition 0.
        value = json.dumps({"review_id": rid, "business_id": business, "star": 4, "text": f"good {rid}"}).encode()
        return ("reviews", partition, offset, ts, 0, None, value)

    t0, hour = dt.datetime(2026, 11, 1, 12, 0), dt.timedelta(hours=1)
    deliveries = [
        [message(0, 0, t0, "r1", "b1"), message(0, 1, t0 + hour / 900, "r1", "b1")],
        [message(0, 2, t0 + 5 * hour, "r2", "b1")],
        [message(1, 0, t0 - 3 * hour, "r3", "b2"), message(1, 1, t0 - hour / 900, "r1", "b1")],
    ]
    topic = f"{scratch_dir}/topic"
    model_path = saved_model(spark, sf0001)[1]
    dedup = jobs.StreamPaths(f"{scratch_dir}/out", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    scored = jobs.StreamPaths(f"{scratch_dir}/scored", f"{scratch_dir}/sq", f"{scratch_dir}/sck")
    for rows in deliveries:  # the streams stop and restart between deliveries
        spark.createDataFrame(rows, REVIEW_MESSAGES).coalesce(1).write.mode("append").parquet(f"{topic}/review_messages.parquet")
        jobs.run_dedup(spark, topic, dedup)
        jobs.run_review_sentiment(spark, topic, model_path, scored)
    current = ReviewLog(dedup.output).current(spark)
    assert {r.review_id: (r.copies, r.first_seen) for r in current.collect()} == {
        "r1": (3, t0 - hour / 900), "r2": (1, t0 + 5 * hour), "r3": (1, t0 - 3 * hour)}
    assert _rows(current, sorted(current.columns)) == _rows(q.review_message_dedup_batch(spark, topic), sorted(current.columns))
    per_business = jobs.business_sentiment(ReviewLog(scored.output).current(spark)).collect()
    assert {r.business_id: r.reviews for r in per_business} == {"b1": 2, "b2": 1}


def test_a_replayed_batch_counts_once(spark, scratch_dir):
    rows = [("r1", 0), ("r1", 0), ("r1", 1)]
    log = spark.createDataFrame(rows, "review_id string, batch_id long").selectExpr(
        "review_id", "timestamp'2026-11-01 00:00:00' as first_seen", "0 as partition", "batch_id as offset", "'b' as business_id",
        "4 as star", "'ok' as text", "timestamp'2026-11-01 00:00:00' as event_time", "2L as copies", "batch_id")
    log.write.parquet(f"{scratch_dir}/log")
    assert [r.copies for r in ReviewLog(f"{scratch_dir}/log").current(spark).collect()] == [4]


def test_decode_matches_python_json(spark, odd_dir):
    import datetime as dt
    import re

    raw = q._messages(spark, odd_dir).collect()
    want = {}
    for r in raw:
        try:
            obj = json.loads(bytes(r.value).decode("utf-8")) if r.value is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue

        def text(key, obj=obj):
            return obj.get(key) if isinstance(obj.get(key), str) else None

        date = text("date")
        event_time = None
        if date and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", date):
            event_time = dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S")
        star = obj.get("star") if type(obj.get("star")) is int else None
        want[(r.partition, r.offset)] = (text("review_id"), text("business_id"), star, text("text"), event_time)
    got = {
        (r.partition, r.offset): (r.review_id, r.business_id, r.star, r.text, r.event_time)
        for r in msg.decode_messages(q._messages(spark, odd_dir)).collect()
    }
    assert got == want
