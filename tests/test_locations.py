import datetime as dt
from collections import Counter, defaultdict

import pytest

from sitescope.functions.text import STOP_WORDS
from sitescope.operators import locations as loc
from sitescope.plans import locations as q
from sitescope.plans import sentiment as sq
from sitescope.sources.tables import read_table


def _located(spark, data_dir):
    out = []
    for b in read_table(spark, data_dir, "businesses").collect():
        if not b.postal_code or not b.categories:
            continue
        cats = {c.strip(" ") for c in b.categories.split(",")} - {""}
        out.extend((b.business_id, b.postal_code, c, b) for c in cats)
    return out


def test_location_sentiment_matches_brute_force(spark, sf0001):
    scores = {r.review_id: r for r in sq.review_scores(spark, sf0001).collect()}
    per_business = defaultdict(list)
    for r in scores.values():
        per_business[r.business_id].append(r.probability_positive)
    want = defaultdict(list)
    for bid, pc, cat, _ in _located(spark, sf0001):
        want[(pc, cat)].extend(per_business.get(bid, []))
    got = {(r.postal_code, r.category): r for r in q.location_sentiment(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    for key, probs in want.items():
        assert got[key].review_count == len(probs)
        if probs:
            assert got[key].sentiment == pytest.approx(sum(probs) / len(probs))
        else:
            assert got[key].sentiment is None


def test_business_rank_is_scaled_and_ranked(spark, sf0001):
    rows = q.business_rank(spark, sf0001).collect()
    assert len({(r.postal_code, r.categories) for r in rows}) == len(rows)
    by_cat = defaultdict(list)
    for r in rows:
        for v in (r.sentiment, r.affordability, r.accessibility, r.availability):
            assert v is None or -1e-12 <= v <= 1 + 1e-12
        present = [v for v in (r.sentiment, r.accessibility, r.availability) if v is not None]
        assert (r.score is None) if not present else r.score == pytest.approx(sum(present) / len(present))
        by_cat[r.categories].append(r)
    for cat, group in by_cat.items():
        order = sorted(group, key=lambda r: (r.score is None, -(round(r.score, 6) if r.score is not None else 0), r.postal_code))
        assert [r.rank for r in order] == list(range(1, len(group) + 1))


def test_negative_keywords_match_brute_force(spark, sf0001):
    import re

    reviews = {}
    for r in read_table(spark, sf0001, "reviews").collect():
        if r.text is not None and r.stars is not None and r.stars < 4:
            reviews[r.review_id] = r
    located = defaultdict(set)
    for bid, pc, cat, _ in _located(spark, sf0001):
        located[bid].add((pc, cat))
    counts = defaultdict(Counter)
    negatives = Counter()
    stop = set(STOP_WORDS)
    for r in reviews.values():
        clean = re.sub(r"[!-/:-@\[-`{-~0-9\r\t\n]", " ", r.text).lower()
        words = {w for w in re.split(r"[ \t\n\x0b\x0c\r]", clean) if w and w not in stop}
        for loc in located.get(r.business_id, ()):
            negatives[loc] += 1
            counts[loc].update(words)
    got = {(r.postal_code, r.category): r for r in q.negative_keywords(spark, sf0001).collect()}
    assert got.keys() == set(negatives)
    for loc, n in negatives.items():
        ranked = sorted(counts[loc].items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        assert got[loc].negative_reviews == n
        assert got[loc].keywords == [w for w, _ in ranked]


def test_business_rank_equals_composition_of_measures(spark, sf0001):
    from sitescope.plans import businesses as bq
    from sitescope.plans import demographics as dq

    def keys(r):
        return (r.postal_code, r.category)

    avail = {keys(r): r.business_count for r in bq.location_availability(spark, sf0001).collect()}
    access = {keys(r): r.mean_km for r in bq.location_accessibility(spark, sf0001).collect()}
    senti = {keys(r): r for r in q.location_sentiment(spark, sf0001).collect()}
    income = {r.zipcode: r.mean_income for r in dq.location_affordability(spark, sf0001).collect()}
    pop = {r.zipcode: r.highest_pop for r in dq.location_highest_pop(spark, sf0001).collect()}
    raw = {
        k: {"sentiment": senti[k].sentiment, "affordability": income.get(k[0]), "accessibility": access[k], "availability": float(n)}
        for k, n in avail.items()
    }
    cats = defaultdict(list)
    for k in raw:
        cats[k[1]].append(k)
    scaled = {k: {} for k in raw}
    for cat, ks in cats.items():
        for dim in ("sentiment", "affordability", "accessibility", "availability"):
            vals = [raw[k][dim] for k in ks if raw[k][dim] is not None]
            for k in ks:
                x = raw[k][dim]
                if x is None:
                    v = None
                elif max(vals) == min(vals):
                    v = 0.5
                else:
                    v = (x - min(vals)) / (max(vals) - min(vals))
                if v is not None and dim != "sentiment":
                    v = 1 - v
                scaled[k][dim] = v
    got = {(r.postal_code, r.categories): r for r in q.business_rank(spark, sf0001).collect()}
    assert got.keys() == raw.keys()
    for k, r in got.items():
        assert r.review_count == senti[k].review_count and r.business_count == avail[k]
        assert r.highest_pop == pop.get(k[0])
        for dim in ("sentiment", "affordability", "accessibility", "availability"):
            assert (r[dim] is None and scaled[k][dim] is None) or r[dim] == pytest.approx(scaled[k][dim], abs=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_review_trend_matches_sql(spark, request, folder):
    from tests.oracle import assert_same_rows

    data_dir = request.getfixturevalue(folder)
    assert_same_rows(q.location_review_trend(spark, data_dir), data_dir, q.LOCATION_REVIEW_TREND_SQL)


def test_category_sentiment_matches_brute_force(spark, sf0001):
    scores = defaultdict(list)
    for r in sq.review_scores(spark, sf0001).collect():
        scores[r.business_id].append(r.probability_positive)
    want = defaultdict(lambda: [0, []])
    for b in read_table(spark, sf0001, "businesses").collect():
        if not b.categories or b.business_id not in scores:
            continue
        for c in {c.strip(" ") for c in b.categories.split(",")} - {""}:
            want[c][0] += 1
            want[c][1].extend(scores[b.business_id])
    got = {r.category: r for r in q.category_sentiment(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    for c, (n, probs) in want.items():
        assert got[c].businesses == n and got[c].reviews == len(probs)
        assert got[c].sentiment == pytest.approx(sum(probs) / len(probs))


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_distributed_rank_equals_sorting(spark, partitions):
    from sitescope.operators.locations import rank_within

    # Made-up scores: one category holds most rows, ties on the rounded score, NULL scores.
    rows = [("big", f"{i:05d}", None if i % 11 == 0 else round((i * 37 % 101) / 100, 7)) for i in range(300)]
    rows += [("small", f"{i:05d}", (i % 3) / 3) for i in range(5)]
    rows += [("tie", "00001", 0.1234561), ("tie", "00002", 0.1234564)]
    df = spark.createDataFrame(rows, "category string, postal_code string, score double")
    got = {(r.category, r.postal_code): r.rank for r in rank_within(df, "category", partitions=partitions).collect()}
    want = {}
    by_cat = defaultdict(list)
    for cat, pc, score in rows:
        by_cat[cat].append((pc, score))
    for cat, items in by_cat.items():
        items.sort(key=lambda t: (t[1] is None, -(round(t[1], 6) if t[1] is not None else 0), t[0]))
        for i, (pc, _) in enumerate(items, 1):
            want[(cat, pc)] = i
    assert got == want


def test_review_months_are_utc_months_in_any_session_time_zone(spark, sf0001):
    def months():
        df = q.location_review_trend(spark, sf0001)
        return {tuple(r) for r in df.selectExpr("postal_code", "category", "unix_seconds(month)", "reviews").collect()}

    before = months()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = months()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == before


def test_rank_history_copies_locations_for_each_month_only_to_rank_them(spark, sf0001, monkeypatch):
    plans = []
    monkeypatch.setattr(loc, "_ranked", lambda raw, *rest: plans.append(raw._jdf.queryExecution().optimizedPlan().toString()) or raw)
    scores = spark.createDataFrame([("b", dt.date(2024, 1, 1), 0.5)], "business_id string, month date, probability_positive double")
    income = spark.createDataFrame([], "zipcode string, mean_income double")
    places = spark.createDataFrame([], "zipcode string, highest_pop string")
    loc.location_rank_history(read_table(spark, sf0001, "businesses"), scores, [dt.date(2024, 1, 1), dt.date(2024, 2, 1)], income, places)
    assert "Join" not in plans[0][: plans[0].index("Generate")] and "Window" not in plans[0]


def test_ranking_moves_rows_only_to_sort_them(spark):
    df = spark.range(20).selectExpr("string(id % 2) category", "string(id) postal_code", "id / 20 score", "double(id) distance")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        plans = [f._jdf.queryExecution().executedPlan().toString() for f in (loc.rank_all(df, "category", loc.rank_order()), loc.scale_within(df, "category", ["distance"]))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert all("SortMergeJoin" not in plan and "BroadcastHashJoin" in plan for plan in plans)
