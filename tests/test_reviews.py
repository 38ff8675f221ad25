import pytest
from pyspark.sql import functions as F

from sitescope.operators import reviews as rv
from sitescope.operators import vocabulary as voc
from sitescope.plans import reviews as q
from tests.oracle import assert_same_rows

CASES = [
    (q.review_ingest, q.REVIEW_INGEST_SQL),
    (q.rating_label, q.RATING_LABEL_SQL),
    (q.clean_review_text, q.CLEAN_REVIEW_TEXT_SQL),
    (q.prepare_reviews, q.PREPARE_REVIEWS_SQL),
    (q.split_reviews, q.SPLIT_REVIEWS_SQL),
    (q.label_index, q.LABEL_INDEX_SQL),
    (q.unknown_business_reviews, q.UNKNOWN_BUSINESS_REVIEWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_clean_keeps_length_and_non_ascii(spark):
    df = spark.createDataFrame([("r1", "It's 5 café!"), ("r2", "a\u000bb\fc\r\nd’e")], "review_id string, text string")
    got = {r.review_id: r.clean_text for r in rv.clean_review_text(df).collect()}
    assert got["r1"] == "It s   café "
    assert got["r2"] == "a\u000bb\fc  d’e"


def test_tokenizer_keeps_inner_and_leading_empty_words(spark):
    texts = ["Good  food ", " a b", "", "   ", "x y"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "review_id string, text string")
    got = {r.review_id: r.words for r in rv.tokenize(df).collect()}
    assert got == {"0": ["good", "", "food"], "1": ["", "a", "b"], "2": [""], "3": [], "4": ["x y"]}
    grams = {r.review_id: r.grams_2 for r in rv.with_ngrams(rv.tokenize(df)).collect()}
    assert grams["0"] == ["good ", " food"] and grams["2"] == []


def test_tasks_that_count_terms_follow_the_number_of_reviews(spark, monkeypatch):
    rows = spark.range(200).selectExpr("cast(id as string) as review_id", "concat('good food ', id % 3) as text", "5.0D as stars")
    monkeypatch.setattr(q, "read_table", lambda *_: rows)
    monkeypatch.setattr(rv, "REVIEWS_PER_TASK", 10)
    counts = q.term_counts(spark, "")
    assert counts.rdd.getNumPartitions() == 20
    assert {r.review_id: r.terms for r in counts.groupBy("review_id").agg(F.sum("count").alias("terms")).collect()} == {str(i): 3 for i in range(200)}


def test_vocabulary_ranks_by_occurrences_then_term(spark):
    stacked = spark.createDataFrame(
        [("d1", 1, ["z", "z", "z", "z", "b"]), ("d2", 1, ["b", "c"]), ("d3", 1, ["b", "a", "c"])],
        "review_id string, n int, grams array<string>",
    )
    vocab = voc.vocabulary(stacked, size=3, orders=(1,))
    assert [(r.term_index, r.term, r.occurrences) for r in vocab.orderBy("term_index").collect()] == [
        (0, "z", 4), (1, "b", 3), (2, "c", 2)
    ]


def test_idf_zero_below_min_doc_freq(spark):
    counts = spark.createDataFrame(
        [("d1", 1, 0, 1), ("d1", 1, 1, 1), ("d2", 1, 1, 1), ("d1", 1, 2, 1), ("d2", 1, 2, 1), ("d3", 1, 2, 1)],
        "review_id string, n int, term_index int, count long",
    )
    vocab = spark.createDataFrame([(1, 0), (1, 1), (1, 2)], "n int, term_index int")
    got = {r.term_index: r.idf for r in voc.inverse_document_frequency(counts, vocab, 4, min_doc_freq=2).collect()}
    assert got[0] == 0.0 and got[1] == pytest.approx(0.510826, abs=1e-6) and got[2] == pytest.approx(0.223144, abs=1e-6)


def test_split_is_stable_under_repartitioning(spark, sf001):
    a = q.split_reviews(spark, sf001)
    b = rv.split_reviews(rv.prepare_reviews(q._reviews(spark, sf001).repartition(7)))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("split") == "train").count() / a.count()
    n = a.count()
    assert abs(share - 0.5) <= 4 * 0.5 / n ** 0.5


def test_term_counts_and_tfidf_agree_with_brute_force(spark, sf0001):
    prepared = rv.prepare_reviews(q._reviews(spark, sf0001))
    stacked = rv.review_ngrams(prepared)
    vocab = voc.vocabulary(stacked, size=50)
    index = {(r.n, r.term): r.term_index for r in vocab.collect()}
    expected = {}
    for r in stacked.collect():
        for g in r.grams:
            if (r.n, g) in index:
                key = (r.review_id, r.n, index[(r.n, g)])
                expected[key] = expected.get(key, 0) + 1
    counts = voc.term_counts(stacked, vocab)
    got = {(r.review_id, r.n, r.term_index): r["count"] for r in counts.collect()}
    assert got == expected
    idf = voc.inverse_document_frequency(counts, vocab, prepared.count())
    offsets = voc.feature_offsets(vocab)
    weights = {(r.n, r.term_index): r.idf for r in idf.collect()}
    tfidf = {(r.review_id, r.feature): r.value for r in voc.tfidf_features(counts, idf, offsets).collect()}
    want = {
        (rid, offsets[n] + t): c * weights[(n, t)] for (rid, n, t), c in expected.items() if weights[(n, t)] != 0
    }
    assert tfidf.keys() == want.keys()
    assert all(abs(tfidf[k] - want[k]) < 1e-9 for k in want)


@pytest.mark.parametrize("error", [0.0001, 0.002])
def test_approx_vocabulary_bounds(spark, sf001, error):
    stacked = q._stacked(spark, sf001).repartition(6)
    size = 300
    exact = {(r.n, r.term): r.occurrences for r in voc.gram_occurrences(stacked).collect()}
    totals = {}
    for (n, _), c in exact.items():
        totals[n] = totals.get(n, 0) + c
    got = {(r.n, r.term): r.estimated_count for r in voc.approx_vocabulary(stacked, size=size, error=error).collect()}
    for n in (1, 2, 3):
        slack = error * totals[n]
        counts = sorted((c for (m, _), c in exact.items() if m == n), reverse=True)
        cutoff = counts[size - 1] if len(counts) >= size else 0
        returned = {t for (m, t) in got if m == n}
        assert len(returned) == min(size, len(counts))
        for t in returned:
            c = exact[(n, t)]
            assert c <= got[(n, t)] <= c + slack
            assert c >= cutoff - slack
        for (m, t), c in exact.items():
            if m == n and c > cutoff + slack:
                assert t in returned


def test_tokens_match_python_split(spark, odd_dir):
    import re

    def words(text):
        cleaned = re.sub(r"[!-/:-@\[-`{-~0-9\r\t\n]", " ", text).lower()
        if cleaned == "":
            return [""]
        pieces = re.split(r"[ \t\n\x0b\x0c\r]", cleaned)
        while pieces and pieces[-1] == "":
            pieces.pop()
        return pieces

    want = {r.review_id: words(r.text) for r in q._reviews(spark, odd_dir).collect() if r.text is not None and r.stars is not None}
    got = {r.review_id: list(r.words) for r in q.tokenize_reviews(spark, odd_dir).collect()}
    assert got == want


def test_ngrams_and_vocabulary_match_python(spark, odd_dir):
    from collections import Counter

    tokens = {r.review_id: list(r.words) for r in q.tokenize_reviews(spark, odd_dir).collect()}
    grams = {(rid, n): [" ".join(ws[i:i + n]) for i in range(len(ws) - n + 1)] for rid, ws in tokens.items() for n in (1, 2, 3)}
    got = {(r.review_id, r.n): list(r.grams) for r in q.review_ngrams(spark, odd_dir).collect()}
    assert got == grams
    vocab = {(r.n, r.term_index): (r.term, r.occurrences) for r in q.ngram_vocabulary(spark, odd_dir).collect()}
    for n in (1, 2, 3):
        counts = Counter(g for (rid, m), gs in grams.items() if m == n for g in gs)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[: voc.VOCABULARY_SIZE]
        assert [vocab[(n, i)] for i in range(len(ranked))] == ranked
        assert (n, len(ranked)) not in vocab
