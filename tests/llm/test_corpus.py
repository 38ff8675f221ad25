"""Each corpus operator on small tables made up here, against brute force, round trips or held-out rows."""

import os
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from sitescope.llm import decontamination, language, line_dedup, neighbours, pieces, quality, simhash, token_counts, toxicity
from sitescope.llm.components import connected
from sitescope.llm.tables import one_each

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "sul"], "bb": ["sch", "ung", "wei", "zau", "ber"]}
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words, lang="aa"):
    r = random.Random(seed)
    made = ["".join(r.choices(SYLLABLES[lang], k=r.randint(2, 5))) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(made))


def documents(spark, texts):
    """Odd rows are among them by default: null and empty texts, a repeated row, a null id, clashing column names."""
    rows = [(i, t, "aa", None, None) for i, t in enumerate(texts)]
    rows += [(900, None, None, None, None), (901, "", None, None, 0), (902, " \n ", "aa", "s", -1), (0, texts[0] if texts else "x", "aa", None, None), (None, "no id", None, None, None)]
    clashing = ["at", "seed", "hashes", "tokens", "words", "fingerprint", "component_id", "runs", "removed", "score", "pieces"]
    return spark.createDataFrame(rows, DOCUMENT).withColumns({c: F.lit("x") for c in clashing})


def no_rows(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_one_row_stays_for_each_id(spark):
    docs = documents(spark, ["a", "b", "c"]).where("doc_id is not null")
    kept = one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 900, 901, 902]
    assert one_each(docs.where("doc_id > 0")).count() == 5


def test_language_spans(spark):
    train = spark.createDataFrame([(prose(i, 80, lang), lang) for i in range(30) for lang in SYLLABLES], "text string, lang string")
    model = language.fit_language_model(train)
    mixed = prose(901, 60, "aa") + " " + prose(902, 30, "bb")
    got = {r.doc_id: r for r in language.identify_languages(documents(spark, [mixed, prose(903, 20, "bb"), "12 34"]), model).collect() if r.doc_id is not None}
    assert (got[0].lang_pred, [s.lang for s in got[0].spans]) == ("aa", ["aa", "bb"]) and 0.5 < got[0].score < 0.8
    assert got[1].lang_pred == "bb" and got[1].score == 1
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and got[i].spans == [] for i in (2, 900, 901, 902))
    nothing = language.fit_language_model(train.limit(0))
    assert {r.lang_pred for r in language.identify_languages(documents(spark, ["abc"]), nothing).collect()} == {"und"}
    assert language.identify_languages(no_rows(spark), model).count() == 0


def test_documents_in_three_languages_stay(spark, monkeypatch):
    monkeypatch.setitem(SYLLABLES, "cc", ["quo", "dix", "vey", "phal", "jo"])
    texts = [prose(i, 80, lang) for i in range(60) for lang in SYLLABLES]
    rows = [(i, t, list(SYLLABLES)[i % 3]) for i, t in enumerate(texts)]
    mixed = " ".join(prose(900 + i, n, lang) for i, (lang, n) in enumerate({"aa": 40, "bb": 30, "cc": 40}.items()))
    docs = spark.createDataFrame([*rows, *((i, mixed, "aa") for i in range(1000, 1005)), (2000, "12 34", "aa")], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert kept == {*range(len(texts)), *range(1000, 1005)}


def test_viterbi_is_the_best_path():
    scores, text_of = np.random.default_rng(3).normal(size=(9, 3)) * 3, np.array([0, 0, 0, 0, 0, 2, 2, 2, 2])
    labels = language.best_path(scores, text_of, 3, 2.0)

    def value(path, part):
        return scores[part][range(len(path)), path].sum() - 2.0 * (np.diff(path) != 0).sum()

    for text in (0, 2):
        part = text_of == text
        every = np.stack(np.meshgrid(*[range(3)] * part.sum(), indexing="ij"), -1).reshape(-1, part.sum())
        assert value(labels[part].astype(int), part) == pytest.approx(max(value(p, part) for p in every))


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 400)
    texts = [base, base.replace("kato", "KATO"), *(re.sub(r"\S+", f"new{i}", base, count=1) for i in range(6)), *(prose(s, 40) for s in range(50, 60)), "a b", "Ünder\tthe  SEA"]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {r: brute_fingerprint(dict(enumerate(texts)).get(r)) for r in got if r is not None} | {None: brute_fingerprint("no id")}
    assert {k: r.fingerprint & (1 << 64) - 1 for k, r in got.items()} == prints
    group = {k: {k} for k in prints if k is not None}
    for a in group:
        for b in list(group):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] is not group[b]:
                joined = group[a] | group[b]
                group.update(dict.fromkeys(joined, joined))
    assert {k: r.component_id for k, r in got.items() if k is not None} == {k: min(g) for k, g in group.items()}
    assert simhash.near_duplicates(no_rows(spark)).count() == 0


@pytest.mark.parametrize("group_size", [20_000, 7])
def test_links_connect_all_pairs_within_four_bits(spark, group_size):
    r = random.Random(5)
    values = [0, (1 << 64) - 1] + [r.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in r.sample(range(64), k)) for v in values for k in (1, 3, 4, 5)] + [1 << b for b in range(64)]
    frame = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    root = {r.node: r.root for r in connected(simhash.near_links(frame, group_size=group_size)).collect()}
    signed = np.unique(np.array(values, np.uint64))
    for v in signed:
        for near in signed[np.bitwise_count(signed ^ v) <= 4]:
            a, b = int(v.view(np.int64)), int(near.view(np.int64))
            assert root.get(a, a) == root.get(b, b)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in connected(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_repeated_passages_go_from_later_documents(spark):
    shared, own = prose(7, 60), [prose(s, 30) for s in range(20, 26)]
    texts = [f"{own[0]}\n{shared}\n{own[1]}", f"{own[2]} {own[3]}. {shared}. {own[4]}", own[5] + "\nShort line.", "Short line.\n" + own[4]]
    rows = {r.doc_id: r for r in line_dedup.remove_repeats(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[2].text == texts[2] and rows[3].text == texts[3]
    assert shared[:-20] not in rows[1].text and own[2] in rows[1].text and own[4] in rows[1].text and rows[1].removed > 0
    assert rows[900].text is None and rows[901].text == "" and rows[902].text == " \n " and rows[None].text == "no id"
    assert line_dedup.remove_repeats(no_rows(spark)).count() == 0


def without_earlier_windows(texts):
    """The words that stay: those in no 50 successive words that an earlier text has."""
    seen, kept = set(), []
    for words in map(str.split, texts):
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, window in enumerate(windows) if window in seen for k in range(50)}
        kept.append([w for i, w in enumerate(words) if i not in gone])
        seen.update(windows)
    return kept


def same_as_brute_force(spark, texts):
    rows = {r.doc_id: r for r in line_dedup.remove_repeats(documents(spark, texts)).collect()}
    expected = without_earlier_windows(texts)
    assert [rows[i].text.split() for i in range(len(texts))] == expected
    assert [rows[i].removed for i in range(len(texts))] == [len(t.split()) - len(k) for t, k in zip(texts, expected)]
    return [rows[i].text for i in range(len(texts))]


def test_passage_goes_though_the_first_document_has_only_a_part(spark):
    a, b, c = (" ".join(prose(s, n).replace(".", "").split()) + ". " for s, n in ((31, 24), (32, 30), (33, 24)))
    left = same_as_brute_force(spark, [prose(40, 30) + ". " + b + prose(41, 30), a + b + c + prose(42, 20), prose(43, 20) + ".\n" + a + b + c])
    assert left[2] == prose(43, 20) + ".\n"


def test_every_copy_in_a_later_document_goes(spark):
    passage = prose(34, 70)
    left = same_as_brute_force(spark, [passage, f"{prose(44, 9)}\n{passage}\n{prose(45, 9)}\n{passage}", f" \n{passage} \n"])
    assert left[1:] == [f"{prose(44, 9)}\n{prose(45, 9)}\n", ""]
    # Two texts with one id: each loses only its own repeats.
    same = spark.createDataFrame([(1, passage), (2, prose(60, 90)), (2, "own " + passage)], "doc_id long, text string")
    assert sorted(r.text for r in line_dedup.remove_repeats(same).collect()) == sorted([passage, prose(60, 90), "own "])


def test_texts_are_split_once_where_the_result_is_filtered(spark, capsys):
    kept = corpus_pipeline.delete_repeated_passages(spark, documents(spark, [prose(34, 70), prose(34, 70)]), "")
    kept.explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_passages_can_begin_and_end_within_sentences(spark):
    cut = prose(35, 400).replace(".", "").split()
    parts = [prose(46, 20), *cut[133:183], prose(47, 20), *cut[200:249], prose(48, 9), *cut[300:]]  # the one of 49 words stays
    overlapping = [" ".join(cut[i : i + 90]) + " " + prose(50 + i, 40) for i in range(0, 300, 37)]
    same_as_brute_force(spark, [" ".join(cut), " ".join(parts), "ka " * 300, "to " + "ka " * 120 + "mi", *overlapping])


def test_passages_are_found_despite_replaced_words(spark):
    item = prose(11, 40)
    changed = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(item.split()))
    texts = [prose(12, 50) + " " + item, changed.upper() + " " + prose(13, 20), prose(14, 300), " ".join(item.split()[:9])]
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, prose(15, 40)), (1, item)], "item_id long, text string")
    found = decontamination.find_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1)}
    assert {r.doc_id: r.start for r in found} == {0: 50, 1: 0}
    assert decontamination.find_passages(no_rows(spark), benchmark).count() == 0
    assert decontamination.find_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_masks_tolerate_replaced_tokens():
    """However two tokens of a 25-token passage are replaced, some mask somewhere looks at neither."""
    seen = [{at + i for i, bit in enumerate(mask) if bit == "1"} for mask in decontamination.MASKS for at in range(26 - len(mask))]
    assert all(any(not seed & {a, b} for seed in seen) for a in range(25) for b in range(a))


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_match_the_reference_library(spark, vocabulary):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for piece, score, kind in zip(model.pieces, vocabulary.scores, vocabulary.kinds):
        if kind == pieces.NORMAL:
            piece.score = float(score / pieces.UNIT)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [prose(1, 200), "a  b\n c　d ﬁ  ", "   ", "x" * 900, "日本語🙂 hahahaha", " lead", "tab\t\ttrail "]
    frame = documents(spark, texts)
    encoded = pieces.encode_texts(frame, vocabulary)
    got = {r.doc_id: r for r in encoded.collect()}
    assert [got[i].pieces for i in range(len(texts))] == [library.encode(t) for t in texts]
    assert all(r.restored for r in got.values()) and got[900].pieces == [] == got[901].pieces
    decoded = {r.doc_id: r.text for r in pieces.decode_pieces(encoded, vocabulary).collect()}
    assert [decoded[i] for i in range(len(texts))] == texts
    counted = {r.doc_id: r.tokens for r in token_counts.count_tokens(frame, vocabulary).collect()}
    assert counted == {k: len(r.pieces) for k, r in got.items()}
    assert token_counts.count_tokens(no_rows(spark), vocabulary).count() == pieces.encode_texts(no_rows(spark), vocabulary).count() == 0


def test_neighbours_reach_the_recall(spark):
    r = np.random.default_rng(2)
    vectors = r.normal(size=(12, 16))[r.integers(0, 12, 1500)] + 0.3 * r.normal(size=(1500, 16))
    vectors[100:400] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0]), (5200, [None] + [1.0] * 15)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.search(frame, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    assert set(found) == set(range(0, 1500, 50))
    hits = 0
    for query, ranked in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        assert sorted(ranked) == list(range(1, 11)) and all(s == pytest.approx(distance[v], abs=1e-12) for v, s in ranked.values())
        hits += len({v for v, _ in ranked.values()} & set(best.tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert [found[200][k][0] for k in range(1, 11)] == list(range(100, 110))
    assert neighbours.search(frame.limit(0), F.lit(True)).count() == 0
    two = neighbours.search(frame.where("vec_id in (0, 1)"), F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.rank) for r in two] == [(1, 1)]


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[range(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = grid[np.argsort(neighbours.hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def labelled(spark, column, bad):
    """400 made-up documents, a quarter of them bad; labels for most."""
    texts = [bad(i) if i % 4 == 0 else prose(i, 60) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "aa", f"s{i % 3}", len(t)) for i, t in enumerate(texts)], DOCUMENT)
    return docs, spark.createDataFrame([(i, int((i % 4 == 0) == (column == "toxic"))) for i in range(400) if i % 5], f"doc_id long, {column} int")


def test_toxicity_on_held_out_texts(spark):
    # "vilewort" and "foulname" are made-up insults.
    docs, labels = labelled(spark, "toxic", lambda i: prose(i, 50) + " vilewort foulname vileworter")
    model = toxicity.fit_toxicity_model(docs.where("doc_id < 300"), labels.where("doc_id < 300"))
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()}
    assert np.mean([p == (i % 4 == 0) for i, p in got.items()]) >= 0.95
    odd = toxicity.score_toxicity(documents(spark, ["vilewort foulname"]), model).collect()
    assert len(odd) == 6 and all(0 <= r.score <= 1 for r in odd) and {r.predicted for r in odd if r.doc_id == 900} == {0}
    none = toxicity.fit_toxicity_model(docs, labels.where("toxic = 0"))
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled(spark, "quality", lambda i: prose(i, 60).upper().replace(" ", "!! "))
    model = quality.fit_quality_model(docs.where("doc_id < 300"), labels.where("doc_id < 300"))
    got = {r.doc_id: r.predicted for r in quality.score_quality(docs.where("doc_id >= 300"), model).collect()}
    assert np.mean([p == (i % 4 != 0) for i, p in got.items()]) >= 0.95
    assert quality.score_quality(documents(spark, ["x"]), model).count() == 6
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality_model(docs, labels.limit(0))).collect()} == {0.5}


def test_chunks_put_a_space_in_front():
    distinct, order, starts = pieces.chunks(pa.array(["a b", None, "", " a  b"]))
    assert [distinct.to_pylist()[i] for i in order] == [" a", " b", "  a", "  b"] and starts.tolist() == [0, 2, 2, 2, 4]


def test_a_piece_can_be_a_line_break(spark, vocabulary):
    names = [*vocabulary.pieces]
    rare = max(i for i, kind in enumerate(vocabulary.kinds) if kind == pieces.NORMAL)
    names[rare] = "\n"
    broken = pieces.Vocabulary(names, vocabulary.kinds, vocabulary.scores, vocabulary.bytes, vocabulary.unknown_id)
    docs = documents(spark, ["one\ntwo\n\n three", "\n", "no break"])
    counted = sorted((r.doc_id or -1, r.tokens) for r in token_counts.count_tokens(docs, broken).collect())
    assert counted == sorted((r.doc_id or -1, len(r.pieces)) for r in pieces.encode_texts(docs.drop("pieces"), broken).collect()) and counted[-1][1] > 0


def test_more_languages_than_a_byte_holds():
    scores = np.full((300, 300), -5.0)
    scores[range(300), range(300)] = 0
    assert language.best_path(scores, np.arange(300), 300, 1.0).tolist() == list(range(300))


@pytest.mark.parametrize("size", [2, 5, 9, 11, 14, 30])
def test_small_tables_give_every_neighbour(spark, size):
    r = np.random.default_rng(size)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(r.normal(size=(size, 8)))], "vec_id long, embedding array<double>")
    ranks = {}
    for row in neighbours.search(frame, F.lit(True)).collect():
        ranks.setdefault(row.query_id, []).append(row.rank)
    assert {query: sorted(found) for query, found in ranks.items()} == dict.fromkeys(range(size), list(range(1, min(10, size - 1) + 1)))


def test_short_benchmark_items_are_found_whole(spark):
    items = spark.createDataFrame([(1, "Which river is the longest?"), (2, "Yes."), (3, prose(3, 30))], "item_id long, text string")
    docs = documents(spark, [prose(1, 30) + " which river is the longest " + prose(2, 30), "which river is long, yes", prose(3, 30)])
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, items).collect()} == {(0, 1), (2, 3)}


def test_pipeline_stages_on_odd_rows(spark):
    shared = prose(50, 70)
    docs = documents(spark, [shared + " " + prose(51, 60), shared, prose(52, 90), prose(52, 89) + " end"])
    kept = corpus_pipeline.delete_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert 1 not in rows and {0, 2, 900, 901} <= set(rows) and all(r.removed == "x" for r in rows.values())
    assert corpus_pipeline.delete_repeated_passages(spark, no_rows(spark), "").count() == 0
    single = corpus_pipeline.drop_near_copies(spark, docs.where("doc_id is not null"), "").collect()
    ids = [r.doc_id for r in single]
    assert len(ids) == len(set(ids)) and 0 in ids and {900, 901, 902} & set(ids) == {900}
