"""Language identification that labels the spans of mixed-language text.

A word's script leaves only the languages that are written in it; each candidate scores
the word by its letter trigrams, and a Viterbi pass over the words of a text, which pays
a penalty for every switch, cuts the text into spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.text import Words, slices, words

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: First code point of each run of blocks that share a script.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"), (0x0E00, "Thai"),
    (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "Ethiopic"), (0x13A0, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"),
    (0xFB00, "Latin"), (0xFB13, "Armenian"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFF21, "Latin"),
    (0xFF66, "Kana"), (0x10000, "other"), (0x20000, "Han"), (0x32000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_IDS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@dataclass
class LanguageModel:
    """Per letter trigram (hashed) and language the log probability, and per script the languages written in it."""

    languages: list[str]
    grams: np.ndarray
    written_in: np.ndarray


def _trigrams(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of the words, one for each letter, and where each word's trigrams start."""
    length = w.end - w.start
    first = np.cumsum(length) - length
    at = np.repeat(w.start - first, length) + np.arange(length.sum())
    before, here, after = w.codes[at - 1], w.codes[at], w.codes[np.minimum(at + 1, len(w.codes) - 1)]
    before, after = before.copy(), after.copy()
    before[first], after[first + length - 1] = 32, 32
    mixed = before * np.uint32(0x9E3779B1) ^ here * np.uint32(0x85EBCA6B) ^ after * np.uint32(0xC2B2AE35)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16), first


def _scripts(w: Words) -> np.ndarray:
    return SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, w.codes[w.start], side="right") - 1]


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn letter statistics of each language from the columns ``text`` and ``lang``, over all rows.

    Rows where either is null teach nothing. Every task sums its own texts; the driver gets one
    row per language and trigram bucket, at most 65,536 for each language however large the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches, limit=1_000_000):
            w = words(part.column("text").to_pylist())
            if not len(w.start):
                continue
            langs = np.array(part.column("lang").to_pylist(), object)
            grams, first = _trigrams(w)
            script = _scripts(w)
            per_gram = np.repeat(w.text_of, w.end - w.start)
            for lang in set(langs):
                rows = langs == lang
                total = sums.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_NAMES), np.int64))
                total[:BUCKETS] += np.bincount(grams[rows[per_gram]], minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(script[rows[w.text_of]], minlength=len(SCRIPT_NAMES))
        for lang, total in sums.items():
            key = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(key), pa.string()), pa.array(key, pa.int64()), pa.array(total[key])], ["lang", "key", "n"])

    found = (
        labelled.select("text", "lang").where("text is not null and lang is not null")
        .mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(set(found["lang"]))
    counts = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    counts[found["key"].to_numpy(int), [languages.index(x) for x in found["lang"]]] = found["n"]
    grams, scripts = counts[:BUCKETS], counts[BUCKETS:]
    logs = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * BUCKETS)).astype(np.float32)
    written_in = scripts >= 0.01 * scripts.sum(0)
    written_in[~written_in.any(1)] = True  # a script of no learned language excludes none
    return LanguageModel(languages, logs, written_in)


def word_scores(model: LanguageModel, w: Words, block: int = 50_000) -> np.ndarray:
    """Log score of each word in each language, computed for a block of words at a time."""
    parts = (slice(i, i + block) for i in range(0, len(w.start), block))
    return np.concatenate([_block_scores(model, Words(w.codes, w.text_start, w.start[p], w.end[p], w.text_of[p])) for p in parts])


def _block_scores(model: LanguageModel, w: Words) -> np.ndarray:
    """Scores of some words; languages not written in a word's script are out of reach."""
    grams, first = _trigrams(w)
    scores = np.add.reduceat(model.grams[grams], first, axis=0)
    scores[~model.written_in[_scripts(w)]] -= 1e4
    return scores


def best_path(scores: np.ndarray, text_of: np.ndarray, texts: int, switch_penalty: float) -> np.ndarray:
    """Viterbi labels of the words: the best sum of scores less the penalty for each change within a text.

    All texts advance together, one word at a time, the longest first so that those still
    running are always a prefix.
    """
    kind = np.min_scalar_type(scores.shape[1])
    labels = np.zeros(len(scores), kind)
    length = np.bincount(text_of, minlength=texts)
    order = np.argsort(-length, kind="stable")
    start, length = (np.cumsum(length) - length)[order], length[order]
    running = np.searchsorted(-length, -np.arange(length[0] + 1), side="left")
    best_before = np.zeros(len(scores), kind)
    stays = np.zeros(scores.shape, bool)
    value = scores[start[: running[0]]]
    for t in range(1, length[0]):
        k = running[t]
        row, was = start[:k] + t, value[:k]
        top = was.argmax(1)
        jump = (was[np.arange(k), top] - switch_penalty)[:, None]
        stays[row], best_before[row] = was >= jump, top
        value[:k] = scores[row] + np.maximum(was, jump)
    label = value.argmax(1)
    for t in range(length[0] - 1, -1, -1):
        k = running[t]
        row, now = start[:k] + t, label[:k]
        labels[row] = now
        label[:k] = np.where(stays[row, now], now, best_before[row])
    return labels


SPANS = "array<struct<start:int,end:int,lang:string>>"


def identify_languages(docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0) -> DataFrame:
    """Label every text of ``docs`` with its main language and its spans.

    Returns ``doc_id``, ``lang_pred`` (the language of most letters), ``score`` (its share of
    the text's letters, 0 to 1) and ``spans`` (start and end in characters of the lower-cased
    text, first to last word of each run). A text that is null or has no letters gets ``und``, score 0 and no
    spans, as does any text if no language was learned. One row comes out for each row in,
    repeated ids included; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNDETERMINED], pa.string())
        for part in slices(batches, limit=4_000_000):
            n = part.num_rows
            w = words(part.column("text").to_pylist())
            main, share = np.full(n, len(model.languages)), np.zeros(n)
            offsets = np.zeros(n + 1, np.int32)
            spans = [np.zeros(0, np.int32)] * 2 + [np.zeros(0, int)]
            if len(w.start) and model.languages:
                labels = best_path(word_scores(model, w), w.text_of, n, switch_penalty)
                letters = np.zeros((n, len(model.languages)))
                np.add.at(letters, (w.text_of, labels), w.end - w.start)
                some = letters.sum(1) > 0
                main[some] = letters[some].argmax(1)
                share[some] = letters[some].max(1) / letters[some].sum(1)
                begins = np.flatnonzero((np.diff(w.text_of, prepend=-1) != 0) | (np.diff(labels.astype(int), prepend=-1) != 0))
                ends = np.append(begins[1:], len(labels)) - 1
                base = w.text_start[w.text_of[begins]]
                spans = [w.start[begins] - base, w.end[ends] - base, labels[begins]]
                offsets[1:] = np.cumsum(np.bincount(w.text_of[begins], minlength=n))
            fields = [pa.array(spans[0], pa.int32()), pa.array(spans[1], pa.int32()), names.take(pa.array(spans[2], pa.int64()))]
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "end", "lang"]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), names.take(pa.array(main, pa.int64())), pa.array(share), column], ["doc_id", "lang_pred", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {kind}, lang_pred string, score double, spans {SPANS}")
