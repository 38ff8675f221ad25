"""Passages of 50 words or more that an earlier document has, found by winnowing and deleted.

Winnowing picks few positions of a text such that equal passages get the same ones. Windows of 50 words slide over the words' hashes, and
the smallest hash among the 26 words in the middle of a window is its mark. A mark serves all windows around it, 13 or 14 on average. Its
fingerprint covers it and 12 words on either side, which lie in the window too, so equal windows have equal fingerprints, and a mark whose
fingerprint no other document has needs no further look.

A match of fingerprints is extended both ways: first to the whole stretch that the mark's windows cover, which is compared by its hash; where no earlier
document has all of it, which is mostly at the ends of passages, to every single window. Words are the unit, as passages can begin and end within a line; repeated lines are
found as the runs of words that they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.llm.tables import sent, stored, with_keyed

LEAST_WORDS = 50
#: Words on either side of a mark that its fingerprint covers, and words in the middle of a window that can be its mark.
SIDE = 12
MIDDLE = LEAST_WORDS - 2 * SIDE
POSITION = 2**32 - 1
#: Bytes of a word's code.
CODE = 8
SPACE = " \t\n\x0b\f\r"
#: Rows with the same id and text lose the same; the hash keeps apart texts that share an id.
ROW = ["doc_id", "version"]


def _hashed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``hashes``, one for each word, and ``codes``, eight bytes for each word in a row."""
    words = F.split(F.btrim("text", F.lit(SPACE)), r"\s+")
    hashed = docs.where("doc_id is not null and text is not null").select("doc_id", F.hash("text").alias("version"), F.transform(words, lambda word: F.hash(word)).alias("hashes"))
    digits = F.transform("hashes", lambda word: F.hex(word.bitwiseAND(0xFFFFFFF).bitwiseOR(0x10000000)))
    return hashed.select("*", F.array_join(digits, "").cast("binary").alias("codes"))


def _with_codes(items: Column | str, made: Callable[[Column, Callable[[Column, Column | int], Column]], Column]) -> Column:
    """``made(item, hash_of)`` for each item, where ``hash_of(start, words)`` hashes so many words from ``start`` on.

    Bytes are cut out and hashed much faster than parts of a list. The outer list, of one entry, reads a text's codes once for all items.
    """
    def for_text(codes: Column) -> Column:
        return F.transform(items, lambda item: made(item, lambda start, words: F.xxhash64(F.substring(codes, start * CODE + 1, F.lit(words) * CODE))))

    return F.transform(F.array("codes"), for_text)[0]


def _with_minima(hashed: DataFrame) -> DataFrame:
    """``hashed`` with ``minima``: for each window, the smallest hash in its middle with its position in the lower 32 bits; of equal hashes, the first.

    Every step takes the minimum of two neighbouring stretches; it is a projection of its own, so that the one before is computed once.
    """
    placed = F.transform("hashes", lambda word, at: F.shiftleft(word.cast("long"), 32).bitwiseOR(at.cast("long")))
    hashed = hashed.select(*ROW, "hashes", "codes", F.slice(placed, F.lit(SIDE + 1), F.greatest(F.size("hashes") - 2 * SIDE, F.lit(0))).alias("minima"))
    width = 1
    while width < MIDDLE:
        step = min(width, MIDDLE - width)
        hashed = hashed.select(*ROW, "hashes", "codes", F.zip_with("minima", F.slice("minima", F.lit(step + 1), F.size("minima")), lambda a, b: F.least(a, b)).alias("minima"))
        width += step
    return hashed.select(*ROW, "hashes", "codes", F.slice("minima", F.lit(1), F.greatest(F.size("hashes") - LEAST_WORDS + 1, F.lit(0))).alias("minima"))


def _marks(hashed: DataFrame) -> DataFrame:
    """The marks of all windows: hashes of ``fingerprint`` and ``stretch``, and the ``first`` and ``last`` window's first word."""
    hashed = _with_minima(hashed)
    begins = F.array_compact(F.transform("minima", lambda mark, at: F.when(~mark.eqNullSafe(F.get("minima", at - 1)), at)))
    hashed = hashed.select(*ROW, "hashes", "codes", "minima", begins.alias("begins"))
    marks = F.zip_with("begins", F.concat(F.slice("begins", F.lit(2), F.size("begins")), F.array(F.size("minima"))), lambda first, after: F.struct(
        F.get("minima", first).bitwiseAND(POSITION).cast("int").alias("at"), first.alias("first"), (after - 1).alias("last")))
    hashed = hashed.select(*ROW, "codes", F.filter(marks, lambda m: m["first"].isNotNull()).alias("marks"))
    return hashed.select(*ROW, F.inline(_with_codes("marks", lambda m, hash_of: F.struct(
        hash_of(m["at"] - SIDE, 2 * SIDE + 1).alias("fingerprint"), hash_of(m["first"], m["last"] - m["first"] + LEAST_WORDS).alias("stretch"),
        m["first"].alias("first"), m["last"].alias("last")))))


def _shared(marks: DataFrame) -> DataFrame:
    """The marks whose fingerprint several documents have."""
    several = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count(F.lit(1)).alias("rows")).where("a < b")
    return with_keyed(marks, stored(several.select("fingerprint", "rows"), "fingerprints"), "fingerprint")


def _with_owner(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``owner``, the smallest doc_id that has the same ``key``."""
    return with_keyed(rows, stored(rows.groupBy(key).agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("rows")), "owners"), key)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (hash of the text) and ``runs``: the (start, end) of runs of words that an earlier document has too.

    Words are numbered from 0, ``end`` is exclusive, and runs are in order but can overlap. Together they cover every
    50 successive words that a document with a smaller doc_id has, and nothing else. Only documents with such a run
    appear; null ids and texts have none.
    """
    shared = stored(_shared(stored(_marks(_hashed(docs)), "marks")), "marks")
    marks = stored(_with_owner(shared, "stretch"), "marks")
    whole = marks.where("doc_id > owner").select(*ROW, F.col("first").alias("start"), (F.col("last") + LEAST_WORDS).alias("end"))

    ends = _shared(marks.where("doc_id = owner").drop("owner")).groupBy(ROW).agg(F.collect_set(F.struct("first", "last")).alias("ends"))
    ends = stored(ends, "ends")
    opened = _hashed(docs.join(sent(ends.select("doc_id").distinct()), "doc_id", "left_semi")).join(sent(ends, F.size("ends")), ROW)
    starts = F.flatten(F.transform("ends", lambda m: F.sequence(m["first"], m["last"])))
    windows = opened.select(*ROW, "codes", starts.alias("starts")).select(*ROW, F.inline(_with_codes("starts", lambda at, hash_of: F.struct(at.alias("start"), hash_of(at, LEAST_WORDS).alias("window")))))
    single = _with_owner(stored(windows, "windows"), "window").where("doc_id > owner").select(*ROW, "start", (F.col("start") + LEAST_WORDS).alias("end"))
    return whole.union(single).groupBy(ROW).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("runs"))


def remove_repeats(docs: DataFrame, count: str = "removed") -> DataFrame:
    """``docs`` with later copies of repeated passages deleted from ``text``; a last column, ``count``, tells how many words went.

    Every row and all other columns stay, and a document that consisted of repeats keeps an empty text. The space after a
    deleted word goes with it. A column of that name is replaced.
    """
    runs = stored(repeated_runs(docs).select(F.struct(*ROW, "runs").alias("__repeats")), "runs")
    runs = sent(runs, F.size("__repeats.runs"))
    joined = docs.drop(count).join(runs, (docs["doc_id"] == F.col("__repeats.doc_id")) & (F.hash(docs["text"]) == F.col("__repeats.version")), "left")
    found, text = F.col("__repeats.runs"), F.ltrim(docs["text"], F.lit(SPACE))
    # No two runs begin at the same word, and a run that begins later also ends later: what lies between neighbours stays.
    words = F.when(found.isNotNull(), F.split(text, r"(?<=\s)(?=\S)"))
    # Generated columns are computed once, also where a caller filters by the new text or count.
    joined = joined.select("*", F.explode(F.array(words)).alias("__words"))
    ends = F.concat(F.array(F.lit(0)), F.transform(found, lambda run: run["end"]))
    starts = F.concat(F.transform(found, lambda run: run["start"]), F.array(F.size("__words")))
    kept = F.flatten(F.zip_with(ends, starts, lambda end, start: F.slice("__words", end + 1, F.greatest(start - end, F.lit(0)))))
    joined = joined.select("*", F.explode(F.array(kept)).alias("__kept"))
    lead = F.when(found[0]["start"] > 0, F.left(docs["text"], F.length(docs["text"]) - F.length(text))).otherwise("")
    columns = [F.when(found.isNull(), docs["text"]).otherwise(F.concat(lead, F.array_join("__kept", ""))).alias("text") if c == "text" else docs[c] for c in docs.columns if c != count]
    return joined.select(*columns, F.when(found.isNull(), 0).otherwise(F.size("__words") - F.size("__kept")).alias(count))
