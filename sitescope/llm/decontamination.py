"""Benchmark passages in training text, found through spaced seeds.

A seed is a stretch of tokens seen through a fixed mask that ignores some positions, so a
passage is found though some of its tokens were replaced. Where a seed of a text equals one of a
benchmark item, the two are laid over each other and the tokens around the hit are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.llm.tables import sent, stored

#: 1: the token counts, 0: it may be any.
MASKS = ("11101101", "1101000111", "11001010011")
#: Items too short for a mask are found by all their tokens, if there are so many.
SHORTEST = 4
SIMILARITY = 0.8
WINDOW = 25


def token_hashes(text: Column) -> Column:
    """A hash of each token, in order. Tokens are runs of letters and digits in lower case."""
    return F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != ""), lambda t: F.xxhash64(t))


def _seeds(tokens: DataFrame, key: str, masks: list[str]) -> DataFrame:
    """One row for each position and mask: the column ``key``, the position ``at`` and the ``seed`` there."""
    last = F.size("tokens") - min(map(len, masks))
    places = tokens.select(key, "tokens", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    seeds = [
        F.when(F.col("at") + len(mask) <= F.size("tokens"), F.xxhash64(F.lit(mask), *(F.get("tokens", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1")))
        for mask in masks
    ]
    return places.select(key, "at", F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in the texts: ``doc_id``, ``item_id``, ``start`` and ``similarity``.

    Where a text and an item share a seed, they are laid over each other. The passage counts if in some window of 25 tokens
    (or the whole of a shorter item) at least 0.8 of the item's tokens stand at their places in the text. ``start`` is the
    token of the text at which the item begins, below 0 if the text starts inside it, and ``similarity`` the share of
    equal tokens in the best window. Items of 4 to 7 tokens are found where all of them stand in the text; still shorter ones can't be told from chance and
    match nothing, nor do null or empty texts. Repeated rows give the same passages once.
    """
    items = benchmark.select("item_id", token_hashes(F.col("text")).alias("tokens"))
    is_short = F.size("tokens") < min(map(len, MASKS))
    sizes = [row[0] for row in items.where(is_short).select(F.size("tokens")).distinct().collect() if row[0] >= SHORTEST]
    seeds = _seeds(items.where(~is_short), "item_id", [*MASKS])
    for size in sizes:
        seeds = seeds.unionByName(_seeds(items.where(F.size("tokens") == size), "item_id", ["1" * size]))
    seeds = sent(stored(seeds.withColumnRenamed("at", "item_at").distinct(), "seeds"))
    texts = docs.select("doc_id", "text")
    found = _seeds(texts.select("doc_id", token_hashes(F.col("text")).alias("tokens")), "doc_id", [*MASKS, *("1" * size for size in sizes)]).join(seeds, "seed")
    hits = stored(found.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct(), "hits")

    hit_texts = texts.join(sent(stored(hits.select("doc_id").distinct(), "hits")), "doc_id", "left_semi").select("doc_id", token_hashes(F.col("text")).alias("text_tokens"))
    laid = hit_texts.join(sent(hits), "doc_id").join(items.distinct(), "item_id")
    equal = F.transform("tokens", lambda token, i: F.coalesce((i + F.col("start") >= 0) & (F.get("text_tokens", i + F.col("start")) == token), F.lit(False)))
    width = F.least(F.size("tokens"), F.lit(WINDOW))
    in_window = F.transform(F.sequence(F.lit(1), F.size("equal") - width + 1), lambda begin: F.size(F.filter(F.slice("equal", begin, width), lambda same: same)))
    scored = laid.withColumn("equal", equal).select("doc_id", "item_id", "start", (F.array_max(in_window) / width).alias("similarity"))
    return scored.groupBy("doc_id", "item_id", "start").agg(F.max("similarity").alias("similarity")).where(F.col("similarity") >= SIMILARITY)
