"""Nearest neighbours along several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert key of a few random projections, shifted by a random
offset. An ordering is cut into blocks of equal depth; a query meets the vectors of its own
block and of a window of blocks on either side, and what the curves find is merged and ranked by
the true distance. How wide the window must be depends on the data: a bounded sample of queries, answered
exactly, tells how far along the nearest curve true neighbours lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescope.llm.tables import stored
from sitescope.llm.text import sample

PROJECTIONS = 4
BITS = 15


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of whole coordinates (0 to 2**bits - 1) on the Hilbert curve through the grid."""
    axes = [c.copy() for c in cells.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swap)
            if i:
                axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ flip) >> bit & 1
    return key


@dataclass
class Curve:
    """One ordering: the projections, their quantiles, the shift, and the keys that separate its blocks."""

    directions: np.ndarray
    quantiles: np.ndarray
    shift: np.ndarray
    bounds: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        steps = np.linspace(0, 1, len(self.quantiles))
        depth = np.column_stack([np.interp(x, q, steps) for x, q in zip((vectors @ self.directions).T, self.quantiles.T)])
        return hilbert_keys(np.minimum((depth + self.shift) / 2 * (1 << BITS), (1 << BITS) - 1), BITS)

    def blocks(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, self.keys(vectors), side="right")


def fit_curves(vectors: np.ndarray, curves: int, blocks: int, seed: int = 7) -> list[Curve]:
    """Curves whose coordinates and blocks have equal depth on a sample of vectors."""
    random, found = np.random.default_rng(seed), []
    for _ in range(curves):
        directions = np.linalg.qr(random.normal(size=(vectors.shape[1], min(PROJECTIONS, vectors.shape[1]))))[0]
        curve = Curve(directions, np.quantile(vectors @ directions, np.linspace(0, 1, 257), axis=0), random.random(directions.shape[1]), np.zeros(0, np.int64))
        curve.bounds = np.unique(np.quantile(curve.keys(vectors), np.arange(1, blocks) / blocks, method="lower"))
        found.append(curve)
    return found


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest vectors of each query, ties to the smaller id: places of queries and vectors, distances."""
    found = []
    norms, step = (vectors**2).sum(1), max(1, 4_000_000 // max(1, len(vectors)))
    for begin in range(0, len(queries), step):
        some = queries[begin : begin + step]
        rough = (some**2).sum(1)[:, None] + norms - 2 * some @ vectors.T
        limit = np.partition(rough, min(k, len(vectors)) - 1, axis=1)[:, min(k, len(vectors)) - 1]
        query, vector = np.nonzero(rough <= (limit + 1e-9 * (1 + (some**2).sum(1) + norms.max()))[:, None])
        distance = np.sqrt(((some[query] - vectors[vector]) ** 2).sum(1))
        order = np.lexsort((ids[vector], distance, query))
        query, vector, distance = query[order], vector[order], distance[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query[kept] + begin, vector[kept], distance[kept]))
    return tuple(np.concatenate(x) for x in zip(*found))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors that can be compared.

    Null and zero vectors, those with null or non-finite components, and those of another length than most take no part.
    """
    sound = vectors.select("vec_id", "embedding").where(
        "vec_id is not null and exists(embedding, x -> x <> 0) and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    usual = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (usual[0] if usual else 0))


FOUND = "query_id long, vec_id long, score double"


def search(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = 4, recall: float = 0.95, sample_rows: int = 20_000, probes: int = 200, block_rows: int = 50_000) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance; ties go to the
    smaller id, and there are fewer rows if there are fewer vectors. The curves are fitted on about ``sample_rows`` vectors
    and the window on about ``probes`` queries, to find the share ``recall`` of true neighbours. Equal vectors are searched
    once, and only the k + 1 smallest ids of equal vectors can be among the nearest. Rows that ``usable`` leaves out
    take no part; other columns are ignored.
    """
    spark = vectors.sparkSession
    queries = usable(vectors.where(is_query))
    vectors = usable(vectors)
    some = sample(vectors, "vec_id", sample_rows).toPandas()
    if some.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = max(16, vectors.count() // block_rows)
    fitted = fit_curves(np.stack(some["embedding"]).astype(float), curves, blocks)
    shared = spark.sparkContext.broadcast(fitted)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("embedding"))
            column = np.column_stack([c.blocks(values) for c in shared.value]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.FixedSizeListArray.from_arrays(column.ravel(), column.shape[1]).cast(pa.list_(pa.int32()))], [*batch.schema.names, "blocks"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    fewer = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "embedding")
    placed = stored(fewer.mapInArrow(place, f"vec_id long, embedding {kind}, blocks array<int>"), "vectors")
    twins = queries.join(placed.groupBy("embedding").agg(F.min("vec_id").alias("twin")), "embedding").select(F.col("vec_id").alias("asked"), "twin")
    twins = stored(twins, "queries")
    asked = placed.join(twins.select(F.col("twin").alias("vec_id")).distinct(), "vec_id")
    width = window(placed, sample(asked, "vec_id", probes), k, recall)

    def rerank(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, values = table.column("vec_id").to_numpy(), matrix(table.column("embedding").combine_chunks())
        if asks.all() or not asks.any():
            return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})
        query, vector, distance = nearest(values[asks], values[~asks], ids[~asks], k + 1)
        return pa.table({"query_id": ids[asks][query], "vec_id": ids[~asks][vector], "score": distance})

    def meet(asked: DataFrame, width: int) -> DataFrame:
        """The nearest of the vectors in up to ``width`` blocks to either side of each query, on any curve."""
        curve = F.posexplode("blocks").alias("curve", "block")
        around = F.explode(F.sequence(F.greatest(F.col("block") - width, F.lit(0)), F.least(F.col("block") + width, F.lit(blocks - 1))))
        met = asked.select(curve).select("curve", around.alias("block")).groupBy("curve", "block").count()
        parts = (met.agg(F.max("count")).first()[0] or 0) // 20_000 + 1  # so that no task has more queries
        sides = placed.select("vec_id", "embedding", F.lit(False).alias("asks"), curve).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        reach = asked.select("vec_id", "embedding", F.lit(True).alias("asks"), curve).select("vec_id", "embedding", "asks", "curve", around.alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))
        return sides.unionByName(reach).groupBy("curve", "block", "part").applyInArrow(rerank, FOUND).distinct()

    found = stored(meet(asked, width), "neighbours")
    # Where a window holds fewer vectors than are wanted, as in small tables, the whole curve is searched.
    enough = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= min(k + 1, placed.count()))
    short = stored(asked.join(enough, "vec_id", "left_anti"), "queries")
    if not short.isEmpty():
        found = found.unionByName(meet(short, blocks)).distinct()
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))).where(F.col("rank") <= k + 1)
    others = twins.join(best.withColumnRenamed("query_id", "twin"), "twin").where("vec_id <> asked")
    rank = F.row_number().over(Window.partitionBy("asked").orderBy("score", "vec_id"))
    return others.select(F.col("asked").alias("query_id"), rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def window(placed: DataFrame, probes: DataFrame, k: int, recall: float) -> int:
    """Blocks to either side within which the share ``recall`` of the probes' true neighbours lie on some curve."""
    asked = probes.toPandas()
    if asked.empty:
        return 0
    shared = placed.sparkSession.sparkContext.broadcast((np.stack(asked["embedding"]).astype(float), np.stack(asked["blocks"])))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, homes = shared.value
        for batch in batches:
            if batch.num_rows:
                query, vector, distance = nearest(queries, matrix(batch.column("embedding")), batch.column("vec_id").to_numpy(), k + 1)
                gap = np.abs(matrix(batch.column("blocks"))[vector] - homes[query]).min(1)
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(distance), pa.array(gap)], ["query", "distance", "gap"])

    near = placed.mapInArrow(scan, "query long, distance double, gap double")
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance"))).where(F.col("rank").between(2, k + 1))
    return int(np.ceil(near.agg(F.percentile("gap", F.lit(recall))).first()[0] or 0))
