"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.session import fresh_path

#: Tables of up to this many entries go to every executor in a join; larger ones are shuffled.
MOST_BROADCAST = 500_000
#: Keys with a larger share of a table's rows than one in so many are joined without a shuffle.
MOST_HEAVY = 1_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a new folder below ``spark.checkpoint.dir`` and read again.

    What reads it several times computes it once, and the loss of an executor costs nothing.
    """
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent(table: DataFrame, entries: Column | None = None) -> DataFrame:
    """``table`` marked for broadcasting if it is small; count a stored table, not a computation.

    ``entries`` gives the size of a row where it isn't fixed, such as the length of a list.
    """
    size = table.agg(F.sum(F.lit(1) if entries is None else entries)).first()[0] or 0
    return F.broadcast(table) if size <= MOST_BROADCAST else table


def with_keyed(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``keyed``, which has one row for each ``key`` and the number of its ``rows``; rows without a match go.

    A key with more than one in ``MOST_HEAVY`` of all rows would fill a task of its own. There are fewer such keys
    than that, so they are broadcast and their rows stay where they are; the others are shuffled.
    """
    total = keyed.agg(F.sum("rows")).first()[0] or 0
    is_heavy = F.col("rows") > total / MOST_HEAVY
    heavy, light = F.broadcast(keyed.where(is_heavy).drop("rows")), keyed.where(~is_heavy).drop("rows")
    spread = rows.join(F.broadcast(keyed.where(is_heavy).select(key)), key, "left_anti").join(light, key)
    return rows.join(heavy, key).unionByName(spread)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``ids``, a column of that name."""
    return docs.join(sent(stored(ids.select("doc_id").distinct(), "ids")), "doc_id", "left_anti").select(docs.columns)


def one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id``; only rows that repeat an id are shuffled."""
    again = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "ids")
    if again.isEmpty():
        return docs
    single = docs.join(sent(again), "doc_id", "left_anti")
    return single.unionByName(docs.join(sent(again), "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)
