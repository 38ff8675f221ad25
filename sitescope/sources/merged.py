"""Tables that take rows by key, at a cost in proportion to what is merged.

A merge writes its rows to a folder of their own below ``<root>/data`` and then lists it below
``<root>/_commits``, so readers see whole merges only and writers that merge at once lose nothing.
Reading keeps the newest row of each key. Now and then the folders are combined into one; the
old ones stay for those who still read them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class MergedTable:
    def __init__(self, root: str, keys: list[str], combine_after: int = 16):
        self.root, self.keys, self.combine_after = root.rstrip("/"), keys, combine_after

    def _current(self, spark: SparkSession) -> list[Row]:
        """The listed folders that no combined one replaces: fewer than ``combine_after``, or nearly."""
        try:
            commits = spark.read.schema("number long, path string, replaces array<string>").parquet(f"{self.root}/_commits/*").collect()
        except AnalysisException:
            return []
        replaced = {path for c in commits for path in c["replaces"]}
        return [c for c in commits if c["path"] not in replaced]

    def _commit(self, spark: SparkSession, rows: DataFrame, number: int, replaces: list[str]) -> None:
        name = uuid.uuid4().hex
        path = f"{self.root}/data/{name}"
        rows.write.parquet(path)
        record = spark.createDataFrame([(number, path, replaces)], "number long, path string, replaces array<string>")
        record.coalesce(1).write.parquet(f"{self.root}/_commits/{name}")

    def _newest(self, spark: SparkSession, commits: list[Row]) -> DataFrame:
        rows = spark.read.parquet(*[c["path"] for c in commits])
        if len(commits) == 1:
            return rows
        values = F.struct(*[c for c in rows.columns if c not in self.keys])
        return rows.groupBy(*self.keys).agg(F.max_by(values, "__merge").alias("__row")).select(*self.keys, "__row.*").select(rows.columns)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The newest row of each key; None before the first merge."""
        commits = self._current(spark)
        return self._newest(spark, commits).drop("__merge") if commits else None

    def merge(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in the place of those with the same keys, add the others, and return the table."""
        commits = self._current(spark)
        number = max((c["number"] for c in commits), default=0) + 1
        mark = F.lit(f"{number:012d}-{uuid.uuid4().hex}")
        self._commit(spark, rows.dropDuplicates(self.keys).withColumn("__merge", mark), number, [])
        if len(commits) + 1 >= self.combine_after:
            commits = self._current(spark)
            self._commit(spark, self._newest(spark, commits), max(c["number"] for c in commits), [c["path"] for c in commits])
        return self.read(spark)
