"""A stored table with one row per key that batches of updates are merged into.

Rows are spread over parts by the hash of their key.  A merge writes the parts
that its updates touch anew, and then a small list of where each part's current
rows are.  A merge that breaks off leaves the list, and so the table, as it was.
Replaying updates changes nothing: the row that is greatest by ``order`` stays.
The table has one writer at a time and any number of readers.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 16


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path``: per ``key`` the row with the greatest ``order``, in rows of ``schema``.

    ``parts`` can't change once the table has rows; give it about one part for
    each 128 MB of the table.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    order: Sequence[str]
    parts: int = PARTS

    def _current(self) -> tuple[int, dict[int, int]]:
        """The latest version, and for each part the version that wrote its rows."""
        lists = self.spark.read.schema("version int, part int, written int")
        try:
            found = lists.parquet(os.path.join(self.path, "versions"))
            last = found.agg(F.max("version")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        return last or 0, {r.part: r.written for r in found.where(F.col("version") == last).collect()} if last else {}

    def _rows(self, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        paths = [os.path.join(self.path, "rows", f"version={version}", f"part={part}") for part, version in places.items()]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """All rows of the latest version."""
        return self._rows(self._current()[1])

    def merge(self, updates: DataFrame) -> None:
        """Merge ``updates``, which have the table's columns and any number of rows per key."""
        last, places = self._current()
        version = last + 1
        columns = self._rows({}).columns
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        touched = {r.part for r in updates.select(part.alias("part")).distinct().collect()}
        if not touched:
            return
        best = F.max_by(F.struct(*columns), F.struct(*self.order)).alias("row")
        merged = self._rows({p: v for p, v in places.items() if p in touched}).unionByName(updates.select(*columns)).groupBy(self.key).agg(best)
        rows = merged.select("row.*").withColumn("part", part)
        rows.write.mode("overwrite").partitionBy("part").parquet(os.path.join(self.path, "rows", f"version={version}"))
        listed = [(version, p, v) for p, v in (places | dict.fromkeys(touched, version)).items()]
        lists = self.spark.createDataFrame(listed, "version int, part int, written int").coalesce(1)
        lists.write.mode("append").parquet(os.path.join(self.path, "versions"))
