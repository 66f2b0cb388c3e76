"""Frequency and distinct-count estimates in bounded memory, by Spark's own sketches.

A frequent-items sketch has a fixed number of counters.  It is filled in every
task and merged afterwards.  Counts are exact while there are fewer items than
counters; beyond that, an estimate is off by at most 3.5 rows in every
``counters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTERS = 10_000


def sketch_items(rows: DataFrame, item_col: str, counters: int = COUNTERS) -> DataFrame:
    """One row with the ``sketch`` of all items, for batch tables and for streams, whose state it is."""
    return rows.select(F.col(item_col).alias("item")).agg(F.expr(f"approx_top_k_accumulate(item, {int(counters)})").alias("sketch"))


def frequent_items(sketch: DataFrame, k: int = COUNTERS) -> DataFrame:
    """The ``k`` most frequent items of a sketch, at most as many as it has counters: ``item`` and ``n_est``."""
    found = sketch.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(k)})")).alias("found"))
    return found.select("found.item", F.col("found.count").alias("n_est")).where(F.col("item").isNotNull())


def approx_distinct_per_key(rows: DataFrame, key_col: str, value_col: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value_col`` per ``key_col``."""
    return rows.groupBy(key_col).agg(F.approx_count_distinct(value_col, rsd).alias("d_est"))
