"""Reading the text tables and counting words without leaving the JVM."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.sources.checkpoints import checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``, in any store Spark can read."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the session's shared checkpoint folder and read back."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """Up to ``rows`` rows with the smallest hashes of ``key``; only hashes are sorted, not the rows."""
    rank = F.xxhash64(key)
    last = df.select(rank.alias("rank")).orderBy("rank").limit(rows).agg(F.max("rank")).first()[0]
    return df.where(rank <= F.lit(last)).limit(rows)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab and line ends; null has none."""
    gaps = F.size(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE))
    edge = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0) + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)
    return F.when(F.length(text) > 0, F.greatest(gaps - edge, F.lit(0))).otherwise(0).cast("long")
