"""Writers for archives, snapshot history, ranking tables and previews.

Writers never replace data they did not produce: tables are appended to.
Streaming outputs are idempotent per micro-batch: ``foreachBatch`` writes
into a directory the job creates for each batch id, with overwrite, so a
batch retried after a failure replaces only its own earlier rows instead of
adding them again.
File formats are the default; a key-value or wide-column store is reached
through any Spark data source by passing ``fmt`` and ``options``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Formats whose output is a folder of files.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str] = ("date", "hour")) -> None:
    """Append Parquet partitioned by ``partition_cols`` (existing files are never replaced)."""
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def batch_dir(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={int(batch_id)}")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one micro-batch's rows, replacing a previous attempt.

    Files go to a folder of the batch.  Any other data source gets the rows
    appended with their ``batch_id``, so that a retried batch is recognised;
    ``{name}`` in an option stands for the last part of ``path``.
    """
    writer = df if fmt in FILE_FORMATS else df.withColumn("batch_id", F.lit(int(batch_id)))
    named = {k: str(v).replace("{name}", os.path.basename(path)) for k, v in (options or {}).items()}
    writer = writer.write.format(fmt).options(**named)
    if fmt in FILE_FORMATS:
        writer.mode("overwrite").save(batch_dir(path, batch_id))
    else:
        writer.mode("append").save()


def append_table(df: DataFrame, path: str | None = None, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append rows to a table through any Spark data source."""
    w = df.write.format(fmt).mode("append").options(**(options or {}))
    if path is None:
        w.save()
    else:
        w.save(path)


def ranking_table_rows(ranked: DataFrame, tag_col: str = "tag", n_col: str = "n") -> DataFrame:
    """A ranking as ``(Words, total)`` rows, the layout of the ranking table."""
    return ranked.select(F.col(tag_col).alias("Words"), F.col(n_col).cast("int").alias("total"))


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first rows (a debugging sink)."""
    df.show(n, truncate=False)
