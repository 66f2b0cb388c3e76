"""Streaming sources of the raw post stream.

The canonical stream carries ``(seq, arrived_at, line)`` rows from any
streaming table source (files, a message bus); a plain text source such as a
socket yields lines stamped with their arrival time.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.schemas import POST_LINES


def stream_path(base_dir: str, name: str) -> str:
    """A path the file stream source accepts for table ``name`` under ``base_dir``.

    The stream source reads directories or globs, not single files; a glob
    matching the table's own name covers a one-file table and a directory of
    part files alike.
    """
    return os.path.join(base_dir, f"{name}.parque[t]")


def read_post_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The raw post stream as a streaming DataFrame ``(seq, arrived_at, line)``.

    For ``fmt`` ``socket`` or ``text`` each received line becomes ``line``,
    ``arrived_at`` is its receive time and ``seq`` is NULL.  For ``kafka``
    each record's value is the line, its broker timestamp the arrival time,
    and ``seq`` is the offset with the partition number in the top 16 bits,
    unique and increasing within a partition.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**opts).load()
        seq = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")
        return raw.select(seq.alias("seq"), F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("line"))
    if fmt in ("socket", "text"):
        if fmt == "socket":
            opts.setdefault("includeTimestamp", "true")
        reader = spark.readStream.format(fmt).options(**opts)
        raw = reader.load(path) if path else reader.load()
        ts = F.col("timestamp") if "timestamp" in raw.columns else F.current_timestamp()
        return raw.select(F.lit(None).cast("bigint").alias("seq"), ts.alias("arrived_at"), F.col("value").alias("line"))
    reader = spark.readStream.format(fmt).schema(POST_LINES).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path) if path else reader.load()
    return df.select("seq", "arrived_at", "line")


# No event comes after this instant: a clock set to it closes every window.  pandas can't hold much later ones.
END_OF_INPUT = datetime(2250, 1, 1, tzinfo=timezone.utc)


def set_clock(spark: SparkSession, path: str, at: datetime) -> None:
    """Add the instant ``at`` to the clock kept in folder ``path``.

    Windows of a stream close when later events arrive.  A clock read along
    with the stream closes them too when it is quiet or has ended.
    """
    spark.createDataFrame([(at,)], "at timestamp").coalesce(1).write.mode("append").parquet(path)


def with_clock(events: DataFrame, clock: str | None, time: str) -> DataFrame:
    """``events`` and the instants of a clock as rows that have only the column ``time``."""
    if clock is None:
        return events
    ticks = events.sparkSession.readStream.schema("at timestamp").parquet(clock)
    value = F.col("at") if dict(events.dtypes)[time] == "timestamp" else F.unix_micros("at")
    return events.unionByName(ticks.select(value.alias(time)), allowMissingColumns=True)
