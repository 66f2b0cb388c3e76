"""Scans of stored archives by time range.

Archives are partitioned by the local ``date`` and ``hour`` of the store time.
A range scan adds equality or IN bounds on those columns, derived from the
time range, so partition pruning reads only the partitions the range touches;
on an unpartitioned file the same bounds become Parquet pushed filters.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone, tzinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.schemas import STORED_POST
from tagpulse.functions.time import MICROS_PER_SECOND
from tagpulse.sources.tables import table_path

# Local zone of the archive host's date and hour partitions.
ARCHIVE_ZONE = "+09:00"


def parse_zone(zone: str) -> tzinfo:
    """A fixed ``+HH:MM`` offset, ``UTC``, or an IANA zone name."""
    if zone.upper() in ("UTC", "Z"):
        return timezone.utc
    if zone[:1] in "+-" and ":" in zone:
        sign = 1 if zone[0] == "+" else -1
        hh, mm = zone[1:].split(":")
        return timezone(sign * timedelta(hours=int(hh), minutes=int(mm)))
    from zoneinfo import ZoneInfo

    return ZoneInfo(zone)


def to_epoch_micros(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def partitions_in_range(start: datetime, end: datetime, zone: str) -> list[tuple[str, int]]:
    """Local ``(date, hour)`` partitions touched by the closed range [start, end]."""
    tz = parse_zone(zone)
    cur = start.astimezone(tz).replace(minute=0, second=0, microsecond=0)
    last = end.astimezone(tz)
    out = []
    while cur <= last:
        out.append((cur.strftime("%Y-%m-%d"), cur.hour))
        cur = (cur + timedelta(hours=1)).astimezone(tz)
    return out


def scan_range(
    df: DataFrame,
    as_of: datetime,
    span_s: int,
    *,
    clip: bool = False,
    zone: str = ARCHIVE_ZONE,
    ts_col: str = "timestamp",
) -> DataFrame:
    """Rows stored in the closed lookback [as_of - span, as_of].

    ``ts_col`` holds epoch microseconds.  With ``clip`` the scan keeps only
    the partition of ``as_of``'s own local date and hour, as a poller that
    filters on the current date and hour does; otherwise every partition the
    range touches is read.
    """
    end = to_epoch_micros(as_of)
    start = end - span_s * MICROS_PER_SECOND
    start_dt = as_of - timedelta(seconds=span_s)
    if clip:
        parts = partitions_in_range(as_of, as_of, zone)
    else:
        parts = partitions_in_range(start_dt, as_of, zone)
    part_filter = None
    for d, h in parts:
        cond = (F.col("date") == d) & (F.col("hour") == h)
        part_filter = cond if part_filter is None else part_filter | cond
    return df.where(part_filter).where(F.col(ts_col).between(start, end))


def stored_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """One of ``stored_tweets``, ``stored_retweets``, ``stored_master``, in any file format.

    The fixed schema keeps ``date`` a string where it is a partition column.
    """
    return spark.read.format(fmt).options(**(options or {})).schema(STORED_POST).load(table_path(base_dir, name, fmt))


def stored_stream(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of stored posts from the files of an archive, at most ``max_files`` in a batch."""
    reader = spark.readStream.format(fmt).options(**(options or {})).schema(STORED_POST)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(path)


def read_partitioned_archive(spark: SparkSession, path: str) -> DataFrame:
    """A table written by this package: Parquet partitioned by ``date`` and ``hour``."""
    return spark.read.option("basePath", path).parquet(path)
