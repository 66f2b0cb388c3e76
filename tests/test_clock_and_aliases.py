"""Clock fields when daylight saving time ends, and long alias lists."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.tags import TagProfile, normalize_tags
from tagpulse.functions.time import local_date, local_hour, time_key


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_clock_fields_do_not_depend_on_the_session_zone(spark, session_zone):
    start = int(datetime(2025, 11, 2, 3, 30, tzinfo=UTC).timestamp())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        ts = F.timestamp_micros((F.col("id") * 1800 + start) * 1_000_000)
        rows = spark.range(12).select("id", time_key(ts, "yyyy/MM/dd/HH/mm"), local_date(ts, "Asia/Seoul"), local_hour(ts, "Asia/Seoul")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for i, key, date, hour in rows:
        at = datetime.fromtimestamp(start + 1800 * i, UTC)
        there = at.astimezone(ZoneInfo("Asia/Seoul"))
        assert (key, date, hour) == (at.strftime("%Y/%m/%d/%H/%M"), there.strftime("%Y-%m-%d"), there.hour)


def test_thousands_of_alias_rules(spark):
    rules = tuple((f"T{i}.", f"T{i + 1}.") for i in range(3000))
    df = spark.createDataFrame([(["t0.", "x"],)], "tags array<string>")
    assert df.select(normalize_tags(F.col("tags"), TagProfile("long", rules)).alias("t")).first().t == ["T3000.", "X"]
