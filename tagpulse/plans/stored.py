"""Jobs over the stored archives: tag lists, the stored hashtag trend,
typed decoding, validation, quarantine, range scans, and archiving the live
stream in the stored layout.

The stored trend evaluates 30-second lookbacks every 20 seconds.  Instead of
re-scanning the table per tick, each stored row is assigned to the one or two
ticks whose closed lookback holds it, and all ticks are counted in one
aggregation.  ``clip`` reproduces a poller that reads only the current local
date-and-hour partition, so rows of the previous hour drop out of lookbacks
that cross the hour.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.tags import normalize_tags
from tagpulse.operators import snapshots, stored, trends
from tagpulse.operators.columns import explode_once
from tagpulse.sources.archive import ARCHIVE_ZONE, scan_range, stored_table
from tagpulse.sources.sinks import write_partitioned
from tagpulse.sources.tables import DECODED_RETWEETS, DECODED_TWEETS, load_profile, derived_table, post_lines

LOOKBACK_S = 30
EVERY_S = 20
MIN_COUNT = 3
STORED_TOP_K = 15
SNAPSHOT_TTL_S = 7 * 86400
TREND_AS_OF = datetime(2025, 6, 20, 15, 0, 20, tzinfo=timezone.utc)
LOOKBACK_AS_OF = datetime(2025, 6, 20, 15, 0, 10, tzinfo=timezone.utc)

# Jobs of this module, by name.
JOBS = (
    "stored_tag_lists",
    "normalized_tags_stored",
    "trending_tags_stored",
    "trending_tags_stored_full",
    "trending_tags_stored_at",
    "tag_usage_report",
    "stored_snapshot_rows",
    "decode_stored_posts",
    "master_flag_check",
    "quarantine_stored_rows",
    "lookback_scan",
    "archive_post_stream",
)


def decoded_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored posts with decoded tags, from the materialised table when the session asks for it."""
    table = derived_table(spark, base_dir, DECODED_TWEETS)
    return table if table is not None else stored.decode_tweet_tags(stored_table(spark, base_dir, "stored_tweets"))


def decoded_retweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored retweets with the original decoded, from the materialised table when the session asks for it."""
    table = derived_table(spark, base_dir, DECODED_RETWEETS)
    return table if table is not None else stored.decode_retweets(stored_table(spark, base_dir, "stored_retweets"))


def tag_lists(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    """``(source, id, timestamp, tags, *keep)`` for stored posts and retweeted originals."""
    tw = decoded_tweets(spark, base_dir).select(F.lit("tweet").alias("source"), "id", "timestamp", "tags", *keep)
    # Only the originals' tags are needed: without a decoded table, parse just those.
    decoded = derived_table(spark, base_dir, DECODED_RETWEETS)
    rt_source = decoded if decoded is not None else stored.decode_retweet_tags(stored_table(spark, base_dir, "stored_retweets"))
    rt = rt_source.select(F.lit("retweet").alias("source"), "id", "timestamp", "tags", *keep)
    return tw.unionByName(rt)


def materialize_stored(spark: SparkSession, base_dir: str) -> None:
    """Decode the tweet and retweet archives once into typed tables.

    Writes ``decoded_tweets`` and ``decoded_retweets`` under ``base_dir``,
    partitioned by ``date`` and ``hour``.  With ``spark.tagpulse.useDerivedTables``
    set to true, the stored trend and engagement jobs then read typed tag lists
    and counters instead of parsing the JSON strings again.  Tables that exist
    are left as they are, so repeating this changes nothing.
    """
    from tagpulse.sources.tables import table_path

    tweets = stored.decode_tweet_tags(stored_table(spark, base_dir, "stored_tweets"))
    retweets = stored.decode_retweets(stored_table(spark, base_dir, "stored_retweets"))
    for rows, name in ((tweets, DECODED_TWEETS), (retweets, DECODED_RETWEETS)):
        rows.write.mode("ignore").partitionBy("date", "hour").parquet(table_path(base_dir, name))


def stored_tag_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag lists of stored posts and of retweeted originals, with store time."""
    return tag_lists(spark, base_dir)


def stored_tag_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(source, id, timestamp, date, hour, tags)`` normalised with the stored profile."""
    prof = load_profile(spark, base_dir, "stored")
    return tag_lists(spark, base_dir, keep=("date", "hour")).withColumn("tags", normalize_tags(F.col("tags"), prof))


def normalized_tags_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored tag lists normalised with the stored profile, sorted by code point."""
    rows = stored_tag_rows(spark, base_dir)
    return rows.select("source", "id", "timestamp", F.array_sort("tags").alias("tags"))


def stored_tick_counts(spark: SparkSession, base_dir: str, *, clip: bool) -> DataFrame:
    """``(window_end, tag, n)``: stored rows per tick's lookback holding each tag."""
    rows = stored_tag_rows(spark, base_dir)
    ticked = trends.lookback_rows(rows, F.col("timestamp"), LOOKBACK_S, EVERY_S, clip_zone=ARCHIVE_ZONE if clip else None)
    return trends.count_tags(ticked.select("window_end", "tags"), ["window_end"])


def stored_trend(spark: SparkSession, base_dir: str, *, clip: bool) -> DataFrame:
    counts = stored_tick_counts(spark, base_dir, clip=clip)
    return trends.rank_tags(counts, ["window_end"], min_count=MIN_COUNT, k=STORED_TOP_K)


def trending_tags_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored trend per tick, each lookback clipped to the tick's local hour."""
    return stored_trend(spark, base_dir, clip=True)


def trending_tags_stored_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored trend per tick with full lookbacks across hour and date boundaries."""
    return stored_trend(spark, base_dir, clip=False)


def stored_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes of the fixed key ``hashtag``: one per tick with a non-empty ranking."""
    counts = stored_tick_counts(spark, base_dir, clip=True)
    return snapshots.tag_snapshot_rows(
        counts, key=F.lit("hashtag"), ttl_s=SNAPSHOT_TTL_S, min_count=MIN_COUNT, k=STORED_TOP_K, publish_empty=False
    )


def trending_tags_stored_at(spark: SparkSession, base_dir: str, as_of: datetime = TREND_AS_OF, *, clip: bool = True) -> DataFrame:
    """The stored trend of one tick, reading only the partitions its lookback touches."""
    prof = load_profile(spark, base_dir, "stored")
    rows = scan_range(tag_lists(spark, base_dir, keep=("date", "hour")), as_of, LOOKBACK_S, clip=clip)
    rows = rows.withColumn("tags", normalize_tags(F.col("tags"), prof))
    counts = trends.count_tags(rows.select(F.lit(as_of).cast("timestamp").alias("window_end"), "tags"), ["window_end"])
    return trends.rank_tags(counts, ["window_end"], min_count=MIN_COUNT, k=STORED_TOP_K)


def tag_usage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and accounts that used each stored tag, by hour, date and language, with totals."""
    prof = load_profile(spark, base_dir, "stored")
    tables = (stored_table(spark, base_dir, name) for name in ("stored_tweets", "stored_retweets"))
    lists = stored.stored_tag_lists(*tables, keep=("date", "hour", "lang", "user"))
    lists = lists.select("id", "user", "date", "hour", F.coalesce("lang", F.lit("und")).alias("lang"), normalize_tags(F.col("tags"), prof).alias("tags"))
    return trends.usage_report(explode_once(lists, F.col("tags"), "tag", keep=("id", "user", "date", "hour", "lang")))


def decoded_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed master rows including the ``date`` and ``hour`` partition columns."""
    return stored.decode_stored(stored_table(spark, base_dir, "stored_master"))


def decode_stored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per stored master row."""
    return decoded_master(spark, base_dir).drop("date", "hour")


def write_decoded_archive(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Append the decoded master rows as Parquet partitioned by ``date`` and ``hour``."""
    write_partitioned(decoded_master(spark, base_dir), out_path, ("date", "hour"))


def master_flag_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rows whose retweet flag disagrees with carrying a readable original."""
    return stored.master_flag_check(stored_table(spark, base_dir, "stored_master"))


def quarantine_stored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per unreadable JSON value in the three archives."""
    names = ("stored_tweets", "stored_retweets", "stored_master")
    return stored.quarantine_stored({n: stored_table(spark, base_dir, n) for n in names})


def lookback_scan(
    spark: SparkSession, base_dir: str, as_of: datetime = LOOKBACK_AS_OF, span_s: int = LOOKBACK_S, clip: bool = True
) -> DataFrame:
    """Stored retweets of one closed lookback ending at ``as_of``."""
    rows = scan_range(stored_table(spark, base_dir, "stored_retweets"), as_of, span_s, clip=clip)
    return rows.select("id", "timestamp", "date", "hour", "retweeted_status")


def archive_post_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master archive rows of the live stream, in the stored layout."""
    return stored.stream_as_stored(post_lines(spark, base_dir))


# Reference SQL (DuckDB) for the jobs above, used to test them.  A readable
# JSON value is a string that parses as one JSON object.
LOOKBACK_SCAN_SQL = """SELECT id, timestamp, date, hour, retweeted_status FROM stored_retweets
WHERE timestamp BETWEEN 1750431610000000 - 30000000 AND 1750431610000000
  AND date = strftime(make_timestamp(1750431610000000) + INTERVAL 9 HOUR, '%Y-%m-%d')
  AND hour = hour(make_timestamp(1750431610000000) + INTERVAL 9 HOUR)"""

MASTER_FLAG_CHECK_SQL = """SELECT id, timestamp, retweeted, has_original FROM (
  SELECT id, timestamp, retweeted,
    CASE WHEN retweeted_status <> '' AND json_valid(retweeted_status)
         THEN json_type(retweeted_status) = 'OBJECT' ELSE FALSE END AS has_original
  FROM stored_master
) WHERE retweeted <> has_original"""

QUARANTINE_STORED_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, id, timestamp, '{field}' AS field FROM {table}
WHERE {field} <> '' AND NOT (CASE WHEN json_valid({field}) THEN json_type({field}) = 'OBJECT' ELSE FALSE END)"""
    for table in ("stored_tweets", "stored_retweets", "stored_master")
    for field in ("entities", "retweeted_status", "quoted_status", "extended_entities", "extended_tweet")
)


def _json_tags_sql(col: str, path: str) -> str:
    """``path[].text`` of a JSON string column without NULL entries; NULL when unreadable or absent."""
    return f"""CASE WHEN {col} <> '' AND json_valid({col}) THEN
      CASE WHEN json_type({col}) = 'OBJECT' AND json_type({col}, '{path}') = 'ARRAY'
           THEN list_filter(json_extract_string({col}, '{path}[*].text'), lambda x: x IS NOT NULL) END END"""


def _json_int_sql(col: str, path: str) -> str:
    return f"""CASE WHEN {col} <> '' AND json_valid({col}) THEN
      CASE WHEN json_type({col}) = 'OBJECT' AND json_type({col}, '{path}') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract({col}, '{path}') AS BIGINT) END END"""


STORED_TAG_LISTS_SQL = f"""SELECT 'tweet' AS source, id, timestamp, {_json_tags_sql('entities', '$.hashtags')} AS tags FROM stored_tweets
UNION ALL
SELECT 'retweet' AS source, id, timestamp, {_json_tags_sql('retweeted_status', '$.entities.hashtags')} AS tags FROM stored_retweets"""

DECODE_STORED_POSTS_SQL = f"""SELECT id, timestamp, retweeted,
  try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AS created,
  {_json_tags_sql('entities', '$.hashtags')} AS tags,
  {_json_int_sql('retweeted_status', '$.id')} AS origin_id,
  {_json_int_sql('retweeted_status', '$.favorite_count')} AS origin_favorite_count,
  {_json_int_sql('retweeted_status', '$.quote_count')} AS origin_quote_count,
  {_json_int_sql('retweeted_status', '$.retweet_count')} AS origin_retweet_count,
  {_json_int_sql('quoted_status', '$.id')} AS quoted_id,
  CASE WHEN extended_tweet <> '' AND json_valid(extended_tweet) THEN
    CASE WHEN json_type(extended_tweet) = 'OBJECT' AND json_type(extended_tweet, '$.full_text') = 'VARCHAR'
         THEN json_extract_string(extended_tweet, '$.full_text') END END AS extended_text
FROM stored_master"""
