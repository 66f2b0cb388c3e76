"""Engagement jobs: rank retweeted originals by their latest counters.

Each stored retweet is an observation of its original's favourites, quotes
and retweets.  Per tick (every 20 seconds, 30-second closed lookback) the
latest observation of each original is kept and the originals are ranked by
total engagement.  Rows are assigned to the ticks that cover them, so all
ticks are ranked in one pass over the table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import engagement as E
from tagpulse.operators import posts as P
from tagpulse.operators import snapshots, trends
from tagpulse.sources.archive import ARCHIVE_ZONE, stored_table
from tagpulse.plans.posts import VALID_LINES_SQL, valid
from tagpulse.plans.stored import decoded_retweets

LOOKBACK_S = 30
EVERY_S = 20
TOP_K = 10
SNAPSHOT_TTL_S = 7 * 86400
SAMPLE_SPAN_S = 10
SAMPLE_SIZE = 10
STREAM_WINDOW_S = 20
FORECAST_AS_OF = datetime(2025, 6, 20, 15, tzinfo=timezone.utc)

# Jobs of this module, by name.
JOBS = (
    "engagement_observations",
    "trending_posts",
    "trending_posts_full",
    "post_snapshot_rows",
    "engagement_latest_upsert",
    "engagement_history",
    "engagement_forecast",
    "observation_rejects",
    "sample_reposts",
    "sample_rejects",
    "trending_posts_stream",
)


def observations(spark: SparkSession, base_dir: str, keep=("id", "timestamp")) -> DataFrame:
    """Readable observations of the retweet archive (decoded once when materialised)."""
    d = decoded_retweets(spark, base_dir)
    readable = d.where(
        F.col("tweet_id").isNotNull() & F.col("favorite_count").isNotNull() & F.col("quote_count").isNotNull()
        & F.col("retweet_count").isNotNull()
    )
    return readable.select(
        *[c for c in keep if c != "timestamp"],
        "tweet_id",
        "tweet_content",
        "favorite_count",
        "quote_count",
        F.col("retweet_count").alias("retweeted_count"),
        (F.col("favorite_count") + F.col("quote_count") + F.col("retweet_count")).alias("total"),
        *(["timestamp"] if "timestamp" in keep else []),
    )


def engagement_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed observation per readable stored retweet."""
    return observations(spark, base_dir)


def ranked_posts(spark: SparkSession, base_dir: str, *, clip: bool) -> DataFrame:
    obs = observations(spark, base_dir, keep=("timestamp", "date", "hour"))
    ticked = trends.lookback_rows(obs, F.col("timestamp"), LOOKBACK_S, EVERY_S, clip_zone=ARCHIVE_ZONE if clip else None)
    latest = E.latest_observation(ticked.drop("date", "hour"), ["window_end", "tweet_id"])
    return E.rank_posts(latest, ["window_end"], TOP_K)


def trending_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 originals per tick, lookbacks clipped to the tick's local hour."""
    return ranked_posts(spark, base_dir, clip=True).select(
        "window_end", "rank", "tweet_id", "total", "favorite_count", "quote_count", "retweeted_count", "timestamp", "tweet_content"
    )


def trending_posts_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 originals per tick with full, unclipped lookbacks."""
    return ranked_posts(spark, base_dir, clip=False).select("window_end", "rank", "tweet_id", "total", "timestamp", "tweet_content")


def post_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes of the engagement ranking: key ``tweetRank`` and the tick's minute key."""
    ranked = ranked_posts(spark, base_dir, clip=True)
    return snapshots.post_snapshot_rows(
        ranked, keys=[F.lit("tweetRank"), snapshots.minute_key(F.col("window_end"))], ttl_s=SNAPSHOT_TTL_S
    )


def engagement_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest observation of every original over the whole retweet archive."""
    obs = observations(spark, base_dir, keep=("timestamp",))
    return E.latest_observation(obs, ["tweet_id"]).select(*E.OBSERVATION_COLUMNS)


def engagement_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every retweeted original's engagement minute by minute, with its gains."""
    return E.engagement_history(observations(spark, base_dir, keep=("timestamp",)))


def engagement_forecast(spark: SparkSession, base_dir: str, as_of: datetime = FORECAST_AS_OF) -> DataFrame:
    """Every retweeted original's expected engagement in each of the ten minutes after ``as_of``."""
    return E.forecast_engagement(observations(spark, base_dir, keep=("timestamp",)), as_of)


def observation_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored retweets whose original or counters cannot be read."""
    return E.rejected_observations(stored_table(spark, base_dir, "stored_retweets"))


def sample_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rows flagged as retweets whose original or counters cannot be read."""
    return E.rejected_observations(stored_table(spark, base_dir, "stored_master").where(F.col("retweeted")))


def sample_reposts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten retweet observations per closed 10-second lookback."""
    flagged = stored_table(spark, base_dir, "stored_master").where(F.col("retweeted"))
    obs = E.observations(flagged, keep=("id", "timestamp"))
    ticked = trends.lookback_rows(obs, F.col("timestamp"), SAMPLE_SPAN_S, SAMPLE_SPAN_S)
    first = trends.top_k(ticked, ["window_end"], [F.asc("timestamp"), F.asc("id"), F.asc("tweet_content")], SAMPLE_SIZE)
    return first.select(
        "window_end",
        "id",
        "tweet_id",
        F.col("tweet_content").alias("tweet_tweet_content"),
        F.col("favorite_count").alias("tweet_favorite_count"),
        F.col("quote_count").alias("tweet_quote_count"),
        F.col("retweeted_count").alias("tweet_retweeted_count"),
        "timestamp",
    )


def stream_observations(valid: DataFrame) -> DataFrame:
    """Observations carried by the live stream's retweets."""
    rt = P.POST["retweeted_status"]
    return valid.where(
        rt["id"].isNotNull() & rt["favorite_count"].isNotNull() & rt["quote_count"].isNotNull() & rt["retweet_count"].isNotNull()
    ).select(
        "seq",
        "arrived_at",
        rt["id"].alias("tweet_id"),
        (rt["favorite_count"] + rt["quote_count"] + rt["retweet_count"]).alias("total"),
    )


def trending_posts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 originals per 20-second arrival window by their latest total."""
    obs = stream_observations(valid(spark, base_dir, P.COUNTER_FIELDS))
    windowed = obs.withColumn("window_end", F.window("arrived_at", f"{STREAM_WINDOW_S} seconds").end)
    latest = E.latest_observation(
        windowed.select("window_end", "tweet_id", "arrived_at", "seq", "total"), ["window_end", "tweet_id"], order=("arrived_at", "seq")
    )
    return E.rank_posts(latest, ["window_end"], TOP_K).select("window_end", "rank", "tweet_id", "total")


# Reference SQL (DuckDB) for the jobs above, used to test them.  An
# observation is a stored row whose original is a JSON object with integer
# id and counters; ticks are multiples of the tick period whose closed
# lookback holds the row.
def _observations_sql(table: str, where: str = "TRUE") -> str:
    counters = ("id", "favorite_count", "quote_count", "retweet_count")
    typed = " AND ".join(
        f"json_type(retweeted_status, '$.{c}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract(retweeted_status, '$.{c}') AS BIGINT) IS NOT NULL"
        for c in counters
    )
    return f"""observations AS (
  SELECT id, TRY_CAST(json_extract(retweeted_status, '$.id') AS BIGINT) AS tweet_id,
         retweeted_status AS tweet_content,
         TRY_CAST(json_extract(retweeted_status, '$.favorite_count') AS BIGINT) AS favorite_count,
         TRY_CAST(json_extract(retweeted_status, '$.quote_count') AS BIGINT) AS quote_count,
         TRY_CAST(json_extract(retweeted_status, '$.retweet_count') AS BIGINT) AS retweeted_count,
         TRY_CAST(json_extract(retweeted_status, '$.favorite_count') AS BIGINT)
           + TRY_CAST(json_extract(retweeted_status, '$.quote_count') AS BIGINT)
           + TRY_CAST(json_extract(retweeted_status, '$.retweet_count') AS BIGINT) AS total,
         timestamp, date, hour
  FROM {table}
  WHERE ({where}) AND CASE WHEN json_valid(retweeted_status) THEN
                             CASE WHEN json_type(retweeted_status) = 'OBJECT' THEN {typed} ELSE FALSE END
                           ELSE FALSE END
)"""


def _ticks_sql(span_us: int, every_us: int) -> str:
    first = f"timestamp + (({every_us} - timestamp % {every_us}) % {every_us})"
    last = f"timestamp + {span_us} - ((timestamp + {span_us}) % {every_us})"
    return f"unnest(range({first}, {last} + 1, {every_us}))"


ENGAGEMENT_OBSERVATIONS_SQL = f"""WITH {_observations_sql('stored_retweets')}
SELECT id, tweet_id, tweet_content, favorite_count, quote_count, retweeted_count, total, timestamp FROM observations"""

LATEST_ENGAGEMENT_SQL = f"""WITH {_observations_sql('stored_retweets')},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY timestamp DESC, total DESC, tweet_content DESC) AS newest
  FROM observations
)
SELECT tweet_id, tweet_content, favorite_count, quote_count, retweeted_count, total, timestamp FROM ordered WHERE newest = 1"""


def _ranked_posts_sql(clip: bool) -> str:
    local = "make_timestamp(tick) + INTERVAL 9 HOUR"
    clip_sql = f"WHERE date = strftime({local}, '%Y-%m-%d') AND hour = hour({local})" if clip else ""
    return f"""WITH {_observations_sql('stored_retweets')},
ticked AS (SELECT * FROM (SELECT *, {_ticks_sql(30_000_000, 20_000_000)} AS tick FROM observations) {clip_sql}),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY tick, tweet_id ORDER BY timestamp DESC, total DESC, tweet_content DESC) AS newest
  FROM ticked
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tick ORDER BY total DESC, tweet_id ASC) AS rank FROM latest WHERE newest = 1
)"""


TRENDING_POSTS_SQL = f"""{_ranked_posts_sql(True)}
SELECT to_timestamp(tick // 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, tweet_id, total,
       favorite_count, quote_count, retweeted_count, timestamp, tweet_content
FROM ranked WHERE rank <= 10"""

TRENDING_POSTS_FULL_SQL = f"""{_ranked_posts_sql(False)}
SELECT to_timestamp(tick // 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, tweet_id, total, timestamp, tweet_content
FROM ranked WHERE rank <= 10"""

SAMPLE_REPOSTS_SQL = f"""WITH {_observations_sql('stored_master', 'retweeted')},
ticked AS (SELECT *, {_ticks_sql(10_000_000, 10_000_000)} AS tick FROM observations),
ordered AS (SELECT *, row_number() OVER (PARTITION BY tick ORDER BY timestamp, id, tweet_content) AS pos FROM ticked)
SELECT to_timestamp(tick // 1000000) AS window_end, id, tweet_id, tweet_content AS tweet_tweet_content,
       favorite_count AS tweet_favorite_count, quote_count AS tweet_quote_count,
       retweeted_count AS tweet_retweeted_count, timestamp
FROM ordered WHERE pos <= 10"""


def _stream_counter_sql(name: str) -> str:
    return f"json_type(line, '$.retweeted_status.{name}') IN ('BIGINT', 'UBIGINT')"


TRENDING_POSTS_STREAM_SQL = f"""WITH {VALID_LINES_SQL},
observations AS (
  SELECT seq, arrived_at, TRY_CAST(json_extract(line, '$.retweeted_status.id') AS BIGINT) AS tweet_id,
    TRY_CAST(json_extract(line, '$.retweeted_status.favorite_count') AS BIGINT)
      + TRY_CAST(json_extract(line, '$.retweeted_status.quote_count') AS BIGINT)
      + TRY_CAST(json_extract(line, '$.retweeted_status.retweet_count') AS BIGINT) AS total
  FROM valid_lines
  WHERE json_type(line, '$.retweeted_status') = 'OBJECT'
    AND {' AND '.join(_stream_counter_sql(c) for c in ("id", "favorite_count", "quote_count", "retweet_count"))}
),
windowed AS (SELECT *, (epoch_us(arrived_at) // 20000000 + 1) * 20 AS window_end_s FROM observations),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_s, tweet_id ORDER BY arrived_at DESC, seq DESC) AS newest FROM windowed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_s ORDER BY total DESC, tweet_id ASC) AS rank FROM latest WHERE newest = 1
)
SELECT to_timestamp(window_end_s) AS window_end, CAST(rank AS INTEGER) AS rank, tweet_id, total FROM ranked WHERE rank <= 10"""
