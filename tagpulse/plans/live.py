"""The streaming jobs run over a whole stream, from its first event to its last.

Each job reads its tables as streams, in a new folder under the session's
checkpoint directory, and returns what the streams have written once the end of
the input has closed every window.
"""

from __future__ import annotations

import math
import os
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.schemas import SNAPSHOT
from tagpulse.operators.snapshots import snapshot_as_of
from tagpulse.sources.archive import stored_stream, stored_table
from tagpulse.sources.checkpoints import checkpoint_dir
from tagpulse.sources.stream import read_post_stream, stream_path
from tagpulse.sources.tables import load_profile
from tagpulse.streaming import jobs, live

# Rows may come this much out of order and still count; until then their windows stay open.
DISORDER = "1 day"
# Most rows of a delivered file: a larger archive comes in more files, not in larger ones.
FILE_ROWS = 25_000
STORE_AS_OF = datetime(2025, 6, 20, 16, tzinfo=timezone.utc)
ARCHIVED = (
    "id", "created_at", "text", "user", "lang", "truncated", "retweeted", "is_quote_status", "entities", "retweeted_status",
    "quoted_status", "extended_tweet", "date", "hour", "timestamp",
)

# Jobs of this module, by name.
JOBS = ("archive_round_trip", "live_ranking_store", "stored_trend_stream", "sample_reposts_stream", "engagement_upsert_replay")


def _new_run(spark: SparkSession, name: str) -> tuple[str, jobs.StreamSettings]:
    """An output folder and the settings of a run that starts from nothing."""
    run = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    return os.path.join(run, "out"), jobs.StreamSettings(os.path.join(run, "checkpoint"), watermark=DISORDER)


def archive_round_trip(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Store the post stream into the tweet, retweet and master archives and read all three back."""
    out, settings = _new_run(spark, "archives")
    lines = read_post_stream(spark, stream_path(base_dir, "post_lines"))
    bad = jobs.quarantine_stream(lines, os.path.join(out, "quarantine"), jobs.StreamSettings(os.path.join(settings.checkpoint, "quarantine")))
    jobs.archive_stream(lines, out, settings, fmt=fmt)
    bad.awaitTermination()
    names = ("stored_tweets", "stored_retweets", "stored_master")
    return reduce(DataFrame.unionByName, (stored_table(spark, out, n, fmt).select(F.lit(n).alias("archive"), *ARCHIVED) for n in names))


def live_ranking_store(spark: SparkSession, base_dir: str, as_of: datetime = STORE_AS_OF) -> DataFrame:
    """Run the whole application over the post stream and read its ranking store as of an instant."""
    out, settings = _new_run(spark, "live")
    live.replay(read_post_stream(spark, stream_path(base_dir, "post_lines")), base_dir, out, settings)
    return snapshot_as_of(live.published(spark, out), as_of)


def stored_trend_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored hashtag trend from streams of both archives.

    ``current`` marks the ranking that key ``hashtag`` of the store holds in the end.
    """
    out, settings = _new_run(spark, "stored-trend")
    tweets, retweets = (stored_stream(spark, stream_path(base_dir, name)) for name in ("stored_tweets", "stored_retweets"))
    profile = load_profile(spark, base_dir, "stored")
    live.run_to_end(spark, settings, lambda s: [jobs.stored_trend(tweets, retweets, profile, out, s)])
    ranking = live.read_output(spark, os.path.join(out, "ranking"), "window_end timestamp, rank int, tag string, n bigint")
    store = live.read_output(spark, os.path.join(out, "snapshots"), SNAPSHOT)
    # One row at most: the store's last write.
    last = store.where("key = 'hashtag'").agg(F.max("written_at").alias("last"))
    current = F.coalesce(F.col("window_end") == F.col("last"), F.lit(False))
    return ranking.join(F.broadcast(last), F.col("window_end") == F.col("last"), "left").select(*ranking.columns, current.alias("current"))


def sample_reposts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten retweet observations of every 10-second lookback, from a stream of the master archive."""
    out, settings = _new_run(spark, "repost-sample")
    master = stored_stream(spark, stream_path(base_dir, "stored_master"))
    rejected = jobs.quarantine_observations(
        master.where("retweeted"), os.path.join(out, "quarantine"), jobs.StreamSettings(os.path.join(settings.checkpoint, "quarantine"))
    )
    live.run_to_end(spark, settings, lambda s: [jobs.sample_reposts(master, os.path.join(out, "sample"), s)])
    rejected.awaitTermination()
    counters = "tweet_favorite_count bigint, tweet_quote_count bigint, tweet_retweeted_count bigint"
    schema = f"window_end timestamp, id bigint, tweet_id bigint, tweet_tweet_content string, {counters}, timestamp bigint"
    return live.read_output(spark, os.path.join(out, "sample"), schema)


def engagement_upsert_replay(spark: SparkSession, base_dir: str, batches: int = 3) -> DataFrame:
    """Merge the retweet archive in batches into a table of each original's latest engagement, twice over."""
    out, settings = _new_run(spark, "latest-engagement")
    # Files as an archive that grows has them, at least one for each batch.
    delivered = os.path.join(os.path.dirname(out), "deliveries")
    archive = stored_table(spark, base_dir, "stored_retweets")
    file_rows = min(FILE_ROWS, max(1, math.ceil(archive.count() / batches)))
    archive.write.option("maxRecordsPerFile", file_rows).parquet(delivered)
    files = math.ceil(len(spark.read.schema(archive.schema).parquet(delivered).inputFiles()) / batches)
    for turn in ("first", "replayed"):
        own = jobs.StreamSettings(os.path.join(settings.checkpoint, turn))
        jobs.engagement_upsert(stored_stream(spark, delivered, max_files=files), out, own).awaitTermination()
    return jobs.latest_engagement(spark, out).read()
