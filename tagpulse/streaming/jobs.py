"""Structured Streaming versions of the jobs.

Every job reads the raw stream (see ``tagpulse.sources.stream``), applies the
same operators as the batch jobs and writes with a checkpoint, so a restarted
query resumes where it stopped.  Conventions:

* Windowed results use event time (``arrived_at``) with a watermark and
  append mode: each window is emitted once, when the watermark closes it.
  Rows that arrive after their window has closed are dropped by Spark.
* Ranking (top k per window) runs in ``foreachBatch`` on the closed windows
  of the batch; ``row_number`` is not available on streaming DataFrames.
* ``foreachBatch`` sinks write each output under ``batch_id=<id>`` with
  overwrite, so a batch retried after a failure replaces its own rows.
* Rejected lines are written to a quarantine output instead of being dropped.
* State is bounded: de-duplication forgets ids after a horizon, and the
  approximate top-k keeps a fixed number of counters.
* A job that needs a second stateful step after a custom stateful one (count
  each post once, then window) runs as two streams joined by storage:
  :func:`dedupe_stream` writes first deliveries as a raw line stream that the
  trend job reads.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.functions.json import is_valid_post
from tagpulse.functions.lookup import is_one_of
from tagpulse.functions.tags import TagProfile, normalize_tags
from tagpulse.functions.time import SECOND_KEY, closed_lookback_window, instant, local_date, local_hour, lookback_ticks, time_key
from tagpulse.operators import engagement as E
from tagpulse.operators import posts as P
from tagpulse.operators import sketches, snapshots, stored, trends
from tagpulse.operators import text as TX
from tagpulse.operators.columns import explode_once
from tagpulse.sources.archive import stored_stream
from tagpulse.sources.keyed_table import KeyedTable
from tagpulse.sources.sinks import ranking_table_rows, write_batch
from tagpulse.sources.stream import with_clock
from tagpulse.sources.tables import table_path

BatchFn = Callable[[DataFrame, int], dict[str, DataFrame]]


@dataclass(frozen=True)
class StreamSettings:
    """Where a streaming job keeps its progress and how often it runs.

    ``trigger`` is ``"available_now"`` (process what is there, then stop) or a
    processing-time interval such as ``"20 seconds"``.  ``clock`` is a folder
    of instants (``sources.stream.set_clock``) that close windows like events
    do.  Rankings and snapshots are written in ``fmt`` with ``options``, which
    can be any Spark data source; see ``sources.sinks.write_batch``.
    """

    checkpoint: str
    trigger: str = "available_now"
    watermark: str = "10 seconds"
    clock: str | None = None
    fmt: str = "parquet"
    options: dict | None = None


def _start(df: DataFrame, settings: StreamSettings, *, mode: str = "append", batch_fn: BatchFn | None = None,
           out_dir: str | None = None, name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", settings.checkpoint)
    if name:
        w = w.queryName(name)
    if settings.trigger == "available_now":
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=settings.trigger)
    if batch_fn is not None:
        def run(batch: DataFrame, batch_id: int) -> None:
            # Several outputs are computed from one micro-batch: read it once.
            batch.persist()
            try:
                outputs = batch_fn(batch, batch_id)
                for sub, frame in outputs.items():
                    write_batch(frame, os.path.join(out_dir, sub), batch_id, settings.fmt, settings.options)
            finally:
                batch.unpersist()

        return w.foreachBatch(run).start()
    return w.format("parquet").option("path", out_dir).start()


def preview_stream(df: DataFrame, settings: StreamSettings, rows: int = 20) -> StreamingQuery:
    """Print each micro-batch's first rows to the console (a debugging sink)."""
    w = df.writeStream.format("console").option("numRows", rows).option("truncate", "false")
    w = w.option("checkpointLocation", settings.checkpoint).outputMode("append")
    return (w.trigger(availableNow=True) if settings.trigger == "available_now" else w.trigger(processingTime=settings.trigger)).start()


def quarantine_stream(lines: DataFrame, out_dir: str, settings: StreamSettings) -> StreamingQuery:
    """Write every rejected line, with its reason, to ``out_dir`` (exactly once)."""
    return _start(P.quarantine_lines(lines), settings, out_dir=out_dir)


def _timed(events: DataFrame, settings: StreamSettings, time: str = "arrived_at") -> DataFrame:
    """``events`` with their clock and watermark, set before any filter so that every event and tick moves time on."""
    return with_clock(events, settings.clock, time).withWatermark(time, settings.watermark)


def tag_counts_stream(lines: DataFrame, profile: TagProfile, window_s: int, settings: StreamSettings) -> DataFrame:
    """Streaming ``(window_end, tag, n)`` counts over closed arrival windows."""
    valid = P.valid_posts(_timed(lines, settings), P.TAG_FIELDS)
    rows = valid.select("seq", "arrived_at", normalize_tags(P.own_tags(valid), profile).alias("tags"))
    exploded = explode_once(rows, F.col("tags"), "tag", keep=("arrived_at",))
    return (
        exploded.groupBy(F.window("arrived_at", f"{window_s} seconds").alias("w"), "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.end").alias("window_end"), "tag", "n")
    )


def trending_tags(
    lines: DataFrame,
    profile: TagProfile,
    out_dir: str,
    settings: StreamSettings,
    *,
    window_s: int = 20,
    min_count: int = 3,
    k: int = 20,
    key_format: str = SECOND_KEY,
    ttl_s: int | None = 3600,
    publish_empty: bool = True,
) -> StreamingQuery:
    """The live hashtag trend: rank closed windows and publish expiring snapshots.

    Outputs under ``out_dir``: ``ranking`` (window_end, rank, tag, n),
    ``ranking_table`` (Words, total) and ``snapshots`` (key, payload,
    written_at, expires_at).  With ``publish_empty`` a window that had tags
    but none reaching ``min_count`` publishes ``[]``.  To count each post
    once, read the output of :func:`dedupe_stream` as ``lines``.
    """
    counts = tag_counts_stream(lines, profile, window_s, settings)

    def publish(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        ranked = trends.rank_tags(batch, ["window_end"], min_count=min_count, k=k)
        snaps = snapshots.tag_snapshot_rows(
            batch, key=time_key(F.col("window_end"), key_format), ttl_s=ttl_s, min_count=min_count, k=k, publish_empty=publish_empty
        )
        return {"ranking": ranked, "ranking_table": ranking_table_rows(ranked), "snapshots": snaps}

    return _start(counts, settings, batch_fn=publish, out_dir=out_dir)


def flatten_stream(lines: DataFrame, out_dir: str, settings: StreamSettings) -> StreamingQuery:
    """Flat post rows and quarantined lines of each micro-batch (``flat``, ``quarantine``)."""

    def split(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {
            "flat": P.flatten_posts(P.valid_posts(batch, P.FLAT_FIELDS)),
            "quarantine": P.quarantine_lines(batch),
        }

    return _start(lines, settings, batch_fn=split, out_dir=out_dir)


def batch_stats_stream(lines: DataFrame, out_dir: str, settings: StreamSettings, seconds: int = 10) -> StreamingQuery:
    """Lines, posts, rejected lines and retweets per closed arrival window."""
    flags = P.line_flags(lines).withWatermark("arrived_at", settings.watermark)
    stats = (
        flags.groupBy(F.window("arrived_at", f"{seconds} seconds").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("is_post")).alias("posts"),
            F.count_if(F.col("is_retweet")).alias("retweets"),
        )
        .select(F.col("w.end").alias("window_end"), "lines", "posts", (F.col("lines") - F.col("posts")).alias("rejected"), "retweets")
    )
    return _start(stats, settings, out_dir=out_dir)


def dedupe_stream(lines: DataFrame, out_dir: str, settings: StreamSettings, horizon: str = "15 minutes") -> StreamingQuery:
    """Write each post once, as raw lines ``(id, seq, arrived_at, line)``.

    A repeat that arrives up to ``horizon`` after the first delivery is
    dropped; of deliveries in one micro-batch any one stays.  The state is one
    id per post of the horizon.  The output is itself a raw post stream, so any
    job (for example :func:`trending_tags`) can read it to count each post once.
    """
    parsed = P.parse_lines(_timed(lines, replace(settings, watermark=horizon)), P.ID_FIELDS).where(is_valid_post(P.POST.col()))
    rows = parsed.select(P.POST["id"].alias("id"), "seq", "arrived_at", "line")
    return _start(rows.dropDuplicatesWithinWatermark(["id"]), settings, out_dir=out_dir)


def trending_posts(lines: DataFrame, out_dir: str, settings: StreamSettings, *, window_s: int = 20, k: int = 10) -> StreamingQuery:
    """Top originals per closed window by their latest observed engagement."""
    rt = P.POST["retweeted_status"]
    valid = P.valid_posts(lines, P.COUNTER_FIELDS)
    obs = valid.where(
        rt["id"].isNotNull() & rt["favorite_count"].isNotNull() & rt["quote_count"].isNotNull() & rt["retweet_count"].isNotNull()
    ).select("seq", "arrived_at", rt["id"].alias("tweet_id"), (rt["favorite_count"] + rt["quote_count"] + rt["retweet_count"]).alias("total"))
    latest = (
        obs.withWatermark("arrived_at", settings.watermark)
        .groupBy(F.window("arrived_at", f"{window_s} seconds").alias("w"), "tweet_id")
        .agg(F.max_by(F.col("total"), F.struct("arrived_at", "seq")).alias("total"))
        .select(F.col("w.end").alias("window_end"), "tweet_id", "total")
    )

    def rank(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"ranking": E.rank_posts(batch, ["window_end"], k).select("window_end", "rank", "tweet_id", "total")}

    return _start(latest, settings, batch_fn=rank, out_dir=out_dir)


def approx_top_tags(
    lines: DataFrame, profile: TagProfile, out_dir: str, settings: StreamSettings, *, counters: int = 10_000, k: int = 20
) -> StreamingQuery:
    """A running approximate top-k of tags; a sketch of fixed size is the stream's only state."""
    valid = P.valid_posts(lines, P.TAG_FIELDS)
    tags = explode_once(valid, normalize_tags(P.own_tags(valid), profile), "tag")

    def rank(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        found = sketches.frequent_items(batch, counters).orderBy(F.desc("n_est"), F.asc("item")).limit(k)
        ranked = trends.top_k(found, [], [F.desc("n_est"), F.asc("item")], k)
        return {"top": ranked.select("rank", F.col("item").alias("tag"), "n_est")}

    return _start(sketches.sketch_items(tags, "tag", counters), settings, mode="complete", batch_fn=rank, out_dir=out_dir)


def tf_idf_by_window(lines: DataFrame, out_dir: str, settings: StreamSettings, *, window_s: int = 10, num_buckets: int = 50) -> StreamingQuery:
    """Hashed TF-IDF weights of each post, fitted on its arrival window alone.

    Posts wait until their window has closed; then they are weighted once, by
    the counts of the whole window, however batches have split it.  A window's
    counts are one row.
    """
    docs = TX.documents(P.valid_posts(_timed(lines, settings), P.TEXT_FIELDS)).withColumn("w", F.window("arrived_at", f"{window_s} seconds"))
    rows = TX.hashed_counts(docs, num_buckets, keep=("w",), doc_rows=True)
    holding = [F.count_if(F.col("bucket") == i) for i in range(num_buckets)]
    # The row that stands for a whole document counts the documents, also those without tokens.
    counts = rows.groupBy(F.col("w").alias("counted")).agg(F.count_if(F.col("bucket") == TX.DOC_MARKER).alias("n"), F.array(*holding).alias("df"))
    weight = F.col("count") * F.log((F.col("n") + 1) / (F.get("df", F.col("bucket")) + 1))
    weighted = rows.where(F.col("bucket") != TX.DOC_MARKER).join(counts, F.col("w") == F.col("counted"))
    return _start(weighted.select(F.col("w.end").alias("window_end"), "seq", "bucket", weight.alias("weight")), settings, out_dir=out_dir)


def _archive(rows: DataFrame, root: str, name: str, settings: StreamSettings, fmt: str, options: dict | None) -> StreamingQuery:
    w = rows.writeStream.format(fmt).options(**(options or {})).partitionBy("date", "hour")
    w = w.option("path", table_path(root, name, fmt)).option("checkpointLocation", os.path.join(settings.checkpoint, name))
    return (w.trigger(availableNow=True) if settings.trigger == "available_now" else w.trigger(processingTime=settings.trigger)).start()


def archive_stream(
    lines: DataFrame, root: str, settings: StreamSettings, zone: str = "+09:00", fmt: str = "parquet", options: dict | None = None
) -> list[StreamingQuery]:
    """Store the live stream into master, tweet and retweet archives under ``root``.

    Lines are parsed once, into ``stored_master``; the other two archives are
    streams of it.  All are partitioned by local ``date`` and ``hour`` and can
    be written in any file format.  Spark keeps a log of each archive's files:
    a batch that is repeated after a failure stores nothing twice, and readers
    see only whole batches.  With ``"available_now"`` all three are complete
    when this returns.
    """
    spark = lines.sparkSession
    master = _archive(stored.stream_as_stored(lines, zone), root, "stored_master", settings, fmt, options)
    if settings.trigger == "available_now":
        master.awaitTermination()
    else:
        # The folder must be there before streams can watch it.
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, "stored_master", fmt))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    parts = []
    for name, kept in (("stored_tweets", ~F.col("retweeted")), ("stored_retweets", F.col("retweeted"))):
        rows = stored_stream(spark, table_path(root, "stored_master", fmt), fmt, options)
        parts.append(_archive(rows.where(kept), root, name, settings, fmt, options))
    if settings.trigger == "available_now":
        for query in parts:
            query.awaitTermination()
    return [master, *parts]


def latest_engagement(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The stored table of each original's latest observation."""
    schema = "tweet_id bigint, tweet_content string, favorite_count bigint, quote_count bigint, retweeted_count bigint, total bigint, timestamp bigint"
    return KeyedTable(spark, os.path.join(out_dir, "latest"), schema, "tweet_id", ("timestamp", "total", "tweet_content"))


def unreadable_engagement(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The stored rows whose original or counters can't be read, each once."""
    return KeyedTable(
        spark, os.path.join(out_dir, "quarantine"), "row_key string, id bigint, timestamp bigint, retweeted_status string", "row_key", ("timestamp",)
    )


def engagement_upsert(stored_retweets: DataFrame, out_dir: str, settings: StreamSettings) -> StreamingQuery:
    """Maintain the latest observation per original from a stream of stored retweets.

    Each batch is merged into :func:`latest_engagement`, its unreadable rows
    into :func:`unreadable_engagement`.  Both merges can be repeated, broken
    off or done in another order without changing the outcome, so a new stream
    may replay the archive into the same tables.
    """
    spark = stored_retweets.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        latest_engagement(spark, out_dir).merge(E.observations(batch, keep=("timestamp",)))
        row_key = F.sha2(F.to_json(F.struct("id", "timestamp", "retweeted_status")), 256)
        unreadable_engagement(spark, out_dir).merge(E.rejected_observations(batch).withColumn("row_key", row_key))
        return {}

    return _start(stored_retweets, settings, batch_fn=merge, out_dir=out_dir)


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest ``batch_id`` version of a versioned table."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


def _stored_events(rows: DataFrame, settings: StreamSettings) -> DataFrame:
    """Stored rows with their store time as ``event_time`` and its watermark."""
    timed = with_clock(rows, settings.clock, "timestamp").withColumn("event_time", instant(F.col("timestamp")))
    return timed.withWatermark("event_time", settings.watermark)


def _lookback_windows(rows: DataFrame, span_s: int, every_s: int, clip_zone: str | None) -> DataFrame:
    """Timed rows tagged with each closed lookback ``[T - span, T]`` (``w``) holding them.

    With ``clip_zone`` a row only counts for ticks in its own local date and
    hour partition.
    """
    w = closed_lookback_window(F.col("event_time"), span_s, every_s)
    windowed = rows.select(w.alias("w"), *[c for c in rows.columns if c != "event_time"])
    if clip_zone is not None:
        tick = F.col("w.start") + F.expr(f"INTERVAL {span_s} SECONDS")
        # With ``=``, Spark would drop the clock's rows, which have no date, before they move the watermark.
        own_hour = F.col("date").eqNullSafe(local_date(tick, clip_zone)) & F.col("hour").eqNullSafe(local_hour(tick, clip_zone))
        windowed = windowed.where(own_hour)
    return windowed


def stored_trend(
    tweets: DataFrame,
    retweets: DataFrame,
    profile: TagProfile,
    out_dir: str,
    settings: StreamSettings,
    *,
    clip: bool = True,
    span_s: int = 30,
    every_s: int = 20,
    min_count: int = 3,
    k: int = 15,
    ttl_s: int = 7 * 86400,
    zone: str = "+09:00",
) -> StreamingQuery:
    """The stored hashtag trend over streams of stored posts and retweets.

    Each closed lookback is ranked once; ticks with a kept tag publish the
    fixed key ``hashtag`` (the latest tick wins on read), ticks without one
    publish nothing.  Outputs: ``ranking`` and ``snapshots``.  Stored rows can
    be written minutes after their store time, so give ``settings`` a
    watermark at least that long (for example ``"10 minutes"``); rows later
    than the watermark are dropped by Spark.
    """
    lists = _stored_events(stored.stored_tag_lists(tweets, retweets, keep=("date", "hour")), settings)
    lists = lists.withColumn("tags", normalize_tags(F.col("tags"), profile))
    windowed = _lookback_windows(lists, span_s, every_s, zone if clip else None)
    counts = (
        explode_once(windowed, F.col("tags"), "tag", keep=("w",))
        .groupBy("w", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .select((F.col("w.start") + F.expr(f"INTERVAL {span_s} SECONDS")).alias("window_end"), "tag", "n")
    )

    def publish(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        ranked = trends.rank_tags(batch, ["window_end"], min_count=min_count, k=k)
        snaps = snapshots.tag_snapshot_rows(batch, key=F.lit("hashtag"), ttl_s=ttl_s, min_count=min_count, k=k, publish_empty=False)
        return {"ranking": ranked, "snapshots": snaps}

    return _start(counts, settings, batch_fn=publish, out_dir=out_dir)


def engagement_ranking(
    retweets: DataFrame,
    out_dir: str,
    settings: StreamSettings,
    *,
    clip: bool = True,
    span_s: int = 30,
    every_s: int = 20,
    k: int = 10,
    ttl_s: int = 7 * 86400,
    zone: str = "+09:00",
) -> StreamingQuery:
    """Rank retweeted originals per closed lookback of a stream of stored retweets.

    Per tick, the latest observation of each original is kept (a streaming
    ``max_by``), the top ``k`` are ranked, and the ranking is published under
    ``tweetRank`` and the tick's minute key from one computation.  Outputs:
    ``ranking`` and ``snapshots``; rejected rows come from
    :func:`quarantine_observations`.  As for :func:`stored_trend`, the
    watermark should cover how late stored rows can arrive.
    """
    obs = E.observations(_stored_events(retweets, settings), keep=("timestamp", "date", "hour", "event_time"))
    windowed = _lookback_windows(obs, span_s, every_s, zone if clip else None)
    carried = ["tweet_content", "favorite_count", "quote_count", "retweeted_count", "total", "timestamp"]
    latest = (
        windowed.groupBy("w", "tweet_id")
        .agg(F.max_by(F.struct(*carried), F.struct("timestamp", "total", "tweet_content")).alias("_best"))
        .select((F.col("w.start") + F.expr(f"INTERVAL {span_s} SECONDS")).alias("window_end"), "tweet_id", "_best.*")
    )

    def publish(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        ranked = E.rank_posts(batch, ["window_end"], k)
        snaps = snapshots.post_snapshot_rows(
            ranked, keys=[F.lit("tweetRank"), snapshots.minute_key(F.col("window_end"))], ttl_s=ttl_s
        )
        return {"ranking": ranked, "snapshots": snaps}

    return _start(latest, settings, batch_fn=publish, out_dir=out_dir)


def quarantine_observations(retweets: DataFrame, out_dir: str, settings: StreamSettings) -> StreamingQuery:
    """Write stored retweets whose original or counters cannot be read (exactly once)."""
    return _start(E.rejected_observations(retweets), settings, out_dir=out_dir)


def trending_terms(lines: DataFrame, stopwords, out_dir: str, settings: StreamSettings, *, window_s: int = 10, k: int = 10) -> StreamingQuery:
    """Top terms per closed arrival window by the number of posts containing them."""
    from tagpulse.functions import text as tx

    docs = TX.documents(P.valid_posts(lines, P.TEXT_FIELDS)).withWatermark("arrived_at", settings.watermark)
    t = tx.terms(F.col("text"))
    if stopwords:
        t = F.filter(t, lambda x: ~is_one_of(x, stopwords))
    per_post = explode_once(docs, F.array_distinct(t), "term", keep=("arrived_at",))
    counts = (
        per_post.groupBy(F.window("arrived_at", f"{window_s} seconds").alias("w"), "term")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.end").alias("window_end"), "term", "n")
    )

    def rank(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        ranked = trends.top_k(batch, ["window_end"], [F.desc("n"), F.asc("term")], k)
        return {"ranking": ranked.select("window_end", "rank", "term", "n")}

    return _start(counts, settings, batch_fn=rank, out_dir=out_dir)


def window_keywords(lines: DataFrame, stopwords, out_dir: str, settings: StreamSettings, *, window_s: int = 10, k: int = 10) -> StreamingQuery:
    """The words that say most about each closed arrival window, weighed once, however batches have split it."""
    docs = TX.documents(P.valid_posts(_timed(lines, settings), P.TEXT_FIELDS))
    return _start(TX.keyword_counts(docs, stopwords, window_s), settings, batch_fn=lambda batch, _: {"ranking": TX.ranked_keywords(batch, k)}, out_dir=out_dir)


ORDER_OF_SAMPLE = ["timestamp", "id", "tweet_tweet_content"]


def _first_of_ticks(size: int):
    """Keep only the ``size`` first candidates of each tick that a task reads, so little is sent on."""

    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for chunk in chunks:
            kept = chunk if kept is None else pd.concat([kept, chunk], ignore_index=True)
            kept = kept.sort_values(ORDER_OF_SAMPLE).groupby("tick_ms", sort=False).head(size)
        if kept is not None:
            yield kept

    return run


def _merged_sample(size: int, span_ms: int):
    """Group-state function per tick: merge what tasks and batches have kept, emit it once the tick is closed."""

    def run(key, chunks, state):
        if state.hasTimedOut:
            rows = pd.DataFrame(json.loads(state.get[0]))
            state.remove()
            yield rows
            return
        kept = [pd.DataFrame(json.loads(state.get[0]))] if state.exists else []
        kept = pd.concat([*kept, *(chunk.drop(columns=["window_end"]) for chunk in chunks)], ignore_index=True)
        kept = kept[kept["tick_ms"] != CLOCK_TICK].sort_values(ORDER_OF_SAMPLE).head(size)
        if len(kept):
            state.update((kept.to_json(orient="records"),))
            state.setTimeoutTimestamp(int(kept["tick_ms"].iloc[0]) + span_ms)

    return run


CLOCK_TICK = -(1 << 62)  # stands in rows that only move the clock


def sample_reposts(master: DataFrame, out_dir: str, settings: StreamSettings, *, span_s: int = 10, size: int = 10) -> StreamingQuery:
    """Up to ``size`` retweet observations per closed ``span_s`` lookback, first by (timestamp, id, content).

    Rows of a stream of stored master rows flagged as retweets, with a
    readable original, are assigned to the ticks whose lookback [T - span, T]
    holds them.  Each task sends on at most ``size`` candidates per tick, and no
    more are kept as state, whatever the number of rows.  The tick is written
    when the watermark closes it (choose a watermark that covers late stored
    rows).  Unreadable flagged rows are left to :func:`quarantine_observations`.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    obs = E.observations(master.where(F.col("retweeted")), keep=("id", "timestamp"))
    ticked = explode_once(obs, lookback_ticks(F.col("timestamp"), span_s, span_s), "tick", keep=obs.columns)
    rows = ticked.select(
        F.floor(F.col("tick") / 1000).alias("tick_ms"),
        "id",
        "tweet_id",
        F.col("tweet_content").alias("tweet_tweet_content"),
        F.col("favorite_count").alias("tweet_favorite_count"),
        F.col("quote_count").alias("tweet_quote_count"),
        F.col("retweeted_count").alias("tweet_retweeted_count"),
        "timestamp",
    )
    # Ticks travel as epoch milliseconds and become timestamps in Spark, independent of time zones.
    first = rows.mapInPandas(_first_of_ticks(size), rows.schema).withColumn("window_end", F.timestamp_millis("tick_ms"))
    # Missing numbers would turn 64-bit ids into floating point.
    timed = with_clock(first, settings.clock, "window_end").fillna({"tick_ms": CLOCK_TICK, "tweet_tweet_content": ""}).fillna(0)
    sampled = timed.withWatermark("window_end", settings.watermark).groupBy("window_end").applyInPandasWithState(
        _merged_sample(size, span_s * 1000), rows.schema, "rows string", "append", GroupStateTimeout.EventTimeTimeout
    )
    sampled = sampled.select(F.timestamp_millis("tick_ms").alias("window_end"), *[c for c in rows.columns if c != "tick_ms"])
    return _start(sampled, settings, out_dir=out_dir)
