"""Hashtag trend jobs over the live post stream.

All jobs share one shape: valid posts -> normalised tag list per post ->
window -> explode and count -> threshold -> top k per window.  The stream
profile upper-cases, applies ordered substring aliases, splits at ``-``,
de-duplicates per post and drops exact stopwords; the raw profile keeps tags
as typed.  Windows are epoch-aligned arrival-time windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.tags import normalize_tags
from tagpulse.operators import posts as P
from tagpulse.operators import sketches, snapshots, trends
from tagpulse.operators.columns import explode_once
from tagpulse.plans.posts import valid as valid_posts
from tagpulse.sources.tables import load_profile, load_track_terms, post_lines

TREND_WINDOW_S = 20
MIN_COUNT = 3
STREAM_TOP_K = 20
RAW_TOP_K = 10
BREAKOUT_PAST = 15
BREAKOUT_FACTOR = 2
SLIDING_SPAN_S = 30
SLIDING_EVERY_S = 20
STREAM_SNAPSHOT_TTL_S = 3600
RAW_SNAPSHOT_TTL_S = 300
SKETCH_COUNTERS = sketches.COUNTERS

# Jobs of this module, by name.
JOBS = (
    "normalized_tags_stream",
    "window_tag_counts",
    "trending_tags_stream",
    "publish_tag_snapshots",
    "trending_tags_raw",
    "raw_tag_snapshots",
    "trending_tags_stream_dedup",
    "trending_tags_tracked",
    "extended_tag_trends",
    "sliding_tag_counts_stream",
    "tag_counts_total",
    "top_tags_overall",
    "tag_chart_runs",
    "related_tags",
    "tag_breakouts",
    "approx_tag_counts",
    "approx_top_tags",
    "approx_top_tags_stream",
    "approx_distinct_posts_per_tag",
)


def stream_tag_rows(
    spark: SparkSession, base_dir: str, *, profile: str = "stream", source: str = "own", valid: DataFrame | None = None
) -> DataFrame:
    """``(seq, arrived_at, id, tags)``: each valid post's normalised tag list.

    ``source`` is ``own`` (``entities``) or ``extended`` (the long form's tags).
    """
    prof = load_profile(spark, base_dir, profile)
    fields = P.TAG_FIELDS if source == "own" else P.EXTENDED_TAG_FIELDS
    v = valid if valid is not None else valid_posts(spark, base_dir, fields)
    raw = P.own_tags(v) if source == "own" else P.extended_tags(v)
    return v.select("seq", "arrived_at", P.POST["id"].alias("id"), normalize_tags(raw, prof).alias("tags"))


def normalized_tags_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid post's normalised tags, sorted by code point."""
    rows = stream_tag_rows(spark, base_dir)
    return rows.select("seq", F.array_sort("tags").alias("tags"))


def window_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag counts per 20-second window, every tag seen at least three times."""
    counts = trends.tumbling_tag_counts(stream_tag_rows(spark, base_dir), TREND_WINDOW_S)
    return counts.where(F.col("n") >= MIN_COUNT)


def trending_tags_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 normalised tags per 20-second window (n >= 3, ties by tag)."""
    counts = trends.tumbling_tag_counts(stream_tag_rows(spark, base_dir), TREND_WINDOW_S)
    return trends.rank_tags(counts, ["window_end"], min_count=MIN_COUNT, k=STREAM_TOP_K)


def publish_tag_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot writes of the live trend: one expiring JSON ranking per window.

    Windows that had tags but no tag reaching the threshold publish ``[]``.
    """
    counts = trends.tumbling_tag_counts(stream_tag_rows(spark, base_dir), TREND_WINDOW_S)
    return snapshots.tag_snapshot_rows(
        counts, key=snapshots.second_key(F.col("window_end")), ttl_s=STREAM_SNAPSHOT_TTL_S,
        min_count=MIN_COUNT, k=STREAM_TOP_K, publish_empty=True,
    )


def trending_tags_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 tags as typed per 20-second window, counting every occurrence."""
    counts = trends.tumbling_tag_counts(stream_tag_rows(spark, base_dir, profile="raw"), TREND_WINDOW_S)
    return trends.rank_tags(counts, ["window_end"], min_count=MIN_COUNT, k=RAW_TOP_K)


def raw_tag_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot writes of the raw trend: day key, five-minute expiry, ``[]`` when empty."""
    counts = trends.tumbling_tag_counts(stream_tag_rows(spark, base_dir, profile="raw"), TREND_WINDOW_S)
    return snapshots.tag_snapshot_rows(
        counts, key=snapshots.day_key(F.col("window_end")), ttl_s=RAW_SNAPSHOT_TTL_S,
        min_count=MIN_COUNT, k=RAW_TOP_K, publish_empty=True,
    )


def trending_tags_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live trend counting each post only at its first delivery."""
    rows = stream_tag_rows(spark, base_dir)
    first = P.first_deliveries(rows.select("id", "seq", "arrived_at", "tags"))
    counts = trends.tumbling_tag_counts(first, TREND_WINDOW_S)
    return trends.rank_tags(counts, ["window_end"], min_count=MIN_COUNT, k=STREAM_TOP_K)


def trending_tags_tracked(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live trend among posts matching a tracked term."""
    terms = load_track_terms(spark, base_dir)
    tracked = P.track_posts(valid_posts(spark, base_dir, P.TRACK_FIELDS), terms)
    rows = stream_tag_rows(spark, base_dir, valid=tracked)
    counts = trends.tumbling_tag_counts(rows, TREND_WINDOW_S)
    return trends.rank_tags(counts, ["window_end"], min_count=MIN_COUNT, k=STREAM_TOP_K)


def extended_tag_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live trend over the tags of posts' long forms."""
    rows = stream_tag_rows(spark, base_dir, source="extended")
    counts = trends.tumbling_tag_counts(rows, TREND_WINDOW_S)
    return trends.rank_tags(counts, ["window_end"], min_count=MIN_COUNT, k=STREAM_TOP_K)


def sliding_tag_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag counts over closed 30-second lookbacks every 20 seconds (n >= 3)."""
    rows = trends.tag_rows_at_ticks(stream_tag_rows(spark, base_dir), "arrived_at", SLIDING_SPAN_S, SLIDING_EVERY_S)
    return trends.count_tags(rows, ["window_end"]).where(F.col("n") >= MIN_COUNT)


def tag_counts_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts carrying each normalised tag over the whole stream."""
    return trends.count_tags(stream_tag_rows(spark, base_dir), [])


def top_tags_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent normalised tags over the whole stream (n >= 3)."""
    counts = tag_counts_total(spark, base_dir).where(F.col("n") >= MIN_COUNT)
    top = counts.orderBy(F.desc("n"), F.asc("tag")).limit(STREAM_TOP_K)
    return trends.top_k(top, [], [F.desc("n"), F.asc("tag")], STREAM_TOP_K).select("rank", "tag", "n")


def tag_chart_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each tag entered the live top 20, how long it stayed and how high it rose."""
    return trends.chart_runs(trending_tags_stream(spark, base_dir), TREND_WINDOW_S)


def related_tags(spark: SparkSession, base_dir: str, min_posts: int = MIN_COUNT) -> DataFrame:
    """Tags that original posts use together, each post counted at its first delivery."""
    prof = load_profile(spark, base_dir, "stream")
    posts = valid_posts(spark, base_dir, P.TAG_FIELDS + ("retweeted_status.id",)).where(P.POST["retweeted_status"].isNull())
    rows = posts.select(P.POST["id"].alias("id"), "seq", normalize_tags(P.own_tags(posts), prof).alias("tags"))
    return trends.tag_pairs(P.first_deliveries(rows), min_posts)


def tag_breakouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags used at least twice as often in a window as in the five minutes before it."""
    counts = trends.tumbling_tag_counts(stream_tag_rows(spark, base_dir), TREND_WINDOW_S)
    first = post_lines(spark, base_dir).agg(F.min("arrived_at")).scalar()
    return trends.breakouts(counts, first, TREND_WINDOW_S, BREAKOUT_PAST, MIN_COUNT, BREAKOUT_FACTOR)


def _exploded_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return explode_once(stream_tag_rows(spark, base_dir), F.col("tags"), "tag", keep=("id",))


def approx_tag_counts(spark: SparkSession, base_dir: str, k: int = SKETCH_COUNTERS) -> DataFrame:
    """Bounded-memory estimates of posts per frequent tag, from a sketch with ``k`` counters."""
    found = sketches.frequent_items(sketches.sketch_items(_exploded_tags(spark, base_dir), "tag", k), k)
    return found.select(F.col("item").alias("tag"), "n_est")


def approx_top_tags(spark: SparkSession, base_dir: str, k: int = SKETCH_COUNTERS) -> DataFrame:
    """Approximate top 20 tags from the bounded summary, ranked by estimate then tag."""
    est = approx_tag_counts(spark, base_dir, k)
    top = est.orderBy(F.desc("n_est"), F.asc("tag")).limit(STREAM_TOP_K)
    return trends.top_k(top, [], [F.desc("n_est"), F.asc("tag")], STREAM_TOP_K).select("rank", "tag", "n_est")


def approx_top_tags_stream(spark: SparkSession, base_dir: str, counters: int = SKETCH_COUNTERS) -> DataFrame:
    """The running approximate top 20, computed by streaming the post lines.

    The stream's only state is a sketch with ``counters`` counters.  This runs the stream over the lines present now (in a fresh
    directory under the session's checkpoint directory) and returns the
    ranking after the last micro-batch.
    """
    import os
    import uuid

    from tagpulse.sources.checkpoints import checkpoint_dir
    from tagpulse.sources.stream import read_post_stream, stream_path
    from tagpulse.streaming import jobs

    run = os.path.join(checkpoint_dir(spark), f"approx-top-tags-{uuid.uuid4().hex}")
    lines = read_post_stream(spark, stream_path(base_dir, "post_lines"))
    query = jobs.approx_top_tags(
        lines, load_profile(spark, base_dir, "stream"), os.path.join(run, "out"),
        jobs.StreamSettings(os.path.join(run, "checkpoint")), counters=counters, k=STREAM_TOP_K,
    )
    query.awaitTermination()
    return jobs.read_latest_version(spark, os.path.join(run, "out", "top")).select("rank", "tag", "n_est")


def approx_distinct_posts_per_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct post ids per normalised tag."""
    return sketches.approx_distinct_per_key(_exploded_tags(spark, base_dir), "tag", "id")
