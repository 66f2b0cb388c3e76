"""Trend operators: count tags per window and rank them.

Counting explodes each row's (already normalised) tag list and groups by
window and tag.  The aggregation is two-phase, so a hot tag or a hot window
is pre-aggregated on the map side and never gathers its raw rows in one task.
Ranking keeps the top k per window with ``row_number``; Spark plans this as a
partial ``WindowGroupLimit`` before the shuffle, so each window ships at most
k rows per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.time import instant, lookback_ticks, micros, tumbling_end
from tagpulse.operators.columns import bind, explode_once


def count_tags(rows: DataFrame, keys: Sequence[str], tags_col: str = "tags", tag_name: str = "tag") -> DataFrame:
    """``keys + (tag, n)``: n is the number of tag entries over the group's rows.

    With per-row distinct tags, n counts rows holding the tag; with repeats,
    it counts every occurrence.
    """
    return (
        explode_once(rows, F.col(tags_col), tag_name, keep=keys)
        .groupBy(*keys, tag_name)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_tags(counts: DataFrame, group_cols: Sequence[str], *, min_count: int, k: int, tag_col: str = "tag") -> DataFrame:
    """Tags with ``n >= min_count``, ranked by n descending then tag ascending."""
    kept = counts.where(F.col("n") >= min_count)
    ranked = top_k(kept, group_cols, [F.desc("n"), F.asc(tag_col)], k)
    return ranked.select(*group_cols, "rank", tag_col, "n")


def tumbling_tag_counts(rows: DataFrame, seconds: int, ts_col: str = "arrived_at") -> DataFrame:
    """``(window_end, tag, n)`` over epoch-aligned tumbling windows."""
    windowed = rows.select(tumbling_end(F.col(ts_col), seconds).alias("window_end"), "tags")
    return count_tags(windowed, ["window_end"])


def lookback_rows(
    rows: DataFrame,
    micros_col: Column,
    span_s: int,
    every_s: int,
    *,
    clip_zone: str | None = None,
) -> DataFrame:
    """Assign rows to every tick whose closed lookback [T - span, T] holds them.

    Each row is copied to at most ``span // every + 1`` ticks (``window_end``).
    With ``clip_zone``, a row only counts for ticks in its own local date and
    hour (columns ``date`` and ``hour``), as a poller reading the current
    hour's partition sees it.
    """
    from tagpulse.functions.time import local_date, local_hour

    ticked = (
        rows.select("*", F.explode(lookback_ticks(micros_col, span_s, every_s)).alias("_tick"))
        .withColumn("window_end", instant(F.col("_tick")))
        .drop("_tick")
    )
    if clip_zone is not None:
        ticked = ticked.where(
            (F.col("date") == local_date(F.col("window_end"), clip_zone))
            & (F.col("hour") == local_hour(F.col("window_end"), clip_zone))
        )
    return ticked


def tag_rows_at_ticks(rows: DataFrame, ts_col: str, span_s: int, every_s: int) -> DataFrame:
    """Tag lists of the stream at ticks of a closed sliding lookback."""
    ticked = rows.select(F.explode(lookback_ticks(micros(F.col(ts_col)), span_s, every_s)).alias("t"), "tags")
    return ticked.select(instant(F.col("t")).alias("window_end"), "tags")


def tag_pairs(rows: DataFrame, min_posts: int) -> DataFrame:
    """Pairs of tags that at least ``min_posts`` rows hold together, and how alike their rows are.

    ``rows`` has ``tags``, a distinct list per row.  Pairs are made within each
    row and counted like single tags, so a tag in a third of all rows costs no
    more than its share.  ``similarity`` is the share of the rows with either
    tag that have both.
    """
    listed = bind(rows.select(F.array_sort("tags").alias("sorted")), "tags", F.col("sorted")).select("tags")
    counts = count_tags(listed, [])
    later = lambda tag, at: F.transform(F.slice("tags", at + 2, F.size("tags")), lambda other: F.struct(tag.alias("tag_a"), other.alias("tag_b")))
    pairs = explode_once(listed, F.flatten(F.transform("tags", later)), "pair")
    together = pairs.groupBy("pair.tag_a", "pair.tag_b").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_posts)
    for side in ("a", "b"):
        together = together.join(counts.select(F.col("tag").alias(f"tag_{side}"), F.col("n").alias(f"posts_{side}")), f"tag_{side}")
    either = F.col("posts_a") + F.col("posts_b") - F.col("together")
    return together.select("tag_a", "tag_b", "together", "posts_a", "posts_b", (F.col("together") / either).alias("similarity"))


def chart_runs(ranking: DataFrame, seconds: int) -> DataFrame:
    """Each unbroken run of windows in which a tag is ranked.

    ``ranking`` has ``window_end``, ``rank``, ``tag`` and ``n`` of windows that
    follow each other every ``seconds``.  Within a run, a window's number minus
    its place in the tag's own series stays the same.
    """
    number = F.unix_seconds("window_end") / seconds
    own = Window.partitionBy("tag").orderBy("window_end")
    numbered = ranking.withColumn("_run", number.cast("bigint") - F.row_number().over(own))
    return (
        numbered.groupBy("tag", "_run")
        .agg(
            F.min("window_end").alias("entered"),
            F.max("window_end").alias("last_seen"),
            F.count(F.lit(1)).alias("windows"),
            F.min(F.struct("rank", "window_end")).alias("_best"),
            F.sum("n").alias("total_n"),
        )
        .select("tag", "entered", "last_seen", "windows", F.col("_best.rank").alias("best_rank"), F.col("_best.window_end").alias("best_at"), "total_n")
    )


def usage_report(uses: DataFrame) -> DataFrame:
    """Different posts and accounts per tag, by hour, date and all time, each by language and in total.

    ``uses`` has ``id``, ``user``, ``date``, ``hour``, ``lang`` and ``tag``.
    Repeated uses are dropped first, in each task before they are sent on.
    """
    periods = ([F.col("date"), F.col("hour")], [F.col("date")], [])
    sets = [[*period, *lang, F.col("tag")] for period in periods for lang in ([F.col("lang")], [])]
    counts = (F.count_distinct("id").alias("posts"), F.count_distinct("user").alias("accounts"))
    report = uses.distinct().groupingSets(sets, "date", "hour", "lang", "tag").agg(*counts)
    return report.select("date", "hour", "lang", "tag", "posts", "accounts")


def breakouts(counts: DataFrame, first: Column, seconds: int, past: int, min_count: int, factor: float) -> DataFrame:
    """Tags counted ``factor`` times as often in a window as in the ``past`` windows before it on average.

    ``counts`` has ``window_end``, ``tag`` and ``n``.  Each count is passed on
    to the windows that look back on it, so no tag's history is put in order.
    Windows that look back beyond ``first``, the first instant of the stream,
    give no rows.
    """
    ahead = counts.select("tag", "n", F.posexplode(F.sequence(F.unix_seconds("window_end"), F.unix_seconds("window_end") + past * seconds, F.lit(seconds))).alias("age", "end"))
    sums = ahead.groupBy("end", "tag").agg(
        F.sum(F.when(F.col("age") == 0, F.col("n")).otherwise(0)).alias("n"),
        (F.sum(F.when(F.col("age") > 0, F.col("n")).otherwise(0)) / past).alias("usual"),
    )
    complete = F.col("end") > F.unix_seconds(tumbling_end(first, seconds)) + (past - 1) * seconds
    found = sums.where((F.col("n") >= min_count) & (F.col("n") >= factor * F.col("usual")) & complete)
    return found.select(F.timestamp_seconds("end").alias("window_end"), "tag", "n", "usual")
