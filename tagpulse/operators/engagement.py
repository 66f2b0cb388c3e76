"""Engagement operators: observations of retweeted originals and their rankings.

A stored retweet carries its original post as a JSON string with the
original's counters at observation time.  An observation is readable when
that JSON is an object with integer ``id``, ``favorite_count``,
``quote_count`` and ``retweet_count``; other rows are quarantined rather than
ending the job.  The latest observation per original is picked with
``max_by`` over (timestamp, total, content), a partial aggregate, so the
viral original's many rows are reduced on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.json import parse_post
from tagpulse.functions.schemas import ENGAGEMENT
from tagpulse.functions.time import MICROS_PER_SECOND, floor_to, instant
from tagpulse.operators.columns import bind
from tagpulse.operators.trends import top_k
from tagpulse.sources.archive import to_epoch_micros

OBSERVATION_COLUMNS = ["tweet_id", "tweet_content", "favorite_count", "quote_count", "retweeted_count", "total", "timestamp"]


def _counters(json_text: Column) -> Column:
    return parse_post(json_text, ENGAGEMENT)


def observations(stored: DataFrame, json_col: str = "retweeted_status", keep: Sequence[str] = ("id", "timestamp")) -> DataFrame:
    """Readable observations: the original's id, JSON (unchanged) and counters.

    ``keep`` lists columns of the stored row carried along.
    """
    parsed = bind(stored.select(*keep, F.col(json_col).alias("tweet_content")), "_c", _counters(F.col("tweet_content")))
    return parsed.where(
        F.col("_c.id").isNotNull()
        & F.col("_c.favorite_count").isNotNull()
        & F.col("_c.quote_count").isNotNull()
        & F.col("_c.retweet_count").isNotNull()
    ).select(
        *[c_ for c_ in keep if c_ != "timestamp"],
        F.col("_c.id").alias("tweet_id"),
        "tweet_content",
        F.col("_c.favorite_count").alias("favorite_count"),
        F.col("_c.quote_count").alias("quote_count"),
        F.col("_c.retweet_count").alias("retweeted_count"),
        (F.col("_c.favorite_count") + F.col("_c.quote_count") + F.col("_c.retweet_count")).alias("total"),
        *(["timestamp"] if "timestamp" in keep else []),
    )


def rejected_observations(stored: DataFrame, json_col: str = "retweeted_status") -> DataFrame:
    """Stored rows whose original or counters cannot be read."""
    c = F.col("_c")
    ok = (
        c["id"].isNotNull()
        & c["favorite_count"].isNotNull()
        & c["quote_count"].isNotNull()
        & c["retweet_count"].isNotNull()
    )
    return bind(stored, "_c", _counters(F.col(json_col))).where(~F.coalesce(ok, F.lit(False))).drop("_c")


def latest_observation(
    obs: DataFrame, group_cols: Sequence[str], order: Sequence[str] = ("timestamp", "total", "tweet_content")
) -> DataFrame:
    """Per group, the whole observation with the greatest ``order`` tuple.

    The winner may have a lower total than an older observation: the latest
    counters replace the earlier ones.
    """
    carried = [c for c in obs.columns if c not in group_cols]
    best = F.max_by(F.struct(*carried), F.struct(*[F.col(c) for c in order])).alias("_best")
    return obs.groupBy(*group_cols).agg(best).select(*group_cols, "_best.*")


def rank_posts(latest: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Top ``k`` originals per group by total descending, then tweet id ascending."""
    return top_k(latest, group_cols, [F.desc("total"), F.asc("tweet_id")], k)


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert observations into a latest-per-original table.

    The result keeps, per ``tweet_id``, the observation with the greatest
    (timestamp, total, tweet_content).  The merge is commutative and
    idempotent: replaying the same updates leaves the table unchanged.
    """
    cols = OBSERVATION_COLUMNS
    return latest_observation(current.select(*cols).unionByName(updates.select(*cols)), ["tweet_id"]).select(*cols)


def engagement_history(obs: DataFrame) -> DataFrame:
    """Each original's total at the end of every minute in which it was seen, and its gain since the one before.

    Observations are reduced to one row per original and minute before these
    are put in order, so a viral original costs one row per minute.
    """
    minute = instant(floor_to(F.col("timestamp"), 60 * MICROS_PER_SECOND)).alias("minute")
    last = F.max(F.struct("timestamp", "total")).alias("_last")
    seen = obs.groupBy("tweet_id", minute).agg(F.count(F.lit(1)).alias("observations"), last)
    before = F.lag("_last.total").over(Window.partitionBy("tweet_id").orderBy("minute"))
    return seen.select("tweet_id", "minute", "observations", F.col("_last.total").alias("total"), (F.col("_last.total") - before).alias("gain"))


def forecast_engagement(obs: DataFrame, as_of: datetime, minutes: int = 10, prior_minutes: float = 1.0) -> DataFrame:
    """Each original's total expected 1 to ``minutes`` minutes after ``as_of``.

    Totals grow steadily, and an observation can only be too low.  The forecast
    goes on from the highest total seen, at the original's own pace.  With few
    observations that pace is drawn towards what all originals together gain
    for their size, as if they had been seen for ``prior_minutes`` more.
    """
    end = to_epoch_micros(as_of)
    minute = 60 * MICROS_PER_SECOND
    seen = obs.where(F.col("timestamp") <= end).groupBy("tweet_id").agg(
        F.max(F.struct("timestamp", "total")).alias("last"),
        F.min(F.struct("timestamp", "total")).alias("first"),
        F.max(F.struct("total", -F.col("timestamp"))).alias("top"),
    )
    spent = F.greatest((-F.col("top.col2") - F.col("first.timestamp")) / minute, F.lit(0.0))
    known = seen.select("tweet_id", F.col("last.total").alias("last_total"), F.col("top.total").alias("top"), (-F.col("top.col2")).alias("top_at"),
                        (F.col("top.total") - F.col("first.total")).alias("gain"), spent.alias("spent"))
    # One number: the gain per minute for each unit of size.
    pace = known.where("spent > 0").agg(F.coalesce(F.try_divide(F.sum("gain"), F.sum(F.col("top") * F.col("spent"))), F.lit(0.0)).alias("pace"))
    own = (F.col("gain") + pace.scalar() * F.col("top") * prior_minutes) / (F.col("spent") + prior_minutes)
    ahead = known.withColumn("own", own).select("*", F.explode(F.sequence(F.lit(1), F.lit(minutes))).alias("k"))
    at = F.lit(end) + F.col("k") * minute
    forecast = F.greatest(F.col("top") + F.col("own") * (at - F.col("top_at")) / minute, F.lit(0.0))
    return ahead.select("tweet_id", instant(at).alias("at"), "last_total", forecast.alias("forecast"))
