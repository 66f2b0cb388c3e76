"""Operators over the stored archives (nested parts kept as JSON strings).

Decoding uses narrow schemas so only the needed fields are built.  Unreadable JSON gives NULLs, never an error; ``quarantine_stored``
lists unreadable values so bad stored data is reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.json import is_json_object, is_valid_post, only_texts, parse_created_at, parse_post, tag_texts
from tagpulse.functions.schemas import ENGAGEMENT, JSON_PARTS, ORIGINAL_TAGS, PARTS_AS_TEXT, POST_AS_STORED, STORED_POST, TAG_LIST
from tagpulse.functions.time import local_date, local_hour, micros
from tagpulse.operators.columns import bind, explode_once

_QUOTED_ID = T.StructType([T.StructField("id", T.LongType())])
_EXTENDED_TEXT = T.StructType([T.StructField("full_text", T.StringType())])
_ORIGINAL = T.StructType([*ENGAGEMENT.fields, *ORIGINAL_TAGS.fields])


def entities_tags(col: str = "entities"):
    """``hashtags[].text`` of an entities JSON string, NULL entries removed."""
    return tag_texts(parse_post(F.col(col), TAG_LIST)["hashtags"]["text"])


def original_tags(col: str = "retweeted_status"):
    """``entities.hashtags[].text`` of an original post's JSON string."""
    return tag_texts(parse_post(F.col(col), ORIGINAL_TAGS)["entities"]["hashtags"]["text"])


def decode_tweet_tags(tweets: DataFrame) -> DataFrame:
    """Stored posts with their own tag list decoded: ``id, timestamp, date, hour, tags``."""
    return tweets.select("id", "timestamp", "date", "hour", entities_tags().alias("tags"))


def decode_retweet_tags(retweets: DataFrame) -> DataFrame:
    """Stored retweets with the original's tag list decoded: ``id, timestamp, date, hour, tags``."""
    return retweets.select("id", "timestamp", "date", "hour", original_tags().alias("tags"))


def decode_retweets(retweets: DataFrame) -> DataFrame:
    """Stored retweets with the original's tags and counters decoded.

    Columns: ``id, timestamp, date, hour, tags, tweet_content`` (the original's
    JSON unchanged) and the original's ``tweet_id``, ``favorite_count``,
    ``quote_count``, ``retweet_count`` (NULL when unreadable).
    """
    parsed = bind(retweets.select("id", "timestamp", "date", "hour", "retweeted_status"), "_o", parse_post(F.col("retweeted_status"), _ORIGINAL))
    return parsed.select(
        "id", "timestamp", "date", "hour",
        tag_texts(F.col("_o.entities.hashtags.text")).alias("tags"),
        F.col("retweeted_status").alias("tweet_content"),
        F.col("_o.id").alias("tweet_id"),
        F.col("_o.favorite_count").alias("favorite_count"),
        F.col("_o.quote_count").alias("quote_count"),
        F.col("_o.retweet_count").alias("retweet_count"),
    )


def stored_tag_lists(tweets: DataFrame, retweets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tag lists of stored posts (own tags) and retweets (the original's tags).

    ``source`` is ``tweet`` or ``retweet``; ``tags`` keeps order, repeats and
    case, and is NULL when the JSON is missing, unreadable or has no list.
    """
    extra = list(keep)
    own = tweets.select(F.lit("tweet").alias("source"), "id", "timestamp", entities_tags().alias("tags"), *extra)
    orig = retweets.select(F.lit("retweet").alias("source"), "id", "timestamp", original_tags().alias("tags"), *extra)
    return own.unionByName(orig)


def decode_stored(master: DataFrame) -> DataFrame:
    """Typed fields of each stored row; unreadable JSON gives NULLs."""
    schemas = {"entities": TAG_LIST, "retweeted_status": ENGAGEMENT, "quoted_status": _QUOTED_ID, "extended_tweet": _EXTENDED_TEXT}
    # Each JSON column is parsed once per row, whatever is selected from it.
    decoded = bind(master, "_p", F.struct(*[parse_post(F.col(c), schema).alias(c) for c, schema in schemas.items()]))
    return decoded.select(
        "id",
        "timestamp",
        "retweeted",
        parse_created_at(F.col("created_at")).alias("created"),
        tag_texts(F.col("_p.entities.hashtags.text")).alias("tags"),
        F.col("_p.retweeted_status.id").alias("origin_id"),
        F.col("_p.retweeted_status.favorite_count").alias("origin_favorite_count"),
        F.col("_p.retweeted_status.quote_count").alias("origin_quote_count"),
        F.col("_p.retweeted_status.retweet_count").alias("origin_retweet_count"),
        F.col("_p.quoted_status.id").alias("quoted_id"),
        F.col("_p.extended_tweet.full_text").alias("extended_text"),
        "date",
        "hour",
    )


def project_reposts(master: DataFrame) -> DataFrame:
    """Retweet rows renamed for the engagement sample: flag, original JSON and store time."""
    return master.where(F.col("retweeted")).select(
        F.col("id"), F.col("retweeted").alias("is_retweeted"), F.col("retweeted_status").alias("tweet_content"), "timestamp"
    )


def master_flag_check(master: DataFrame) -> DataFrame:
    """Rows whose ``retweeted`` flag disagrees with carrying a readable original."""
    has_original = F.coalesce((F.col("retweeted_status") != "") & is_json_object(F.col("retweeted_status")), F.lit(False))
    checked = bind(master.select("id", "timestamp", "retweeted", "retweeted_status"), "has_original", has_original)
    return checked.where(F.col("retweeted") != F.col("has_original")).select("id", "timestamp", "retweeted", "has_original")


def quarantine_stored(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per unreadable JSON value: a non-empty string that is not one JSON object."""
    out = None
    for name, df in tables.items():
        checks = F.array(
            *[
                F.when((F.col(c) != "") & ~is_json_object(F.col(c)), F.lit(c))
                for c in JSON_PARTS
            ]
        )
        bad = explode_once(
            df.withColumn("source", F.lit(name)), F.filter(checks, lambda x: x.isNotNull()), "field", keep=("source", "id", "timestamp")
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def stream_as_stored(lines: DataFrame, zone: str = "+09:00") -> DataFrame:
    """Valid posts of the raw stream as the archives store them.

    Nested objects become their JSON text with every member; a value of
    another type is dropped.  The store time is the arrival time, ``date`` and
    ``hour`` are its local calendar fields in ``zone``.  A retweet is a post
    that carries its original.
    """
    post = only_texts(parse_post(F.col("line"), POST_AS_STORED), F.col("line"), POST_AS_STORED)
    rows = bind(lines.select("arrived_at", "line"), "s", post).where(is_valid_post(F.col("s")))
    rows = bind(rows, "t", parse_post(F.col("line"), PARTS_AS_TEXT))
    s, arrived = F.col("s"), F.col("arrived_at")
    said = lambda flag: F.coalesce(flag, F.lit(False))
    values = {
        "id": s["id"],
        "created_at": s["created_at"],
        "text": s["text"],
        "user": s["user"]["screen_name"],
        "lang": s["lang"],
        "truncated": said(s["truncated"]),
        "retweeted": s["retweeted_status"].isNotNull(),
        "reply_status": s["in_reply_to_status_id"].isNotNull(),
        "is_quote_status": said(s["is_quote_status"]),
        "media_status": s["extended_entities"].isNotNull(),
        **{name: F.when(s[name].isNotNull(), F.col("t")[name]) for name in JSON_PARTS},
        "date": local_date(arrived, zone),
        "hour": local_hour(arrived, zone),
        "timestamp": micros(arrived),
    }
    return rows.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in STORED_POST.fields])
