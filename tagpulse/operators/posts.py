"""Operators over the raw post stream (``seq``, ``arrived_at``, ``line``).

``parse_lines`` adds the parsed ``post`` struct once; every other operator
selects from it.  A valid post is a line that parses as a JSON object with an
integer id; each delivery of a post is a separate row.  Rejected lines are
not dropped silently: ``quarantine_lines`` returns them with a reason.
All operators work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.json import is_valid_post, only_texts, parse_created_at, parse_post, reject_reason, tag_texts
from tagpulse.functions.lookup import entries, lowered
from tagpulse.functions.schemas import POST as POST_SCHEMA
from tagpulse.functions.schemas import prune
from tagpulse.functions.text import words
from tagpulse.functions.time import MICROS_PER_SECOND, micros
from tagpulse.operators.columns import bind


class _PostColumn:
    """Lazy accessor for fields of the parsed ``post`` column."""

    def __getitem__(self, field: str) -> Column:
        return F.col("post")[field]

    def col(self) -> Column:
        return F.col("post")


POST = _PostColumn()


# Post fields read by each operator; the parse builds only these.
TYPED_FIELDS = ("id", "created_at", "user.id", "lang", "text", "retweeted_status.id", "quoted_status.id")
FLAT_FIELDS = (
    "created_at", "id", "text", "entities.hashtags.text", "extended_tweet", "retweeted_status.id",
    "retweeted_status.text", "retweeted_status.extended_tweet", "retweeted_status.quote_count",
    "retweeted_status.retweet_count", "retweeted_status.favorite_count", "is_quote_status", "quoted_status.id",
    "quoted_status.text",
)
CORE_FIELDS = ("id", "text", "is_quote_status", "entities.hashtags.text")
EXTENDED_FIELDS = ("id", "extended_tweet", "quoted_status.text")
QUOTE_FIELDS = ("id", "text", "quoted_status.id", "quoted_status.text")
TEXT_FIELDS = ("id", "text")
TAG_FIELDS = ("id", "entities.hashtags.text")
EXTENDED_TAG_FIELDS = ("id", "extended_tweet.entities.hashtags.text")
TRACK_FIELDS = ("id", "text", "entities.hashtags.text")
LATE_FIELDS = ("id", "created_at")
COUNTER_FIELDS = (
    "id", "retweeted_status.id", "retweeted_status.favorite_count", "retweeted_status.quote_count",
    "retweeted_status.retweet_count",
)
ID_FIELDS = ("id",)


def parse_lines(lines: DataFrame, fields=None) -> DataFrame:
    """Add the parsed ``post`` struct (NULL fields where the JSON lacks them).

    ``fields`` lists the dotted post fields to build; all when omitted.
    """
    schema = prune(POST_SCHEMA, fields) if fields else POST_SCHEMA
    return bind(lines, "post", only_texts(parse_post(F.col("line"), schema), F.col("line"), schema))


def valid_posts(lines: DataFrame, fields=None) -> DataFrame:
    """Valid posts: ``seq``, ``arrived_at``, ``post``; repeated deliveries stay."""
    return parse_lines(lines, fields).where(is_valid_post(POST.col())).select("seq", "arrived_at", "post")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not usable posts, unchanged, with ``reason``.

    ``blank`` for empty or white-space lines, ``malformed`` when the line is
    not one JSON object, ``no_id`` for objects whose id is missing, NULL or
    not an integer.  With the valid posts they cover every line once.
    """
    parsed = parse_lines(lines, ID_FIELDS)
    with_reason = bind(parsed.select("seq", "arrived_at", "line", "post"), "reason", reject_reason(F.col("line"), POST.col()))
    return with_reason.where(F.col("reason").isNotNull()).select("seq", "arrived_at", "line", "reason")


def typed_posts(valid: DataFrame) -> DataFrame:
    """One typed row per valid post."""
    return valid.select(
        "seq",
        "arrived_at",
        POST["id"].alias("id"),
        parse_created_at(POST["created_at"]).alias("created"),
        POST["user"]["id"].alias("user_id"),
        POST["lang"].alias("lang"),
        POST["text"].alias("text"),
        POST["retweeted_status"]["id"].alias("retweet_of"),
        POST["quoted_status"]["id"].alias("quote_of"),
    )


def flatten_posts(valid: DataFrame) -> DataFrame:
    """The post, its long form, its retweeted original and its quote as one flat row."""
    rt = POST["retweeted_status"]
    quoted = POST["quoted_status"]
    return valid.select(
        "seq",
        POST["created_at"].alias("created_at"),
        POST["id"].alias("id"),
        POST["text"].alias("text"),
        POST["entities"]["hashtags"]["text"].alias("hashtag"),
        POST["extended_tweet"]["full_text"].alias("extended_fullText"),
        POST["extended_tweet"]["entities"]["hashtags"]["text"].alias("extended_hashtag"),
        rt["id"].alias("originTweet_id"),
        rt["text"].alias("originTweet_text"),
        rt["extended_tweet"]["full_text"].alias("originTweet_fullText"),
        rt["extended_tweet"]["entities"]["hashtags"]["text"].alias("originTweet_fullhashtag"),
        rt["quote_count"].alias("originTweet_quoteCount"),
        rt["retweet_count"].alias("originTweet_retweetCount"),
        rt["favorite_count"].alias("originTweet_favoriteCount"),
        POST["is_quote_status"].alias("is_quote_status"),
        F.when(quoted.isNotNull(), F.struct(quoted["id"].alias("id"), quoted["text"].alias("text"))).alias(
            "quoted_status"
        ),
    )


def project_core(valid: DataFrame) -> DataFrame:
    """Text, quote flag and the post's own tag list."""
    return valid.select(
        "seq",
        POST["text"].alias("text"),
        POST["is_quote_status"].alias("is_quote_status"),
        POST["entities"]["hashtags"]["text"].alias("hashtag"),
    )


def project_extended(valid: DataFrame) -> DataFrame:
    """Long-form text and tags, and the quoted post's text."""
    return valid.select(
        "seq",
        POST["extended_tweet"]["full_text"].alias("extended_text"),
        POST["extended_tweet"]["entities"]["hashtags"]["text"].alias("extended_hashtag"),
        POST["quoted_status"]["text"].alias("quoted_text"),
    )


def quote_pairs(valid: DataFrame) -> DataFrame:
    """Each quoting post's text next to the text it quotes."""
    q = POST["quoted_status"]
    return valid.where(q.isNotNull()).select(
        "seq",
        POST["id"].alias("id"),
        POST["text"].alias("text"),
        q["id"].alias("quoted_id"),
        q["text"].alias("quoted_text"),
    )


def post_texts(valid: DataFrame) -> DataFrame:
    """Only the text of posts that have one (empty strings kept)."""
    return valid.where(POST["text"].isNotNull()).select("seq", POST["id"].alias("id"), POST["text"].alias("text"))


def own_tags(valid: DataFrame) -> Column:
    """The post's own ``entities.hashtags[].text``, NULL entries removed."""
    return tag_texts(POST["entities"]["hashtags"]["text"])


def extended_tags(valid: DataFrame) -> Column:
    """Tags of the post's long form; NULL when it has none."""
    return tag_texts(POST["extended_tweet"]["entities"]["hashtags"]["text"])


def track_match(tags: Column, text: Column, terms: Sequence[str]) -> Column:
    """Distinct track terms matched by a post, sorted; ``[]`` when none.

    Matching ignores case.  ``#x`` matches a tag equal to ``x``; a bare ``x``
    matches a tag or a whole word of the text equal to ``x``.
    """
    keys = lowered([t.removeprefix("#") for t in terms])
    specs = [(key, {"term": t, "tag_only": t.startswith("#")}) for t, key in zip(terms, keys, strict=True)]
    found = lambda word: entries(word, specs, "term:string,tag_only:boolean")
    by_tag = F.transform(F.coalesce(tags, F.array().cast("array<string>")), lambda x: found(F.lower(x)))
    by_word = F.transform(F.coalesce(words(text), F.array().cast("array<string>")), lambda x: F.filter(found(x), lambda s: ~s["tag_only"]))
    return F.array_sort(F.array_distinct(F.transform(F.flatten(F.concat(by_tag, by_word)), lambda s: s["term"])))


def track_posts(valid: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Posts matching any tracked hashtag or keyword, with the matched terms."""
    matched = bind(valid, "matched", track_match(own_tags(valid), POST["text"], terms))
    return matched.where(F.size("matched") > 0).select("seq", "arrived_at", POST["id"].alias("id"), "matched", "post")


def dedupe_posts(valid: DataFrame) -> DataFrame:
    """One row per post id: first delivery's seq and arrival, and the delivery count.

    The aggregation is partial (map-side) on fixed-width buffers, so a post
    delivered very many times does not concentrate rows in one task.
    """
    return valid.groupBy(POST["id"].alias("id")).agg(
        F.min("seq").alias("first_seq"),
        F.min_by("arrived_at", "seq").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def first_deliveries(rows: DataFrame, id_col: str = "id", order_col: str = "seq") -> DataFrame:
    """Keep, per id, only the row with the smallest ``order_col``.

    The carried columns should be narrow (for example already-normalised
    tags); ``min_by`` aggregates partially before the shuffle.
    """
    others = [c for c in rows.columns if c != id_col]
    picked = F.min_by(F.struct(*others), F.col(order_col)).alias("_first")
    return rows.groupBy(id_col).agg(picked).select(id_col, "_first.*")


def late_arrivals(valid: DataFrame, lateness_s: float = 60) -> DataFrame:
    """Posts that arrived more than ``lateness_s`` after their creation time."""
    created = parse_created_at(POST["created_at"])
    delay_us = micros(F.col("arrived_at")) - micros(F.col("created"))
    return (
        valid.select("seq", POST["id"].alias("id"), created.alias("created"), "arrived_at")
        .where(F.col("created").isNotNull())
        .where(delay_us > F.lit(int(lateness_s * MICROS_PER_SECOND)))
        .withColumn("delay_ms", F.floor(delay_us / F.lit(1000)).cast("bigint"))
    )


def line_flags(lines: DataFrame) -> DataFrame:
    """Every line with ``is_post`` and ``is_retweet`` flags (for batch statistics)."""
    parsed = parse_lines(lines, ("id", "retweeted_status.id"))
    valid = is_valid_post(POST.col())
    return parsed.select(
        "seq",
        "arrived_at",
        F.coalesce(valid, F.lit(False)).alias("is_post"),
        F.coalesce(valid & POST["retweeted_status"].isNotNull(), F.lit(False)).alias("is_retweet"),
    )


def batch_stats(lines: DataFrame, seconds: int = 10) -> DataFrame:
    """Lines, valid posts, rejected lines and retweets per arrival window."""
    flags = line_flags(lines)
    return (
        flags.groupBy(F.window("arrived_at", f"{seconds} seconds").end.alias("window_end"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("is_post")).alias("posts"),
            F.count_if(F.col("is_retweet")).alias("retweets"),
        )
        .select("window_end", "lines", "posts", (F.col("lines") - F.col("posts")).alias("rejected"), "retweets")
    )


_MEMBERS = "map<string,variant>"
_REFERENCES = T.StructType([
    T.StructField("id", T.LongType()),
    *(T.StructField(name, T.StructType([T.StructField("id", T.LongType()), T.StructField("quoted_status", T.StructType([T.StructField("id", T.LongType())]))]))
      for name in ("retweeted_status", "quoted_status")),
    T.StructField("delete", T.StructType([T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))])),
])


def _without_quote(members: Column) -> Column:
    return F.map_filter(members, lambda name, _: name != "quoted_status")


def apply_deletions(lines: DataFrame) -> DataFrame:
    """Valid posts without what delete notices among the lines ask to remove: ``seq``, ``id``, ``post``.

    A deleted post goes, and so do its retweets.  Posts that quote it stay
    without the quote, and so do retweets of such posts.  Only ids are compared
    with the notices; the few posts that lose a quote are written anew, all
    others stay as they came.
    """
    parsed = bind(lines.select("seq", "line"), "post", parse_post(F.col("line"), _REFERENCES))
    deleted = parsed.select(F.col("post.delete.status.id").alias("ref")).where("ref is not null").distinct()
    posts = parsed.where("post.id is not null")
    rt = F.col("post.retweeted_status")
    kinds = {"own": F.col("post.id"), "original": rt["id"], "quote": F.col("post.quoted_status.id"), "inner_quote": rt["quoted_status"]["id"]}
    refs = posts.select("seq", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("ref")) for k, v in kinds.items()])).alias("r")).select("seq", "r.*")
    hits = refs.join(deleted, "ref").groupBy("seq").agg(*[F.bool_or(F.col("kind") == k).alias(k) for k in kinds])
    left = posts.select("seq", "post.id", "line").join(hits, "seq", "left").where("not coalesce(own or original, false)")
    members = F.from_json("line", _MEMBERS)
    members = F.when(F.col("quote"), _without_quote(members)).otherwise(members)
    cut = lambda v: F.parse_json(F.to_json(_without_quote(F.from_json(F.to_json(v), _MEMBERS))))
    members = F.transform_values(members, lambda name, v: F.when(F.col("inner_quote") & (name == "retweeted_status"), cut(v)).otherwise(v))
    return left.select("seq", "id", F.when(F.col("quote") | F.col("inner_quote"), F.to_json(members)).otherwise(F.col("line")).alias("post"))
