"""Ranking snapshots: the rows a key-value store would hold.

A published ranking is a row ``(key, payload, written_at, expires_at)``.  A
later write of the same key replaces the earlier value and resets its expiry;
a NULL ``expires_at`` never expires.  Snapshots are stored as an append-only
history table and read back "as of" an instant with one partial aggregate per
key, so a hot key never gathers its history in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.payloads import ranked_items, string_list_json, tag_pairs_json
from tagpulse.functions.time import seconds_interval, time_key
from tagpulse.operators.trends import top_k

HOUR = 3600
DAY = 86400


def snapshot_as_of(snaps: DataFrame, as_of: datetime) -> DataFrame:
    """Per key, the last write at or before ``as_of``, if it has not expired.

    Ties on ``written_at`` go to the greatest ``snap_id`` when the history has
    one (histories written by this package's jobs have one write per key and
    instant).  A key whose last write has expired is absent even if an older
    write would still live.
    """
    ts = F.lit(as_of).cast("timestamp")
    cols = ["key", "payload", "written_at", "expires_at"]
    order = ["written_at", "snap_id"] if "snap_id" in snaps.columns else ["written_at"]
    last = (
        snaps.where(F.col("written_at") <= ts)
        .groupBy("key")
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_s"))
        .select("_s.*")
    )
    return last.where(F.col("expires_at").isNull() | (F.col("expires_at") > ts))


def payload_rows(snaps: DataFrame) -> DataFrame:
    """One row per ``[tag, n]`` element of payloads that are JSON arrays.

    Elements that are not a two-element array of a string and an integer
    (such as the JSON strings of post rankings) give no row.
    """
    elements = F.from_json(F.col("payload"), "array<variant>")
    elems = snaps.select("snap_id", "key", "written_at", F.posexplode(elements).alias("pos", "e"))
    first = F.variant_get("e", "$[0]", "variant")
    second = F.variant_get("e", "$[1]", "variant")
    pair = (
        F.schema_of_variant("e").startswith("ARRAY")
        & (F.json_array_length(F.to_json("e")) == 2)
        & (F.schema_of_variant(first) == "STRING")
        & (F.schema_of_variant(second) == "BIGINT")
    )
    return elems.where(pair).select(
        "snap_id",
        "key",
        "written_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.variant_get("e", "$[0]", "string").alias("tag"),
        F.variant_get("e", "$[1]", "bigint").alias("n"),
    )


def tag_snapshot_rows(
    counts: DataFrame,
    *,
    key: Column,
    ttl_s: int | None,
    min_count: int,
    k: int,
    publish_empty: bool,
    window_col: str = "window_end",
) -> DataFrame:
    """Snapshot rows of a tag ranking: one write per window.

    ``counts`` holds ``(window_end, tag, n)``.  The ranking keeps tags with
    ``n >= min_count``, top ``k`` by n descending then tag.  With
    ``publish_empty`` every window that had a tag publishes, ``[]`` when no
    tag is kept; otherwise only windows with kept tags do.  ``key`` is an
    expression of ``window_end``.

    Kept tags are a prefix of the window's tags in ranking order, so the top
    k of all tags holds the top k of the kept ones: one ranking pass serves
    both the payload and the set of windows, without a join or a second scan.
    """
    order = [F.desc("n"), F.asc("tag")]
    if publish_empty:
        ranked = top_k(counts, [window_col], order, k)
        kept = F.when(F.col("n") >= min_count, F.struct(F.col("rank").alias("r"), F.col("tag"), F.col("n")))
        per_window = ranked.groupBy(window_col).agg(F.array_sort(F.collect_list(kept)).alias("items"))
    else:
        ranked = top_k(counts.where(F.col("n") >= min_count), [window_col], order, k)
        per_window = ranked.groupBy(window_col).agg(ranked_items(F.col("rank"), F.col("tag"), F.col("n")).alias("items"))
    return per_window.select(
        key.alias("key"),
        tag_pairs_json(F.col("items")).alias("payload"),
        F.col(window_col).alias("written_at"),
        (F.col(window_col) + seconds_interval(ttl_s) if ttl_s is not None else F.lit(None).cast("timestamp")).alias(
            "expires_at"
        ),
    )


def post_snapshot_rows(ranked: DataFrame, *, keys: list[Column], ttl_s: int, window_col: str = "window_end") -> DataFrame:
    """Snapshot rows of a post ranking: the same payload under each key, per tick.

    ``ranked`` holds ``(window_end, rank, tweet_content)``.  The payload is a
    JSON array of the contents, each a JSON string, in rank order.  All keys
    are written from one computation of the payload.
    """
    per_tick = ranked.groupBy(window_col).agg(ranked_items(F.col("rank"), F.col("tweet_content")).alias("items"))
    payload = per_tick.select(window_col, string_list_json(F.col("items"), "tweet_content").alias("payload"))
    out = payload.select(
        F.explode(F.array(*keys)).alias("key"),
        "payload",
        F.col(window_col).alias("written_at"),
        (F.col(window_col) + seconds_interval(ttl_s)).alias("expires_at"),
    )
    return out


def second_key(col: Column) -> Column:
    from tagpulse.functions.time import SECOND_KEY

    return time_key(col, SECOND_KEY)


def minute_key(col: Column) -> Column:
    from tagpulse.functions.time import MINUTE_KEY

    return time_key(col, MINUTE_KEY)


def day_key(col: Column) -> Column:
    from tagpulse.functions.time import DAY_KEY

    return time_key(col, DAY_KEY)
