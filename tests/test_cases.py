"""Hand-written cases: tag profiles, parsing rules, lookbacks, upserts, snapshots and plans."""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from collected import rows
from tagpulse.functions.tags import TagProfile, normalize_tags
from tagpulse.functions.time import lookback_ticks
from tagpulse.operators import engagement as E
from tagpulse.operators import posts as P
from tagpulse.operators import snapshots
from tagpulse.operators.stored import stored_tag_lists
from tagpulse.sources.archive import scan_range

# Made-up dictionaries in the shape of the alias and stopword tables.
STREAM = TagProfile(
    "stream",
    aliases=(("김하나", "HANA"), ("하나", "HANA"), ("박두리", "DURI"), ("두리", "DURI"), ("별", "STAR")),
    stopwords=("RT", "LUMO", "lumo", "Lumo", "루모"),
)
STORED = TagProfile(
    "stored",
    aliases=(("하나", "Hana"), ("HANA", "Hana"), ("두리", "Duri"), ("DURI", "Duri"), ("별", "STAR")),
    stopwords=("LUMO", "lumo", "Lumo", "루모"),
)
RAW = TagProfile("raw", stopwords=("RT", "LUMO", "lumo", "Lumo", "루모"), upper=False, split_dash=False, distinct=False)

# (input tags, stream result, stored result); order within a result does not matter.
CASES = [
    (["김하나", "하나", "hana"], ["HANA"], ["김Hana", "Hana"]),
    (["박두리", "Duri"], ["DURI"], ["박Duri", "Duri"]),
    (["별빛"], ["STAR빛"], ["STAR빛"]),
    (["lumo", "루모", "rt"], [], ["RT"]),
    (["fan", "fan", "Fan"], ["FAN"], ["FAN"]),
    (["k-pop"], ["K", "POP"], ["K", "POP"]),
    (["a-"], ["A", ""], ["A", ""]),
    (["straße"], ["STRASSE"], ["STRASSE"]),
    ([], [], []),
    (None, [], []),
    (["x", None], ["X"], ["X"]),
]


def test_tag_profiles(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, tags array<string>")
    out = df.select(
        "i",
        normalize_tags(F.col("tags"), STREAM).alias("stream"),
        normalize_tags(F.col("tags"), STORED).alias("stored"),
        normalize_tags(F.col("tags"), RAW).alias("raw"),
    ).collect()
    for r in out:
        tags, stream, stored = CASES[r.i]
        assert sorted(r.stream) == sorted(stream), tags
        assert sorted(r.stored) == sorted(stored), tags
        assert r.raw == [t for t in (tags or []) if t is not None and t not in RAW.stopwords]


def test_alias_rules_with_dash_are_rejected():
    with pytest.raises(ValueError):
        TagProfile("x", aliases=(("a-b", "c"),))


# Made-up stream lines covering each parsing rule.
LINES = [
    '{"created_at":"Mon Jan 01 23:54:00 +0000 2024","id":1,"text":"hi #army","is_quote_status":false,"entities":{"hashtags":[{"text":"army"}]}}',
    '{"id":2,"text":"RT hi","entities":{"hashtags":[]},"retweeted_status":{"id":1,"text":"hi","favorite_count":10,"quote_count":1,"retweet_count":5}}',
    '  {"id":3,"text":"look","is_quote_status":true,"quoted_status":{"id":1,"text":"hi #army"},"extended_tweet":{"full_text":"look #long","entities":{"hashtags":[{"text":"long"}]}}}  ',
    '{"limit":{"track":3}}',
    '{"id":"x"}',
    "{bad",
    "",
    "   \t",
    "[1, 2]",
    '{"id": 1.5}',
    '{"id": 7, "text": 5, "is_quote_status": "yes"}',
    '{"id": 12, "text": "cut", "user": {"id": 3, "screen_name": "x"}, "retweeted_status": {"id": 1, "quote_count":',
]


@pytest.fixture()
def lines_df(spark):
    ts = datetime(2024, 1, 2, tzinfo=timezone.utc)
    return spark.createDataFrame([(i + 1, ts, l) for i, l in enumerate(LINES)], "seq long, arrived_at timestamp, line string")


def test_parsing_rules(lines_df):
    valid = rows(P.typed_posts(P.valid_posts(lines_df, P.TYPED_FIELDS)).select("seq", "id", "created", "retweet_of", "quote_of"))
    assert sorted(v[:2] for v in valid) == [(1, 1), (2, 2), (3, 3), (11, 7)]
    by = {v[0]: v for v in valid}
    assert by[1][2] == 1704153240 * 1_000_000
    assert by[2][3] == 1 and by[3][4] == 1
    reasons = dict((r[0], r[3]) for r in rows(P.quarantine_lines(lines_df)))
    assert reasons == {4: "no_id", 5: "no_id", 6: "malformed", 7: "blank", 8: "blank", 9: "malformed", 10: "no_id", 12: "malformed"}


@pytest.mark.parametrize("fields", ["ID_FIELDS", "TYPED_FIELDS", "FLAT_FIELDS", "COUNTER_FIELDS", "TAG_FIELDS", None])
def test_cut_off_lines_are_rejected_whatever_is_read(lines_df, fields):
    # A partial parse keeps the fields read before the cut; validity must not depend on which fields a job reads.
    valid = {r[0] for r in rows(P.valid_posts(lines_df, getattr(P, fields) if fields else None).select("seq"))}
    assert valid == {1, 2, 3, 11}


def test_flat_and_projections(lines_df):
    flat = {r[0]: r for r in rows(P.flatten_posts(P.valid_posts(lines_df, P.FLAT_FIELDS)))}
    assert flat[2][7] == 1 and flat[2][13] == 10
    assert flat[3][5] == "look #long" and flat[3][6] == ["long"]
    assert tuple(flat[3][15]) == (1, "hi #army")
    assert flat[1][15] is None
    quotes = rows(P.quote_pairs(P.valid_posts(lines_df, P.QUOTE_FIELDS)))
    assert quotes == [(3, 3, "look", 1, "hi #army")]


def test_lookback_ticks_include_both_ends(spark):
    s = 1_000_000
    df = spark.createDataFrame([(0,), (10 * s,), (20 * s + 1,), (20 * s,), (39 * s,)], "t long")
    got = {r[0]: r[1] for r in df.select("t", lookback_ticks(F.col("t"), 30, 20)).collect()}
    assert got[0] == [0, 20 * s]
    assert got[10 * s] == [20 * s, 40 * s]
    assert got[20 * s + 1] == [40 * s]
    assert got[20 * s] == [20 * s, 40 * s]
    assert got[39 * s] == [40 * s, 60 * s]


def _obs_rows(spark):
    as_of = datetime(2024, 1, 2, 0, 0, 20, tzinfo=timezone.utc)
    base = 1704153620 * 1_000_000
    data = [(-31, 3, 900, 0, 0), (-30, 2, 50, 0, 0), (-15, 1, 10, 1, 5), (-5, 1, 8, 1, 6), (0, 4, 15, 0, 0), (1, 5, 999, 0, 0)]
    out = []
    for i, (ds, oid, fav, quo, ret) in enumerate(data):
        ts = base + ds * 1_000_000
        local = datetime.fromtimestamp(ts / 1e6, timezone.utc).astimezone(timezone(timedelta(hours=9)))
        rs = json.dumps({"id": oid, "favorite_count": fav, "quote_count": quo, "retweet_count": ret})
        out.append((100 + i, rs, ts, local.strftime("%Y-%m-%d"), local.hour))
    return as_of, spark.createDataFrame(out, "id long, retweeted_status string, timestamp long, date string, hour int")


@pytest.mark.parametrize("clip,expect", [(False, [(2, 50), (1, 15), (4, 15)]), (True, [(1, 15), (4, 15)])])
def test_engagement_lookback(spark, clip, expect):
    as_of, df = _obs_rows(spark)
    scanned = scan_range(df, as_of, 30, clip=clip)
    obs = E.observations(scanned, keep=("timestamp",)).withColumn("g", F.lit(1))
    latest = E.latest_observation(obs, ["g", "tweet_id"])
    ranked = rows(E.rank_posts(latest, ["g"], 10).orderBy("rank").select("tweet_id", "total"))
    assert ranked == expect


def test_merge_latest_is_idempotent_and_order_free(spark):
    def obs(tid, ts, total):
        return (tid, f'{{"id":{tid}}}', total, 0, 0, total, ts)

    cols = "tweet_id long, tweet_content string, favorite_count long, quote_count long, retweeted_count long, total long, timestamp long"
    a = spark.createDataFrame([obs(1, 10, 50), obs(2, 10, 5)], cols)
    b = spark.createDataFrame([obs(1, 20, 40), obs(2, 5, 99)], cols)
    ab = sorted(rows(E.merge_latest(a, b)))
    ba = sorted(rows(E.merge_latest(b, a)))
    again = sorted(rows(E.merge_latest(E.merge_latest(a, b), b)))
    assert ab == ba == again
    assert [(r[0], r[5]) for r in ab] == [(1, 40), (2, 5)]


def test_snapshot_as_of_rules(spark):
    def t(s):
        return datetime(2025, 6, 20, 15, 0, s, tzinfo=timezone.utc)

    data = [
        (1, "k1", "[]", t(0), t(50)),
        (2, "k1", "[]", t(10), t(20)),  # the newest write has expired: k1 is absent
        (3, "k2", "[]", t(10), None),
        (4, "k2", "[1]", t(10), None),  # same instant: the greater snap_id wins
        (5, "K2", "[]", t(40), None),  # keys are case-sensitive; written after as_of
        (6, "k3", "[]", t(5), t(31)),
    ]
    df = spark.createDataFrame(data, "snap_id long, key string, payload string, written_at timestamp, expires_at timestamp")
    got = {r[0]: r[1] for r in rows(snapshots.snapshot_as_of(df, t(30)))}
    assert got == {"k2": "[1]", "k3": "[]"}


def test_payload_rows_keep_only_tag_pairs(spark):
    df = spark.createDataFrame(
        [(1, "k", '[["a", 3], ["b", 2.5], "str", ["c", 1, 2], [1, 2], ["a", 4]]'), (2, "k", "[]"), (3, "k", "not json")],
        "snap_id long, key string, payload string",
    ).withColumn("written_at", F.current_timestamp())
    got = sorted((r[0], r[3], r[4], r[5]) for r in rows(snapshots.payload_rows(df)))
    assert got == [(1, 1, "a", 3), (1, 6, "a", 4)]


def test_stored_tags_ignore_bad_json(spark):
    tw = spark.createDataFrame(
        [(1, '{"hashtags":[{"text":"a"},null,{"text":null},{"text":"a"}]}', 0), (2, "", 0), (3, "{cut", 0), (4, None, 0), (5, "{}", 0)],
        "id long, entities string, timestamp long",
    )
    rt = spark.createDataFrame([(9, '{"entities":{"hashtags":[{"text":"z"}]}}', 0)], "id long, retweeted_status string, timestamp long")
    got = {(r[0], r[1]): r[3] for r in rows(stored_tag_lists(tw, rt))}
    assert got == {("tweet", 1): ["a", "a"], ("tweet", 2): None, ("tweet", 3): None, ("tweet", 4): None, ("tweet", 5): None,
                   ("retweet", 9): ["z"]}


def test_partition_scan_pushes_bounds(spark):
    d = tempfile.mkdtemp(prefix="run-arch-", dir="/tmp")
    as_of, df = _obs_rows(spark)
    df.write.partitionBy("date", "hour").parquet(os.path.join(d, "a"))
    arch = spark.read.parquet(os.path.join(d, "a"))
    plan = scan_range(arch, as_of, 30, clip=False)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "hour" in plan
    assert scan_range(arch, as_of, 30, clip=True).count() == 3
    assert scan_range(arch, as_of, 30, clip=False).count() == 4


def test_plans_stay_in_the_jvm(spark, sf01):
    from tagpulse.plans import engagement, tags

    for df in (tags.trending_tags_stream(spark, sf01), engagement.trending_posts(spark, sf01)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = tags.trending_tags_stream(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


STREAM_JOBS = [
    "parse_posts", "flatten_post_stream", "project_core", "quote_pairs", "post_texts", "track_posts", "dedupe_posts",
    "late_arrivals", "normalized_tags_stream", "trending_tags_stream", "publish_tag_snapshots", "trending_tags_raw",
    "trending_tags_tracked", "extended_tag_trends", "sliding_tag_counts_stream", "tag_counts_total", "top_tags_overall",
    "trending_posts_stream", "tokenize_text", "document_terms", "top_trigrams", "trending_terms", "entity_name_counts",
]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_jobs_parse_each_line_once(spark, sf01, name):
    from tagpulse.plans import jobs

    plan = jobs()[name](spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1, plan
    assert plan.count("post_lines.parquet") == 1
    assert "ReadSchema: struct<seq:bigint,arrived_at:timestamp,line:string>" in plan or "line:string" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_engagement_parses_each_original_once(spark, sf01):
    from tagpulse.plans import engagement

    plan = engagement.trending_posts(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "PartialMerge" in plan or "Partial" in plan


def test_partitions_in_range_cross_local_midnight():
    from tagpulse.sources.archive import parse_zone, partitions_in_range

    start = datetime(2025, 6, 20, 14, 59, 50, tzinfo=timezone.utc)
    end = datetime(2025, 6, 20, 15, 0, 20, tzinfo=timezone.utc)
    assert partitions_in_range(start, end, "+09:00") == [("2025-06-20", 23), ("2025-06-21", 0)]
    assert partitions_in_range(end, end, "+09:00") == [("2025-06-21", 0)]
    assert partitions_in_range(start, end, "UTC") == [("2025-06-20", 14), ("2025-06-20", 15)]
    assert parse_zone("Asia/Seoul").utcoffset(start) == timedelta(hours=9)
    assert parse_zone("-03:30").utcoffset(start) == -timedelta(hours=3, minutes=30)


def test_stored_trend_parses_each_json_column_once(spark, sf01):
    from tagpulse.plans import stored

    plan = stored.trending_tags_stored_full(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 2
