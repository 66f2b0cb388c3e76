"""Jobs over the stored archives and the snapshot history, compared with brute-force versions."""

import json
from datetime import datetime, timezone

import pytest

import brute as B
from collected import rows
from tagpulse.plans import engagement, snapshots, stored

DATASETS = ["sf01", "odd", "sf1"]


@pytest.fixture(params=DATASETS)
def base(request):
    return request.getfixturevalue(request.param)


def test_stored_tag_lists(spark, base):
    expect = sorted((r["source"], r["id"], r["timestamp"], r["tags"]) for r in B.stored_lists(base))
    got = sorted(rows(stored.stored_tag_lists(spark, base)), key=lambda r: (r[0], r[1], r[2], r[3] or []))
    assert sorted(got, key=str) == sorted(expect, key=str)


def test_normalized_tags_stored(spark, base):
    aliases, stops = B.dictionaries(base)
    expect = [(r["source"], r["id"], r["timestamp"], sorted(B.normalize(r["tags"], aliases["stored"], stops["stored"])))
              for r in B.stored_lists(base)]
    assert sorted(rows(stored.normalized_tags_stored(spark, base)), key=str) == sorted(expect, key=str)


@pytest.mark.parametrize("clip", [True, False])
def test_stored_trend(spark, base, clip):
    fn = stored.trending_tags_stored if clip else stored.trending_tags_stored_full
    expect = sorted((B.micros(w), r, t, n) for w, r, t, n in B.stored_trend(base, clip))
    assert sorted(rows(fn(spark, base))) == expect


def test_stored_snapshot_rows(spark, base):
    ranked = B.stored_trend(base, True)
    per = {}
    for w, r, t, n in sorted(ranked, key=lambda x: (x[0], x[1])):
        per.setdefault(B.micros(w), []).append([t, n])
    got = rows(stored.stored_snapshot_rows(spark, base))
    assert sorted(r[2] for r in got) == sorted(per)
    for key, payload, written, expires in got:
        assert key == "hashtag"
        assert json.loads(payload) == per[written]
        assert expires - written == 7 * 86400 * 1_000_000


def test_engagement_observations(spark, base):
    obs = B.observations(B.table(base, "stored_retweets"))
    expect = sorted((o["id"], o["tweet_id"], o["tweet_content"], o["favorite_count"], o["quote_count"], o["retweeted_count"],
                     o["total"], o["timestamp"]) for o in obs)
    assert sorted(rows(engagement.engagement_observations(spark, base))) == expect


@pytest.mark.parametrize("clip", [True, False])
def test_trending_posts(spark, base, clip):
    ranked = B.ranked_posts(base, clip)
    if clip:
        got = sorted(rows(engagement.trending_posts(spark, base)))
        expect = sorted((B.micros(w), r, o["tweet_id"], o["total"], o["favorite_count"], o["quote_count"], o["retweeted_count"],
                         o["timestamp"], o["tweet_content"]) for w, r, o in ranked)
    else:
        got = sorted(rows(engagement.trending_posts_full(spark, base)))
        expect = sorted((B.micros(w), r, o["tweet_id"], o["total"], o["timestamp"], o["tweet_content"]) for w, r, o in ranked)
    assert got == expect


def test_post_snapshot_rows(spark, base):
    ranked = B.ranked_posts(base, True)
    per = {}
    for w, r, o in sorted(ranked, key=lambda x: (x[0], x[1])):
        per.setdefault(B.micros(w), []).append(o["tweet_content"])
    got = rows(engagement.post_snapshot_rows(spark, base))
    assert len(got) == 2 * len(per)
    for key, payload, written, expires in got:
        w = B.from_micros(written)
        assert key in ("tweetRank", w.strftime("%Y/%m/%d/%H/%M"))
        assert json.loads(payload) == per[written]
        assert expires - written == 7 * 86400 * 1_000_000


def test_latest_upsert(spark, base):
    best = {}
    for o in B.observations(B.table(base, "stored_retweets")):
        cand = (o["timestamp"], o["total"], o["tweet_content"])
        if o["tweet_id"] not in best or cand > best[o["tweet_id"]][0]:
            best[o["tweet_id"]] = (cand, o)
    expect = sorted((t, o["tweet_content"], o["favorite_count"], o["quote_count"], o["retweeted_count"], o["total"], o["timestamp"])
                    for t, (_, o) in best.items())
    assert sorted(rows(engagement.engagement_latest_upsert(spark, base))) == expect


def test_sample_reposts(spark, base):
    flagged = [r for r in B.table(base, "stored_master") if r["retweeted"]]
    obs = B.observations(flagged)
    per = {}
    for o in obs:
        for t in B.ticks(o["timestamp"], 10, 10):
            per.setdefault(t, []).append(o)
    expect = []
    for t, items in per.items():
        items.sort(key=lambda o: (o["timestamp"], o["id"], o["tweet_content"]))
        for o in items[:10]:
            expect.append((t, o["id"], o["tweet_id"], o["tweet_content"], o["favorite_count"], o["quote_count"],
                           o["retweeted_count"], o["timestamp"]))
    assert sorted(rows(engagement.sample_reposts(spark, base))) == sorted(expect)


def test_master_checks(spark, base):
    master = B.table(base, "stored_master")
    expect = []
    for r in master:
        has = bool(r["retweeted_status"]) and B.is_object_text(r["retweeted_status"])
        if r["retweeted"] != has:
            expect.append((r["id"], r["timestamp"], r["retweeted"], has))
    assert sorted(rows(stored.master_flag_check(spark, base))) == sorted(expect)

    bad = []
    for name in ("stored_tweets", "stored_retweets", "stored_master"):
        for r in B.table(base, name):
            for c in ("entities", "retweeted_status", "quoted_status", "extended_entities", "extended_tweet"):
                v = r[c]
                if v is not None and v != "" and not B.is_object_text(v):
                    bad.append((name, r["id"], r["timestamp"], c))
    assert sorted(rows(stored.quarantine_stored_rows(spark, base))) == sorted(bad)


def test_decode_stored_posts(spark, base):
    master = B.table(base, "stored_master")
    expect = []
    for r in master:
        ent = B.obj(B.load_json(r["entities"])) if r["entities"] else None
        rs = B.obj(B.load_json(r["retweeted_status"])) if r["retweeted_status"] else None
        q = B.obj(B.load_json(r["quoted_status"])) if r["quoted_status"] else None
        ex = B.obj(B.load_json(r["extended_tweet"])) if r["extended_tweet"] else None
        created = B.parse_created(r["created_at"])
        expect.append((r["id"], r["timestamp"], r["retweeted"], B.micros(created) if created else None, B.hashtags(ent),
                       B.int_or_none(B.get(rs, "id")), B.int_or_none(B.get(rs, "favorite_count")),
                       B.int_or_none(B.get(rs, "quote_count")), B.int_or_none(B.get(rs, "retweet_count")),
                       B.int_or_none(B.get(q, "id")), B.s_or_none(B.get(ex, "full_text"))))
    assert sorted(rows(stored.decode_stored_posts(spark, base)), key=str) == sorted(expect, key=str)


def test_lookback_scan(spark, base):
    as_of = datetime(2025, 6, 20, 15, 0, 10, tzinfo=timezone.utc)
    end = B.micros(as_of)
    d, h = B.local_date_hour(end)
    expect = [(r["id"], r["timestamp"], r["date"], r["hour"], r["retweeted_status"]) for r in B.table(base, "stored_retweets")
              if end - 30_000_000 <= r["timestamp"] <= end and (r["date"], r["hour"]) == (d, h)]
    assert sorted(rows(stored.lookback_scan(spark, base)), key=str) == sorted(expect, key=str)


def test_snapshot_as_of(spark, base):
    as_of = B.micros(datetime(2025, 6, 20, 15, 5, tzinfo=timezone.utc))
    last = {}
    for r in B.table(base, "ranking_snapshots"):
        w = B.micros(r["written_at"])
        if w > as_of:
            continue
        cand = (w, r["snap_id"])
        if r["key"] not in last or cand > last[r["key"]][0]:
            last[r["key"]] = (cand, r)
    expect = []
    for k, (_, r) in last.items():
        e = r["expires_at"]
        if e is None or B.micros(e) > as_of:
            expect.append((k, r["payload"], B.micros(r["written_at"]), None if e is None else B.micros(e)))
    assert sorted(rows(snapshots.snapshot_as_of(spark, base)), key=str) == sorted(expect, key=str)


def test_snapshot_payload_rows(spark, base):
    expect = []
    for r in B.table(base, "ranking_snapshots"):
        v = B.load_json(r["payload"])
        if not isinstance(v, list):
            continue
        for i, e in enumerate(v):
            if isinstance(e, list) and len(e) == 2 and isinstance(e[0], str) and B.is_int(e[1]):
                expect.append((r["snap_id"], r["key"], B.micros(r["written_at"]), i + 1, e[0], e[1]))
    assert sorted(rows(snapshots.snapshot_payload_rows(spark, base))) == sorted(expect)


def test_decoded_archive_is_partitioned(spark, base):
    import os
    import tempfile

    out = os.path.join(tempfile.mkdtemp(prefix="run-decoded-", dir="/tmp"), "decoded")
    stored.write_decoded_archive(spark, base, out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("date="))
    assert parts
    back = spark.read.parquet(out)
    assert back.count() == len(B.table(base, "stored_master"))
    expect = sorted({(r["date"], r["hour"]) for r in B.table(base, "stored_master")})
    got = sorted((str(r[0]), r[1]) for r in back.select("date", "hour").distinct().collect())
    assert got == expect
