"""Streaming jobs: replayed streams equal the batch jobs for closed windows, and
restarts from a checkpoint neither lose nor repeat results."""

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from collected import rows
from tagpulse.plans import engagement, posts, tags
from tagpulse.sources.archive import stored_stream
from tagpulse.sources.keyed_table import KeyedTable
from tagpulse.sources.stream import read_post_stream
from tagpulse.sources.tables import load_profile
from tagpulse.streaming import jobs as S


def split_stream(src_base, parts):
    """Write post_lines as ``parts`` files in seq order, as a stream would deliver them."""
    d = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    t = pq.read_table(os.path.join(src_base, "post_lines.parquet")).sort_by("seq")
    n = t.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(d, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), path)
        deliver_in_order(path, i)
    return d


def deliver_in_order(path, i):
    # The file source reads new files in modification-time order; files
    # written within the same millisecond would be read in any order.
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def scratch():
    return tempfile.mkdtemp(prefix="run-out-", dir="/tmp")


def read_out(spark, path):
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def stream_dir(sf01):
    return split_stream(sf01, 6)


def test_trending_tags_stream_equals_batch(spark, sf01, stream_dir):
    out, ck = scratch(), scratch()
    lines = read_post_stream(spark, stream_dir, max_files_per_trigger=1)
    q = S.trending_tags(lines, load_profile(spark, sf01, "stream"), out, S.StreamSettings(ck))
    q.awaitTermination()
    got = rows(read_out(spark, os.path.join(out, "ranking")).drop("batch_id"))
    batch = rows(tags.trending_tags_stream(spark, sf01))
    emitted = {r[0] for r in got}
    assert emitted, "no window was closed"
    assert sorted(got) == sorted(r for r in batch if r[0] in emitted)
    # Every window closed well before the end of the stream was emitted.
    last = max(r[0] for r in batch)
    assert {r[0] for r in batch if r[0] <= last - 40_000_000} <= emitted
    # Each window was written once, and snapshots carry the same rankings.
    assert len({(r[0], r[2]) for r in got}) == len(got)
    snaps = rows(read_out(spark, os.path.join(out, "snapshots")).drop("batch_id"))
    assert len({s[0] for s in snaps}) == len(snaps)
    by_w = {}
    for w, r, t, n in sorted(got):
        by_w.setdefault(w, []).append([t, n])
    for key, payload, written, expires in snaps:
        assert json.loads(payload) == by_w.get(written, [])


def test_restart_neither_loses_nor_repeats(spark, sf01):
    src = split_stream(sf01, 6)
    live = tempfile.mkdtemp(prefix="run-live-", dir="/tmp")
    files = sorted(os.listdir(src))
    out, ck = scratch(), scratch()
    prof = load_profile(spark, sf01, "stream")

    def copy(names):
        for f in names:
            with open(os.path.join(src, f), "rb") as a, open(os.path.join(live, f), "wb") as b:
                b.write(a.read())
            deliver_in_order(os.path.join(live, f), files.index(f))

    copy(files[:3])
    S.trending_tags(read_post_stream(spark, live, max_files_per_trigger=1), prof, out, S.StreamSettings(ck)).awaitTermination()
    first = rows(read_out(spark, os.path.join(out, "ranking")).drop("batch_id"))
    copy(files[3:])
    S.trending_tags(read_post_stream(spark, live, max_files_per_trigger=1), prof, out, S.StreamSettings(ck)).awaitTermination()
    both = rows(read_out(spark, os.path.join(out, "ranking")).drop("batch_id"))
    assert set(first) <= set(both)
    assert len({(r[0], r[2]) for r in both}) == len(both)
    batch = rows(tags.trending_tags_stream(spark, sf01))
    emitted = {r[0] for r in both}
    assert sorted(both) == sorted(r for r in batch if r[0] in emitted)


def test_flatten_and_quarantine_stream(spark, sf01, stream_dir):
    out, ck = scratch(), scratch()
    S.flatten_stream(read_post_stream(spark, stream_dir, max_files_per_trigger=2), out, S.StreamSettings(ck)).awaitTermination()
    flat = read_out(spark, os.path.join(out, "flat")).drop("batch_id")
    bad = read_out(spark, os.path.join(out, "quarantine")).drop("batch_id")
    assert sorted(rows(flat.select("seq", "id"))) == sorted(rows(posts.flatten_post_stream(spark, sf01).select("seq", "id")))
    assert sorted(rows(bad)) == sorted(rows(posts.quarantine_lines(spark, sf01)))


def test_batch_stats_stream(spark, sf01, stream_dir):
    out, ck = scratch(), scratch()
    S.batch_stats_stream(read_post_stream(spark, stream_dir, max_files_per_trigger=1), out, S.StreamSettings(ck)).awaitTermination()
    got = rows(read_out(spark, out))
    batch = {r[0]: r for r in rows(posts.stream_batch_stats(spark, sf01))}
    assert got
    for r in got:
        assert batch[r[0]] == r


def test_trending_posts_stream(spark, sf01, stream_dir):
    out, ck = scratch(), scratch()
    S.trending_posts(read_post_stream(spark, stream_dir, max_files_per_trigger=1), out, S.StreamSettings(ck)).awaitTermination()
    got = rows(read_out(spark, os.path.join(out, "ranking")).drop("batch_id"))
    batch = rows(engagement.trending_posts_stream(spark, sf01))
    emitted = {r[0] for r in got}
    assert emitted
    assert sorted(got) == sorted(r for r in batch if r[0] in emitted)


def test_dedupe_stream_keeps_first_delivery(spark, sf01):
    src = split_stream(sf01, 3)
    out, ck = scratch(), scratch()
    S.dedupe_stream(read_post_stream(spark, src, max_files_per_trigger=1), out, S.StreamSettings(ck)).awaitTermination()
    got = rows(read_out(spark, out).select("id", "seq"))
    batch = rows(posts.dedupe_posts(spark, sf01).select("id", "first_seq"))
    assert sorted(got) == sorted(batch)


def test_trend_over_first_deliveries_equals_dedup_batch(spark, sf01):
    src = split_stream(sf01, 3)
    firsts, ck1, out, ck2 = scratch(), scratch(), scratch(), scratch()
    S.dedupe_stream(read_post_stream(spark, src, max_files_per_trigger=1), firsts, S.StreamSettings(ck1)).awaitTermination()
    # Each committed batch of the first stage is read whole.
    staged = read_post_stream(spark, firsts)
    S.trending_tags(staged, load_profile(spark, sf01, "stream"), out, S.StreamSettings(ck2)).awaitTermination()
    got = rows(read_out(spark, os.path.join(out, "ranking")).drop("batch_id"))
    batch = rows(tags.trending_tags_stream_dedup(spark, sf01))
    emitted = {r[0] for r in got}
    assert emitted and sorted(got) == sorted(r for r in batch if r[0] in emitted)


def test_approx_top_tags_stream(spark, sf01, stream_dir):
    out, ck = scratch(), scratch()
    q = S.approx_top_tags(read_post_stream(spark, stream_dir, max_files_per_trigger=1), load_profile(spark, sf01, "stream"), out,
                          S.StreamSettings(ck), counters=200)
    q.awaitTermination()
    tops = read_out(spark, os.path.join(out, "top"))
    assert tops.groupBy("batch_id").count().agg(F.max("count")).first()[0] == 20
    top = rows(tops.where(F.col("batch_id") == tops.agg(F.max("batch_id")).first()[0]).drop("batch_id").orderBy("rank"))
    exact = dict(rows(tags.tag_counts_total(spark, sf01)))
    assert len(top) == 20 and all(abs(exact[t] - est) <= 3.5 * sum(exact.values()) / 200 for _, t, est in top)


def split_archive(src_base, name, parts):
    """Write an archive table as ``parts`` files in store-time order."""
    d = tempfile.mkdtemp(prefix="run-archive-", dir="/tmp")
    t = pq.read_table(os.path.join(src_base, f"{name}.parquet")).sort_by("timestamp")
    n = t.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(d, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), path)
        deliver_in_order(path, i)
    return d


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
@pytest.mark.parametrize("clip", [True, False])
def test_stored_trend_stream(spark, request, dataset, clip):
    from tagpulse.plans import stored

    sf01 = request.getfixturevalue(dataset)
    tw = stored_stream(spark, split_archive(sf01, "stored_tweets", 4), max_files=1)
    rt = stored_stream(spark, split_archive(sf01, "stored_retweets", 4), max_files=1)
    out, ck = scratch(), scratch()
    # Stored rows can arrive minutes late, so the watermark waits ten minutes.
    settings = S.StreamSettings(ck, watermark="10 minutes")
    S.stored_trend(tw, rt, load_profile(spark, sf01, "stored"), out, settings, clip=clip).awaitTermination()
    got = rows(read_out(spark, os.path.join(out, "ranking")).drop("batch_id"))
    batch = rows((stored.trending_tags_stored if clip else stored.trending_tags_stored_full)(spark, sf01))
    emitted = {r[0] for r in got}
    assert emitted
    assert sorted(got) == sorted(r for r in batch if r[0] in emitted)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_engagement_ranking_stream(spark, request, dataset):
    sf01 = request.getfixturevalue(dataset)
    rt = stored_stream(spark, split_archive(sf01, "stored_retweets", 4), max_files=1)
    out, ck = scratch(), scratch()
    S.engagement_ranking(rt, out, S.StreamSettings(ck, watermark="10 minutes")).awaitTermination()
    got = rows(read_out(spark, os.path.join(out, "ranking")).drop("batch_id"))
    batch = rows(engagement.trending_posts(spark, sf01).select(
        "window_end", "tweet_id", "tweet_content", "favorite_count", "quote_count", "retweeted_count", "total", "timestamp", "rank"))
    emitted = {r[0] for r in got}
    assert emitted
    assert sorted(got) == sorted(r for r in batch if r[0] in emitted)
    snaps = rows(read_out(spark, os.path.join(out, "snapshots")).drop("batch_id"))
    assert len(snaps) == 2 * len(emitted)


def test_trending_terms_stream(spark, sf01, stream_dir):
    from tagpulse.plans import text
    from tagpulse.sources.tables import load_stopwords

    out, ck = scratch(), scratch()
    S.trending_terms(read_post_stream(spark, stream_dir, max_files_per_trigger=1), load_stopwords(spark, sf01, "text"), out,
                     S.StreamSettings(ck)).awaitTermination()
    got = rows(read_out(spark, os.path.join(out, "ranking")).drop("batch_id"))
    batch = rows(text.trending_terms(spark, sf01))
    emitted = {r[0] for r in got}
    assert emitted
    assert sorted(got) == sorted(r for r in batch if r[0] in emitted)


def test_engagement_upsert_survives_replays_and_broken_merges(spark, sf01):
    arch, out = split_archive(sf01, "stored_retweets", 3), scratch()
    expect = sorted(rows(engagement.engagement_latest_upsert(spark, sf01)))
    rejected = {(r.id, r.timestamp, r.retweeted_status) for r in engagement.observation_rejects(spark, sf01).collect()}
    for turn in range(2):
        S.engagement_upsert(stored_stream(spark, arch, max_files=1), out, S.StreamSettings(scratch())).awaitTermination()
        table = S.latest_engagement(spark, out)
        assert sorted(rows(table.read())) == expect
        assert sorted(map(repr, rows(S.unreadable_engagement(spark, out).read().drop("row_key")))) == sorted(map(repr, rejected))
        # A merge that ended before its list was written: its rows are not part of the table.
        last = max(int(d.split("=")[1]) for d in os.listdir(f"{out}/latest/rows"))
        table.read().limit(1).withColumn("part", F.lit(0)).write.partitionBy("part").parquet(f"{out}/latest/rows/version={last + 1}")


def test_a_merge_writes_only_the_parts_it_touches(spark):
    table = KeyedTable(spark, os.path.join(scratch(), "table"), "k long, at long, v string", "k", ("at", "v"), parts=8)
    assert rows(table.read()) == []
    table.merge(spark.createDataFrame([(k, 1, "a") for k in range(100)], "k long, at long, v string"))
    table.merge(spark.createDataFrame([(5, 2, "b"), (5, 2, "c"), (5, 0, "z")], "k long, at long, v string"))
    table.merge(spark.createDataFrame([(5, 1, "old")], "k long, at long, v string"))
    assert sorted(rows(table.read())) == sorted([(k, 1, "a") for k in range(100) if k != 5] + [(5, 2, "c")])
    assert [len([d for d in os.listdir(f"{table.path}/rows/version={v}") if d.startswith("part=")]) for v in (1, 2, 3)] == [8, 1, 1]


def test_raw_trend_stream_publishes_day_keys(spark, sf01, stream_dir):
    from tagpulse.functions.time import DAY_KEY

    out, ck = scratch(), scratch()
    lines = read_post_stream(spark, stream_dir, max_files_per_trigger=1)
    S.trending_tags(lines, load_profile(spark, sf01, "raw"), out, S.StreamSettings(ck), k=10, key_format=DAY_KEY, ttl_s=300).awaitTermination()
    got = rows(read_out(spark, os.path.join(out, "ranking")).drop("batch_id"))
    batch = rows(tags.trending_tags_raw(spark, sf01))
    emitted = {r[0] for r in got}
    assert emitted and sorted(got) == sorted(r for r in batch if r[0] in emitted)
    table = read_out(spark, os.path.join(out, "ranking_table")).drop("batch_id")
    assert table.columns == ["Words", "total"] and table.count() == len(got)
    snaps = rows(read_out(spark, os.path.join(out, "snapshots")).drop("batch_id"))
    for key, payload, written, expires in snaps:
        assert len(key) == 10 and key[2] == "/" and expires - written == 300 * 1_000_000


def test_tf_idf_waits_for_windows_that_batches_split(spark, sf01):
    from datetime import datetime, timezone

    from tagpulse.plans import text
    from tagpulse.sources.stream import END_OF_INPUT, set_clock

    # Batches end at any line, in the middle of windows.
    source, out, clock = split_stream(sf01, 7), scratch(), os.path.join(scratch(), "clock")
    settings = S.StreamSettings(scratch(), clock=clock)
    for at in (datetime(1970, 1, 1, tzinfo=timezone.utc), END_OF_INPUT):
        set_clock(spark, clock, at)
        S.tf_idf_by_window(read_post_stream(spark, source, max_files_per_trigger=1), out, settings).awaitTermination()
    found = rows(read_out(spark, out))
    got = {(r[0], r[1], r[2]): r[3] for r in found}
    want = {(r[0], r[1], r[2]): r[3] for r in rows(text.tf_idf_per_window(spark, sf01))}
    assert len(got) == len(found) and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_flatten_and_stats_restart_without_repeats(spark, sf01):
    src = split_stream(sf01, 4)
    live = tempfile.mkdtemp(prefix="run-live-", dir="/tmp")
    files = sorted(os.listdir(src))
    flat_out, flat_ck, stats_out, stats_ck = scratch(), scratch(), scratch(), scratch()

    def copy(names):
        for f in names:
            with open(os.path.join(src, f), "rb") as a, open(os.path.join(live, f), "wb") as b:
                b.write(a.read())
            deliver_in_order(os.path.join(live, f), files.index(f))

    def run():
        S.flatten_stream(read_post_stream(spark, live, max_files_per_trigger=1), flat_out, S.StreamSettings(flat_ck)).awaitTermination()
        S.batch_stats_stream(read_post_stream(spark, live, max_files_per_trigger=1), stats_out, S.StreamSettings(stats_ck)).awaitTermination()

    copy(files[:2])
    run()
    copy(files[2:])
    run()
    seqs = [r[0] for r in rows(read_out(spark, os.path.join(flat_out, "flat")).select("seq"))]
    assert len(seqs) == len(set(seqs))
    assert sorted(seqs) == sorted(r[0] for r in rows(posts.flatten_post_stream(spark, sf01).select("seq")))
    got = rows(read_out(spark, stats_out))
    windows = [r[0] for r in got]
    assert len(windows) == len(set(windows))
    batch = {r[0]: r for r in rows(posts.stream_batch_stats(spark, sf01))}
    assert all(batch[r[0]] == r for r in got)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_sample_reposts_stream_equals_batch(spark, request, dataset):
    sf01 = request.getfixturevalue(dataset)
    master = stored_stream(spark, split_archive(sf01, "stored_master", 4), max_files=1)
    out, ck = scratch(), scratch()
    S.sample_reposts(master, out, S.StreamSettings(ck, watermark="10 minutes")).awaitTermination()
    got = rows(read_out(spark, out))
    batch = rows(engagement.sample_reposts(spark, sf01))
    emitted = {r[0] for r in got}
    assert emitted
    assert sorted(got) == sorted(r for r in batch if r[0] in emitted)


def test_trending_tags_stream_on_odd_rows(spark, odd):
    src = split_stream(odd, 5)
    out, ck = scratch(), scratch()
    S.trending_tags(read_post_stream(spark, src, max_files_per_trigger=1), load_profile(spark, odd, "stream"), out,
                    S.StreamSettings(ck)).awaitTermination()
    got = rows(read_out(spark, os.path.join(out, "ranking")).drop("batch_id"))
    batch = rows(tags.trending_tags_stream(spark, odd))
    emitted = {r[0] for r in got}
    assert emitted and sorted(got) == sorted(r for r in batch if r[0] in emitted)


def test_published_snapshots_read_back_as_of(spark, sf01, stream_dir):
    import json as js
    from datetime import datetime, timezone

    from tagpulse.operators.snapshots import snapshot_as_of

    out, ck = scratch(), scratch()
    S.trending_tags(read_post_stream(spark, stream_dir, max_files_per_trigger=1), load_profile(spark, sf01, "stream"), out,
                    S.StreamSettings(ck)).awaitTermination()
    history = read_out(spark, os.path.join(out, "snapshots")).drop("batch_id")
    ranking = rows(read_out(spark, os.path.join(out, "ranking")).drop("batch_id"))
    last = max(r[0] for r in ranking)
    as_of = datetime.fromtimestamp(last / 1e6, timezone.utc)
    state = {r[0]: r[1] for r in rows(snapshot_as_of(history, as_of))}
    # Every key written within the hour before as_of is still live, with its window's ranking.
    key = as_of.strftime("%S/%M/%H/%d/%m/%Y")
    assert js.loads(state[key]) == [[t, n] for w, r, t, n in sorted(ranking) if w == last]
