"""The whole application: archives, rankings and store, in any batches, formats and across restarts."""

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

import brute as B
from collected import rows
from tagpulse.operators.snapshots import snapshot_as_of
from tagpulse.plans import engagement, live as runs, posts, stored, tags
from tagpulse.sources.archive import ARCHIVE_ZONE, stored_table
from tagpulse.sources.sinks import write_batch
from tagpulse.sources.stream import read_post_stream
from tagpulse.streaming import jobs, live
from test_streaming import scratch, split_stream


def parsed(text):
    return None if text is None else json.loads(text)


def archived(base):
    """The three archives worked out one line at a time."""
    from datetime import datetime, timedelta, timezone

    out, arrival = [], {r["seq"]: B.micros(r["arrived_at"]) for r in B.table(base, "post_lines")}
    for p in B.posts(base):
        o, at = p["post"], arrival[p["seq"]]
        local = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=at, hours=9)
        is_retweet = isinstance(o.get("retweeted_status"), dict)
        parts = [json.dumps(o[k], sort_keys=True) if isinstance(o.get(k), dict) else None for k in ("entities", "retweeted_status", "quoted_status", "extended_tweet")]
        row = (
            o["id"], *(B.s_or_none(x) for x in (o.get("created_at"), o.get("text"), B.get(o, "user", "screen_name"), o.get("lang"))),
            o.get("truncated") is True, is_retweet, o.get("is_quote_status") is True, *parts, f"{local:%Y-%m-%d}", local.hour, at,
        )
        out += [("stored_master", *row), ("stored_retweets" if is_retweet else "stored_tweets", *row)]
    return sorted(out, key=repr)


def canonical(found):
    return sorted(((*r[:9], *(None if x is None else json.dumps(json.loads(x), sort_keys=True) for x in r[9:13]), *r[13:]) for r in found), key=repr)


@pytest.mark.parametrize(("name", "fmt"), [("sf01", "parquet"), ("odd", "orc"), ("odd", "json")])
def test_archives_hold_every_post(spark, request, name, fmt):
    base = request.getfixturevalue(name)
    assert canonical(map(tuple, runs.archive_round_trip(spark, base, fmt).collect())) == archived(base)


def test_wrong_types_are_not_stored(spark):
    made = '{"id":1,"text":5,"truncated":"true","entities":"{}","retweeted_status":[{"id":2}],"quoted_status":{},"user":{"screen_name":"a"}}'
    row = stored.stored.stream_as_stored(spark.createDataFrame([(made,)], "line string").withColumn("arrived_at", F.current_timestamp())).first()
    assert (row.text, row.truncated, row.entities, row.retweeted, row.retweeted_status, row.quoted_status, row.user) == (None, False, None, False, None, "{}", "a")


def test_a_repeated_batch_is_stored_once(spark, sf01):
    out, checkpoint, source = scratch(), scratch(), split_stream(sf01, 3)
    for _ in range(2):
        jobs.archive_stream(read_post_stream(spark, source, max_files_per_trigger=1), out, jobs.StreamSettings(checkpoint))
        # Forget that the last batch was done, as if the job had died just before noting it.
        commits = os.path.join(checkpoint, "stored_master", "commits")
        last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
        aside = scratch()
        for name in (last, f".{last}.crc"):
            os.rename(os.path.join(commits, name), os.path.join(aside, name))
    n = posts.parse_posts(spark, sf01).count()
    assert stored_table(spark, out, "stored_master").count() == n
    assert sum(stored_table(spark, out, name).count() for name in ("stored_tweets", "stored_retweets")) == n


def as_found(snaps):
    def value(key, payload):
        items = json.loads(payload)
        return [json.loads(x) if isinstance(x, str) else x for x in items]

    return sorted(((r[0], json.dumps(value(r[0], r[1]), sort_keys=True), r[2], r[3]) for r in rows(snaps)), key=repr)


@pytest.fixture(scope="module")
def expected_store(spark, sf01):
    """The store's writes worked out by the batch jobs on archives of the same stream."""
    base = scratch()
    master = stored.archive_post_stream(spark, sf01)
    master.where("not retweeted").write.parquet(f"{base}/stored_tweets.parquet")
    master.where("retweeted").write.parquet(f"{base}/stored_retweets.parquet")
    for name in ("tag_aliases", "stop_terms"):
        os.symlink(f"{sf01}/{name}.parquet", f"{base}/{name}.parquet")
    writes = tags.publish_tag_snapshots(spark, sf01).unionByName(stored.stored_snapshot_rows(spark, base)).unionByName(engagement.post_snapshot_rows(spark, base))
    assert ARCHIVE_ZONE == "+09:00"
    return as_found(snapshot_as_of(writes, runs.STORE_AS_OF))


def test_store_equals_batch_jobs(spark, sf01, expected_store):
    found = as_found(runs.live_ranking_store(spark, sf01))
    assert {k for k, *_ in found} > {"hashtag", "tweetRank"}
    assert found == expected_store


def test_store_in_small_batches_and_across_restarts(spark, sf01, expected_store):
    source, out, checkpoint = split_stream(sf01, 5), scratch(), scratch()
    late = [os.path.join(source, f"part-00{i}.parquet") for i in (3, 4)]
    settings = jobs.StreamSettings(checkpoint, watermark="10 minutes", fmt="orc")
    hidden = [os.path.join(scratch(), os.path.basename(f)) for f in late]
    for a, b in zip(late, hidden):
        os.rename(a, b)
    lines = lambda: read_post_stream(spark, source, max_files_per_trigger=1)
    # The first run sees part of the stream and stops; the second continues it.
    live.set_clock(spark, f"{checkpoint}/clock", runs.datetime(1970, 1, 1, tzinfo=runs.timezone.utc))
    first = live.replace(settings, clock=f"{checkpoint}/clock")
    for query in live.start_live(lines(), sf01, out, first, "json"):
        query.awaitTermination()
    for a, b in zip(late, hidden):
        os.rename(b, a)
    live.replay(lines(), sf01, out, settings, "json")
    before = as_found(live.published(spark, out, "orc"))
    assert as_found(snapshot_as_of(live.published(spark, out, "orc"), runs.STORE_AS_OF)) == expected_store
    live.replay(lines(), sf01, out, settings, "json")
    assert as_found(live.published(spark, out, "orc")) == before
    assert spark.read.parquet(f"{out}/quarantine").count() == posts.quarantine_lines(spark, sf01).count()


def test_any_data_source_can_be_the_store(spark):
    class LineWriter(DataSourceWriter):
        def __init__(self, folder):
            self.folder = folder

        def write(self, rows):
            found = [json.dumps([row.key, row.batch_id]) for row in rows]
            with open(tempfile.mkstemp(dir=self.folder)[1], "w") as file:
                file.write("\n".join(found))
            return WriterCommitMessage()

    class LineStore(DataSource):
        """A store of its own kind: each task appends its rows to a folder as lines of text."""

        @classmethod
        def name(cls):
            return "linestore"

        def writer(self, schema, overwrite):
            return LineWriter(self.options["folder"])

    spark.dataSource.register(LineStore)
    folder = scratch()
    os.mkdir(f"{folder}/snapshots")
    write_batch(spark.createDataFrame([("a",), ("b",)], "key string"), "/unused/snapshots", 7, "linestore", {"folder": f"{folder}/{{name}}"})
    lines = [json.loads(x) for f in os.listdir(f"{folder}/snapshots") for x in open(f"{folder}/snapshots/{f}").read().splitlines()]
    assert sorted(lines) == [["a", 7], ["b", 7]]


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_streams_over_archives_equal_batch_jobs(spark, request, name):
    base = request.getfixturevalue(name)
    ranking = rows(stored.trending_tags_stored(spark, base))
    last = max((r[0] for r in ranking), default=None)
    assert sorted(rows(runs.stored_trend_stream(spark, base))) == sorted((*r, r[0] == last) for r in ranking)
    assert sorted(map(repr, rows(runs.sample_reposts_stream(spark, base)))) == sorted(map(repr, rows(engagement.sample_reposts(spark, base))))
    assert sorted(rows(runs.engagement_upsert_replay(spark, base))) == sorted(rows(engagement.engagement_latest_upsert(spark, base)))


def test_each_batch_of_a_replay_is_spread_over_files(spark, sf01, monkeypatch):
    upsert, merged = jobs.engagement_upsert, []

    def watched(stream, out, settings):
        merged.append((upsert(stream, out, settings), out))
        return merged[-1][0]

    monkeypatch.setattr(jobs, "engagement_upsert", watched)
    monkeypatch.setattr(runs, "FILE_ROWS", 100, raising=False)
    found = rows(runs.engagement_upsert_replay(spark, sf01))
    assert sorted(found) == sorted(rows(engagement.engagement_latest_upsert(spark, sf01)))
    folder = os.path.join(os.path.dirname(merged[0][1]), "deliveries").removeprefix("file:")
    sizes = [pq.read_metadata(os.path.join(folder, f)).num_rows for f in os.listdir(folder) if f.endswith(".parquet")]
    assert max(sizes) <= 100
    assert sum(sizes) == stored_table(spark, sf01, "stored_retweets").count()
    assert [len({p.batchId for p in query.recentProgress if p.numInputRows}) for query, _ in merged] == [3, 3]
