"""Each job with reference SQL gives the same rows as that SQL run in DuckDB."""

import os
from datetime import datetime, timezone

import duckdb
import pytest

from collected import rows
from tagpulse.plans import engagement, posts, snapshots, stored

JOBS = {
    "dedupe_posts": (posts.dedupe_posts, posts.DEDUPE_POSTS_SQL),
    "post_texts": (posts.post_texts, posts.POST_TEXTS_SQL),
    "parse_posts": (posts.parse_posts, posts.PARSE_POSTS_SQL),
    "late_arrivals": (posts.late_arrivals, posts.LATE_ARRIVALS_SQL),
    "quarantine_lines": (posts.quarantine_lines, posts.QUARANTINE_LINES_SQL),
    "stream_batch_stats": (posts.stream_batch_stats, posts.STREAM_BATCH_STATS_SQL),
    "snapshot_as_of": (snapshots.snapshot_as_of, snapshots.SNAPSHOT_AS_OF_SQL),
    "snapshot_payload_rows": (snapshots.snapshot_payload_rows, snapshots.SNAPSHOT_PAYLOAD_ROWS_SQL),
    "lookback_scan": (stored.lookback_scan, stored.LOOKBACK_SCAN_SQL),
    "master_flag_check": (stored.master_flag_check, stored.MASTER_FLAG_CHECK_SQL),
    "quarantine_stored_rows": (stored.quarantine_stored_rows, stored.QUARANTINE_STORED_ROWS_SQL),
    "engagement_observations": (engagement.engagement_observations, engagement.ENGAGEMENT_OBSERVATIONS_SQL),
    "engagement_latest_upsert": (engagement.engagement_latest_upsert, engagement.LATEST_ENGAGEMENT_SQL),
    "trending_posts": (engagement.trending_posts, engagement.TRENDING_POSTS_SQL),
    "trending_posts_full": (engagement.trending_posts_full, engagement.TRENDING_POSTS_FULL_SQL),
    "sample_reposts": (engagement.sample_reposts, engagement.SAMPLE_REPOSTS_SQL),
    "quote_pairs": (posts.quote_pairs, posts.QUOTE_PAIRS_SQL),
    "project_core": (posts.project_core, posts.PROJECT_CORE_SQL),
    "project_extended": (posts.project_extended, posts.PROJECT_EXTENDED_SQL),
    "trending_posts_stream": (engagement.trending_posts_stream, engagement.TRENDING_POSTS_STREAM_SQL),
    "stored_tag_lists": (stored.stored_tag_lists, stored.STORED_TAG_LISTS_SQL),
    "decode_stored_posts": (stored.decode_stored_posts, stored.DECODE_STORED_POSTS_SQL),
}

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _micros(v):
    if isinstance(v, datetime):
        d = v - EPOCH
        return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
    return v


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    return [tuple(list(x) if isinstance(x, list) else _micros(x) for x in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("dataset", ["sf01", "odd", "sf1"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, request, dataset, name):
    base = request.getfixturevalue(dataset)
    job, sql = JOBS[name]
    assert sorted(rows(job(spark, base)), key=repr) == sorted(duck(base, sql), key=repr)
