"""Reference SQL (DuckDB) for the jobs whose results SQL can state exactly.

Each statement lives beside its job and reads the tables registered as views
under their names.  Tag and text jobs have none: DuckDB's Unicode case
mapping and regular expressions differ from Spark's, so those jobs are tested
against brute-force Python versions instead.
"""

from __future__ import annotations

from tagpulse.plans import engagement, posts, snapshots, stored


def oracle_queries() -> dict[str, str]:
    return {
        "dedupe_posts": posts.DEDUPE_POSTS_SQL,
        "post_texts": posts.POST_TEXTS_SQL,
        "parse_posts": posts.PARSE_POSTS_SQL,
        "late_arrivals": posts.LATE_ARRIVALS_SQL,
        "quarantine_lines": posts.QUARANTINE_LINES_SQL,
        "stream_batch_stats": posts.STREAM_BATCH_STATS_SQL,
        "snapshot_as_of": snapshots.SNAPSHOT_AS_OF_SQL,
        "snapshot_payload_rows": snapshots.SNAPSHOT_PAYLOAD_ROWS_SQL,
        "lookback_scan": stored.LOOKBACK_SCAN_SQL,
        "master_flag_check": stored.MASTER_FLAG_CHECK_SQL,
        "quarantine_stored_rows": stored.QUARANTINE_STORED_ROWS_SQL,
        "engagement_observations": engagement.ENGAGEMENT_OBSERVATIONS_SQL,
        "engagement_latest_upsert": engagement.LATEST_ENGAGEMENT_SQL,
        "trending_posts": engagement.TRENDING_POSTS_SQL,
        "trending_posts_full": engagement.TRENDING_POSTS_FULL_SQL,
        "sample_reposts": engagement.SAMPLE_REPOSTS_SQL,
        "quote_pairs": posts.QUOTE_PAIRS_SQL,
        "project_core": posts.PROJECT_CORE_SQL,
        "project_extended": posts.PROJECT_EXTENDED_SQL,
        "trending_posts_stream": engagement.TRENDING_POSTS_STREAM_SQL,
        "stored_tag_lists": stored.STORED_TAG_LISTS_SQL,
        "decode_stored_posts": stored.DECODE_STORED_POSTS_SQL,
    }
