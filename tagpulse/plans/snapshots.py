"""Jobs over the history of published rankings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import snapshots
from tagpulse.sources.tables import read_table

AS_OF = datetime(2025, 6, 20, 15, 5, 0, tzinfo=timezone.utc)

# Jobs of this module, by name.
JOBS = (
    "snapshot_as_of",
    "snapshot_payload_rows",
)


def snapshot_as_of(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The published rankings a key-value store would return at ``as_of``."""
    return snapshots.snapshot_as_of(read_table(spark, base_dir, "ranking_snapshots"), as_of)


def snapshot_payload_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored hashtag rankings unpacked into one row per ranked tag."""
    return snapshots.payload_rows(read_table(spark, base_dir, "ranking_snapshots"))


# Reference SQL (DuckDB) for the jobs above, used to test them.
SNAPSHOT_AS_OF_SQL = """WITH written AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY written_at DESC, snap_id DESC) AS newest
  FROM ranking_snapshots WHERE written_at <= TIMESTAMPTZ '2025-06-20 15:05:00+00'
)
SELECT key, payload, written_at, expires_at FROM written
WHERE newest = 1 AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2025-06-20 15:05:00+00')"""

SNAPSHOT_PAYLOAD_ROWS_SQL = """WITH arrays AS (
  SELECT snap_id, key, written_at, payload FROM ranking_snapshots
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE FALSE END
),
elements AS (
  SELECT snap_id, key, written_at, i, json_extract(payload, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i FROM arrays)
)
SELECT snap_id, key, written_at, CAST(i + 1 AS INTEGER) AS position,
       json_extract_string(e, '$[0]') AS tag, CAST(json_extract(e, '$[1]') AS BIGINT) AS n
FROM elements
WHERE json_type(e) = 'ARRAY' AND json_array_length(e) = 2
  AND json_type(e, '$[0]') = 'VARCHAR' AND json_type(e, '$[1]') IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(json_extract(e, '$[1]') AS BIGINT) IS NOT NULL"""
