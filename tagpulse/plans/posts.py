"""Jobs over the raw post stream: parsing, quarantine, projections, tracking,
de-duplication, lateness and per-batch statistics.

Each job is a function of ``(spark, base_dir)`` returning a lazy DataFrame;
``base_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import posts as P
from tagpulse.sources.tables import PARSED_POSTS, load_track_terms, parsed_posts, post_lines

BATCH_SECONDS = 10
LATENESS_SECONDS = 60

# Jobs of this module, by name.
JOBS = (
    "parse_posts",
    "apply_deletions",
    "quarantine_lines",
    "project_core",
    "project_extended",
    "quote_pairs",
    "post_texts",
    "flatten_post_stream",
    "track_posts",
    "dedupe_posts",
    "late_arrivals",
    "stream_batch_stats",
)


def valid(spark: SparkSession, base_dir: str, fields=None) -> DataFrame:
    """Valid posts ``(seq, arrived_at, post)``.

    Each line is parsed, into only ``fields`` of the post, unless the session
    asks for derived tables and ``base_dir`` has ``parsed_posts`` (see
    :func:`materialize_posts`).
    """
    parsed = parsed_posts(spark, base_dir)
    if parsed is not None:
        return parsed
    return P.valid_posts(post_lines(spark, base_dir), fields)


def materialize_posts(spark: SparkSession, base_dir: str, out_path: str | None = None) -> None:
    """Parse the raw lines once and store the valid posts as a typed table.

    The table (``<base_dir>/parsed_posts.parquet`` by default) holds ``seq``,
    ``arrived_at`` and the whole ``post`` struct, partitioned by arrival
    date.  With ``spark.tagpulse.useDerivedTables`` set to true, jobs over the
    stream then read only the nested columns they use instead of parsing JSON
    again.  A table that exists is left as it is, so repeating this changes
    nothing; lines that came later are in a table written to a new place.
    """
    from pyspark.sql import functions as F

    from tagpulse.functions.time import local_date
    from tagpulse.sources.tables import table_path

    rows = P.valid_posts(post_lines(spark, base_dir)).withColumn("arrival_date", local_date(F.col("arrived_at"), "UTC"))
    rows.write.mode("ignore").partitionBy("arrival_date").parquet(out_path or table_path(base_dir, PARSED_POSTS))


def parse_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed post rows with a fixed schema, one per valid line."""
    return P.typed_posts(valid(spark, base_dir, P.TYPED_FIELDS))


def quarantine_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line that is not a usable post, with the reason."""
    return P.quarantine_lines(post_lines(spark, base_dir))


def project_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid post's text, quote flag and own hashtag list."""
    return P.project_core(valid(spark, base_dir, P.CORE_FIELDS))


def project_extended(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid post's long-form text and tags, and the text it quotes."""
    return P.project_extended(valid(spark, base_dir, P.EXTENDED_FIELDS))


def quote_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quoting posts' texts next to the texts they quote."""
    return P.quote_pairs(valid(spark, base_dir, P.QUOTE_FIELDS))


def post_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text of every valid post that has one."""
    return P.post_texts(valid(spark, base_dir, P.TEXT_FIELDS))


def flatten_post_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid line as one flat row of the post, long form, original and quote."""
    return P.flatten_posts(valid(spark, base_dir, P.FLAT_FIELDS))


def apply_deletions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid posts that are left once the stream's delete notices are honoured."""
    return P.apply_deletions(post_lines(spark, base_dir))


def track_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts matching a tracked hashtag or keyword, with the matched terms."""
    terms = load_track_terms(spark, base_dir)
    return P.track_posts(valid(spark, base_dir, P.TRACK_FIELDS), terms).select("seq", "id", "matched")


def dedupe_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post id: first delivery and number of deliveries."""
    return P.dedupe_posts(valid(spark, base_dir, P.ID_FIELDS))


def late_arrivals(spark: SparkSession, base_dir: str, lateness_s: float = LATENESS_SECONDS) -> DataFrame:
    """Posts that arrived more than ``lateness_s`` seconds after creation."""
    return P.late_arrivals(valid(spark, base_dir, P.LATE_FIELDS), lateness_s)


def stream_batch_stats(spark: SparkSession, base_dir: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Lines, valid posts, rejected lines and retweets per arrival batch."""
    return P.batch_stats(post_lines(spark, base_dir), seconds)


# Reference SQL (DuckDB) stating the results of the jobs above over the same
# tables, used to test them.  A valid line is a JSON object whose id is a
# JSON integer that fits in 64 bits.
VALID_LINES_SQL = """valid_lines AS (
  SELECT seq, arrived_at, line, TRY_CAST(json_extract(line, '$.id') AS BIGINT) AS id
  FROM post_lines
  WHERE CASE WHEN json_valid(line) THEN
          CASE WHEN json_type(line) = 'OBJECT'
               THEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT')
                    AND TRY_CAST(json_extract(line, '$.id') AS BIGINT) IS NOT NULL
               ELSE FALSE END
        ELSE FALSE END
)"""

DEDUPE_POSTS_SQL = f"""WITH {VALID_LINES_SQL}
SELECT id, min(seq) AS first_seq, arg_min(arrived_at, seq) AS first_arrived_at, count(*) AS deliveries
FROM valid_lines GROUP BY id"""

POST_TEXTS_SQL = f"""WITH {VALID_LINES_SQL}
SELECT seq, id, json_extract_string(line, '$.text') AS text
FROM valid_lines WHERE json_type(line, '$.text') = 'VARCHAR'"""

PARSE_POSTS_SQL = f"""WITH {VALID_LINES_SQL}
SELECT seq, arrived_at, id,
  try_strptime(json_extract_string(line, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created,
  CASE WHEN json_type(line, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, '$.user.id') AS BIGINT) END AS user_id,
  CASE WHEN json_type(line, '$.lang') = 'VARCHAR' THEN json_extract_string(line, '$.lang') END AS lang,
  CASE WHEN json_type(line, '$.text') = 'VARCHAR' THEN json_extract_string(line, '$.text') END AS text,
  CASE WHEN json_type(line, '$.retweeted_status.id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(line, '$.retweeted_status.id') AS BIGINT) END AS retweet_of,
  CASE WHEN json_type(line, '$.quoted_status.id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(line, '$.quoted_status.id') AS BIGINT) END AS quote_of
FROM valid_lines"""

LATE_ARRIVALS_SQL = f"""WITH {VALID_LINES_SQL},
created AS (
  SELECT seq, id, arrived_at,
         try_strptime(json_extract_string(line, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created
  FROM valid_lines
)
SELECT seq, id, created, arrived_at, (epoch_us(arrived_at) - epoch_us(created)) // 1000 AS delay_ms
FROM created
WHERE created IS NOT NULL AND epoch_us(arrived_at) - epoch_us(created) > 60000000"""

QUARANTINE_LINES_SQL = """SELECT seq, arrived_at, line, reason FROM (
  SELECT seq, arrived_at, line,
    CASE WHEN regexp_full_match(line, '[ \\t\\n\\x0b\\f\\r]*') THEN 'blank'
         WHEN NOT json_valid(line) THEN 'malformed'
         ELSE CASE WHEN json_type(line) <> 'OBJECT' THEN 'malformed'
                   WHEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT')
                        AND TRY_CAST(json_extract(line, '$.id') AS BIGINT) IS NOT NULL THEN NULL
                   ELSE 'no_id' END
    END AS reason
  FROM post_lines
) WHERE reason IS NOT NULL"""

STREAM_BATCH_STATS_SQL = """WITH flags AS (
  SELECT arrived_at,
    CASE WHEN json_valid(line) THEN
      CASE WHEN json_type(line) = 'OBJECT'
           THEN json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(line, '$.id') AS BIGINT) IS NOT NULL
           ELSE FALSE END
    ELSE FALSE END AS is_post,
    CASE WHEN json_valid(line) THEN
      CASE WHEN json_type(line) = 'OBJECT' THEN coalesce(json_type(line, '$.retweeted_status') = 'OBJECT', FALSE) ELSE FALSE END
    ELSE FALSE END AS has_original
  FROM post_lines
)
SELECT to_timestamp((epoch_us(arrived_at) // 10000000 + 1) * 10) AS window_end,
  count(*) AS lines,
  count(*) FILTER (WHERE is_post) AS posts,
  count(*) - count(*) FILTER (WHERE is_post) AS rejected,
  count(*) FILTER (WHERE is_post AND has_original) AS retweets
FROM flags GROUP BY 1"""

QUOTE_PAIRS_SQL = f"""WITH {VALID_LINES_SQL}
SELECT seq, id,
  CASE WHEN json_type(line, '$.text') = 'VARCHAR' THEN json_extract_string(line, '$.text') END AS text,
  CASE WHEN json_type(line, '$.quoted_status.id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(line, '$.quoted_status.id') AS BIGINT) END AS quoted_id,
  CASE WHEN json_type(line, '$.quoted_status.text') = 'VARCHAR' THEN json_extract_string(line, '$.quoted_status.text') END AS quoted_text
FROM valid_lines WHERE json_type(line, '$.quoted_status') = 'OBJECT'"""


def _json_text_sql(path: str) -> str:
    return f"CASE WHEN json_type(line, '{path}') = 'VARCHAR' THEN json_extract_string(line, '{path}') END"


def _json_tag_array_sql(path: str) -> str:
    """``path[].text`` keeping NULL entries for NULL elements or texts; NULL when not an array."""
    return f"""CASE WHEN json_type(line, '{path}') = 'ARRAY' THEN
      list_transform(json_extract(line, '{path}[*]'), lambda e: CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.text') = 'VARCHAR'
                                                                     THEN json_extract_string(e, '$.text') END) END"""


PROJECT_CORE_SQL = f"""WITH {VALID_LINES_SQL}
SELECT seq, {_json_text_sql('$.text')} AS text,
  CASE WHEN json_type(line, '$.is_quote_status') = 'BOOLEAN' THEN CAST(json_extract(line, '$.is_quote_status') AS BOOLEAN) END AS is_quote_status,
  {_json_tag_array_sql('$.entities.hashtags')} AS hashtag
FROM valid_lines"""

PROJECT_EXTENDED_SQL = f"""WITH {VALID_LINES_SQL}
SELECT seq, {_json_text_sql('$.extended_tweet.full_text')} AS extended_text,
  {_json_tag_array_sql('$.extended_tweet.entities.hashtags')} AS extended_hashtag,
  {_json_text_sql('$.quoted_status.text')} AS quoted_text
FROM valid_lines"""
