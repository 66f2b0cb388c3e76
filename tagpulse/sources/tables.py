"""Batch readers for the post stream, the stored archives and the dictionaries.

Every reader returns a lazy DataFrame; Catalyst pushes later filters and
column selections into the Parquet scan.  Dictionaries (aliases, stopwords,
track terms, names) are caller data of bounded size: they are read with a hard
row limit and become constants of the query plan (``functions.lookup``), which
keeps the per-row work inside the JVM without a join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.tags import TagProfile

# Largest dictionary that is made part of a query plan, where it is sent to every executor.
MAX_DICTIONARY_ROWS = 1_000_000


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.<format>``)."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def post_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw stream: ``seq``, ``arrived_at``, ``line``."""
    return read_table(spark, base_dir, "post_lines").select("seq", "arrived_at", "line")


# Table of valid posts already parsed into the fixed post schema.
PARSED_POSTS = "parsed_posts"
# Stored archives with their JSON parts already decoded.
DECODED_TWEETS = "decoded_tweets"
DECODED_RETWEETS = "decoded_retweets"


# Jobs read derived tables only where this session setting is "true": a derived
# table lacks the source rows that came after it was written.
USE_DERIVED = "spark.tagpulse.useDerivedTables"


def derived_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """Derived table ``name`` under ``base_dir``; None when it does not exist or the session does not ask for it.

    Local paths are checked directly; other file systems are asked through
    Spark, which reports a missing path when the table is read.
    """
    from pyspark.errors import AnalysisException

    if spark.conf.get(USE_DERIVED, "false") != "true":
        return None
    path = table_path(base_dir, name)
    if "://" not in path or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        if not os.path.exists(local):
            return None
    try:
        return read_table(spark, base_dir, name)
    except AnalysisException:
        return None


def parsed_posts(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """The materialised parsed posts under ``base_dir``, or None when there are none or they are not asked for.

    Reading it replaces parsing the raw lines: Parquet's nested-column
    pruning reads only the post fields a job selects.
    """
    table = derived_table(spark, base_dir, PARSED_POSTS)
    return None if table is None else table.select("seq", "arrived_at", "post")


def infer_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON post files inferring the schema (batch only, for exploration).

    Jobs use the fixed post schema instead: inference scans the data first
    and a field missing from every row would not exist at all.
    """
    return spark.read.json(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def bounded_collect(df: DataFrame, what: str) -> list:
    """Collect a dictionary table, refusing more than ``MAX_DICTIONARY_ROWS`` rows."""
    rows = df.limit(MAX_DICTIONARY_ROWS + 1).collect()
    if len(rows) > MAX_DICTIONARY_ROWS:
        raise ValueError(f"{what} has more than {MAX_DICTIONARY_ROWS} rows")
    return rows


# Dictionary contents already read, by query and the identity of the files read.
_DICTIONARIES: dict[tuple, tuple] = {}


def _path_identity(path: str) -> tuple | None:
    """(file, size, modification time) of every file under a local path; None for other file systems."""
    from urllib.parse import urlparse

    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return None
    local = parsed.path if parsed.scheme else path
    if os.path.isfile(local):
        st = os.stat(local)
        return ((local, st.st_size, st.st_mtime_ns),)
    out = []
    for root, _, files in os.walk(local):
        for f in sorted(files):
            st = os.stat(os.path.join(root, f))
            out.append((os.path.join(root, f), st.st_size, st.st_mtime_ns))
    return tuple(sorted(out)) if out else None


def cached_dictionary(key: tuple, path: str, build, what: str, convert) -> tuple:
    """``convert(bounded_collect(build()))``, reused while the files at ``path`` are unchanged.

    Dictionaries are tiny and read by every job; jobs built repeatedly in one
    process skip the small Spark job when the same files were read before.
    Files on remote file systems are read every time.
    """
    try:
        identity = _path_identity(path)
    except OSError:
        identity = None
    if identity is not None and (key, identity) in _DICTIONARIES:
        return _DICTIONARIES[(key, identity)]
    value = convert(bounded_collect(build(), what))
    if identity is not None:
        _DICTIONARIES[(key, identity)] = value
    return value


def load_aliases(spark: SparkSession, base_dir: str, profile: str) -> tuple[tuple[str, str], ...]:
    """Alias rules of a profile in ``rule_id`` order."""
    def build() -> DataFrame:
        table = read_table(spark, base_dir, "tag_aliases")
        return table.where(F.col("profile") == profile).orderBy("rule_id").select("alias", "canonical")

    return cached_dictionary(
        ("aliases", profile), table_path(base_dir, "tag_aliases"), build, "tag_aliases",
        lambda rows: tuple((r["alias"], r["canonical"]) for r in rows),
    )


def load_stopwords(spark: SparkSession, base_dir: str, profile: str) -> tuple[str, ...]:
    """Stopwords of a profile, as stored (case kept)."""
    def build() -> DataFrame:
        return read_table(spark, base_dir, "stop_terms").where(F.col("profile") == profile).orderBy("term_id").select("term")

    return cached_dictionary(
        ("stopwords", profile), table_path(base_dir, "stop_terms"), build, "stop_terms", lambda rows: tuple(r["term"] for r in rows)
    )


def load_track_terms(spark: SparkSession, base_dir: str) -> tuple[str, ...]:
    def build() -> DataFrame:
        return read_table(spark, base_dir, "track_terms").orderBy("term_id").select("term")

    return cached_dictionary(
        ("track_terms",), table_path(base_dir, "track_terms"), build, "track_terms", lambda rows: tuple(r["term"] for r in rows)
    )


def load_entity_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The caller's name list (``name_id``, ``name``, ``kind``)."""
    return read_table(spark, base_dir, "entity_names").select("name_id", "name", "kind")


def load_profile(spark: SparkSession, base_dir: str, profile: str) -> TagProfile:
    """Build a tag profile from the alias and stopword dictionaries.

    ``raw`` keeps tags as typed; ``stream`` and ``stored`` upper-case, alias,
    split and de-duplicate.
    """
    stops = load_stopwords(spark, base_dir, profile)
    if profile == "raw":
        return TagProfile(name=profile, stopwords=stops, upper=False, split_dash=False, distinct=False)
    return TagProfile(name=profile, aliases=load_aliases(spark, base_dir, profile), stopwords=stops)
