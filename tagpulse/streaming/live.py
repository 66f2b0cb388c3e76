"""The whole application on one live post stream.

The stream is archived; hashtags are ranked as they arrive, and hashtags and
retweeted posts again from the archives; every ranking is published to one
key-value store.  Lines that are no posts are kept aside.  Under the output
folder lie ``archive``, ``store`` and ``quarantine``; every stream continues
from its own folder under the checkpoint after a restart.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagpulse.functions.schemas import SNAPSHOT
from tagpulse.sources.archive import stored_stream
from tagpulse.sources.stream import END_OF_INPUT, set_clock
from tagpulse.sources.tables import load_profile, table_path
from tagpulse.streaming import jobs

# The rankings, each in its own part of the store.
RANKINGS = ("live_tags", "stored_tags", "posts")


def start_rankings(
    lines: DataFrame, tables_dir: str, out_dir: str, settings: jobs.StreamSettings, archive_format: str = "parquet"
) -> list[StreamingQuery]:
    """Start the three rankings and the quarantine of unusable lines.

    ``tables_dir`` holds the alias and stopword tables.  The archives must be there.
    """
    spark = lines.sparkSession

    def own(name: str) -> tuple[str, jobs.StreamSettings]:
        return os.path.join(out_dir, "store", name), replace(settings, checkpoint=os.path.join(settings.checkpoint, name))

    def archive(name: str) -> DataFrame:
        return stored_stream(spark, table_path(os.path.join(out_dir, "archive"), name, archive_format), archive_format)

    return [
        jobs.trending_tags(lines, load_profile(spark, tables_dir, "stream"), *own("live_tags")),
        jobs.stored_trend(archive("stored_tweets"), archive("stored_retweets"), load_profile(spark, tables_dir, "stored"), *own("stored_tags")),
        jobs.engagement_ranking(archive("stored_retweets"), *own("posts")),
        jobs.quarantine_stream(lines, os.path.join(out_dir, "quarantine"), own("quarantine")[1]),
    ]


def start_live(
    lines: DataFrame, tables_dir: str, out_dir: str, settings: jobs.StreamSettings, archive_format: str = "parquet"
) -> list[StreamingQuery]:
    """Archive the stream and keep all rankings up to date until the queries are stopped."""
    archives = jobs.archive_stream(lines, os.path.join(out_dir, "archive"), _part(settings, "archive"), fmt=archive_format)
    return [*archives, *start_rankings(lines, tables_dir, out_dir, settings, archive_format)]


def _part(settings: jobs.StreamSettings, name: str) -> jobs.StreamSettings:
    return replace(settings, checkpoint=os.path.join(settings.checkpoint, name))


def run_to_end(spark: SparkSession, settings: jobs.StreamSettings, start: Callable[[jobs.StreamSettings], list[StreamingQuery]]) -> None:
    """Run streams over all input that is there, then set their clock to the end so that every window closes.

    ``start`` starts the streams with the settings it is given.  Running this
    again with the same checkpoint repeats nothing.
    """
    clock = os.path.join(settings.checkpoint, "clock")
    settings = replace(settings, trigger="available_now", clock=clock)
    for at in (datetime(1970, 1, 1, tzinfo=timezone.utc), END_OF_INPUT):
        set_clock(spark, clock, at)
        for query in start(settings):
            query.awaitTermination()


def replay(lines: DataFrame, tables_dir: str, out_dir: str, settings: jobs.StreamSettings, archive_format: str = "parquet") -> None:
    """Run the application over a stream that has ended."""
    jobs.archive_stream(lines, os.path.join(out_dir, "archive"), replace(_part(settings, "archive"), trigger="available_now"), fmt=archive_format)
    run_to_end(lines.sparkSession, settings, lambda s: start_rankings(lines, tables_dir, out_dir, s, archive_format))


def read_output(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """All batches that a stream has written to ``path``; no rows if it has written nothing yet."""
    try:
        return spark.read.format(fmt).schema(schema).load(path).drop("batch_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def published(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every write to the ranking store so far: ``key``, ``payload``, ``written_at``, ``expires_at``."""
    first, *others = (read_output(spark, os.path.join(out_dir, "store", name, "snapshots"), SNAPSHOT, fmt) for name in RANKINGS)
    for other in others:
        first = first.unionByName(other)
    return first
