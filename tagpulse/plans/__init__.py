"""End-to-end jobs, each a function of ``(spark, base_dir)`` returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every batch job by name."""
    from tagpulse.plans import accounts, engagement, live, posts, snapshots, stored, tags, text

    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (posts, tags, stored, engagement, snapshots, text, live, accounts):
        for name in getattr(module, "JOBS", ()):
            out[name] = getattr(module, name)
    return out
