"""Evaluate an expensive column once per row.

Catalyst pushes a filter on a projected expression below the projection and
evaluates the expression again in the filter; it also infers a
``size(x) > 0`` filter in front of every ``explode(x)``, which copies ``x``.
For cheap expressions that is free, but for a JSON parse, a regular
expression or a chain of array functions it multiplies the work per row.
A one-element generator is a boundary these rewrites do not cross, so the
value is computed once and later filters and explodes read the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` holding ``value``, evaluated exactly once per row."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def explode_once(df: DataFrame, value: Column, name: str, keep: Sequence[str] = (), pos: str | None = None) -> DataFrame:
    """``keep`` columns plus one row per element of ``value`` (optionally with its position)."""
    bound = bind(df.select(*keep, value.alias("_values")), "_bound", F.col("_values"))
    if pos is None:
        return bound.select(*keep, F.explode("_bound").alias(name))
    return bound.select(*keep, F.posexplode("_bound").alias(pos, name))
