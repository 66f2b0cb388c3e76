"""Look words up in a dictionary that is part of the query plan.

Entries are spread over buckets by the checksum of their key, so a lookup reads
a few entries however many there are, and needs neither a join nor Python.  The
whole dictionary is one constant, which Spark sends to each executor once.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

FEW = 100  # as many values are compared directly


def constant(values: Iterable, schema: str) -> Column:
    """``values``, of any number, as one constant of type ``schema``."""
    return F.from_json(F.lit(json.dumps(list(values))), schema)


def entries(key: Column, dictionary: Sequence[tuple[str, dict]], fields: str = "") -> Column:
    """The dictionary's entries for ``key``: an array of structs with ``key`` and ``fields`` (``name type, ...``)."""
    size = max(1, len(dictionary))
    buckets: list[list[dict]] = [[] for _ in range(size)]
    for name, values in dictionary:
        buckets[zlib.crc32(name.encode()) % size].append({"key": name} | values)
    entry = f"struct<key:string{',' + fields if fields else ''}>"
    bucket = F.get(constant(buckets, f"array<array<{entry}>>"), (F.crc32(key.cast("binary")) % size).cast("int"))
    return F.filter(bucket, lambda e: e["key"] == key)


def is_one_of(value: Column, values: Sequence[str]) -> Column:
    """Whether ``value`` equals one of ``values``; NULL for NULL."""
    if len(values) <= FEW:
        return value.isin(list(values))
    return F.when(value.isNotNull(), F.size(entries(value, [(v, {}) for v in set(values)])) > 0)


def lowered(values: Sequence[str]) -> list[str]:
    """``values`` in lower case by Spark's rules, which differ from Python's for a few letters."""
    if not values:
        return []
    return list(SparkSession.active().range(1).select(F.transform(constant(values, "array<string>"), F.lower)).first()[0])
