"""Compress vectors to one byte per part, with codebooks fitted to all vectors.

A vector is cut into parts; each part is coded as the number of the nearest
entry of that part position's codebook.  The codebooks are fitted in rounds
that assign all parts and move every entry to the middle of its own.  Numbers
are whole throughout, so any split of the data over tasks gives the same codes.

From the second round on most entries stand still.  A part whose own entry did
not move keeps its exact distance, and only moved entries can beat it; all
other parts look at the whole codebook again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.tables import read_table
from tagpulse.sources.checkpoints import reliable_checkpoint

PARTS, ENTRIES, ROUNDS = 4, 256, 4
STEPS = 1024  # steps per unit of a component
ROWS = 2048  # vectors compared at once
EXACT = 1 << 20  # whole numbers below have exact squared distances in floating point, for parts of up to 2048 components


@dataclass(frozen=True)
class VectorCodes:
    """``codebooks`` (part, entry, component) and ``codes``: the columns of the vectors, with

    * ``code``: one byte per part, the number of its entry;
    * ``distances``: the squared distance of each part to its entry.
    """

    codebooks: np.ndarray
    codes: DataFrame


def whole_parts(vectors: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """Vectors (rows) as whole numbers: (part, row, component)."""
    steps = np.floor(vectors.astype(np.float64) * STEPS)
    if steps.size and np.abs(steps).max() >= EXACT:
        raise ValueError(f"components must lie between -{EXACT // STEPS} and {EXACT // STEPS}")
    return steps.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest of ``entries`` for each row, the lower one of equals, and its squared distance."""
    far = (parts**2).sum(1)[:, None] - 2 * parts @ entries.T + (entries**2).sum(1)
    best = far.argmin(1)
    return best, far[np.arange(len(far)), best]


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, own: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries after those marked in ``moved`` have moved.

    ``own`` and ``far`` are each row's entry so far and its distance, exact for
    entries that stood still.
    """
    own, far = own.copy(), far.copy()
    again = moved[own]
    if again.any():
        own[again], far[again] = nearest(parts[again], entries)
    if moved.any() and not again.all():
        still, changed = np.flatnonzero(~again), np.flatnonzero(moved)
        other, distance = nearest(parts[still], entries[changed])
        other = changed[other]
        closer = (distance < far[still]) | ((distance == far[still]) & (other < own[still]))
        own[still[closer]], far[still[closer]] = other[closer], distance[closer]
    return own, far


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            block = batch.slice(at, ROWS)
            yield block, whole_parts(block.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1))


def _assign(state: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``state`` with new codes and distances; ``moved`` marks the entries that have moved, None if there are no codes yet."""
    shared = state.sparkSession.sparkContext.broadcast((books, moved))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for block, parts in _blocks(batches):
            if moved is None:
                found = [nearest(p, b) for p, b in zip(parts, books, strict=True)]
            else:
                codes = np.frombuffer(b"".join(block.column("code").to_pylist()), np.uint8).reshape(len(parts[0]), -1).T
                far = block.column("distances").flatten().to_numpy().reshape(len(parts[0]), -1).T
                found = [reassign(*x) for x in zip(parts, books, moved, codes.astype(np.int64), far.astype(np.float64), strict=True)]
            code = np.stack([own for own, _ in found], 1).astype(np.uint8)
            far = np.stack([far for _, far in found], 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in kept), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(list(far), pa.list_(pa.int64()))],
                names=[*kept, "code", "distances"],
            )

    kept = [c for c in state.columns if c not in ("code", "distances")]
    schema = ", ".join(f"`{c}` {state.schema[c].dataType.simpleString()}" for c in kept)
    return reliable_checkpoint(state.mapInArrow(run, f"{schema}, code binary, distances array<bigint>"))


def _middles(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the middle of its parts, rounded down; summed in each task first.  Unused entries stay."""
    n_parts, n_entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for block, parts in _blocks(batches):
            codes = np.frombuffer(b"".join(block.column("code").to_pylist()), np.uint8).reshape(-1, n_parts)
            for p, values in enumerate(parts):
                row = p * n_entries + codes[:, p].astype(np.int64)
                order = np.argsort(row, kind="stable")
                used, first = np.unique(row[order], return_index=True)
                total[used, 0] += np.diff(np.append(first, len(row)))
                total[used, 1:] += np.add.reduceat(values[order], first).astype(np.int64)
        some = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(c) for c in total[some].T)], names=["nr", *columns])

    columns = [f"s{i}" for i in range(width + 1)]
    sums = state.select("vector", "code").mapInArrow(add, ", ".join(f"{c} long" for c in ["nr", *columns]))
    out = books.reshape(-1, width).copy()
    for nr, n, *total in sums.groupBy("nr").agg(*(F.sum(c) for c in columns)).collect():
        out[nr] = [t // n for t in total]
    return out.reshape(books.shape)


def encode_vectors(
    table: DataFrame, id_column: str, vector_column: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> VectorCodes:
    """Fit codebooks to the vectors of ``table`` and code every vector.

    Components count in steps of 1/1024, rounded down.  The codebooks begin as
    the parts of the vectors with the ``entries`` (256 at most) smallest ids.

    Rows are left out if their vector is null or empty, holds a null, infinite
    or undefined component, or differs in length from the vector with the
    smallest id.  Fewer vectors than entries make smaller codebooks, none an
    empty result.  A null id counts as the largest, repeated rows count each
    time; other columns are kept, but for ``vector``, ``code`` and ``distances``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds 1 to 256 entries")
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    others = [c for c in table.columns if c not in (vector_column, "vector", "code", "distances")]
    rows = table.where(usable).select(*others, vector.alias("vector"))
    first = [r.vector for r in rows.orderBy(F.col(id_column).asc_nulls_last(), "vector").limit(entries).select("vector").collect()]
    if not first:
        return VectorCodes(np.zeros((parts, 0, 0), np.int64), rows.select("*", F.lit(b"").alias("code"), F.array().cast("array<bigint>").alias("distances")))
    width = len(first[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == width)
    if any(len(v) != width for v in first):
        first = [r.vector for r in rows.orderBy(F.col(id_column).asc_nulls_last(), "vector").limit(entries).select("vector").collect()]
    books, moved, state = whole_parts(np.array(first), parts).astype(np.int64), None, rows
    for _ in range(rounds):
        state = _assign(state, books, moved)
        new = _middles(state, books)
        books, moved = new, (new != books).any(2)
    return VectorCodes(books, _assign(state, books, moved))


def coded_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every embedding, and how much is lost by it, alone and over all embeddings with its label."""
    found = encode_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, x: a + x)
    rows = found.codes.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), error.alias("error"))
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
