"""Rank all documents for many queries at once, adding up what queries have in common only once.

A document's score for a query is a sum over the query's terms.  Terms that
several queries share are joined step by step into larger shared sets, so the
queries become the ends of a graph whose inner nodes are partial sums.  Every
task works the graph out for a few documents at a time: each node is one
addition of two rows of numbers, however many queries build on it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.contamination import NO_ID, hasher
from tagpulse.llm.tables import read_table
from tagpulse.llm.words import Members

BEST = 10
QUERIES = 4096  # ranked in one pass over the documents; their terms and graph are sent to every task
CELLS = 1 << 22  # partial sums that a task holds at once


@dataclass(frozen=True)
class SharedSums:
    """How to add up the scores of many queries.

    Nodes ``0 .. len(terms) - 1`` are the terms (hashes in ascending order);
    node ``len(terms) + i`` is the sum of the two nodes in ``joins[i]``, and a
    query's score is the sum of the nodes in its entry of ``queries``.
    """

    terms: np.ndarray
    joins: list[tuple[int, int]]
    queries: list[list[int]]

    @property
    def size(self) -> int:
        return len(self.terms) + len(self.joins)


def share_sums(queries: list[np.ndarray]) -> SharedSums:
    """Find the sets of terms that queries share and plan each set's sum once.

    Nodes stand in each query from the commonest to the rarest, which puts
    shared sets side by side.  Neighbours that meet in two or more queries
    become a new node, until no two queries share neighbours.  Each turn is
    linear in the length of the queries.
    """
    terms = np.unique(np.concatenate([np.empty(0, np.uint64), *queries]))
    own = [np.searchsorted(terms, np.unique(q)) for q in queries]
    uses = Counter(int(t) for q in own for t in q)
    left = [sorted(map(int, q), key=lambda t: (-uses[t], t)) for q in own]
    joins: list[tuple[int, int]] = []
    while True:
        taken: set[int] = set()
        new: dict[tuple[int, int], int] = {}
        for pair, n in sorted(Counter(p for q in left for p in zip(q, q[1:])).items(), key=lambda x: (-x[1], x[0])):
            if n < 2:
                break
            if taken.isdisjoint(pair):
                taken.update(pair)
                new[pair] = len(terms) + len(joins)
                joins.append(pair)
        if not new:
            return SharedSums(terms, joins, left)
        for q in left:
            for i in range(len(q) - 2, -1, -1):
                if (node := new.get((q[i], q[i + 1] if i + 1 < len(q) else -1))) is not None:
                    q[i : i + 2] = [node]


def query_terms(queries: DataFrame) -> Iterator[tuple[object, np.ndarray]]:
    """``item_id`` and hashed terms of each query, fetched one partition at a time."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = hasher()
        for batch in batches:
            found = [np.unique(h).view(np.int64) for _, _, h, _, _ in own.texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.int64()))], names=["item_id", "terms"])

    named = queries.select("item_id", "text")
    for row in named.mapInArrow(split, f"item_id {named.schema['item_id'].dataType.simpleString()}, terms array<long>").toLocalIterator():
        yield row.item_id, np.array(row.terms, np.int64).view(np.uint64)


def term_statistics(texts: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int, int]:
    """For each of ``terms`` the number of texts that hold it, then the number of texts with a term and of all their terms."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, wanted = hasher(), Members(shared.value)
        total = np.zeros(len(wanted.values) + 2, np.int64)
        for batch in batches:
            for _, _, h, _, _ in own.texts(batch.column("text")):
                total[np.unique(np.searchsorted(wanted.values, h[wanted.places(h)]))] += 1
                total[-2:] += min(len(h), 1), len(h)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["nr", "n"])

    out = np.zeros(len(terms) + 2, np.int64)
    for nr, n in texts.select("text").mapInArrow(count, "nr long, n long").groupBy("nr").agg(F.sum("n")).collect():
        out[nr] = n
    return out[:-2], int(out[-2]), int(out[-1])


def _best(rows: np.ndarray, best: int) -> np.ndarray:
    """Of rows (query, score, id), the ``best`` of each query: highest score first, then smallest id."""
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    first = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - first < best]


def _ranked(texts: DataFrame, plan: SharedSums, best: int) -> DataFrame:
    """``nr`` of the query, ``rank``, ``doc_id`` and ``score``."""
    df, n_texts, n_terms = term_statistics(texts, plan.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    shared = texts.sparkSession.sparkContext.broadcast((plan, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (sums, weight), own = shared.value, hasher()
        wanted, some = Members(sums.terms), max(1, CELLS // max(1, sums.size))
        found, least = np.empty((0, 3), np.int64), np.ones(len(sums.queries), np.int64)
        waiting: list[tuple[int, int, np.ndarray]] = []

        def add_up() -> None:
            nonlocal found
            ids, lengths, terms = zip(*waiting, strict=True)
            cell = np.concatenate([t * len(ids) + i for i, t in enumerate(terms)])
            cell, tf = np.unique(cell, return_counts=True)
            term, text = np.divmod(cell, len(ids))
            scale = 100 - 90 + 90 * np.array(lengths, np.int64) * n_texts // n_terms
            nodes = np.zeros((sums.size, len(ids)), np.int64)
            nodes[term, text] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * scale[text]))
            for i, (a, b) in enumerate(sums.joins, len(sums.terms)):
                np.add(nodes[a], nodes[b], out=nodes[i])
            rows = [found]
            for q, parts in enumerate(sums.queries):
                total = nodes[parts].sum(axis=0)
                if len(at := np.flatnonzero(total >= least[q])):
                    rows.append(np.stack([np.full(len(at), q), total[at], np.array(ids)[at]], axis=1))
            if len(rows) > 1:
                found = _best(np.concatenate(rows), best)
                full = np.flatnonzero(np.bincount(found[:, 0], minlength=len(least)) == best)
                least[full] = found[np.searchsorted(found[:, 0], full, side="right") - 1, 1]
            waiting.clear()

        for batch in batches:
            ids = batch.column("id").to_numpy()
            for i, _, h, _, _ in own.texts(batch.column("text")):
                terms = np.searchsorted(wanted.values, h[wanted.places(h)])
                if len(terms):
                    waiting.append((ids[i], len(h), terms))
                    if len(waiting) >= some:
                        add_up()
        if waiting:
            add_up()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], names=["nr", "score", "id"])

    by_score = Window.partitionBy("nr").orderBy(F.desc("score"), "id")
    return (
        texts.mapInArrow(score, "nr long, score long, id long")
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= best)
        .select("nr", "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "score")
    )


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of ``docs`` for every row of ``queries``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, a whole number above 0 that grows with the rarity
    and the frequency of the shared terms and falls with the document's length.
    Equal scores rank by ``doc_id``, null last.

    Terms are runs of digits, letters and non-ASCII characters; A-Z equal a-z.
    Null and empty texts have none: such queries return nothing.  Repeated rows
    are documents, or queries, of their own.  Terms are told apart by 64-bit
    hashes.  Queries are worked through ``QUERIES`` at a time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    kind = queries.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    rows = query_terms(queries)
    while block := list(islice(rows, QUERIES)):
        plan = share_sums([terms for _, terms in block])
        names = spark.createDataFrame([(nr, item) for nr, (item, _) in enumerate(block)], f"nr long, item_id {kind}")
        if len(plan.terms):
            out = out.unionByName(_ranked(texts, plan, best).join(F.broadcast(names), "nr").drop("nr"))
    return out


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
