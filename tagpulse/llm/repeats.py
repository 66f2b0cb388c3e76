"""Remove word passages that an earlier document already holds.

Seeds are winnowed anchors: in every run of ``MIN_WORDS`` words the word
sequence of ``ANCHOR`` words with the smallest hash.  Equal runs choose equal
anchors, so a run can only repeat where its anchor occurs in another document.
Only runs with such an anchor are compared, by their hash, with the smallest
document that holds them, never with every copy, so the work grows with the
words and not with the pairs of copies.  Overlapping runs merge into one
passage, whose parts may come from different earlier documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import read_table
from tagpulse.llm.words import WordHasher, covered, ngrams

MIN_WORDS = 13
ANCHOR = 6
ROWS_OUT = 1 << 17
NO_ID = (1 << 63) - 1  # documents without an id come last


def anchors(words: np.ndarray, min_words: int = MIN_WORDS, size: int = ANCHOR) -> np.ndarray:
    """The anchor of every run of ``min_words`` words: its smallest n-gram hash."""
    grams, width = ngrams(words, size), min_words - size + 1
    if len(grams) < width:
        return grams[:0]
    return np.lib.stride_tricks.sliding_window_view(grams, width).min(axis=1)


def _pairs(found: Iterator[tuple[int, np.ndarray]], name: str) -> Iterator[pa.RecordBatch]:
    """Rows (hash, id) in batches of bounded size."""
    hashes: list[np.ndarray] = []
    ids: list[int] = []
    rows = 0

    def batch() -> pa.RecordBatch:
        owner = np.repeat(np.array(ids, np.int64), [len(h) for h in hashes])
        values = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(owner)], names=[name, "id"])

    for id_, values in found:
        hashes.append(values)
        ids.append(id_)
        rows += len(values)
        if rows >= ROWS_OUT:
            yield batch()
            hashes, ids, rows = [], [], 0
    yield batch()


def _shared(pairs: DataFrame, name: str) -> DataFrame:
    """``pairs`` plus ``first``, the smallest id of its hash, where several ids have the hash."""
    same = Window.partitionBy(name)
    return pairs.withColumns({"first": F.min("id").over(same), "last": F.max("id").over(same)}).where(F.col("first") < F.col("last"))


def _per_document(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.groupBy("id").agg(F.collect_list(name).alias(name))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, anchor: int = ANCHOR) -> DataFrame:
    """For each ``id`` the hashes (``run``) of its word runs that a smaller id also holds.

    ``docs`` has ``id`` and ``text``.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids = batch.column("id").to_numpy()
            yield from _pairs(((ids[i], np.unique(anchors(h, min_words, anchor))) for i, _, h, _, _ in hasher.texts(batch.column("text"))), "anchor")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids, known = batch.column("id").to_numpy(), batch.column("anchor")
            yield from _pairs(
                (
                    (ids[i], np.unique(ngrams(h, min_words)[np.isin(anchors(h, min_words, anchor), known[i].values.to_numpy().view(np.uint64))]))
                    for i, _, h, _, _ in hasher.texts(batch.column("text"))
                    if known[i].is_valid
                ),
                "run",
            )

    shared = _per_document(_shared(docs.mapInArrow(seeds, "anchor long, id long"), "anchor"), "anchor")
    runs = docs.join(shared, "id", "left").select("id", "text", "anchor").mapInArrow(extend, "run long, id long")
    return _per_document(_shared(runs, "run").where("id > first"), "run")


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, anchor: int = ANCHOR) -> DataFrame:
    """Each document without the words of runs that also start in a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (first word and
    length of each removed passage) and ``kept``, the words left, joined by one
    space.  Runs are judged on the texts given, not on what is left.

    Words are whatever white space (space, tab, line ends) separates.  Null,
    empty and short texts have nothing removed.  Rows with the same ``doc_id``
    are one document and don't remove each other's words; a null ``doc_id``
    counts as the largest.  Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            known, out = batch.column("run"), []
            for i, data, h, starts, ends in hasher.texts(batch.column("text")):
                gone = np.zeros(len(h), bool)
                if known[i].is_valid:
                    at = np.flatnonzero(np.isin(ngrams(h, min_words), known[i].values.to_numpy().view(np.uint64)))
                    gone = covered(at, min_words, len(h))
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
                text = data.tobytes()
                kept = b" ".join([text[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist(), strict=True)])
                spans = [{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()]
                out.append((i, len(h), int(gone.sum()), spans, kept.decode("utf-8", "replace")))
                if len(out) >= 500:
                    yield rows(batch, out)
                    out = []
            yield rows(batch, out)

    def rows(batch: pa.RecordBatch, out: list[tuple]) -> pa.RecordBatch:
        at, n_words, n_removed, spans, kept = zip(*out, strict=True) if out else [()] * 5
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(at, pa.int64())),
                pa.array(n_words, pa.int64()),
                pa.array(n_removed, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                pa.array(kept, pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "spans", "kept"],
        )

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    runs = repeated_runs(texts, min_words, anchor)
    return (
        texts.join(runs, "id", "left")
        .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "text", "run")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, spans array<struct<start:long,length:long>>, kept string")
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"), F.size("spans").cast("long").alias("n_passages")
    )
