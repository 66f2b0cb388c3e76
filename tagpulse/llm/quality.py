"""Quality rules: fixed limits on repetition and length, then a learned verdict.

The model is a logistic regression on hashed word and character n-grams.  Each
kind of n-gram gives a text its mean weight, so a score costs one table lookup
per n-gram and does not depend on the text's length.  Scores are calibrated on
rows kept out of the fit, so they read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.tables import hash_sample, read_table
from tagpulse.llm.words import BASE, WordHasher, covered, ngrams

BUCKETS = 1 << 12  # per kind of n-gram
KINDS = 4  # one word, two words, three and four bytes
TRAINING_ROWS = 4000
EPOCHS, BATCH_ROWS = 40, 64
KEEP_AT = 0.5
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of the words
SYMBOLS = b"#*$%&|<>"


def buckets(data: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """The hash buckets of a text's n-grams, one array per kind."""
    chars = data.astype(np.uint64)
    found = [words, ngrams(words, 2)]
    for n in (3, 4):
        packed = np.zeros(max(0, len(chars) - n + 1), np.uint64)
        for j in range(n):
            packed = packed * np.uint64(256) + chars[j : j + len(packed)]
        found.append((packed + np.uint64(n)) * np.uint64(BASE) >> np.uint64(40))
    return [(x & np.uint64(BUCKETS - 1)).astype(np.intp) for x in found]


@dataclass
class QualityModel:
    """Weights by kind and bucket, and the line that turns a score into a log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def score(self, data: np.ndarray, words: np.ndarray) -> float:
        """Probability that a text is of good quality."""
        total = sum(float(w[b].mean()) for w, b in zip(self.weights, buckets(data, words), strict=True) if len(b))
        return float(1 / (1 + np.exp(-np.clip(self.slope * total + self.offset, -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int, rate: float, decay: float) -> np.ndarray:
    """Weights (the last one is the offset) by gradient descent with momentum."""
    w, speed = np.zeros(x.shape[1] + 1, np.float32), np.zeros(x.shape[1] + 1, np.float32)
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3)).astype(np.float32)
    for _ in range(steps):
        error = balance * (1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))) - y)
        slope = np.append(error @ x / len(y) + decay * w[:-1], error.mean())
        speed = 0.9 * speed - rate * slope.astype(np.float32)
        w += speed
    return w


@dataclass
class Rows:
    """A matrix with few values in each row: the values, their columns, and where each row begins."""

    begins: np.ndarray
    at: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.begins) - 1

    def between(self, first: int, end: int) -> Rows:
        inside = slice(self.begins[first], self.begins[end])
        return Rows(self.begins[first : end + 1] - self.begins[first], self.at[inside], self.value[inside])

    def batches(self) -> list[tuple[Rows, slice]]:
        """The rows a few at a time; the values stay where they are."""
        ends = [(a, min(a + BATCH_ROWS, len(self))) for a in range(0, len(self), BATCH_ROWS)]
        return [(self.between(a, b), slice(a, b)) for a, b in ends]

    def times(self, w: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(self.value * w[self.at], dtype=np.float64)))
        return sums[self.begins[1:]] - sums[self.begins[:-1]]


def _fit(x: Rows, y: np.ndarray, rate: float = 0.02, decay: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression (the last one is the offset), by descent with momentum over small batches.

    The rate falls to nothing by the last epoch, so the batches' order leaves no trace.
    """
    w, speed = np.zeros(KINDS * BUCKETS + 1), np.zeros(KINDS * BUCKETS + 1)
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3))
    batches = x.between(0, len(y)).batches()
    for step in range(EPOCHS * len(batches)):
        some, at = batches[step % len(batches)]
        error = balance[at] * (1 / (1 + np.exp(-np.clip(some.times(w) + w[-1], -30, 30))) - y[at])
        slope = np.bincount(some.at, np.repeat(error, np.diff(some.begins)) * some.value, len(w)) / len(error)
        slope[:-1] += decay * w[:-1]
        slope[-1] = error.mean()
        speed = 0.9 * speed - rate * (1 - step / (EPOCHS * len(batches))) * slope
        w += speed
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from up to ``rows`` hash-random documents with a ``quality`` label (1 good, 0 bad).

    A fifth of them is kept out of the fit and calibrates the scores.  Without
    labels every text scores one half.
    """
    chosen = hash_sample(labels.where("quality is not null").select("doc_id", "quality"), rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for i, data, words, _, _ in hasher.texts(batch.column("text")):
                x = np.concatenate([np.bincount(b, minlength=BUCKETS) / max(1, len(b)) for b in buckets(data, words)]).astype(np.float32)
                some = np.flatnonzero(x)
                packed = (pa.array([v.tobytes()], pa.binary()) for v in (some.astype(np.uint16), x[some]))
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(i, 1), *packed], names=["quality", "at", "value"])

    found = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("quality", "text", "doc_id").orderBy(F.xxhash64("doc_id"))
    # Fetched a partition at a time and kept as plain arrays, so the driver holds little more than the values.
    sample = found.select("quality", "text").mapInArrow(features, "quality int, at binary, value binary").toLocalIterator()
    known = [(r.quality, np.frombuffer(r.at, np.uint16), np.frombuffer(r.value, np.float32)) for r in sample]
    y = np.array([q for q, *_ in known], np.float32)
    if len(np.unique(y)) < 2:
        return QualityModel(np.zeros((KINDS, BUCKETS), np.float32))
    fitted = len(y) - len(y) // 5  # the rest calibrates
    x = Rows(np.cumsum([0, *(len(at) for _, at, _ in known)]), np.concatenate([at for _, at, _ in known]), np.concatenate([v for *_, v in known]))
    del known
    squares = sum(np.bincount(some.at, some.value**2, KINDS * BUCKETS) for some, _ in x.batches())
    scale = (1 / (np.sqrt(squares / len(y)) + 1e-4)).astype(np.float32)  # rare n-grams weigh as much as common ones
    for some, _ in x.batches():
        some.value[:] *= scale[some.at]
    w = _fit(x, y[:fitted])
    model = QualityModel((w[:-1] * scale).reshape(KINDS, BUCKETS))
    raw = x.between(fitted, len(y)).times(w[:-1])
    spread = float(raw.std()) if len(raw) else 0.0
    if spread and len(np.unique(y[fitted:])) == 2:
        slope, offset = _logistic((raw / spread)[:, None], y[fitted:], 400, 0.3, 1e-3)
        model.slope, model.offset = float(slope) / spread, float(offset)
    else:
        model.offset = float(w[-1])
    return model


def text_statistics(data: np.ndarray, words: np.ndarray, separates: np.ndarray) -> dict[str, int]:
    """The counts behind the fixed rules, for one text."""
    lines = [x for x in data.tobytes().split(b"\n") if x.strip()]
    runs, n = ngrams(words, 3), len(words)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    return {
        "n_words": n,
        "word_chars": int(np.count_nonzero(~separates[data] & ((data & 0xC0) != 0x80))),
        "n_symbols": int(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)).sum()),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": int(covered(np.flatnonzero(times[which] > 1), 3, n).sum()) if len(runs) else 0,
    }


def rate_quality(docs: DataFrame, model: QualityModel, keep_at: float = KEEP_AT) -> DataFrame:
    """Statistics, score and verdict for every row of ``docs`` (``doc_id``, ``text``).

    ``base_failed``: fewer than 50 words, or more than half of the words in
    three-word sequences that occur again in the text.  ``kept``: the rest
    where ``score`` is at least ``keep_at``.  Null and empty texts have no
    words and fail.  Other columns are ignored; repeated rows are rated each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, own = WordHasher(), shared.value
        for batch in batches:
            rows = [text_statistics(d, w, hasher.separates) | {"score": own.score(d, w)} for _, d, w, _, _ in hasher.texts(batch.column("text"))]
            arrays = [pa.array([r[k] for r in rows], pa.int64()) for k in counts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays, pa.array([r["score"] for r in rows], pa.float64())], names=["doc_id", *counts, "score"])

    rated = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, f"doc_id long, {', '.join(f'{c} long' for c in counts)}, score double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return rated.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= keep_at))


def rated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the figures behind the verdict."""
    docs = read_table(spark, base_dir, "documents")
    return rate_quality(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))
