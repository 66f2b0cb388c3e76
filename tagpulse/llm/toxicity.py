"""Toxicity scores by a recurrent network with attention over words and their characters.

A text is read in overlapping windows of words.  Each word enters as a vector
of its own and one of the character sequences it begins with, so unseen forms
of a known insult are recognised too.  Attention picks the words that matter in
a window, and the sum and share of toxic windows decide the text's score.

Labels say that a text is toxic, not where.  Training therefore starts from the
windows whose words and character sequences are most typical of toxic texts,
then lets the network choose them itself, against the clean windows that it
finds hardest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.language import held_out
from tagpulse.llm.recurrent import Adam, Params, flip, layer_gradient, run_layer, scan, sigmoid
from tagpulse.llm.tables import hash_sample, read_table
from tagpulse.llm.words import BASE, WordHasher

TOXIC_AT = 0.7
WINDOW, STRIDE = 32, 16
UNITS, SIZE = 8, 8  # state of each direction; length of a word's and of a character sequence's vector
WORDS, GRAMS = 1 << 13, 1 << 14  # hash buckets
SHORTEST, PER_WORD = 3, 8  # character sequences of a word: its first 3 to 10 bytes
TRAINING_ROWS = 1500, 2500  # toxic and clean texts to learn from
TRAINING_CHARS = 20_000  # longer texts are not learnt from
BATCH_WORDS = 16_384
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
FOLD = np.arange(256, dtype=np.uint64)
FOLD[65:91] += np.uint64(32)

Words = tuple[np.ndarray, np.ndarray]


def word_inputs(data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Words:
    """Buckets of each word and of the byte sequences it begins with; ``GRAMS`` stands for none."""
    low = np.append(FOLD[data], np.uint64(0))
    grams, packed = np.full((len(hashes), PER_WORD), GRAMS, np.int16), np.zeros(len(hashes), np.uint64)
    for n in range(1, SHORTEST + PER_WORD):
        packed = (packed + low[np.minimum(starts + n - 1, len(data))] + np.uint64(1)) * np.uint64(BASE)
        if n >= SHORTEST:
            grams[:, n - SHORTEST] = np.where(starts + n <= ends, packed >> np.uint64(50), np.uint64(GRAMS))
    return (hashes & np.uint64(WORDS - 1)).astype(np.int16), grams


def windows(counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers (window, place) over texts of ``counts`` words laid end to end, and each window's text.

    The number after the last word is padding.
    """
    total, first, rows, owner = sum(counts), 0, [], []
    for text, n in enumerate(counts):
        if n:
            begins = np.arange(0, max(1, n - WINDOW + STRIDE), STRIDE)
            at = begins[:, None] + np.arange(WINDOW)
            rows.append(np.where(at < n, at + first, total).astype(np.int32))
            owner.append(np.full(len(begins), text))
        first += n
    return (np.concatenate(rows), np.concatenate(owner)) if rows else (np.empty((0, WINDOW), np.int64), np.empty(0, np.int64))


class ToxicityModel:
    """``params``: vectors by bucket, gate weights, recurrent weights, and the attention and verdict columns of ``out``."""

    def __init__(self, params: Params | None = None, seed: int = 3):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, spread=0.3: rng.normal(0, spread, shape).astype(np.float32)
        self.params = params or {
            "words": normal(WORDS, SIZE, spread=0.01),
            "grams": normal(GRAMS + 1, SIZE, spread=0.01),
            "gates": normal(3, 2, 2 * SIZE, UNITS),
            "u": normal(3, 2, UNITS, UNITS),
            "out": normal(2, UNITS, 2),
            "offset": np.full(1, -2, np.float32),
            "verdict": np.zeros(3, np.float32),
        }

    def vectors(self, words: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Input vectors of words and the weight of each of their character sequences."""
        used = grams != GRAMS
        share = (used / np.maximum(1, used.sum(axis=-1, keepdims=True))).astype(np.float32)
        chars = sum(self.params["grams"].take(grams[..., j], axis=0) * share[..., j, None] for j in range(PER_WORD))
        return np.concatenate([self.params["words"].take(words, axis=0), chars], axis=-1), share

    def slopes(self, words: np.ndarray, grams: np.ndarray, valid: np.ndarray, labels: np.ndarray) -> tuple[float, Params]:
        """Loss and its gradient for windows (row, place) with ``valid`` words."""
        p = self.params
        x, share = self.vectors(words.T, grams.transpose(1, 0, 2))
        both, mask = flip(x), flip(valid.T[..., None].astype(np.float32))
        gates = np.stack([np.stack([both[d] @ p["gates"][g, d] for d in range(2)]) for g in range(3)])
        states, memory = run_layer(gates, mask, p["u"])
        ahead = np.stack([states[0], states[1][::-1]])
        found = ahead[0] @ p["out"][0] + ahead[1] @ p["out"][1]
        attention = np.exp(np.clip(found[..., 0], -30, 30)) * mask[0][..., 0]
        attention /= attention.sum(axis=0)
        pooled = (attention * found[..., 1]).sum(axis=0)
        score = sigmoid(pooled + p["offset"])
        loss = -float(np.mean(np.log(np.where(labels == 1, score, 1 - score) + 1e-9)))
        d = (score - labels) / len(labels)
        d_found = np.stack([attention * (found[..., 1] - pooled) * d, attention * d], axis=-1).astype(np.float32)
        back = np.stack([d_found @ p["out"][0].T, (d_found @ p["out"][1].T)[::-1]])
        d_gates, d_u = layer_gradient(back, mask, p["u"], memory)
        rows = lambda a: a.reshape(-1, a.shape[-1])
        d_weights = np.stack([np.stack([rows(both[k]).T @ rows(d_gates[g, k]) for k in range(2)]) for g in range(3)])
        d_x = sum((d_gates[g, k] @ p["gates"][g, k].T)[:: 1 - 2 * k] for g in range(3) for k in range(2))
        d_words, d_grams = np.zeros_like(p["words"]), np.zeros_like(p["grams"])
        np.add.at(d_words, words.T, d_x[..., :SIZE])
        some = share > 0
        np.add.at(d_grams, grams.transpose(1, 0, 2)[some], (d_x[..., None, SIZE:] * share[..., None])[some])
        d_out = np.stack([rows(ahead[k]).T @ rows(d_found) for k in range(2)])
        return loss, {"words": d_words, "grams": d_grams, "gates": d_weights, "u": d_u, "out": d_out, "offset": np.array([d.sum()], np.float32)}

    def score_windows(self, words: np.ndarray, grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Toxicity of windows given as word numbers; the number after the last word is padding."""
        p, out = self.params, np.empty(len(rows))
        for at in range(0, len(rows), 1024):
            part = rows[at : at + 1024].T
            first, last = part.min(), part[part < len(words)].max() + 1  # the words of these windows
            x = np.vstack([self.vectors(words[first:last], grams[first:last])[0], np.zeros((1, 2 * SIZE), np.float32)])
            tables = np.stack([np.stack([x @ p["gates"][g, d] for d in range(2)]) for g in range(3)])
            part = np.minimum(part, last) - first
            found = scan(tables, part, p["u"], p["out"])
            attention = np.exp(np.clip(found[..., 0], -30, 30)) * (part != last - first)
            out[at : at + 1024] = (attention * found[..., 1]).sum(axis=0) / attention.sum(axis=0)
        return sigmoid(out + float(p["offset"][0]))

    def toxic_windows(self, texts: list[Words]) -> np.ndarray:
        """The sum of the window scores and the number of windows of each text."""
        out = np.zeros((len(texts), 2))
        rows, owner = windows([len(w) for w, _ in texts])
        if len(rows):
            scores = self.score_windows(np.concatenate([w for w, _ in texts]), np.concatenate([g for _, g in texts]), rows)
            np.add.at(out, owner, np.stack([scores, np.ones(len(scores))], axis=1))
        return out

    def verdict(self, found: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic, from its sum of window scores and number of windows; 0 without windows."""
        return np.where(found[:, 1] > 0, sigmoid(_evidence(found) @ self.params["verdict"]), 0.0)

    def score(self, texts: list[Words]) -> np.ndarray:
        return self.verdict(self.toxic_windows(texts))


def _evidence(found: np.ndarray) -> np.ndarray:
    share = found[:, 0] / np.maximum(1, found[:, 1])
    return np.stack([np.log(share + 0.003) + 3, np.log(found[:, 0] + 0.05), np.ones(len(found))], axis=1)


def _typical(buckets: list[np.ndarray], toxic: np.ndarray, size: int) -> np.ndarray:
    """How typical of toxic texts each bucket is: log-odds, drawn to 0 where few texts have it."""
    has = np.zeros((2, size))
    for found, label in zip(buckets, toxic, strict=True):
        has[int(label), np.unique(found)] += 1
    rate = toxic.mean()
    return np.log((has[1] + 10 * rate) / (has[0] + 10 * (1 - rate)) * (1 - rate) / rate).astype(np.float32)


def train_toxicity(texts: list[Words], toxic: np.ndarray, steps: int = 250, rounds: int = 3, batch: int = 128, seed: int = 3) -> ToxicityModel:
    """Fit the network to texts labelled 1 (toxic) or 0; a quarter of them only serves to fit the verdict."""
    model, rng = ToxicityModel(seed=seed), np.random.default_rng(seed)
    apart = np.arange(len(texts)) % 4 == 0
    if len(np.unique(toxic[~apart])) < 2:
        return model
    fitted, label = [t for t, x in zip(texts, apart, strict=True) if not x], toxic[~apart]
    words, grams = np.concatenate([w for w, _ in fitted]), np.concatenate([g for _, g in fitted])
    rows, owner = windows([len(w) for w, _ in fitted])
    by_word, by_gram = _typical([w for w, _ in fitted], label, WORDS), _typical([g for _, g in fitted], label, GRAMS + 1)
    by_gram[GRAMS] = 0
    strong = np.append(np.maximum(by_word[words], by_gram[grams].max(axis=1)), 0)
    appeal = (strong[rows].max(axis=1) > 1.5).astype(float)
    is_toxic = label[owner] == 1
    padded_words, padded_grams = np.append(words, 0), np.vstack([grams, np.full((1, PER_WORD), GRAMS, np.int16)])
    optimizer = Adam({k: v for k, v in model.params.items() if k != "verdict"}, 0.02, tables=("words", "grams"))
    for turn in range(rounds):
        chosen, clean = np.flatnonzero(is_toxic & (appeal > 0.5)), np.flatnonzero(~is_toxic)
        if not len(chosen) or not len(clean):
            break
        hard = clean[np.argsort(-appeal[clean], kind="stable")[: max(1, len(clean) // 20)]]
        for step in range(steps):
            picked = np.concatenate([rng.choice(chosen, batch // 2), rng.choice(clean, batch // 4), rng.choice(hard, batch // 4)])
            at = rows[picked]
            _, slopes = model.slopes(padded_words[at], padded_grams[at], at < len(words), label[owner[picked]])
            optimizer.update(slopes, rate=1 - 0.9 * (turn * steps + step) / (rounds * steps))
        appeal = model.score_windows(words, grams, rows)
    x, y = _evidence(model.toxic_windows([t for t, a in zip(texts, apart, strict=True) if a])), toxic[apart]
    for _ in range(3000):
        model.params["verdict"] -= (0.3 * ((sigmoid(x @ model.params["verdict"]) - y) @ x / len(y))).astype(np.float32)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: tuple[int, int] = TRAINING_ROWS) -> ToxicityModel:
    """Learn from hash-random labelled documents, up to ``rows`` toxic and clean ones, never held-out ones."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    found = docs.select("doc_id", "text").where(F.length("text").between(1, TRAINING_CHARS)).join(known, "doc_id")
    sample = sorted(r for label, n in ((1, rows[0]), (0, rows[1])) for r in hash_sample(found.where(F.col("toxic") == label), n).collect())
    hasher = WordHasher(SEPARATORS, fold_case=True)
    texts = [word_inputs(*x) for _, *x in hasher.texts(pa.array([r.text for r in sample], pa.string()))]
    return train_toxicity(texts, np.array([r.toxic for r in sample])) if sample else ToxicityModel()


def score_toxicity(docs: DataFrame, model: ToxicityModel, toxic_at: float = TOXIC_AT) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Null and empty texts and texts without a word score 0.  Only ``text``
    decides; other columns are ignored and repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.params)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, hasher = ToxicityModel(shared.value), WordHasher(SEPARATORS, fold_case=True)
        for batch in batches:
            scores: list[float] = []
            texts: list[Words] = []
            for _, data, h, s, e in hasher.texts(batch.column("text")):
                if sum(len(w) for w, _ in texts) + len(h) > BATCH_WORDS:
                    scores += own.score(texts).tolist()
                    texts = []
                if len(h) <= BATCH_WORDS:
                    texts.append(word_inputs(data, h, s, e))
                    continue
                found = np.zeros((1, 2))  # long texts in parts that share a window
                for a in range(0, len(h), BATCH_WORDS - STRIDE):
                    b = min(a + BATCH_WORDS, len(h))
                    found += own.toxic_windows([word_inputs(data[s[a] : e[b - 1]], h[a:b], s[a:b] - s[a], e[a:b] - s[a])])
                scores.append(float(own.verdict(found)[0]))
            scores += own.score(texts).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores, pa.float64())], names=["doc_id", "held_out", "score"])

    chosen = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return chosen.mapInArrow(score, "doc_id long, held_out boolean, score double").withColumn("predicted", (F.col("score") >= toxic_at).cast("int"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is, judged by its text alone."""
    docs = read_table(spark, base_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, base_dir, "labels")))
