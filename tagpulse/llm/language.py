"""Language identification by a bidirectional recurrent network over bytes.

The network labels every byte of a text with language probabilities; a
document's are their mean over the whole text.  Texts are read in segments of
equal length, thousands at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.recurrent import Adam, Params, flip, layer_gradient, run_layer, scan
from tagpulse.llm.tables import read_table

UNKNOWN = "und"
SEGMENT = 64
UNITS = 8
PAD = 256
TRAINING_ROWS = 4000  # documents the network learns from
TRAINING_CHARS = 1000  # characters taken from each, at a hash-random place
BATCH_SEGMENTS = 1024
LETTER = regex.compile(r"\p{L}")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def segments(texts: list[np.ndarray], length: int = SEGMENT) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in rows of ``length``, padded at each text's end, and each row's text."""
    counts = [-(-len(t) // length) for t in texts]
    out = np.full((sum(counts), length), PAD, np.int64)
    flat, at = out.reshape(-1), 0
    for text, n in zip(texts, counts, strict=True):
        flat[at : at + len(text)] = text
        at += n * length
    return out, np.repeat(np.arange(len(texts)), counts)


class LanguageModel:
    """``params``: gate inputs by byte, recurrent weights, and each language's weights and offset."""

    def __init__(self, languages: list[str], params: Params | None = None, seed: int = 5):
        rng, k = np.random.default_rng(seed), len(languages)
        self.languages = languages
        self.params = params or {
            "bytes": rng.normal(0, 0.3, (3, 2, PAD + 1, UNITS)).astype(np.float32),
            "u": rng.normal(0, 0.3, (3, 2, UNITS, UNITS)).astype(np.float32),
            "out": rng.normal(0, 0.3, (2, UNITS, k)).astype(np.float32),
            "offset": np.zeros(k, np.float32),
        }

    def _inputs(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes by direction, time and row, with their gates and mask."""
        both = flip(codes.T)
        gates = np.stack([np.stack([self.params["bytes"][g, d][both[d]] for d in range(2)]) for g in range(3)])
        return both, gates, (both != PAD)[..., None].astype(np.float32)

    def label(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Language probabilities (time, row, language) of every byte."""
        both, gates, mask = self._inputs(codes)
        states, memory = run_layer(gates, mask, self.params["u"])
        logits = states[0] @ self.params["out"][0] + states[1][::-1] @ self.params["out"][1] + self.params["offset"]
        logits -= logits.max(axis=-1, keepdims=True)
        p = np.exp(logits)
        p /= p.sum(axis=-1, keepdims=True)
        return p, (both, mask, states, memory)

    def slopes(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, Params]:
        """Loss over all bytes and its gradient, for rows of known language."""
        p, (both, mask, states, memory) = self.label(codes)
        valid = mask[0] / mask[0].sum()
        rows = np.arange(len(labels))
        loss = -float((np.log(p[:, rows, labels] + 1e-9) * valid[..., 0]).sum())
        d = p.copy()
        d[:, rows, labels] -= 1
        d *= valid
        ahead = states[0], states[1][::-1]
        out = self.params["out"]
        back = np.stack([d @ out[0].T, (d @ out[1].T)[::-1]])
        d_gates, d_u = layer_gradient(back, mask, self.params["u"], memory)
        d_bytes = np.zeros_like(self.params["bytes"])
        for g in range(3):
            for side in range(2):
                np.add.at(d_bytes[g, side], both[side].ravel(), d_gates[g, side].reshape(-1, UNITS))
        flat = d.reshape(-1, d.shape[-1])
        d_out = np.stack([s.reshape(-1, UNITS).T @ flat for s in ahead])
        return loss, {"bytes": d_bytes, "u": d_u, "out": d_out, "offset": flat.sum(axis=0)}

    def predict(self, texts: list[np.ndarray]) -> np.ndarray:
        """Mean probabilities (text, language) over all bytes of each text."""
        total = np.zeros((len(texts), len(self.languages)))
        codes, owner = segments(texts)
        every = np.ones((len(self.languages), 1), np.float32)
        for at in range(0, len(codes), BATCH_SEGMENTS):
            part = np.ascontiguousarray(codes[at : at + BATCH_SEGMENTS].T)
            p = scan(self.params["bytes"], part, self.params["u"], self.params["out"]) + self.params["offset"]
            p = np.exp(np.clip(p, -40, 40, out=p), out=p)
            p *= (part != PAD)[..., None] / (p @ every)
            np.add.at(total, owner[at : at + BATCH_SEGMENTS], p.sum(axis=0))
        return total / np.maximum(1, [len(t) for t in texts])[:, None]


def train_language_model(texts: list[str], labels: list[str], steps: int = 500, batch: int = 192, seed: int = 5) -> LanguageModel:
    """Fit the network on random segments of the texts, each language equally often."""
    languages = sorted(set(labels))
    model = LanguageModel(languages, seed=seed)
    if len(languages) < 2:
        return model
    rng = np.random.default_rng(seed)
    codes, owner = segments([np.frombuffer(t.encode(), np.uint8) for t in texts])
    target = np.array([languages.index(x) for x in labels])[owner]
    groups = [np.flatnonzero(target == k) for k in range(len(languages))]
    groups = [(k, g) for k, g in enumerate(groups) if len(g)]
    optimizer = Adam(model.params, 0.03)
    for step in range(steps):
        which = rng.integers(0, len(groups), batch)
        rows = np.array([groups[k][1][rng.integers(len(groups[k][1]))] for k in which])
        _, slopes = model.slopes(codes[rows], target[rows])
        optimizer.update(slopes, rate=1 - 0.95 * step / steps)
    return model


def language_sample(known: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` hash-random documents, as evenly from all languages as their sizes allow.

    A rare language gives all it has before a common one gives more.  Rows with
    equal id, language and text count once.  Only hashes are ranked, not texts.
    """
    ranked = known.withColumn("rank", F.xxhash64("doc_id", "text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("rank"))
    first = ranked.select("lang", "rank").distinct().withColumn("place", place).where(F.col("place") <= rows)
    chosen = first.orderBy("place", "rank").limit(rows).select("lang", "rank")
    return ranked.join(F.broadcast(chosen), ["lang", "rank"], "left_semi").dropDuplicates(["lang", "rank"])


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> LanguageModel:
    """Learn from up to ``rows`` documents of all languages with text and a ``lang``, never held-out ones."""
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - chars)).cast("int") + 1
    known = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & (F.length("text") > 0) & ~held_out(F.col("doc_id")))
    sample = sorted(language_sample(known, rows).select("lang", F.col("text").substr(place, F.lit(chars)).alias("part")).collect())
    return train_language_model([r.part for r in sample], [r.lang for r in sample])


def _labelled(batches: Iterator[pa.RecordBatch], own: LanguageModel) -> Iterator[tuple[pa.RecordBatch, list[str], np.ndarray]]:
    """Slices of the batches with each text's language and score."""
    for batch in batches:
        column, at = batch.column("text"), 0
        while at < batch.num_rows:
            texts, size = [], 0
            while at + len(texts) < batch.num_rows and size < BATCH_SEGMENTS * SEGMENT:
                text = column[at + len(texts)].as_py() or ""
                texts.append(np.frombuffer(text.encode() if LETTER.search(text) else b"", np.uint8))
                size += len(texts[-1])
            lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if own.languages:
                p = own.predict(texts)
                lang = [own.languages[k] if len(t) else UNKNOWN for k, t in zip(p.argmax(axis=1), texts, strict=True)]
                score = np.clip(p.max(axis=1), 0, 1)
            yield batch.slice(at, len(texts)), lang, score
            at += len(texts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every row of ``docs``.

    ``score`` is the mean probability of the predicted language over all bytes.
    Texts that are null, empty or without a letter are ``und`` with score 0, as
    are all texts if the model has learnt no language.  Only ``text`` decides;
    other columns are ignored and repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.params))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lang, score in _labelled(batches, LanguageModel(*shared.value)):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(lang), pa.array(score)], names=["doc_id", "held_out", "lang_pred", "score"])

    chosen = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return chosen.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: LanguageModel, min_score: float = 0.4) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text is in a known language with at least ``min_score``.

    If the model has learnt no language, all texts with a letter stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.params))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not shared.value[0]:
            for batch in batches:
                yield batch.filter(pa.array([bool(LETTER.search(text or "")) for text in batch.column("text").to_pylist()], pa.bool_()))
            return
        for part, lang, score in _labelled(batches, LanguageModel(*shared.value)):
            yield part.filter(pa.array([x != UNKNOWN and s >= min_score for x, s in zip(lang, score, strict=True)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, base_dir, "documents")
    return identify_languages(docs, fit_languages(docs))
