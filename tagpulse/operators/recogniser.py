"""Learn from annotated texts to recognise names, also names never seen before.

Texts are cut into tokens; a linear sequence model scores each token's label by
its form and its neighbours, and each label by the one before.  The best labels
of a whole text together are its names.  A name that nobody has listed is found
by its context: who sings is a person, where doors open is a place.

Models are small and trained in tasks, each on a bounded number of texts; they
are applied to any number of texts in parallel.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("PERSON", "LOC", "ORG", "MISC")
# Label 0 is no name; a kind's name begins with an odd label and goes on with the even one after it.
N_LABELS = 2 * len(KINDS) + 1
FOLDS = 4
TRAINING_TEXTS = 4000  # texts that one model learns from at most, chosen by hash
EPOCHS = 10
TOKEN = regex.compile(r"[#@]?[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\s]")
SPAN = "struct<start:int,end:int,kind:string>"
NAMES = "doc bigint, start int, end int, kind string, mention string"

Span = tuple[int, int, str]


def _form(token: str) -> str:
    """How a token is written: tag, mention, sign, number, or its use of capitals."""
    if token[0] in "#@" and len(token) > 1:
        return token[0]
    if not token[0].isalpha():
        return "0" if token[0].isdigit() else "."
    return "X" if token.isupper() and len(token) > 1 else "Xx" if token[0].isupper() else "x"


def token_features(tokens: Sequence[str]) -> list[list[str]]:
    """What is known about each token: its form and ending, and the words around it and around its run of capitals."""
    words, forms = [t.lower() for t in tokens], [_form(t) for t in tokens]
    n = len(tokens)
    around = lambda i: words[i] if 0 <= i < n else "<" if i < 0 else ">"
    # The nearest tokens on both sides that aren't capitalised words.
    left, right = [-1] * n, [n] * n
    for i in range(1, n):
        left[i] = left[i - 1] if forms[i - 1] in ("X", "Xx") else i - 1
    for i in range(n - 2, -1, -1):
        right[i] = right[i + 1] if forms[i + 1] in ("X", "Xx") else i + 1
    out = []
    for i in range(n):
        a, b, form = left[i], right[i], forms[i]
        near = {k: around(i + k) for k in (-3, -2, -1, 1, 2, 3)}
        out.append([
            "", f"f{form}", f"w{words[i]}", f"s{words[i][-3:]}", f"t{words[i][-4:]}", f"n{min(len(words[i]), 8)}{form}",
            *(f"{k}{w}" for k, w in near.items()), f"p{near[-2]} {near[-1]}", f"q{near[1]} {near[2]}", f"r{near[-1]} {form}", f"o{near[1]} {form}",
            f"F{forms[i - 1] if i else '<'}{form}{forms[i + 1] if i + 1 < n else '>'}",
            f"l{around(a)} {form}", f"L{around(a - 1)} {around(a)}", f"g{around(b)} {form}", f"G{around(b)} {around(b + 1)}", f"b{around(a)} {around(b)}",
            f"i{i - a}{form}", f"M{around(a)} {i - a}", f"N{around(b)} {b - i}",
        ])
    return out


def _labels(places: Sequence[tuple[int, int]], spans: Iterable[Span]) -> list[int]:
    out = [0] * len(places)
    for start, end, kind in spans:
        first = True
        for i, (a, b) in enumerate(places):
            if a < end and b > start and not out[i]:
                out[i] = 2 * KINDS.index(kind) + (1 if first else 2)
                first = False
    return out


@dataclass
class Recogniser:
    """Weights by feature and label, and by label and the label before."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def _ids(self, tokens: Sequence[str]) -> np.ndarray:
        return np.array([[self.features.get(f, 0) for f in own] for own in token_features(tokens)])

    def _best(self, ids: np.ndarray) -> np.ndarray:
        """The labels that score highest together."""
        scores = self.weights[ids].sum(1)
        back = np.empty((len(ids), N_LABELS), np.int64)
        total = scores[0] + self.steps[0]
        for i in range(1, len(ids)):
            reached = total[:, None] + self.steps
            back[i] = reached.argmax(0)
            total = reached[back[i], np.arange(N_LABELS)] + scores[i]
        labels = np.empty(len(ids), np.int64)
        labels[-1] = total.argmax()
        for i in range(len(ids) - 1, 0, -1):
            labels[i - 1] = back[i, labels[i]]
        return labels

    def names(self, text: str) -> list[Span]:
        """The names in ``text``, which don't overlap."""
        tokens = [(m.start(), m.end(), m.group()) for m in TOKEN.finditer(text)]
        found: list[Span] = []
        if tokens:
            for (start, end, _), label in zip(tokens, self._best(self._ids([t for *_, t in tokens])).tolist(), strict=True):
                if label % 2:
                    found.append((start, end, KINDS[label // 2]))
                elif label:
                    found[-1] = (found[-1][0], end, found[-1][2])
        return found


def _allowed_steps() -> np.ndarray:
    """0, or minus infinity where a name would go on that hasn't begun."""
    steps = np.zeros((N_LABELS, N_LABELS))
    for inside in range(2, N_LABELS, 2):
        steps[:, inside] = -np.inf
        steps[[inside - 1, inside], inside] = 0
    return steps


def learn(texts: Sequence[tuple[str, Sequence[Span]]], epochs: int = EPOCHS, seed: int = 3) -> Recogniser:
    """Train by correcting the best labels wherever they are wrong; the result is the mean of all states.

    Features seen only once are left out.
    """
    examples = []
    for text, spans in texts:
        found = list(TOKEN.finditer(text))
        if found:
            examples.append((token_features([m.group() for m in found]), np.array(_labels([m.span() for m in found], spans))))
    counts = Counter(f for rows, _ in examples for own in rows for f in own)
    model = Recogniser({f: i for i, f in enumerate((f for f, n in counts.items() if n > 1), 1)}, np.empty(0), _allowed_steps())
    model.weights = np.zeros((len(model.features) + 1, N_LABELS))
    coded = [(np.array([[model.features.get(f, 0) for f in own] for own in rows]), labels) for rows, labels in examples]
    mean_weights, mean_steps, turn = np.zeros_like(model.weights), np.zeros_like(model.steps), 0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(coded)):
            ids, right = coded[k]
            turn += 1
            best = model._best(ids)
            wrong = np.flatnonzero(best != right)
            if not len(wrong):
                continue
            for labels, by in ((right, 1.0), (best, -1.0)):
                at = (ids[wrong], labels[wrong][:, None])
                np.add.at(model.weights, at, by)
                np.add.at(mean_weights, at, by * turn)
                step = (np.concatenate(([0], labels[:-1])), labels)
                np.add.at(model.steps, step, by)
                np.add.at(mean_steps, step, by * turn)
            model.weights[0] = mean_weights[0] = 0  # features that aren't known count nothing
    if turn:
        model.weights = (model.weights - mean_weights / (turn + 1)).astype(np.float32)
        model.steps = model.steps - mean_steps / (turn + 1)
    return model


def annotated(labels: DataFrame) -> DataFrame:
    """``text`` and usable ``spans`` of the annotated rows.

    Spans that are null, incomplete, empty, of an unknown kind or outside the text are ignored.
    """
    inside = lambda s: (s.start >= 0) & (s.start < s.end) & (s.end <= F.length("text")) & s.kind.isin(*KINDS)
    usable = F.filter("spans", lambda s: F.coalesce(inside(s), F.lit(False)))
    return labels.where("text is not null and spans is not null").select("text", F.sort_array(usable.cast(f"array<{SPAN}>")).alias("spans"))


def _train(rows: pd.DataFrame) -> bytes:
    rows = rows.sort_values(["text", "order"])
    return pickle.dumps(learn([(t, [(s["start"], s["end"], s["kind"]) for s in spans]) for t, spans in zip(rows["text"], rows["spans"], strict=True)]))


def fit_recognisers(examples: DataFrame, folds: int = 1, rows: int = TRAINING_TEXTS) -> list[Recogniser | None]:
    """One model for each value of ``fold``, learned in a task of its own from the rows with other values.

    With one fold there is one model, learned from all rows.  If a model has
    more than ``rows`` rows to learn from, it gets about that many, chosen by
    hash.  A model without rows is None.
    """
    fold = F.col("fold") if folds > 1 else F.lit(0)
    counts = dict(examples.groupBy(fold.alias("fold")).count().collect())
    seen = {m: sum(n for f, n in counts.items() if f != m or folds == 1) for m in range(folds)}
    # A row is among a model's rows if its hash is below the model's limit.
    limits = F.array(*[F.lit(min(1.0, rows / max(1, seen[m]))) for m in range(folds)])
    order = F.xxhash64("text", "spans")
    chosen = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda m: (order / 2.0**64 + 0.5 <= F.get(limits, m)) & ((m != fold) | F.lit(folds == 1)))
    copies = examples.select("text", "spans", order.alias("order"), F.explode(chosen).alias("model"))
    train = lambda key, part: pd.DataFrame({"model": [key[0]], "state": [_train(part)]})
    states = dict(copies.groupBy("model").applyInPandas(train, "model int, state binary").collect())
    return [pickle.loads(states[m]) if m in states else None for m in range(folds)]


def recognise(texts: DataFrame, models: Sequence[Recogniser | None]) -> DataFrame:
    """The names in each row's ``text``: ``doc``, ``start``, ``end``, ``kind`` and ``mention``.

    ``fold`` says which model reads the text, the first one if there is no such column.
    """
    shared = texts.sparkSession.sparkContext.broadcast(list(models))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text, fold in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "fold")), strict=True):
                model = shared.value[fold]
                found += [(doc, a, b, kind, text[a:b]) for a, b, kind in (model.names(text) if model and text else ())]
            columns = list(zip(*found, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc", "start", "end", "kind", "mention"])

    fold = F.col("fold") if "fold" in texts.columns else F.lit(0)
    return texts.select(F.col("doc").cast("bigint"), "text", fold.cast("int").alias("fold")).mapInArrow(run, NAMES)


def names_by_unseen_models(labels: DataFrame, folds: int = FOLDS) -> DataFrame:
    """The names in all texts of ``labels``, each found by a model that has seen no row with the same text."""
    fold = F.pmod(F.xxhash64(F.lit("fold"), "text"), F.lit(folds)).cast("int").alias("fold")
    examples = annotated(labels).select("*", fold)
    return recognise(labels.select("doc", "text", fold), fit_recognisers(examples, folds))


def accuracy(labels: DataFrame, names: DataFrame) -> DataFrame:
    """Precision, recall and F1 of ``names`` on the annotated texts, for each kind and (null) for all together.

    A name is right if start, end and kind are those of an annotated one.
    """
    judged = labels.where("spans is not null and text is not null")
    known = judged.select("doc", F.explode(F.array_distinct("spans")).alias("s")).select("doc", "s.start", "s.end", "s.kind")
    found = names.join(judged.select("doc").distinct(), "doc", "left_semi").select("doc", "start", "end", "kind", F.lit(1).alias("found"))
    both = known.withColumn("known", F.lit(1)).join(found, ["doc", "start", "end", "kind"], "full")
    right = F.count(F.when(F.col("found").isNotNull() & F.col("known").isNotNull(), 1))
    ratio = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    return both.rollup("kind").agg(
        ratio(right, F.count("found")).alias("precision"), ratio(right, F.count("known")).alias("recall"),
        ratio(2 * right, F.count("found") + F.count("known")).alias("f1"), F.count("known").alias("annotated"),
    )


def save_recogniser(spark: SparkSession, model: Recogniser, path: str) -> None:
    """Store a model at a new ``path``, in any file system that Spark can write to."""
    spark.createDataFrame([(pickle.dumps(model),)], "state binary").coalesce(1).write.parquet(path)


def load_recogniser(spark: SparkSession, path: str) -> Recogniser:
    """A model stored by :func:`save_recogniser`; only load files that you trust."""
    return pickle.loads(spark.read.parquet(path).first().state)
