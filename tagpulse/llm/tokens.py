"""Token counts by looking pre-tokens up instead of encoding every text.

A byte-pair tokenizer first splits a text into pre-tokens and encodes each
alone, so a text's count is the sum over its pre-tokens.  Two tiers hold the
lengths: a compact broadcast table of frequent pre-tokens, and a cache in each
worker for the rest, filled by encoding what is missing.  Neither texts nor
pre-tokens are shuffled.  Which pre-tokens are frequent is learned from a small
sample; it decides how fast a text is counted, never its count.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagpulse.llm.tables import hash_sample, read_table

TOKEN_LIMIT = 512
TABLE_SIZE = 32_768  # pre-tokens in the broadcast table
SAMPLE_ROWS = 4_000  # documents whose pre-tokens fill the table
CACHE_SIZE = 600_000  # pre-tokens a worker remembers
ROWS = 256
LONG = 1 << 20  # characters from which a text is split piece by piece

PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Shows whether a tokenizer splits texts by this pattern.
PROBE = "It's  we'll, 12345 abc123\n\n x_y (don't)... A1  \tend "


def pieces(text: str) -> Iterator[list[str]]:
    """The pre-tokens of ``text``, in lists of bounded length."""
    if len(text) < LONG:
        yield PRE_TOKEN.findall(text)
        return
    found = (m.group() for m in PRE_TOKEN.finditer(text))
    while part := list(islice(found, 100_000)):
        yield part


def texts_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Small slices of the batches with their texts; null counts as empty."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, [t or "" for t in part.column("text").to_pylist()]


def frequent_pre_tokens(docs: DataFrame, size: int = TABLE_SIZE, rows: int = SAMPLE_ROWS) -> list[str]:
    """The most frequent short pre-tokens of up to ``rows`` hash-random documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for _, texts in texts_of(batches):
            for text in texts:
                for part in pieces(text):
                    counts.update(p for p in part if len(p) <= 64)
        top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:size]
        yield pa.RecordBatch.from_pydict({"piece": pa.array([p for p, _ in top], pa.string())})

    # The sample is one partition, so one task sees all of it.
    return [r.piece for r in hash_sample(docs.select("doc_id", "text"), rows).coalesce(1).mapInArrow(count, "piece string").collect()]


class TokenCounter:
    """Counts tokens exactly as ``tokenizer`` does, with lengths remembered by pre-token."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if [PROBE[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(PROBE)] != PRE_TOKEN.findall(PROBE):
            raise ValueError("this tokenizer splits texts in another way than the pattern of this module")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent = frequent
        self.lengths = dict(frequent)
        self.plain = set(map(chr, range(128)))
        self.strange: set[str] = set()

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _splits_alike(self, char: str) -> bool:
        """Whether the pattern and the tokenizer class a character alike; their Unicode versions can differ."""
        probe = f"a{char}b 1{char}!{char} {char}"
        spans = [probe[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
        return spans == PRE_TOKEN.findall(probe)

    def _whole(self, text: str) -> bool:
        """Whether a text must be encoded as it stands: special strings or characters of unsure class."""
        chars = set(text)
        for c in chars - self.plain - self.strange:
            (self.plain if self._splits_alike(c) else self.strange).add(c)
        return not chars.isdisjoint(self.strange) or any(s in text for s in self.special)

    def counts(self, texts: list[str]) -> list[int]:
        out = [0] * len(texts)
        split: list[tuple[int, list[str]]] = []
        for i, text in enumerate(texts):
            if self._whole(text):
                out[i] = self.encoded([text])[0]
                continue
            for part in pieces(text):
                split.append((i, part))
                if len(text) >= LONG:
                    self._add_up(split, out)
        self._add_up(split, out)
        return out

    def _add_up(self, split: list[tuple[int, list[str]]], out: list[int]) -> None:
        """Add the lengths of the pre-tokens in ``split`` to ``out`` and empty it."""
        found = set().union(*(part for _, part in split))
        if len(self.lengths) + len(found) > CACHE_SIZE:
            self.lengths = dict(self.frequent)
        missing = list(found - self.lengths.keys())
        self.lengths.update(zip(missing, self.encoded(missing), strict=True))
        for i, part in split:
            out[i] += sum(map(self.lengths.__getitem__, part))
        split.clear()


@lru_cache(maxsize=1)
def worker_counter(definition: str, table: tuple[tuple[str, int], ...]) -> TokenCounter:
    """One counter for each worker process, so that its cache outlives a task."""
    return TokenCounter(definition, dict(table))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT, table_size: int = TABLE_SIZE) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE definition, read once where the job
    starts and sent to the workers.  Counts are those of its library without
    added special tokens; the strings of special tokens inside a text count as
    these tokens.  Null and empty texts have no bytes and no tokens.  Other
    columns are ignored, repeated rows are counted each time, and an empty
    table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    frequent = frequent_pre_tokens(docs, table_size)
    table = tuple(zip(frequent, TokenCounter(definition, {}).encoded(frequent), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast((definition, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(*shared.value)
        for part, texts in texts_of(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_bytes"), pa.array(counter.counts(texts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select(F.col("doc_id").cast("long"), n_bytes.alias("n_bytes"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, base_dir, "documents"), path)
