"""Find passages of benchmark items in training documents with a positional inverted index.

Every ten consecutive words of an item form a phrase.  A phrase is searched
for by its rarest terms: the index holds, for these terms, each document's word
positions; lists are shifted by the term's place in the phrase and intersected.
What is left is compared word by word.  Terms that every text uses are only
indexed if a phrase has nothing rarer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.tables import read_table, stored
from tagpulse.llm.words import Members, WordHasher, covered, ngrams

PHRASE = 10
RAREST = 3
SLACK = 3
MAX_TERMS = 2_000_000  # hashes sent to every task: 16 MB; beyond it tasks treat all terms alike
NO_ID = (1 << 63) - 1
#: ASCII other than digits and letters.
SEPARATORS = bytes(c for c in range(128) if not (chr(c).isalnum()))


def hasher() -> WordHasher:
    return WordHasher(SEPARATORS, fold_case=True)


def phrases(items: DataFrame, size: int = PHRASE) -> DataFrame:
    """``item``, ``phrase`` (hash), ``n`` (words) and ``terms`` of every run of ``size`` words; a shorter item is one phrase."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = hasher()
        for batch in batches:
            rows = []
            for i, _, h, _, _ in own.texts(batch.column("text")):
                n = min(size, len(h))
                runs = np.lib.stride_tricks.sliding_window_view(h, n) if n else []
                rows += [(i, int(v), n, r.view(np.int64).tolist()) for v, r in zip(ngrams(h, n).view(np.int64), runs, strict=True)] if n else []
            at, phrase, n, terms = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(at, pa.int64())), pa.array(phrase, pa.int64()), pa.array(n, pa.int32()), pa.array(terms, pa.list_(pa.int64()))],
                names=["item", "phrase", "n", "terms"],
            )

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return named.mapInArrow(split, "item string, phrase long, n int, terms array<long>").distinct()


def _known_terms(terms: DataFrame) -> np.ndarray | None:
    """The distinct terms, or None if there are too many to send to every task."""
    found = terms.select("term").distinct().limit(MAX_TERMS + 1).toPandas()["term"].to_numpy(np.int64)
    return None if len(found) > MAX_TERMS else found.view(np.uint64)


def term_counts(texts: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    """How often each wanted term occurs in all texts, summed in each task first."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, terms = hasher(), Members(shared.value)
        for batch in batches:
            total = np.zeros(0 if terms.values is None else len(terms.values), np.int64)
            for _, _, h, _, _ in own.texts(batch.column("text")):
                if terms.values is None:
                    term, n = np.unique(h, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], names=["term", "n"])
                else:
                    np.add.at(total, np.searchsorted(terms.values, h[terms.places(h)]), 1)
            if len(total):
                some = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(terms.values[some].view(np.int64)), pa.array(total[some])], names=["term", "n"])

    return texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def rarest_terms(wanted: DataFrame, counts: DataFrame, rarest: int = RAREST) -> DataFrame:
    """Each phrase with its ``rarest`` terms and their places: ``terms`` of (uses, offset, term), rarest first.

    Phrases with a term that no text has are dropped.
    """
    return (
        wanted.select("item", "phrase", "n", F.posexplode("terms").alias("offset", "term"))
        .join(counts.withColumnRenamed("n", "uses"), "term")
        .groupBy("item", "phrase", "n")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "offset", "term"))).alias("terms"))
        .where(F.size("terms") == F.col("n"))
        .withColumn("terms", F.slice("terms", 1, rarest))
    )


def postings(texts: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    """The inverted index: word positions (``at``) of each wanted term in each text.

    Rows with the same ``id`` are told apart by ``version``, a hash of the text.
    """
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, terms = hasher(), Members(shared.value)
        for batch in batches:
            ids, versions = batch.column("id").to_numpy(), batch.column("version").to_numpy()
            keys: list[np.ndarray] = []
            owners: list[np.ndarray] = []
            readings: list[np.ndarray] = []
            places: list[np.ndarray] = []
            sizes: list[np.ndarray] = []
            for i, _, h, _, _ in own.texts(batch.column("text")):
                at = terms.places(h)
                if len(at):
                    at = at[np.argsort(h[at], kind="stable")]
                    term, n = np.unique(h[at], return_counts=True)
                    keys.append(term)
                    owners.append(np.full(len(term), ids[i]))
                    readings.append(np.full(len(term), versions[i]))
                    places.append(at)
                    sizes.append(n)
            if keys:
                ends = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(places).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners)), pa.array(np.concatenate(readings)), lists],
                    names=["term", "id", "version", "at"],
                )

    return texts.select("id", "version", "text").mapInArrow(index, "term long, id long, version long, at array<int>")


def candidates(index: DataFrame, chosen: DataFrame, rarest: int = RAREST, slack: int = SLACK) -> DataFrame:
    """Where a phrase may begin: all its chosen terms lie within ``slack`` words of their places.

    The rarest term's list gives the first starts; each further list is only
    looked up for documents that are still left.
    """
    found = index.join(chosen.withColumn("term", F.col("terms")[0].term), "term").select(
        "id", "version", "item", "phrase", "n", "terms", F.transform("at", lambda p: p - F.col("terms")[0].offset).alias("starts")
    )
    for k in range(1, rarest):
        next_term = F.get("terms", F.lit(k))
        near = F.expr(f"filter(starts, a -> exists(at, b -> abs(b - terms[{k}].offset - a) <= {slack}))")
        found = (
            found.withColumn("term", next_term.term)
            .join(index, ["term", "id", "version"], "left")
            .withColumn("starts", F.when(F.size("terms") <= k, F.col("starts")).when(F.col("at").isNotNull(), near))
            .where(F.size("starts") > 0)
            .drop("term", "at")
        )
    return found.drop("terms")


def find_contamination(docs: DataFrame, items: DataFrame, size: int = PHRASE, slack: int = SLACK) -> DataFrame:
    """Which documents hold phrases of which items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns for every row of ``docs``:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside an exact phrase), ``items``
    (sorted ids of these phrases' items) and ``near_items`` (items without an
    exact phrase whose rarest terms stand within ``slack`` words of their places).

    Words are runs of digits, letters and non-ASCII characters; A-Z equal a-z.
    Null and empty texts have none.  Items without words match nothing, and an
    item without an id is reported as the empty string.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("version"), "text")
    wanted = phrases(items, size)
    counts = term_counts(texts, _known_terms(wanted.select(F.explode("terms").alias("term"))))
    chosen = stored(rarest_terms(wanted, counts))
    terms = _known_terms(chosen.select(F.explode("terms.term").alias("term")))
    index = stored(postings(texts, terms).dropDuplicates(["term", "id", "version"]))
    found = candidates(index, chosen, slack=slack).groupBy("id", "version").agg(F.collect_list(F.struct("item", "phrase", "n", "starts")).alias("found"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = hasher()
        for batch in batches:
            known, out = batch.column("found"), []
            for i, _, h, _, _ in own.texts(batch.column("text")):
                hit, exact, near, runs = np.zeros(len(h), bool), set(), set(), {}
                for c in known[i].as_py() or ():
                    if c["n"] not in runs:
                        runs[c["n"]] = ngrams(h, c["n"]).view(np.int64), []
                    phrase, starts = runs[c["n"]]
                    at = np.array(c["starts"])
                    at = at[(at >= 0) & (at < len(phrase))]
                    at = at[phrase[at] == c["phrase"]]
                    starts.append(at)
                    (exact if len(at) else near).add(c["item"])
                for n, (_, starts) in runs.items():
                    hit |= covered(np.concatenate(starts).astype(np.int64), n, len(h))
                out.append((i, len(h), int(hit.sum()), sorted(exact), sorted(near - exact)))
            at, n_words, n_hit, exact, near = zip(*out, strict=True) if out else [()] * 5
            strings = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(exact, strings), pa.array(near, strings)],
                names=["doc_id", "n_words", "n_hit", "items", "near_items"],
            )

    return (
        texts.join(found, ["id", "version"], "left")
        .select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "text", "found")
        .mapInArrow(compare, "doc_id long, n_words long, n_hit long, items array<string>, near_items array<string>")
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items."""
    found = find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
