"""Text features of post texts: tokens, stopword removal, hashed term
frequencies, TF-IDF, n-grams, terms, phrases, vocabulary and frequencies.

A document is a valid post with non-NULL text; each delivery is a document
identified by ``seq``.  Token and term lists are array expressions evaluated
per row.  Hashed term frequencies use Spark ML's ``HashingTF`` (MurmurHash3,
x86 32-bit, seed 42, non-negative modulo) in the JVM.  Document frequencies
are small aggregates joined back; the vocabulary index is computed with a
range-partitioned sort, never in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions import text as tx
from tagpulse.functions.lookup import is_one_of, lowered
from tagpulse.operators.columns import explode_once
from tagpulse.operators.posts import POST
from tagpulse.operators.trends import top_k

NUM_BUCKETS = 50


def documents(valid: DataFrame) -> DataFrame:
    """``seq``, ``arrived_at``, ``text`` of valid posts with text."""
    return valid.where(POST["text"].isNotNull()).select("seq", "arrived_at", POST["text"].alias("text"))


def tokenize_docs(docs: DataFrame) -> DataFrame:
    return docs.select("seq", tx.tokenize(F.col("text")).alias("words"))


def remove_stop_tokens(tokens: DataFrame, stopwords: Sequence[str], col: str = "words") -> DataFrame:
    """Drop tokens equal to a stopword when both are lower-cased; order and repeats stay."""
    stops = lowered(stopwords)
    return tokens.select("seq", F.filter(col, lambda w: ~is_one_of(F.lower(w), stops)).alias("filtered"))


# Bucket number of the one marker row per document added by ``hashed_counts``.
DOC_MARKER = -1


def hashed_counts(docs: DataFrame, num_buckets: int = NUM_BUCKETS, keep: Sequence[str] = (), doc_rows: bool = False) -> DataFrame:
    """``(seq, bucket, count)`` for every bucket holding at least one token.

    With ``doc_rows`` each document also gets one row with bucket
    ``DOC_MARKER`` and count 0, so documents without tokens are still
    counted by aggregates over the result.
    """
    tokens = docs.select("seq", *keep, tx.tokenize(F.col("text")).alias("words"))
    tf = HashingTF(numFeatures=num_buckets, inputCol="words", outputCol="tf").transform(tokens)
    entries = tx.let(
        vector_to_array("tf"),
        lambda counts: F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(num_buckets - 1)), lambda i: F.struct(i.alias("bucket"), counts[i].alias("c"))),
            lambda e: e["c"] > 0,
        ),
    )
    if doc_rows:
        entries = F.concat(F.array(F.struct(F.lit(DOC_MARKER).alias("bucket"), F.lit(0.0).alias("c"))), entries)
    rows = explode_once(tf, entries, "e", keep=("seq", *keep))
    return rows.select("seq", *keep, F.col("e.bucket").cast("int").alias("bucket"), F.col("e.c").cast("bigint").alias("count"))


def idf_weights(
    docs: DataFrame, group_cols: Sequence[str] = (), num_buckets: int = NUM_BUCKETS, checkpoint: bool = True
) -> DataFrame:
    """TF-IDF weights ``count * ln((N + 1) / (df + 1))`` per document and bucket.

    N (documents, including those without tokens) and df (documents with a
    non-zero count in the bucket) are computed per group, e.g. per window, or
    over all documents when ``group_cols`` is empty.

    Each document is parsed and hashed once: its bucket counts and one marker
    row are checkpointed, then one aggregate gives df per bucket and N (the
    marker rows), and the counts are joined to those statistics.  Without
    ``checkpoint`` (for input that is already persisted, such as a streaming
    micro-batch) the two passes recompute the counts instead.  Over all
    documents the statistics have at most ``num_buckets`` rows and are
    broadcast; per window they are joined by (window, bucket).
    """
    from tagpulse.sources.checkpoints import reliable_checkpoint

    g = list(group_cols)
    if not g:
        docs = docs.withColumn("_all", F.lit(0))
        g = ["_all"]
    rows = hashed_counts(docs, num_buckets, keep=g, doc_rows=True)
    if checkpoint:
        rows = reliable_checkpoint(rows)
    per_bucket = rows.groupBy(*g, "bucket").agg(F.count(F.lit(1)).alias("df"))
    n_table = per_bucket.where(F.col("bucket") == DOC_MARKER).select(*g, F.col("df").alias("N"))
    stats = per_bucket.where(F.col("bucket") != DOC_MARKER).join(n_table, g, "inner")
    if group_cols:
        weighted = rows.where(F.col("bucket") != DOC_MARKER).join(stats, [*g, "bucket"], "inner")
    else:
        # One statistics row per bucket: bounded by num_buckets.
        weighted = rows.where(F.col("bucket") != DOC_MARKER).join(F.broadcast(stats), [*g, "bucket"], "inner")
    out_groups = [c for c in g if c != "_all"]
    return weighted.select(
        *out_groups,
        "seq",
        "bucket",
        (F.col("count") * F.log((F.col("N") + 1) / (F.col("df") + 1))).alias("weight"),
    )


def trigrams(tokens: DataFrame) -> DataFrame:
    return tokens.select("seq", tx.ngrams(F.col("words"), 3).alias("ngrams"))


def document_terms(docs: DataFrame, stopwords: Sequence[str]) -> DataFrame:
    """Distinct, sorted terms of each document minus exact stopwords."""
    t = F.array_distinct(tx.terms(F.col("text")))
    if stopwords:
        t = F.filter(t, lambda x: ~is_one_of(x, stopwords))
    return docs.select("seq", F.array_sort(t).alias("terms"))


def document_phrases(docs: DataFrame, max_n: int = 3) -> DataFrame:
    """Distinct, sorted 1- to ``max_n``-word phrases of each document's terms."""
    return docs.select("seq", F.array_sort(F.array_distinct(tx.phrases(tx.terms(F.col("text")), max_n))).alias("phrases"))


def term_document_frequency(doc_terms: DataFrame) -> DataFrame:
    """Number of documents containing each term (terms are distinct per document)."""
    return explode_once(doc_terms, F.col("terms"), "term").groupBy("term").agg(F.count(F.lit(1)).alias("docs"))


def dense_index(values: DataFrame, col: str, num_ranges: int, index_col: str = "index") -> DataFrame:
    """0-based index of each distinct value in ascending order, without gaps.

    The values are range-partitioned and sorted; each range numbers its own
    rows, and a per-range offset (the cumulative size of earlier ranges, one
    row per range) is added.  The ranged data is checkpointed first so both
    passes see the same range boundaries.
    """
    from tagpulse.sources.checkpoints import reliable_checkpoint

    ranged = values.repartitionByRange(num_ranges, col).withColumn("_range", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    local = ranged.withColumn("_i", F.row_number().over(Window.partitionBy("_range").orderBy(col)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_off"),
    )
    # One row per range: the offsets table is bounded by the number of ranges.
    return local.join(F.broadcast(offsets), "_range").select(col, (F.col("_off") + F.col("_i") - 1).cast("int").alias(index_col))


def term_vocabulary(docs: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Every distinct term of the texts with its alphabetical (code point) index.

    The number of sorted ranges defaults to the session's shuffle
    parallelism, so range sizes stay bounded as the vocabulary grows.
    """
    if num_ranges is None:
        num_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_terms = explode_once(docs, tx.terms(F.col("text")), "term").distinct()
    return dense_index(distinct_terms, "term", num_ranges)


def ranked_window_items(rows: DataFrame, item_col: str, k: int, window_col: str = "window_end") -> DataFrame:
    """Count items per window and keep the top ``k`` by n desc, item asc."""
    counts = rows.groupBy(window_col, item_col).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [window_col], [F.desc("n"), F.asc(item_col)], k).select(window_col, "rank", item_col, "n")


def keyword_counts(docs: DataFrame, stopwords: Sequence[str], window_s: int) -> DataFrame:
    """Per arrival window ``w`` and term: occurrences ``n`` and documents ``df``.

    The row without a term counts the window's documents.  One aggregation
    gives all three, for batch tables and streams.
    """
    terms = tx.terms(F.col("text"))
    if stopwords:
        terms = F.filter(terms, lambda x: ~is_one_of(x, stopwords))
    one = lambda term, n, df: F.struct(term.alias("term"), F.lit(n).alias("n"), F.lit(df).alias("df"))
    entries = tx.let(terms, lambda t: F.concat(
        F.transform(t, lambda x: one(x, 1, 0)), F.transform(F.array_distinct(t), lambda x: one(x, 0, 1)), F.array(one(F.lit(None).cast("string"), 0, 1))
    ))
    rows = explode_once(docs, entries, "e", keep=("arrived_at",))
    return rows.groupBy(F.window("arrived_at", f"{window_s} seconds").alias("w"), F.col("e.term").alias("term")).agg(F.sum("e.n").alias("n"), F.sum("e.df").alias("df"))


def ranked_keywords(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms of each window with the greatest weight ``n * ln((N + 1) / (df + 1))``."""
    documents = counts.where("term is null").select("w", F.col("df").alias("documents"))
    weight = F.round(F.col("n") * F.log((F.col("documents") + 1) / (F.col("df") + 1)), 6)
    weighted = counts.where("term is not null").join(documents, "w").withColumn("weight", weight).where("weight != 0")
    ranked = top_k(weighted.withColumn("window_end", F.col("w.end")), ["window_end"], [F.desc("weight"), F.asc("term")], k)
    return ranked.select("window_end", "rank", "term", "n", "weight")
