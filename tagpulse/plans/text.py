"""Text-feature jobs over post texts.

Documents are valid posts with non-NULL text, each delivery one document
identified by ``seq``.  Windowed variants use epoch-aligned 10-second
arrival windows, the batch interval of the text job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import text as tx
from tagpulse.functions.lookup import is_one_of
from tagpulse.operators import entities as EN
from tagpulse.operators import posts as P
from tagpulse.operators import recogniser as RE
from tagpulse.operators import text as T
from tagpulse.operators.columns import explode_once
from tagpulse.plans.posts import valid
from tagpulse.sources.tables import bounded_collect, cached_dictionary, load_entity_names, load_stopwords, read_table, table_path

TEXT_WINDOW_S = 10
TOP_TRIGRAMS = 10
TOP_TERMS = 10
NUM_BUCKETS = 50

# Jobs of this module, by name.
JOBS = (
    "tokenize_text",
    "remove_stop_tokens",
    "hashed_term_counts",
    "tf_idf_weights",
    "tf_idf_per_window",
    "trigrams",
    "top_trigrams",
    "document_terms",
    "document_phrases",
    "term_vocabulary",
    "term_document_frequency",
    "trending_terms",
    "window_keywords",
    "entity_name_counts",
    "entity_mentions",
    "sentence_tokens",
    "entity_recogniser",
    "recogniser_accuracy",
)


def docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.documents(valid(spark, base_dir, P.TEXT_FIELDS))


def windowed_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    d = docs(spark, base_dir)
    return d.withColumn("window_end", F.window("arrived_at", f"{TEXT_WINDOW_S} seconds").end)


def tokenize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased tokens split at each white-space character."""
    return T.tokenize_docs(docs(spark, base_dir))


def remove_stop_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens minus text-profile stopwords, ignoring case."""
    stops = load_stopwords(spark, base_dir, "text")
    return T.remove_stop_tokens(T.tokenize_docs(docs(spark, base_dir)), stops)


def hashed_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts in 50 hash buckets per document."""
    return T.hashed_counts(docs(spark, base_dir), NUM_BUCKETS)


def tf_idf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed counts weighted by IDF fitted on all documents."""
    return T.idf_weights(docs(spark, base_dir), num_buckets=NUM_BUCKETS)


def tf_idf_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed counts weighted by IDF fitted within each 10-second window."""
    d = windowed_docs(spark, base_dir)
    return T.idf_weights(d, ["window_end"], NUM_BUCKETS).select("window_end", "seq", "bucket", "weight")


def trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word trigrams of each document's tokens."""
    return T.trigrams(T.tokenize_docs(docs(spark, base_dir)))


def top_trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 trigrams per 10-second window, counting every occurrence."""
    d = windowed_docs(spark, base_dir)
    grams = explode_once(d, tx.ngrams(tx.tokenize(F.col("text")), 3), "ngram", keep=("window_end",))
    return T.ranked_window_items(grams, "ngram", TOP_TRIGRAMS)


def document_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's distinct sorted terms minus text-profile stopwords."""
    stops = load_stopwords(spark, base_dir, "text")
    return T.document_terms(docs(spark, base_dir), stops)


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's distinct sorted 1- to 3-word phrases."""
    return T.document_phrases(docs(spark, base_dir), 3)


def term_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every term with its index in code point order."""
    return T.term_vocabulary(docs(spark, base_dir))


def term_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents containing each term."""
    return T.term_document_frequency(document_terms(spark, base_dir))


def trending_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 terms per 10-second window by the number of posts containing them."""
    stops = load_stopwords(spark, base_dir, "text")
    d = windowed_docs(spark, base_dir)
    terms = explode_once(d, F.array_distinct(_filtered_terms(stops)), "term", keep=("window_end",))
    return T.ranked_window_items(terms, "term", TOP_TERMS)


def window_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that say most about each 10-second window."""
    counts = T.keyword_counts(docs(spark, base_dir), load_stopwords(spark, base_dir, "text"), TEXT_WINDOW_S)
    return T.ranked_keywords(counts, TOP_TERMS)


def _filtered_terms(stops):
    t = tx.terms(F.col("text"))
    if stops:
        t = F.filter(t, lambda x: ~is_one_of(x, stops))
    return t


def entity_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents mentioning each name of the caller's list."""
    names = load_entity_names(spark, base_dir)
    keys = load_name_keys(names, base_dir)
    max_words = max((n for _, n in keys), default=1)
    return EN.name_mention_counts(docs(spark, base_dir), names, max(1, max_words), [k for k, _ in keys])


def load_name_keys(names: DataFrame, base_dir: str | None = None) -> list[tuple[str, int]]:
    """The names' match keys and word counts, read with the dictionary size limit."""

    def build() -> DataFrame:
        return EN.name_keys(names).select("key", "n_words").distinct()

    def convert(rows) -> tuple:
        return tuple((r["key"], r["n_words"]) for r in rows)

    if base_dir is None:
        return list(convert(bounded_collect(build(), "entity_names")))
    return list(cached_dictionary(("name_keys",), table_path(base_dir, "entity_names"), build, "entity_names", convert))


def entity_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity mentions (listed names and title-case spans) with kind, mentions and documents."""
    names = load_entity_names(spark, base_dir)
    keys = load_name_keys(names, base_dir)
    max_words = max((n for _, n in keys), default=1)
    return EN.entity_mentions(docs(spark, base_dir), names, [k for k, _ in keys], max(1, max_words))


def sentence_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentences and tokens of each text, with positions."""
    return EN.sentence_tokens(docs(spark, base_dir))


def entity_recogniser(spark: SparkSession, base_dir: str) -> DataFrame:
    """The names in all texts of ``entity_labels``, found by models that have not seen the text they read."""
    return RE.names_by_unseen_models(read_table(spark, base_dir, "entity_labels"))


def recogniser_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 of the name recogniser per kind, on texts not learned from."""
    labels = read_table(spark, base_dir, "entity_labels")
    return RE.accuracy(labels, RE.names_by_unseen_models(labels))
