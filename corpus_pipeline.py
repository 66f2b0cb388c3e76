"""From raw documents to a training mix, one stage at a time.

Each stage takes ``(spark, docs, base_dir)``, works on all that the stage before
it kept, and returns the documents it keeps with all their columns; the last one
returns the mix.  Near copies and benchmark passages are judged row by row, so
null and repeated ``doc_id`` values cost no clean document.
Null texts go in the first stage; every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.contamination import find_contamination
from tagpulse.llm.language import fit_languages, keep_known_languages
from tagpulse.llm.lines import remove_repeated_lines
from tagpulse.llm.mixing import mix_sources
from tagpulse.llm.near_copies import group_near_copies
from tagpulse.llm.tables import read_table, stored

SHINGLE, SIMILAR = 5, 80  # near copies share 80 percent or more of their five-word sequences


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with a ``key`` that only rows with the same ``doc_id`` and text share.

    The key follows from the row, so no copy of the texts has to be stored.
    """
    return docs.select(F.xxhash64("text", "doc_id").alias("key"), F.struct("*").alias("row"))


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without a letter and those in no language that the model knows."""
    return keep_known_languages(docs, fit_languages(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of lines that occur earlier; documents with no text left go."""
    # Put aside, so that results don't replace columns with their names; a struct needs a field.
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")], F.lit(0).alias("")).alias("others")
    left = remove_repeated_lines(docs.select("doc_id", "text", others))
    left = left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns])


def single_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest ``doc_id``; null is the largest."""
    rows = _keyed(docs)
    groups = group_near_copies(rows.select("key", "row.text").withColumnRenamed("key", "doc_id"), SHINGLE, SIMILAR)
    named = groups.withColumnRenamed("doc_id", "key").distinct().join(rows.select("key", "row.doc_id").distinct(), "key")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).key.alias("key"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    rows = _keyed(docs)
    found = find_contamination(rows.select("key", "row.text").withColumnRenamed("key", "doc_id"), read_table(spark, base_dir, "benchmark"))
    return rows.join(found.where("n_hit > 0").withColumnRenamed("doc_id", "key"), "key", "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mix takes words from, and how many."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("known languages", known_languages),
    ("unrepeated lines", unrepeated_lines),
    ("single copies", single_copies),
    ("uncontaminated", uncontaminated),
    ("mixed sources", mixed_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``base_dir``, each to the stored result of the one before."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
