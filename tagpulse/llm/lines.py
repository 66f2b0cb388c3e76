"""Remove passages of lines that repeat across or within documents.

Every three consecutive lines form a window.  The first document and place
where a window occurs keeps it; every later occurrence is removed.  Windows
overlap, so a longer repeated passage goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.tables import read_table

WINDOW = 3


def _line_hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with later occurrences of repeated line windows cut from ``text``.

    All columns stay, then come ``n_lines`` and ``n_removed`` (longs), which
    replace columns of these names.  Documents are ranked by ``doc_id``, null
    last.  Rows with the same ``doc_id`` and text are one document, so both
    keep what is first in it.  Texts with fewer lines than a window, empty and
    null texts stay as they are; windows of blank lines alone never count.
    """
    keep = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rows = docs.select(
        F.struct(*keep).alias("row"),
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
        F.coalesce(F.xxhash64("text"), F.lit(0)).alias("version"),
    )
    hashes = docs.select(
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
        F.xxhash64("text").alias("version"),
        F.explode(F.array(_line_hashes(F.split("text", "\n")))).alias("lines"),
    ).where(F.size("lines") >= window)
    blank = F.xxhash64(F.lit(""))
    runs = F.expr(f"transform(sequence(0, size(lines) - {window}), i -> slice(lines, i + 1, {window}))")
    windows = (
        hashes.select("id", "version", F.posexplode(runs).alias("at", "run"))
        .where(F.exists("run", lambda h: h != blank))
        .select(F.xxhash64("run").alias("window"), "id", "version", "at")
    )
    place = F.struct("id", "version", "at")
    repeated = (
        windows.groupBy("window")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("window", "first")
    )
    later = (
        windows.join(repeated, "window")
        .where(place != F.col("first"))
        .groupBy("id", "version")
        .agg(F.collect_set("at").alias("starts"))
    )
    text = F.col("row.text")
    lines = F.split(text, "\n")
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + (window - 1)))))
    marked = rows.join(later, ["id", "version"], "left").select(
        "row", F.explode(F.array(F.struct(lines.alias("lines"), covered.alias("gone")))).alias("m")
    )
    places = F.array_except(F.sequence(F.lit(0), F.size("m.lines") - 1), "m.gone")
    left = F.transform(places, lambda i: F.get("m.lines", i))
    return marked.select(
        *[F.when(F.col("m.gone").isNull(), text).otherwise(F.array_join(left, "\n")).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in keep],
        F.coalesce(F.size("m.lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("m.gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document after removal of line passages that occur earlier."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))
