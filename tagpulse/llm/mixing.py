"""Mix document sources to target weights, cut at each source's exact word budget.

Every document gets a hash-random key.  Keys are uniform, so equal key ranges
hold about equally many documents: each source is ordered range by range, and
a document's prefix sum is the total of the earlier ranges plus the running
sum inside its own.  No task ever holds a whole source, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import read_table, word_count
from tagpulse.sources.checkpoints import reliable_checkpoint

KEY_RANGES = 4096
MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its size in words and the words the mix shall take from it.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null
    last, take the weights in turn and share the size of all documents.  No
    source gives more than ``max_epochs`` times its own size; what is over goes
    to the others by weight.  That is the level at which ``min(cap, level *
    weight)`` adds up to the total, found in one pass over the sources in the
    order in which they reach their caps.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy((F.col("cap") / F.col("weight")), "nr").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("nr", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.expr(f"cast((nr - 1) % {len(weights)} as int) + 1")))
        .withColumn("cap", F.lit(max_epochs) * F.col("source_size"))
        .withColumn("left_size", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_cap), F.lit(0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0)))
        .withColumn("level", F.when(F.col("cap") * F.col("left_weight") >= F.col("left_size") * F.col("weight"), F.col("left_size") / F.col("left_weight")))
        .withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(), F.struct(F.col("cap") / F.col("weight"), "nr"))).over(everything))
    )
    target = F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))
    return sources.select("source", "nr", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
    key_ranges: int = KEY_RANGES,
) -> DataFrame:
    """How many words of each document the mix takes.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (its
    source's) and ``taken``: whole epochs of the document plus its part of the
    last one.  The document at the cut gives only the words up to the budget,
    so a source's ``taken`` adds up to its target, rounded down.

    A null or empty text has size 0 and gives nothing; null sources form one
    source; repeated rows count each time; an empty table gives no rows.  The
    same seed always gives the same mix.
    """
    sized = reliable_checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sized, weights, max_epochs)
    key = F.xxhash64(F.lit(seed), "doc_id")
    keyed = (
        sized.join(targets, sized.source.eqNullSafe(targets.source))
        .select("doc_id", "size", "nr", "source_size", "target", key.alias("key"))
        .withColumn("range", F.pmod(F.shiftrightunsigned("key", 20), F.lit(key_ranges)))
    )
    earlier = Window.partitionBy("nr").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("nr", "range")
        .agg(F.sum("size").alias("range_size"))
        .select("nr", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("nr", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.col("start") + F.col("running") - F.col("size")
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = budget - epochs * F.col("source_size")
    return (
        keyed.withColumn("running", F.sum("size").over(within))
        .join(starts, ["nr", "range"])
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last - before))).cast("long").alias("taken"),
        )
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words the training mix takes from each document."""
    return mix_sources(read_table(spark, base_dir, "documents"))
