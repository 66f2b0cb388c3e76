"""Group documents whose sets of word shingles overlap, with adaptive multi-match prefixes.

If two sets are similar enough, then for any order of all shingles their
prefixes of a certain length share one shingle; lengthened by ``k - 1``, they
share ``k``.  Three steps use this, each on what the last one left:

1. In hash order, a prefix lengthened by a tenth of the set must hold that many
   shingles that other texts have too.  Few texts without a near copy pass.
2. For the rest, shingles are ordered from the rarest.  Each set gets the
   prefix length that keeps its estimated cost of candidates lowest: longer
   prefixes mean more lookups but demand more matches before a comparison.
3. Candidates are compared exactly.  First every set meets the most central set
   of its candidates.  Then only pairs that are not connected yet are compared,
   so a large group of near copies costs about one comparison per member.
   Each set has 512 bits, one per hash bucket, set where it holds an odd number
   of shingles.  Two sets differ in at least as many shingles as bits, which
   rules out most pairs that are not similar before their sets are read.

Texts with equal sets are one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.components import components
from tagpulse.llm.tables import read_table, stored
from tagpulse.llm.words import WordHasher, mix, ngrams, sequence

SHINGLE = 4
SIMILAR = 85  # percent of the union that two sets must share
MATCHES = 8  # most matches that a prefix may demand
NO_ID = (1 << 63) - 1
PARITY_WORDS = 8  # 64-bit words of parity bits for each set
SLOTS = 1 << 26  # bits of the filter for likely documents: 8 MB, whatever their number


def _needed(n: Column, percent: int) -> Column:
    """Fewest shingles that a set of ``n`` shares with any similar set."""
    return F.ceil(n * percent / 100).cast("int")


def parity_bits(tokens: np.ndarray) -> np.ndarray:
    """Whether each hash bucket holds an odd number of ``tokens``, as 64-bit words."""
    buckets = (tokens % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=64 * PARITY_WORDS) % 2 == 1).view(np.int64)


def _slot(id_: str) -> Column:
    return F.pmod(F.xxhash64(id_), F.lit(SLOTS))


def id_filter(ids: DataFrame) -> np.ndarray:
    """One bit per hash slot of ``id``, set in 64-bit words.

    Documents outside it are certainly not wanted; a later join decides on the
    rest, so a full filter only costs time.
    """
    word = F.shiftright("slot", 6)
    bits = ids.select(_slot("id").alias("slot")).groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    found, out = bits.toPandas(), np.zeros(SLOTS // 64, np.int64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out


def shingle_sets(docs: DataFrame, shingle: int, percent: int, wanted: np.ndarray | None = None) -> DataFrame:
    """``id``, ``n``, ``node`` (a hash of the set), sorted ``tokens`` and ``parity`` bits.

    The tokens are the prefix of the first step, or whole sets of the documents
    in the filter ``wanted``; only these have parity bits.
    """
    shared, whole = docs.sparkSession.sparkContext.broadcast(wanted), wanted is not None

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            if whole:
                slot = batch.column("slot").to_numpy()
                batch = batch.filter(pa.array((shared.value[slot >> 6] >> (slot & 63)) & 1 == 1))
            rows: list[tuple[int, int, int]] = []
            sets: list[np.ndarray] = []
            bits: list[np.ndarray | None] = []
            size = 0

            def made() -> pa.RecordBatch:
                at, n, node = (np.array(x, np.int64) for x in (zip(*rows, strict=True) if rows else [()] * 3))
                ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                flat = pa.array(np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64))
                return pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(at)),
                        pa.array(n),
                        pa.array(node),
                        pa.ListArray.from_arrays(pa.array(ends), flat),
                        pa.array(bits, pa.list_(pa.int64())),
                    ],
                    names=["id", "n", "node", "tokens", "parity"],
                )

            for i, _, h, _, _ in hasher.texts(batch.column("text")):
                found = np.unique(ngrams(h, shingle) if len(h) >= shingle else np.array([sequence(h)] if len(h) else [], np.uint64))
                n = len(found)
                keep = n if whole else min(n, n - -(-n * percent // 100) + max(1, n // 10))
                node = int(mix(np.array([mix(found).sum(dtype=np.uint64) + np.uint64(n)])).view(np.int64)[0])
                rows.append((i, n, node))
                sets.append(found[:keep])
                bits.append(parity_bits(found) if whole else None)
                size += keep
                if size > 1 << 18:
                    yield made()
                    rows, sets, bits, size = [], [], [], 0
            yield made()

    return docs.select("id", "text", _slot("id").alias("slot")).mapInArrow(split, "id long, n long, node long, tokens array<long>, parity array<long>")


def _likely(prefixes: DataFrame, percent: int) -> DataFrame:
    """Nodes that can have a similar set, with one document of each (``id``)."""
    copies = prefixes.groupBy("node", "n").agg(F.count("*").alias("copies"), F.min("id").alias("id"))
    same = Window.partitionBy("token")
    shared = (
        prefixes.select("node", F.explode("tokens").alias("token"))
        .select("node", (F.min("node").over(same) != F.max("node").over(same)).alias("shared"))
        .where("shared")
        .groupBy("node")
        .count()
    )
    smallest = F.greatest(F.lit(1), F.floor(_needed(F.col("n"), percent) / 10))
    return shared.join(copies, "node").where(F.col("count") >= smallest * F.col("copies")).select("node", "id")


def _prefixes(sets: DataFrame, percent: int, matches: int) -> DataFrame:
    """The rarest-first prefix of each set: a row per shingle with its ``level``.

    A shingle of level k is in every prefix that demands k matches or more.
    ``k`` is what the set's own prefix demands, ``own`` the number of shingles
    that no other set has; these come first and match nothing.
    """
    tokens = sets.select("node", "n", F.explode("tokens").alias("token"))
    uses = tokens.groupBy("token").agg(F.count("*").alias("uses")).where("uses > 1")
    ordered = tokens.join(uses, "token").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "token"))).alias("found"))
    own = ordered.withColumn("own", (F.col("n") - F.size("found")).cast("int"))
    spare = F.col("n").cast("int") - _needed(F.col("n"), percent) - F.col("own")
    costs = []
    for k in range(1, matches + 1):
        lookups = F.aggregate(F.slice("found", 1, F.greatest(F.lit(0), spare + k)), F.lit(0).cast("double"), lambda s, x: s + x.uses)
        costs.append(F.struct((lookups + lookups / k * F.col("n") / 16).alias("cost"), F.lit(k).alias("k")))
    chosen = own.where(spare + matches > 0).withColumn("k", F.least(F.array_min(F.array(*costs)).k, _needed(F.col("n"), percent)))
    return chosen.select(
        "node", "n", "own", "k", spare.alias("spare"), F.posexplode(F.slice("found", 1, F.greatest(F.lit(0), spare + F.col("k")))).alias("at", "t")
    ).select("node", "n", "own", "k", "t.token", F.greatest(F.lit(1), F.col("at") + 1 - F.col("spare")).alias("level"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar."""
    one, two = (sets.select(F.col("node").alias(k), F.col("tokens").alias(f"tokens_{k}")) for k in ("a", "b"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    found = pairs.join(one, "a").join(two, "b")
    return found.where(100 * both >= percent * (F.size("tokens_a") + F.size("tokens_b") - both)).select("a", "b")


def _stars(links: DataFrame, turns: int = 2) -> DataFrame:
    """A set that each linked node (``a``) is connected to: its centre (``b``), or that one's own centre, and so on."""
    found = links
    for _ in range(turns):
        above = found.select(F.col("a").alias("b"), F.col("b").alias("higher"))
        found = found.join(above, "b", "left").select("a", F.coalesce("higher", "b").alias("b"))
    return found.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _candidates(prefixes: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups whose prefixes share as many shingles as the shorter one demands."""
    rows = prefixes.join(sets.select("node", "parity"), "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = rows.groupBy("token", "component").count()
    main = sizes.groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
    open_ = rows.join(main.where("groups > 1"), "token")
    x, y = open_.alias("x"), open_.alias("y")
    k = F.least("x.k", "y.k")
    total = F.col("x.n") + F.col("y.n")
    most = F.least(F.col("x.n") - F.col("x.own"), F.col("y.n") - F.col("y.own"))
    differ = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    # One side lies outside the shingle's main group; where both do, the pair is taken once.
    meets = (
        (F.col("x.token") == F.col("y.token"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
        & (F.greatest("x.level", "y.level") <= k)
        & ((100 + percent) * most >= percent * total)
        & ((100 + percent) * differ <= (100 - percent) * total)
    )
    return (
        x.where("component != main")
        .join(y, meets)
        .groupBy(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"), k.alias("k"))
        .count()
        .where("count >= k")
        .select("a", "b")
    )


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILAR, matches: int = MATCHES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when their sets of ``shingle``-word sequences
    share ``percent`` of their union or more; ``component_id`` is the smallest
    ``doc_id`` reachable by links.  A-Z equal a-z.  Texts with fewer words are
    one shingle.  Null, empty and blank texts have none and stay alone, as do
    all rows of one null or repeated ``doc_id`` with such texts.  A null
    ``doc_id`` counts as the largest.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    prefixes = stored(shingle_sets(texts, shingle, percent))
    filled = prefixes.where("n > 0")
    likely = stored(_likely(filled, percent))
    found = shingle_sets(texts, shingle, percent, id_filter(likely))
    sets = stored(found.join(likely.select("node"), "node", "left_semi").dropDuplicates(["node"]).select("node", "n", "tokens", "parity"))
    rare = stored(_prefixes(sets, percent, matches))
    central = F.min(F.struct("own", "node"))
    leaders = rare.groupBy("token").agg(central.alias("leader"))
    stars = rare.join(leaders, "token").groupBy("node").agg(F.min("leader").node.alias("b")).select(F.col("node").alias("a"), "b").where("a != b")
    links = stored(_linked(stars, sets, percent))
    more = _linked(_candidates(rare, sets, _stars(links), percent), sets, percent)
    groups = components(links.unionByName(more))
    placed = prefixes.select("id", "n", "node").join(groups, "node", "left")
    group = F.when(F.col("n") > 0, F.coalesce("component", "node"))
    named = placed.select("id", "n", group.alias("group"))
    smallest = named.where("group is not null").groupBy("group").agg(F.min("id").alias("first"))
    first = F.coalesce("first", "id")
    return named.join(smallest, "group", "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), F.col("n").alias("n_shingles"), F.when(first != NO_ID, first).alias("component_id")
    )


def grouped_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return group_near_copies(read_table(spark, base_dir, "documents"))
