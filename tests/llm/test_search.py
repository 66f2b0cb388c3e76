import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tagpulse.llm import search
from tagpulse.llm.search import rank_documents, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs, items):
    terms = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in terms), sum(t.total() for _, t in terms)
    df = Counter(t for _, own in terms for t in own)
    out = []
    for item, text in items:
        wanted, scores = set(TERM.findall((text or "").translate(LOWER))), []
        for doc, own in terms:
            if own:
                m = 100 - 90 + 90 * own.total() * n_docs // n_terms
                score = sum(
                    math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m))
                    for t in wanted & own.keys()
                )
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:10], 1)]
    return sorted(out, key=repr)


def got(docs, items):
    return sorted((tuple(r) for r in rank_documents(docs, items).select("item_id", "rank", "doc_id", "score").collect()), key=repr)


def test_matches_brute_force(spark, sf01, odd, monkeypatch):
    for folder in (sf01, odd):
        docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
        want = brute([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
        assert want
        assert got(docs, items) == want
    monkeypatch.setattr(search, "QUERIES", 7)
    monkeypatch.setattr(search, "CELLS", 5000)
    assert got(docs, items) == want


def test_odd_rows(spark, odd_docs, no_docs):
    made = [(1, "Alpha-BETA gamma"), (2, None), (3, " , "), (None, "é ü"), (1, "delta word word"), (5, "nowhere seen")]
    items = spark.createDataFrame(made, "item_id long, text string").withColumn("score", F.lit(1))
    docs = odd_docs.withColumnRenamed("size", "rank")
    assert got(docs, items) == brute([(r.doc_id, r.text) for r in docs.collect()], made)
    assert got(no_docs, items) == []
    assert got(docs, items.limit(0)) == []


def test_equal_texts_rank_by_id(spark):
    docs = spark.createDataFrame([(i, "rare word") for i in range(40, 0, -1)] + [(0, "other")], "doc_id long, text string").repartition(5)
    items = spark.createDataFrame([("a", "rare"), ("b", "rare words")], "item_id string, text string")
    assert [(r[0], r[1], r[2]) for r in got(docs, items)] == sorted(((i, k, k) for i in "ab" for k in range(1, 11)), key=repr)


def test_shared_sets_are_added_once():
    common = np.arange(100, 120, dtype=np.uint64)
    queries = [np.concatenate([common, np.array([k], np.uint64)]) for k in range(30)] + [common[:0]]
    plan = share_sums(queries)
    values = np.concatenate([plan.terms.astype(np.int64), np.zeros(len(plan.joins), np.int64)])
    for i, (a, b) in enumerate(plan.joins, len(plan.terms)):
        values[i] = values[a] + values[b]
    assert [int(values[q].sum()) for q in plan.queries] == [int(q.sum()) for q in queries]
    # 30 queries of 21 terms need 600 additions when each is worked out alone.
    assert len(plan.joins) + sum(max(0, len(q) - 1) for q in plan.queries) == 19 + 30
