import random
import re
from collections import defaultdict

import numpy as np

from tagpulse.llm.near_copies import group_near_copies, parity_bits

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs):
    """Every pair that shares a shingle is compared; links are followed to the smallest id."""
    sets, having = [], defaultdict(list)
    for i, (_, text) in enumerate(docs):
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w[a : a + 4]) for a in range(max(1, len(w) - 3))} if w else set())
        for s in sets[-1]:
            having[s].append(i)
    root = list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        shared = defaultdict(int)
        for x in s:
            for j in having[x]:
                if j < i:
                    shared[j] += 1
        for j, n in shared.items():
            if 100 * n >= 85 * (len(s) + len(sets[j]) - n) and top(i) != top(j):
                root[top(i)] = top(j)
    first = {}
    for i, (doc, _) in enumerate(docs):
        first[top(i)] = min(first.get(top(i), 1 << 63), doc if doc is not None else 1 << 63)
    name = lambda i, doc: first[top(i)] if first[top(i)] < 1 << 63 else None
    return sorted(((doc, len(sets[i]), name(i, doc)) for i, (doc, _) in enumerate(docs)), key=repr)


def got(docs):
    return sorted(map(tuple, group_near_copies(docs).collect()), key=repr)


def test_matches_brute_force(spark, sf01, odd):
    for folder in (sf01, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
        assert got(docs) == brute([tuple(r) for r in docs.collect()])


def test_large_groups_and_odd_rows(spark, odd_docs, no_docs):
    """Made-up near copies at every distance from a text, in chains and around a shared passage."""
    rng = random.Random(4)
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(None, "alpha beta gamma delta"), (None, "only here")]
    base = [f"w{i}" for i in range(120)]
    for i in range(150):
        text = list(base)
        for at in rng.sample(range(120), rng.randrange(6)):
            text[at] = f"x{rng.randrange(10**6)}"
        docs.append((100 + i, " ".join(text)))
    for i in range(60):
        docs.append((400 + i, " ".join(f"c{j}" for j in range(3 * i, 3 * i + 60))))
        docs.append((500 + i, " ".join([*base[:50], *(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(8, 60)))])))
    assert got(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as node", "2 as n")) == brute(docs)
    assert group_near_copies(no_docs).collect() == []


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(3)
    for n in (0, 1, 60, 5000):
        for changed in (0, 1, 12, n):
            same, own, other = (rng.integers(0, 1 << 63, k, np.uint64) for k in (n, changed, changed))
            one, two = parity_bits(np.concatenate((same, own))), parity_bits(np.concatenate((same, other)))
            assert sum(int(x).bit_count() for x in (one ^ two).view(np.uint64)) <= 2 * changed
