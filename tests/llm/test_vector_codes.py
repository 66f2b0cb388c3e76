import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tagpulse.llm.vector_codes import coded_embeddings, encode_vectors, nearest, reassign


def brute(rows, entries=256):
    """``vec_id``, code, error, error of the label, and the codebooks, worked out one part at a time."""
    rows = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    whole = [[math.floor(1024 * x) for x in r[1]] for r in rows]
    size = len(whole[0]) // 4
    parts = [[tuple(v[p * size : p * size + size]) for v in whole] for p in range(4)]
    books = [own[:entries] for own in parts]
    for turn in range(5):
        codes, errors = [], []
        for book, own in zip(books, parts, strict=True):
            far = [[sum((a - b) ** 2 for a, b in zip(x, e, strict=True)) for e in book] for x in own]
            codes.append([f.index(min(f)) for f in far])
            errors.append([min(f) for f in far])
        if turn < 4:
            for p, own in enumerate(parts):
                for e in set(codes[p]):
                    mine = [x for x, c in zip(own, codes[p], strict=True) if c == e]
                    books[p] = [*books[p][:e], tuple(sum(c) // len(mine) for c in zip(*mine, strict=True)), *books[p][e + 1 :]]
    total = [sum(e) for e in zip(*errors, strict=True)]
    labels = Counter()
    for r, e in zip(rows, total, strict=True):
        labels[r[2]] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted(((r[0], "".join(f"{c:02x}" for c in code), e, labels[r[2]], digest) for r, code, e in zip(rows, zip(*codes, strict=True), total, strict=True)), key=repr)


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_matches_brute_force(spark, name, request):
    folder = request.getfixturevalue(name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted((tuple(r) for r in coded_embeddings(spark, folder).collect()), key=repr) == brute(rows)


def test_odd_rows(spark):
    good = [(i, [float(i % 7), -0.3 * i, 0.0, 5.0 * (i % 3)], i % 2 or None) for i in range(1, 60)]
    bad = [(0, None, 1), (0, [], 1), (0, [1.0, None, 0.0, 0.0], 1), (0, [math.nan, 0.0, 0.0, 0.0], None), (0, [0.0, math.inf, 0.0, 0.0], 2), (61, [1.0, 2.0], 1)]
    rows = [*good, *good[:5], (None, [1.0, 1.0, 1.0, 1.0], 3)]
    table = spark.createDataFrame(rows + bad, "id long, vector array<double>, code long").repartition(4)
    found = encode_vectors(table, "id", "vector", entries=8)
    want = brute([(i, v, None) for i, v, _ in rows], entries=8)
    assert sorted(((r.id, r.code.hex(), sum(r.distances)) for r in found.codes.collect()), key=repr) == [w[:3] for w in want]
    nothing = encode_vectors(table.limit(0), "id", "vector")
    assert nothing.codes.collect() == [] and nothing.codebooks.size == 0


def test_moved_entries_give_the_same_as_a_full_search():
    rng = np.random.default_rng(5)
    for _ in range(200):
        # Small whole numbers make many ties.
        parts, entries = rng.integers(-2, 3, (50, 3)).astype(float), rng.integers(-2, 3, (12, 3)).astype(float)
        own, far = nearest(parts, entries)
        moved = rng.random(12) < rng.choice([0, 0.2, 1])
        after = np.where(moved[:, None], rng.integers(-2, 3, (12, 3)), entries)
        for got, want in zip(reassign(parts, after, moved, own, far), nearest(parts, after), strict=True):
            assert (got == want).all()
