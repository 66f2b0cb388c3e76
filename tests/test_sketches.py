"""Bounded-memory sketches: error bounds against exact counts."""

from collections import Counter, defaultdict

import pytest

import brute as B
from collected import rows
from tagpulse.operators.sketches import frequent_items, sketch_items
from tagpulse.plans import tags

DATASETS = ["sf01", "odd", "sf1"]


@pytest.fixture(params=DATASETS)
def base(request):
    return request.getfixturevalue(request.param)


def exact(base):
    tr = B.stream_tags(base)
    return Counter(t for r in tr for t in r["tags"]), len(tr), tr


def test_approx_tag_counts(spark, base):
    n, P, _ = exact(base)
    got = dict(rows(tags.approx_tag_counts(spark, base)))
    for t, c in n.items():
        if c >= 0.01 * P:
            assert t in got
    for t, est in got.items():
        assert abs(est - n[t]) <= 0.001 * P


@pytest.mark.parametrize("as_stream", [False, True])
def test_approx_top_tags(spark, base, as_stream):
    n, P, _ = exact(base)
    job = tags.approx_top_tags_stream if as_stream else tags.approx_top_tags
    got = rows(job(spark, base).orderBy("rank"))
    ordered = sorted(n.values(), reverse=True)
    assert len(got) == min(20, len(n))
    c20 = ordered[min(20, len(ordered)) - 1]
    names = {t for _, t, _ in got}
    for t, c in n.items():
        if c > c20 + 0.002 * P:
            assert t in names
    for r, t, est in got:
        assert n[t] >= c20 - 0.002 * P
        assert abs(est - n[t]) <= 0.001 * P
    assert [r for r, _, _ in got] == list(range(1, len(got) + 1))
    assert got == sorted(got, key=lambda x: (-x[2], x[1]))


def test_approx_distinct(spark, base):
    _, _, tr = exact(base)
    ids = defaultdict(set)
    for r in tr:
        for t in r["tags"]:
            ids[t].add(r["id"])
    got = dict(rows(tags.approx_distinct_posts_per_tag(spark, base)))
    assert set(got) == set(ids)
    big = [t for t in ids if len(ids[t]) >= 100]
    ok = sum(1 for t in big if abs(got[t] - len(ids[t])) <= 0.05 * len(ids[t]))
    assert ok >= 0.95 * len(big)
    for t, s in ids.items():
        if len(s) < 100:
            assert abs(got[t] - len(s)) <= 5


def test_error_with_few_counters(spark):
    # A made-up skewed stream: one item holds a third of all rows.
    items = ["hot"] * 3000 + [f"x{i % 200}" for i in range(6000)] + [None]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(7)
    est = dict(rows(frequent_items(sketch_items(df, "item", 100), 50)))
    true = Counter(items)
    assert len(est) <= 50 and "hot" in est
    assert all(abs(true[t] - e) <= 3.5 * len(items) / 100 for t, e in est.items())
