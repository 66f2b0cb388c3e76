"""Properties of the trend operators on generated inputs (Hypothesis)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from collected import rows
from tagpulse.functions.tags import TagProfile, normalize_tags
from tagpulse.operators import trends

# Made-up tags drawn from a small alphabet so that counts collide and tie.
TAGS = st.lists(st.sampled_from(["a", "b", "c", "ab", "a-b", "B", "ß", "x-", "-"]), max_size=5)
POSTS = st.lists(st.tuples(st.integers(0, 3), TAGS), min_size=1, max_size=40)
PROFILE = TagProfile("p", aliases=(("AB", "X"),), stopwords=("C",))


def ranked(spark, posts, k, partitions):
    df = spark.createDataFrame([(i, w, t) for i, (w, t) in enumerate(posts)], "seq long, w int, tags array<string>")
    df = df.repartition(partitions).withColumn("tags", normalize_tags(F.col("tags"), PROFILE))
    counts = trends.count_tags(df, ["w"])
    return counts, trends.rank_tags(counts, ["w"], min_count=1, k=k)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=POSTS, k=st.integers(1, 4))
def test_results_do_not_depend_on_order_or_partitioning(spark, posts, k):
    _, one = ranked(spark, posts, k, 1)
    _, many = ranked(spark, list(reversed(posts)), k, 5)
    assert sorted(rows(one)) == sorted(rows(many))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=POSTS, k=st.integers(1, 4))
def test_top_k_is_a_prefix_of_top_k_plus_one(spark, posts, k):
    _, small = ranked(spark, posts, k, 3)
    _, big = ranked(spark, posts, k + 1, 3)
    big_rows = set(rows(big))
    assert set(rows(small)) <= big_rows
    assert all(r <= k for _, r, _, _ in rows(small))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=POSTS)
def test_counts_never_exceed_posts(spark, posts):
    counts, _ = ranked(spark, posts, 3, 2)
    per_window = Counter(w for w, _ in posts)
    for w, tag, n in rows(counts):
        assert 1 <= n <= per_window[w]


# Made-up tag alphabet mixing scripts and letters whose case mapping is special.
LETTERS = st.sampled_from(list("abzAZ-_9") + ["ß", "İ", "ı", "ﬁ", "ǆ", "Σ", "é", "\u0301", "정", "국", "하", "나", "Ａ"])
RAW_TAGS = st.lists(st.one_of(st.none(), st.text(LETTERS, max_size=6)), max_size=6)
RULES = (("하나", "HANA"), ("정국", "JK"), ("AB", "X"), ("FI", "F"))
STOPS = ("X", "", "SS")


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tag_lists=st.lists(RAW_TAGS, min_size=1, max_size=8))
def test_normalisation_matches_the_definition(spark, tag_lists):
    import brute as B

    profile = TagProfile("p", aliases=RULES, stopwords=STOPS)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tag_lists)], "i int, tags array<string>")
    got = {r.i: r.n for r in df.select("i", normalize_tags(F.col("tags"), profile).alias("n")).collect()}
    for i, tags in enumerate(tag_lists):
        assert sorted(got[i]) == sorted(B.normalize(tags, RULES, set(STOPS))), tags


MICROS = st.one_of(
    st.integers(-10**15, 10**16),
    st.integers(-100, 100).map(lambda k: k * 10_000_000),
    st.integers(-100, 100).map(lambda k: k * 10_000_000 + 1),
    st.integers(-100, 100).map(lambda k: k * 10_000_000 - 1),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(instants=st.lists(MICROS, min_size=1, max_size=30), span=st.sampled_from([10, 30, 45]), every=st.sampled_from([10, 20]))
def test_lookback_ticks_match_the_definition(spark, instants, span, every):
    from tagpulse.functions.time import lookback_ticks

    df = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "i int, t long")
    got = {r.i: r.ticks for r in df.select("i", lookback_ticks(F.col("t"), span, every).alias("ticks")).collect()}
    step, width = every * 1_000_000, span * 1_000_000
    for i, t in enumerate(instants):
        first = -((-t) // step) * step
        expect = list(range(first, t + width + 1, step))
        assert got[i] == expect
        assert all(tick - width <= t <= tick and tick % step == 0 for tick in got[i])
