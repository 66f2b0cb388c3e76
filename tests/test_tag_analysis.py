"""Related tags, chart runs and engagement history against versions that go row by row."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import brute as B
from collected import rows
from tagpulse.operators import engagement as E
from tagpulse.operators import trends
from tagpulse.plans import engagement, stored, tags


@pytest.fixture(params=["sf01", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def pairs(lists, least):
    single, both = Counter(), Counter()
    for own in lists:
        single.update(own)
        both.update(combinations(sorted(own), 2))
    return sorted((a, b, n, single[a], single[b], n / (single[a] + single[b] - n)) for (a, b), n in both.items() if n >= least)


def test_related_tags(spark, base):
    listed = {r["seq"]: r for r in B.stream_tags(base)}
    first = {}
    for p in sorted(B.posts(base), key=lambda p: p["seq"]):
        if not isinstance(p["post"].get("retweeted_status"), dict):
            first.setdefault(p["post"]["id"], set(listed[p["seq"]]["tags"]))
    want = pairs(first.values(), 3)
    assert want or base.endswith("odd")
    assert sorted(rows(tags.related_tags(spark, base))) == want


def test_pairs_with_a_tag_in_every_post(spark):
    lists = [["ALL", f"T{i % 40}", f"T{i % 7}x"] for i in range(2000)] + [["ALL"], [], ["ALL", "Z"]]
    frame = spark.createDataFrame([(x,) for x in lists], "tags array<string>")
    assert sorted(rows(trends.tag_pairs(frame, 1))) == pairs(map(set, lists), 1)


def runs(ranking):
    """``(window_end, rank, tag, n)`` rows joined into runs, 20 seconds apart."""
    own = defaultdict(list)
    for at, rank, tag, n in sorted(ranking):
        last = own[tag][-1] if own[tag] else None
        if last and last[-1][0] + 20_000_000 == at:
            last.append((at, rank, n))
        else:
            own[tag].append([(at, rank, n)])
    out = []
    for tag, series in own.items():
        for run in series:
            rank, at = min((r, at) for at, r, _ in run)
            out.append((tag, run[0][0], run[-1][0], len(run), rank, at, sum(n for *_, n in run)))
    return sorted(out)


def test_tag_chart_runs(spark, base):
    want = runs(rows(tags.trending_tags_stream(spark, base)))
    assert want and sorted(rows(tags.tag_chart_runs(spark, base))) == want


def test_a_gap_ends_a_run(spark):
    made = [(20, 2, "a", 5), (40, 1, "a", 6), (60, 1, "a", 3), (100, 9, "a", 3), (40, 3, "b", 3), (-20, 1, "b", 4), (0, 1, "b", 4)]
    ranking = spark.createDataFrame(made, "at long, rank int, tag string, n long").select(F.timestamp_seconds("at").alias("window_end"), "rank", "tag", "n")
    assert sorted(rows(trends.chart_runs(ranking, 20))) == runs(rows(ranking)) and len(runs(rows(ranking))) == 4


def history(obs):
    own = defaultdict(list)
    for post, at, total in obs:
        own[post, at // 60_000_000 * 60_000_000].append((at, total))
    out, last = [], {}
    for (post, minute), seen in sorted(own.items()):
        total = max(seen)[1]
        out.append((post, minute, len(seen), total, total - last[post] if post in last else None))
        last[post] = total
    return out


def test_engagement_history(spark, base):
    want = history((o["tweet_id"], o["timestamp"], o["total"]) for o in B.observations(B.table(base, "stored_retweets")))
    assert want and sorted(rows(engagement.engagement_history(spark, base)), key=lambda r: r[:2]) == want


def test_history_with_ties_and_before_1970(spark):
    made = [(1, 5, 9), (1, 5, 12), (1, -1, 30), (1, 60_000_000, 2), (1, 59_999_999, 1), (2, 7, 7), (2, 7, 7)]
    assert sorted(rows(E.engagement_history(spark.createDataFrame(made, "tweet_id long, timestamp long, total long")))) == history(made)


def test_trend_at_an_instant(spark, base):
    whole = rows(stored.trending_tags_stored(spark, base))
    at = B.micros(stored.TREND_AS_OF)
    assert sorted(rows(stored.trending_tags_stored_at(spark, base))) == sorted(r for r in whole if r[0] == at)
    other = stored.TREND_AS_OF + timedelta(seconds=40)
    assert sorted(rows(stored.trending_tags_stored_at(spark, base, other))) == sorted(r for r in whole if r[0] == B.micros(other))
