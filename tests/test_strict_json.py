"""Only lines that are exactly one standard JSON object count as posts; all lines here are made up for the test."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.json import is_json_object
from tagpulse.operators import posts as P
from tagpulse.operators import stored
from tagpulse.operators.engagement import observations, rejected_observations
from tagpulse.plans import posts

REASONS = {
    '{"id":1,"text":"a"}': None,
    ' {"id":1} ': None,
    '{"id":2} xyz': "malformed",
    '{"id":2}}': "malformed",
    '{"id":2}]': "malformed",
    "{'id':3}": "malformed",
    '{"id":4}{"id":5}': "malformed",
    '{"id":4},{"id":5}': "malformed",
    '{"id":7,"text":"a\tb"}': "malformed",
    '{"id":8,"text":NaN}': "malformed",
    '{"id":9,"user":{"id":1}': "malformed",
    '[{"id":10}]': "malformed",
    '{"id":4}],"x":[1': "malformed",
    '{"id":4}],"x":[{}': "malformed",
    '{"id":4},{"id":0}],"x":[1': "malformed",
    '{"id":4}]}': "malformed",
    '{"id":4},': "malformed",
    "null": "malformed",
    '{"id":"11"}': "no_id",
    "{}": "no_id",
    " ": "blank",
}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, x) for i, x in enumerate(REASONS)], "seq long, line string").withColumn("arrived_at", F.current_timestamp())


def test_reasons(lines):
    found = {r.line: r.reason for r in P.quarantine_lines(lines).collect()}
    assert found == {line: reason for line, reason in REASONS.items() if reason}
    assert {r.seq for r in P.valid_posts(lines).collect()} == {0, 1}


def test_stored_columns_follow_the_same_rule(lines):
    found = {r.line: r.ok for r in lines.select("line", is_json_object(F.col("line")).alias("ok")).collect()}
    assert found == {line: reason in (None, "no_id") for line, reason in REASONS.items()}


def test_wrong_types_in_text_fields_give_null(spark):
    made = [
        ('{"id":1,"text":123,"lang":5}', None, None, None),
        ('{"id":2,"text":"123 go","lang":"5","quoted_status":{"id":1,"text":[1]}}', "123 go", "5", None),
        ('{"id":3,"text":"[x]","lang":true,"quoted_status":{"id":1,"text":"{}"}}', "[x]", None, "{}"),
    ]
    parsed = P.parse_lines(spark.createDataFrame([(m[0],) for m in made], "line string"))
    got = parsed.select("line", "post.text", "post.lang", "post.quoted_status.text").collect()
    assert sorted(map(tuple, got)) == sorted(made, key=lambda m: m[0])


def test_new_lines_count_although_a_derived_table_exists(spark, sf01):
    base = tempfile.mkdtemp(prefix="run-derived-", dir="/tmp")
    raw = spark.read.parquet(f"{sf01}/post_lines.parquet")
    raw.where("seq % 2 = 0").write.parquet(os.path.join(base, "post_lines.parquet"))
    posts.materialize_posts(spark, base)
    raw.where("seq % 2 <> 0").write.mode("append").parquet(os.path.join(base, "post_lines.parquet"))
    assert posts.parse_posts(spark, base).count() == posts.parse_posts(spark, sf01).count()


def test_stored_originals_follow_the_same_rule(spark):
    whole = '{"id":1,"favorite_count":2,"quote_count":3,"retweet_count":4,"entities":{"hashtags":[{"text":"x"}]}}'
    made = [whole, whole + " junk", whole + whole, whole.replace('"', "'"), whole + '],"x":[1', whole[:-1]]
    rows = spark.createDataFrame([(i, x, x[x.find("entities") + 10 : -1] if i == 0 else x, i, "d", 1) for i, x in enumerate(made)], "id long, retweeted_status string, entities string, timestamp long, date string, hour int")
    assert [r.id for r in observations(rows).collect()] == [0]
    assert {r.id for r in rejected_observations(rows).collect()} == {1, 2, 3, 4, 5}
    decoded = stored.decode_retweets(rows).where("tweet_id is not null or tags is not null").collect()
    assert [(r.id, r.tags, r.retweet_count) for r in decoded] == [(0, ["x"], 4)]
    assert [r.id for r in stored.decode_tweet_tags(rows).where("tags is not null").collect()] == [0]
