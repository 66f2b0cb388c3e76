"""Alias, stop and track lists of many thousand entries do what short ones do."""

import json
import os

import pytest
from pyspark.sql import functions as F

from collected import rows
from tagpulse.functions.lookup import entries, is_one_of
from tagpulse.plans import posts, tags, text
from test_streaming import scratch

MANY = 10_001


@pytest.fixture(scope="module")
def base(spark, odd):
    """The small tables with long dictionaries in front of the given entries."""
    out = scratch()
    for name in ("tag_aliases", "stop_terms", "track_terms"):
        given = spark.read.parquet(f"{odd}/{name}.parquet")
        number = given.columns[0]
        made = spark.range(1, MANY + 1).select(*[
            (-F.col("id")).cast("int").alias(c) if c == number else F.lit(None).cast("string").alias(c) if c == "profile"
            else F.concat(F.lit("§"), F.col("id").cast("string")).alias(c)
            for c in given.columns
        ])
        if "profile" in given.columns:
            made = made.drop("profile").crossJoin(given.select("profile").distinct()).select(given.columns)
        given.unionByName(made).write.parquet(f"{out}/{name}.parquet")
    os.symlink(f"{odd}/post_lines.parquet", f"{out}/post_lines.parquet")
    return out


@pytest.mark.parametrize("job", [tags.normalized_tags_stream, tags.trending_tags_raw, posts.track_posts, text.remove_stop_tokens, text.document_terms])
def test_long_lists_change_nothing(spark, odd, base, job):
    assert sorted(rows(job(spark, base)), key=repr) == sorted(rows(job(spark, odd)), key=repr)


def test_entries_of_a_long_list_are_found(spark):
    words = [f"w{i}" for i in range(MANY)] + ["é", '"', "\n", "", "한글", "W1"]
    asked = spark.createDataFrame([("w17",), ("w10001",), ("é",), ('"',), ("\n",), ("",), ("한글",), (None,), ("W1",), ("W2",)], "w string")
    found = dict(rows(asked.select("w", is_one_of(F.col("w"), words).alias("found"))))
    assert found == {w: None if w is None else w in words for w in found}
    twice = [("a", {"n": 1}), ("a", {"n": 2}), *((w, {"n": 0}) for w in words)]
    got = spark.range(1).select(F.to_json(entries(F.lit("a"), twice, "n:int")).alias("found")).first()[0]
    assert json.loads(got) == [{"key": "a", "n": 1}, {"key": "a", "n": 2}]
