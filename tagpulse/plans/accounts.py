"""Jobs on who retweets whom in the live post stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import accounts as A
from tagpulse.plans.posts import valid

LINK_FIELDS = ("id", "user.id", "retweeted_status.id", "retweeted_status.user.id")
MEETING_S = 10
MEETINGS = 3

# Jobs of this module, by name.
JOBS = ("coordinated_accounts", "influential_accounts")


def coordinated_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of accounts that retweet three or more originals within ten seconds of each other."""
    retweets = A.links(valid(spark, base_dir, LINK_FIELDS)).where("account is not null and original is not null")
    return A.coordinated_pairs(retweets, MEETING_S, MEETINGS)


def influential_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the retweet network leads back to each account."""
    return A.influence(A.links(valid(spark, base_dir, LINK_FIELDS)))
