"""Who spreads whose posts: operators over the retweet links of the stream.

A link is a valid post by one account that retweets a post of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.time import MICROS_PER_SECOND, micros
from tagpulse.operators.posts import POST, first_deliveries
from tagpulse.sources.checkpoints import reliable_checkpoint

DAMPING = 0.85
PRECISION = 5e-5  # largest relative error of an account's influence


def links(valid: DataFrame) -> DataFrame:
    """Retweets, each post counted at its first delivery: ``account``, ``original``, ``original_account``, ``arrived_at``."""
    rt = POST["retweeted_status"]
    values = (POST["user"]["id"].alias("account"), rt["id"].alias("original"), rt["user"]["id"].alias("original_account"), rt.isNotNull().alias("retweet"))
    first = first_deliveries(valid.select(POST["id"].alias("id"), "seq", "arrived_at", *values))
    return first.where("retweet").drop("id", "seq", "retweet")


def coordinated_pairs(retweets: DataFrame, seconds: int, least: int) -> DataFrame:
    """Pairs of accounts that meet at ``least`` originals or more, and how alike their retweets are.

    Two accounts meet at an original if they retweet it at most ``seconds``
    apart.  Time is cut into spans of that length, and a retweet is compared
    with those of its own span and the next.  Accounts that have retweeted fewer
    than ``least`` originals can't be in a pair and aren't compared.
    """
    own = retweets.select("account", "original").distinct().groupBy("account").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    span = seconds * MICROS_PER_SECOND
    at = micros(F.col("arrived_at"))
    timed = retweets.join(own, "account", "left_semi").select("account", "original", at.alias("at"), F.floor(at / span).alias("span")).distinct()
    later = timed.select("original", F.col("account").alias("other"), F.col("at").alias("other_at"), F.explode(F.array("span", F.col("span") - 1)).alias("span"))
    near = timed.join(later, ["original", "span"]).where((F.col("account") != F.col("other")) & F.col("other_at").between(F.col("at"), F.col("at") + span))
    met = near.select(F.least("account", "other").alias("account_a"), F.greatest("account", "other").alias("account_b"), "original").distinct()
    pairs = met.groupBy("account_a", "account_b").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= least)
    for side in ("a", "b"):
        pairs = pairs.join(own.select(F.col("account").alias(f"account_{side}"), F.col("n").alias(f"originals_{side}")), f"account_{side}")
    either = F.col("originals_a") + F.col("originals_b") - F.col("together")
    return pairs.select("account_a", "account_b", "together", "originals_a", "originals_b", (F.col("together") / either).alias("similarity"))


def influence(retweets: DataFrame, damping: float = DAMPING, precision: float = PRECISION) -> DataFrame:
    """How much of the retweet network leads back to each account, all adding up to 1.

    Every account starts with the same weight and passes what it gets on to the
    accounts that it retweets, in proportion and less a part.  Only accounts
    that still get something take part in a round, so rounds soon become
    small.  What accounts without retweets would pass on to all alike changes
    the sum, not the proportions, and is made up for by the final division.
    """
    between = retweets.where("account != original_account").groupBy("account", "original_account").agg(F.count(F.lit(1)).alias("n"))
    between = reliable_checkpoint(between)
    given = between.groupBy("account").agg(F.sum("n").alias("retweets"))
    received = between.groupBy(F.col("original_account").alias("account")).agg(F.sum("n").alias("retweeted"))
    accounts = reliable_checkpoint(given.join(received, "account", "full").na.fill(0))
    shares = reliable_checkpoint(between.join(given, "account").select("account", "original_account", (damping * F.col("n") / F.col("retweets")).alias("share")))
    passed = accounts.select("account", F.lit(1.0).alias("weight"))
    total = passed
    while True:
        sent = shares.join(passed, "account").groupBy("original_account").agg(F.sum(F.col("share") * F.col("weight")).alias("weight"))
        passed = reliable_checkpoint(sent.withColumnRenamed("original_account", "account"))
        total = total.unionByName(passed)
        # All later rounds together add less than this to any account, which has a weight of 1 at least.
        if (passed.agg(F.sum("weight")).first()[0] or 0.0) * damping / (1 - damping) <= precision:
            break
    weights = reliable_checkpoint(total.groupBy("account").agg(F.sum("weight").alias("weight")))
    everything = weights.agg(F.sum("weight")).first()[0]
    return accounts.join(weights, "account").select("account", (F.col("weight") / F.lit(everything)).alias("influence"), "retweeted", "retweets")
