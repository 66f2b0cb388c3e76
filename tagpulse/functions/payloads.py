"""JSON payloads of published rankings.

A tag ranking is published as ``[["tag", n], ...]`` in rank order and a post
ranking as a JSON array of JSON strings, one per post.  Mixed-type pairs are
built by casting each member to VARIANT, so ``to_json`` writes a string and a
number.  ``to_json`` writes compact UTF-8; consumers compare after parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ranked_items(rank: Column, *fields: Column) -> Column:
    """Aggregate: the group's items as an array sorted by ``rank``.

    Use after a top-k cut so the array stays bounded by k.
    """
    return F.array_sort(F.collect_list(F.struct(rank.alias("r"), *fields)))


def tag_pairs_json(items: Column, tag_field: str = "tag", n_field: str = "n") -> Column:
    """``[["tag", n], ...]`` from a rank-sorted array of structs; ``[]`` when empty."""
    pairs = F.transform(
        F.coalesce(items, F.array()),
        lambda x: F.array(x[tag_field].cast("variant"), x[n_field].cast("variant")),
    )
    return F.when(F.size(pairs) == 0, F.lit("[]")).otherwise(F.to_json(pairs))


def string_list_json(items: Column, field: str) -> Column:
    """JSON array of the strings ``items[].field`` in order."""
    return F.to_json(F.transform(items, lambda x: x[field]))
