"""Hashtag normalisation as one array expression.

A profile says how a post's tag list is cleaned before counting:

* ``stream`` and ``stored``: Unicode upper-case, ordered substring aliases,
  split at ``-`` (empty pieces kept), per-post distinct, exact stopwords.
* ``raw``: tags as typed; only exact stopwords are dropped, repeats stay.

Alias rules are applied in order and each rule sees the previous rule's
output, so an alias also rewrites the inside of longer tags.  The whole
pipeline is a chain of higher-order array functions evaluated per row: no
explode, no shuffle, and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagpulse.functions.lookup import constant, is_one_of


@dataclass(frozen=True)
class TagProfile:
    """How to normalise a tag list.

    ``aliases`` is an ordered list of ``(alias, canonical)`` substring rules;
    ``stopwords`` are removed by exact, case-sensitive match after the other
    steps.
    """

    name: str
    aliases: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    stopwords: tuple[str, ...] = field(default_factory=tuple)
    upper: bool = True
    split_dash: bool = True
    distinct: bool = True

    def __post_init__(self):
        for alias, canonical in self.aliases:
            if not alias:
                raise ValueError("alias rules need a non-empty alias")
            if self.split_dash and ("-" in alias or "-" in canonical):
                # With '-' in a rule, replacing inside each tag would differ
                # from replacing across the joined tag list.
                raise ValueError(f"alias rule {alias!r} -> {canonical!r} contains '-'")


def apply_aliases(tag: Column, aliases) -> Column:
    """Apply ordered substring replacement rules to one tag.

    The rules are one array that is folded over, so the expression stays as
    small with thousands of rules as with one.
    """
    if not aliases:
        return tag
    rules = constant([{"alias": a, "canonical": c} for a, c in aliases], "array<struct<alias:string,canonical:string>>")
    return F.aggregate(rules, tag, lambda acc, rule: F.replace(acc, rule["alias"], rule["canonical"]))


def normalize_tags(tags: Column, profile: TagProfile) -> Column:
    """Normalise an ``array<string>`` of tags; NULL elements are skipped.

    A NULL list gives an empty list, so the result is never NULL.
    """
    t = F.filter(F.coalesce(tags, F.array().cast("array<string>")), lambda x: x.isNotNull())
    if profile.upper or profile.aliases:
        # One pass over the tags: upper-case, then the ordered alias rules.
        t = F.transform(t, lambda x: apply_aliases(F.upper(x) if profile.upper else x, profile.aliases))
    if profile.split_dash:
        t = F.flatten(F.transform(t, lambda x: F.split(x, "-", -1)))
    if profile.distinct:
        t = F.array_distinct(t)
    if profile.stopwords:
        t = F.filter(t, lambda x: ~is_one_of(x, profile.stopwords))
    return t
