"""Author aliasing: ordered rules that map signatures to one canonical name.

A rule matches when every one of its patterns occurs in the signature
(``contains_all``) or when the signature equals one of them (``equals_any``).
Matching is exact and case-sensitive.

Signatures meet the rules in a join, so both tables may have any size.  Each
rule is filed under the first letters of its longest pattern, and a signature is
looked up under all its short letter groups.  The rules found that way are then
checked in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = 3
ANY, PART, WHOLE = "any", "part:", "whole:"


def _rule_keys() -> Column:
    patterns = F.filter("patterns", lambda p: p.isNotNull())
    longest = F.reduce(patterns, F.lit(""), lambda a, b: F.when(F.length(b) > F.length(a), b).otherwise(a))
    part = F.when(longest == "", F.lit(ANY)).otherwise(F.concat(F.lit(PART), F.substring(longest, 1, GROUP)))
    return (F.when(F.col("kind") == "contains_all", F.array(part))
            .when(F.col("kind") == "equals_any", F.transform(F.array_distinct(patterns), lambda p: F.concat(F.lit(WHOLE), p)))
            .otherwise(F.raise_error(F.concat(F.lit("unknown alias rule kind: "), "kind")).cast("array<string>")))


def _letter_groups(size: int) -> Column:
    starts = F.sequence(F.lit(1), F.length("author") - (size - 1))
    groups = F.transform(starts, lambda at: F.concat(F.lit(PART), F.substring("author", at, F.lit(size))))
    return F.when(F.length("author") >= size, groups).otherwise(F.array().cast("array<string>"))


def _signature_keys() -> Column:
    whole = F.array(F.lit(ANY), F.concat(F.lit(WHOLE), "author"))
    return F.array_distinct(F.concat(whole, *(_letter_groups(size) for size in range(1, GROUP + 1))))


def canonical_names(authors: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct non-NULL ``author`` with its name ``canonical``.

    The matching rule with the lowest priority wins; a signature without one
    keeps its own name.  A rule with a NULL pattern matches only by equality with
    another of its patterns.
    """
    signatures = authors.select("author").where(F.col("author").isNotNull()).distinct()
    filed = rules.select("priority", "kind", "patterns", "canonical", F.explode(_rule_keys()).alias("key"))
    held = F.forall("patterns", lambda p: F.coalesce(F.contains("author", p), F.lit(False)))
    names = (signatures.select("author", F.explode(_signature_keys()).alias("key")).join(filed, "key")
             .where((F.col("kind") == "equals_any") | held)
             .groupBy("author").agg(F.min(F.struct("priority", "canonical")).alias("rule")))
    return signatures.join(names, "author", "left").select(
        "author", F.when(F.col("rule").isNull(), F.col("author")).otherwise(F.col("rule.canonical")).alias("canonical"))
