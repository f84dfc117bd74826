"""Check URL captures against dated block lists, as the lists stood at fetch time.

List entries come as dated changes.  The next change of the same pattern ends
the one before, which gives every entry a validity interval.  Each capture is
joined to the intervals of the patterns that can match its URL and that
contain its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]/?#@\s]*\]|[^/:?#@\s\[]+)"
PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(/[^?#]*)"


def url_host(url: Column) -> Column:
    """The URL's host in lower case without a final dot; empty if there is none."""
    return F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))


def url_patterns(url: Column) -> Column:
    """All list patterns that match ``url``.

    These are its host, every parent domain, and the host followed by each
    leading part of the path that ends in a slash (or by the whole path).
    """
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, PATH, 1)
    steps = F.split(path, "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(steps)),
                          lambda i: F.concat(host, F.array_join(F.slice(steps, F.lit(1), i), "/"),
                                             F.when(i < F.size(steps), "/").otherwise("")))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.concat(domains, F.filter(folders, lambda p: p != host))))


def listed_pattern(entry: Column) -> Column:
    """A list entry with its host in lower case; paths are compared as they are."""
    host = F.substring_index(entry, "/", 1)
    return F.concat(F.lower(host), F.substring(entry, F.length(host) + 1, F.length(entry)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated changes (``pattern``, ``changed_at``, ``action``) into intervals.

    Returns ``pattern``, ``action`` (block or allow), ``valid_from`` and
    ``valid_to`` (exclusive; null while the entry still stands).  Rows with a
    null or an unknown action are left out.  Of several changes to a pattern at one time
    remove wins over block, and block over allow.
    """
    known = (changes.where(F.col("pattern").isNotNull() & F.col("changed_at").isNotNull()
                           & F.col("action").isin(BLOCK, ALLOW, REMOVE))
             .groupBy(listed_pattern(F.trim("pattern")).alias("pattern"), "changed_at")
             .agg(F.max("action").alias("action")))
    following = Window.partitionBy("pattern").orderBy("changed_at")
    return (known.select("pattern", "action", F.col("changed_at").alias("valid_from"),
                         F.lead("changed_at").over(following).alias("valid_to"))
            .where(F.col("action") != REMOVE))


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Decide for every capture whether its URL was blocked when it was fetched.

    ``captures`` has ``capture_id``, ``url`` and ``fetched_at``; the result
    has these and ``host``, ``pattern`` (the longest matching pattern in force,
    or null), ``listed_since`` and ``blocked``.  One row comes back for each
    row that goes in, also for repeated ones.  A capture without a URL, host or
    fetch time matches nothing and is not blocked.
    """
    rows = captures.select("capture_id", "url", "fetched_at")
    # One lookup for each distinct capture; repeated rows get its answer.
    lookups = (rows.where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
               .withColumn("pattern", F.explode(url_patterns(F.col("url")))))
    lists = validity_intervals(changes).select(
        F.col("pattern").alias("listed"), "action", "valid_from", "valid_to")
    hits = (lookups.join(lists, (F.col("pattern") == F.col("listed"))
                         & (F.col("fetched_at") >= F.col("valid_from"))
                         & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
            .groupBy("capture_id", "url", "fetched_at")
            .agg(F.max(F.struct(F.length("pattern").alias("length"), "pattern", "valid_from", "action")).alias("hit"))
            .select(F.struct("capture_id", "url", "fetched_at").alias("capture"), "hit"))
    same = [F.col(c).eqNullSafe(F.col(f"capture.{c}")) for c in ("capture_id", "url", "fetched_at")]
    return rows.join(hits, same, "left").select(
        "capture_id", "url", "fetched_at", url_host(F.col("url")).alias("host"),
        F.col("hit.pattern").alias("pattern"), F.col("hit.valid_from").alias("listed_since"),
        F.coalesce(F.col("hit.action") == BLOCK, F.lit(False)).alias("blocked"))
