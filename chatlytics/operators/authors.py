"""Channel authors: canonical names, post counts, shares, and the discussion
their posts started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.aliases import canonical_names
from ..functions.text import text_is_list, text_value
from .common import DEFAULT_CUTOFF, ntz


def canonical_authors(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct non-NULL signature with its canonical name."""
    return canonical_names(posts, rules)


def posts_by_author(posts: DataFrame, rules: DataFrame,
                    cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Signed posts since the cutoff per (chat_id, canonical author).

    Counted per signature first, so the alias rules run on one row per
    signature instead of one per post; then summed per canonical name.
    """
    per_sig = (posts.where((F.col("date") >= ntz(cutoff)) & F.col("author").isNotNull())
               .groupBy("chat_id", "author").agg(F.count("*").alias("n")))
    return (per_sig.join(canonical_names(per_sig, rules), "author")
            .groupBy("chat_id", "canonical").agg(F.sum("n").alias("n")))


def author_share(counts: DataFrame) -> DataFrame:
    """Each author's fraction of the chat's signed posts (the pie chart)."""
    total = F.sum("n").over(Window.partitionBy("chat_id"))
    return counts.select("chat_id", "canonical", "n",
                         (F.col("n") / total).cast("double").alias("share"))


def post_threads(posts: DataFrame, first_threads: DataFrame, links: DataFrame,
                 cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Channel posts matched to the kept discussion thread with equal text.

    Texts compare null-safely, so posts without text match the group's kept
    text-less thread.  The null-safe equality is still planned as a hash key.
    """
    pairs = links.select(F.col("channel_chat_id"), F.col("group_chat_id").alias("chat_id"))
    threads = first_threads.join(pairs, "chat_id").select(
        "channel_chat_id", "root", "size", F.col("text_key").alias("t_key"),
        F.col("is_list").alias("t_is_list"))
    p = (posts.where(F.col("date") >= ntz(cutoff))
         .select(F.col("chat_id").alias("channel_chat_id"), F.col("id").alias("post_id"),
                 "author", text_value().alias("text_key"), text_is_list().alias("is_list")))
    return (p.join(threads, (p["channel_chat_id"] == threads["channel_chat_id"])
                   & p["text_key"].eqNullSafe(threads["t_key"])
                   & p["is_list"].eqNullSafe(threads["t_is_list"]))
            .select(p["channel_chat_id"], "post_id", "author", "root", "size"))


def comments_by_author(matched: DataFrame, rules: DataFrame) -> DataFrame:
    """Summed sizes of the threads matched to each canonical author's posts."""
    per_sig = (matched.where(F.col("author").isNotNull())
               .groupBy("channel_chat_id", "author").agg(F.sum("size").alias("comments")))
    return (per_sig.join(canonical_names(per_sig, rules), "author")
            .groupBy("channel_chat_id", "canonical")
            .agg(F.sum("comments").cast("bigint").alias("comments")))
