"""Members of discussion groups: what they write, and who answers whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import DEFAULT_CUTOFF
from .threads import recent_messages

MEMBER = ["chat_id", "sender_id"]


def member_messages(messages: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Messages since the cutoff that have a sender, one row each."""
    columns = ["chat_id", "id", "date", "sender", "sender_id", "reply_to_message_id"]
    return recent_messages(messages.where(F.col("sender_id").isNotNull()), cutoff, columns)


def reply_pairs(messages: DataFrame) -> DataFrame:
    """How often each member answered each other member: ``sender_id``, ``replied_to``, ``replies``.

    ``messages`` come from :func:`member_messages`.  Answers to one message are
    counted per sender before they meet it, so a message that thousands answer
    brings few rows.
    """
    answers = (messages.where(F.col("reply_to_message_id").isNotNull())
               .groupBy("chat_id", "sender_id", F.col("reply_to_message_id").alias("id")).agg(F.count("*").alias("n")))
    asked = messages.select("chat_id", "id", F.col("sender_id").alias("replied_to"))
    return (answers.join(asked, ["chat_id", "id"]).where(F.col("sender_id") != F.col("replied_to"))
            .groupBy("chat_id", "sender_id", "replied_to").agg(F.sum("n").alias("replies")))


def member_report(messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per member: messages, active days, replies written and received, rank.

    ``partner`` is whom the member answered most, ties to the lower sender id.
    ``name`` is the one on the member's newest message that has a name.
    """
    own = messages.groupBy(*MEMBER).agg(
        F.max_by("sender", F.when(F.col("sender").isNotNull(), F.col("id"))).alias("name"),
        F.count("*").alias("messages"), F.countDistinct(F.to_date("date")).alias("active_days"))
    best = Window.partitionBy(*MEMBER).orderBy(F.desc("replies"), "replied_to")
    partners = pairs.withColumn("nth", F.row_number().over(best)).where(F.col("nth") == 1).select(
        *MEMBER, F.col("replied_to").alias("partner"))
    written = pairs.groupBy(*MEMBER).agg(F.sum("replies").alias("written"))
    received = pairs.groupBy("chat_id", F.col("replied_to").alias("sender_id")).agg(F.sum("replies").alias("received"))
    rank = Window.partitionBy("chat_id").orderBy(F.desc("messages"), "sender_id")
    zero = F.lit(0).cast("bigint")
    return (own.join(written, MEMBER, "left").join(received, MEMBER, "left").join(partners, MEMBER, "left")
            .select(*MEMBER, "name", "messages", "active_days", F.coalesce("written", zero).alias("written"),
                    F.coalesce("received", zero).alias("received"), "partner",
                    F.row_number().over(rank).cast("int").alias("rank")))


def member_retention(messages: DataFrame) -> DataFrame:
    """Of the members who first wrote in one month, how many wrote in each later month.

    Each cohort has a row for every month up to the chat's latest, also when
    nobody of it wrote.
    """
    active = (messages.where((F.col("type") == "message") & F.col("sender_id").isNotNull())
              .select(*MEMBER, F.trunc(F.to_date("date"), "month").alias("month")).distinct())
    joined = active.groupBy(*MEMBER).agg(F.min("month").alias("cohort"))
    sizes = joined.groupBy("chat_id", "cohort").agg(F.count("*").alias("size"))
    latest = active.groupBy("chat_id").agg(F.max("month").alias("latest"))
    counts = active.join(joined, MEMBER).groupBy("chat_id", "cohort", "month").agg(F.count("*").alias("active"))
    months = (sizes.join(latest, "chat_id")
              .withColumn("month", F.explode(F.sequence("cohort", "latest", F.expr("INTERVAL 1 MONTH")))))
    wrote = F.coalesce("active", F.lit(0).cast("bigint"))
    return (months.join(counts, ["chat_id", "cohort", "month"], "left")
            .select("chat_id", "cohort", F.months_between("month", "cohort").cast("int").alias("months"), "size",
                    wrote.alias("active"), (wrote / F.col("size")).alias("share")))
