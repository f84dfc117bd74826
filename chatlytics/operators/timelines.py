"""How discussions unfold over time, and which websites they bring up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import DEFAULT_CUTOFF
from .threads import recent_messages

THREAD = ["chat_id", "root"]
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def thread_timelines(threads: DataFrame, messages: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """When the replies of each thread came, who took part, and which reply drew most answers.

    ``threads`` come from :func:`.threads.reply_threads`.  ``half_at`` is the
    earliest date by which half of the replies had been written.  Dates are
    taken as written, so a reply can be dated before its root.  A thread without
    replies has counts of 0.
    """
    details = recent_messages(messages, cutoff, ["chat_id", "id", "date", "sender_id", "reply_to_message_id"])
    members = threads.select(*THREAD, "id").join(details, ["chat_id", "id"])
    reply = F.col("id") != F.col("root")
    half = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY date - {EPOCH}) FILTER (WHERE id <> root) + {EPOCH}")
    course = members.groupBy(*THREAD).agg(
        F.min(F.when(~reply, F.col("date"))).alias("started_at"), F.count_if(reply).alias("replies"),
        F.countDistinct(F.when(reply, F.col("sender_id"))).alias("participants"),
        F.min(F.when(reply, F.col("date"))).alias("first_reply_at"), half.alias("half_at"),
        F.max(F.when(reply, F.col("date"))).alias("last_reply_at"))
    answers = (members.where((F.col("reply_to_message_id") != F.col("root")) & (F.col("reply_to_message_id") != F.col("id")))
               .groupBy(*THREAD, F.col("reply_to_message_id").alias("id")).agg(F.count("*").alias("answers")))
    top = (answers.join(threads.select(*THREAD, "id"), [*THREAD, "id"], "left_semi")
           .groupBy(*THREAD).agg(F.max(F.struct("answers", (-F.col("id")).alias("id"))).alias("most")))
    return course.join(top, THREAD, "left").select(*course.columns, (-F.col("most.id")).alias("top_reply_id"))


def shared_links(messages: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Websites that each group links to: links, messages and members, and who came first.

    A site is a link's host in lower case without a leading ``www.``.
    """
    found = (recent_messages(messages, cutoff, ["chat_id", "id", "date", "sender_id", "text_parts"])
             .select("chat_id", "id", "date", "sender_id", F.explode("text_parts").alias("part"))
             .where(F.col("part.type").isin("link", "text_link")))
    host = F.regexp_replace(F.regexp_replace(F.lower("part.text"), "^https?://", ""), "(?s)[/?#:].*$", "")
    sites = (found.withColumn("site", F.regexp_replace(host, r"^www\.", ""))
             .where(F.col("site").contains(".") & ~F.col("site").rlike(r"(?U)[@\s]")))
    once = sites.groupBy("chat_id", "site", "id").agg(
        F.count("*").alias("links"), F.first("date").alias("date"), F.first("sender_id").alias("sender_id"))
    return (once.groupBy("chat_id", "site")
            .agg(F.sum("links").alias("links"), F.count("*").alias("messages"), F.countDistinct("sender_id").alias("members"),
                 F.min(F.struct("date", "id", "sender_id")).alias("first"))
            .select("chat_id", "site", "links", "messages", "members", F.col("first.id").alias("first_id"),
                    F.col("first.sender_id").alias("first_sender_id")))
