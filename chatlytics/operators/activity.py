"""Activity over time: messages per day and per minute of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import DEFAULT_CUTOFF, top_k_per_group
from .threads import recent_messages


def daily_activity(messages: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                   deduplicated: bool = False) -> DataFrame:
    """Messages per (chat_id, calendar day) since the cutoff; empty days have no row."""
    msgs = recent_messages(messages, cutoff, ["chat_id", "id", "date"], deduplicated)
    return (msgs.groupBy("chat_id", F.to_date("date").alias("day"))
            .agg(F.count("*").alias("n")))


def most_active_days(daily: DataFrame, k: int = 50) -> DataFrame:
    """Each chat's ``k`` busiest days (ties by earlier day), ranked by date."""
    top = top_k_per_group(daily, ["chat_id"], [F.col("n").desc(), F.col("day")], k, "by_n")
    by_day = Window.partitionBy("chat_id").orderBy("day")
    return (top.withColumn("rank", F.row_number().over(by_day).cast("int"))
            .select("chat_id", "rank", "day", "n"))


def minute_activity(messages: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                    deduplicated: bool = False) -> DataFrame:
    """Messages per (chat_id, 'HH:MM') across all days since the cutoff."""
    msgs = recent_messages(messages, cutoff, ["chat_id", "id", "date"], deduplicated)
    return (msgs.groupBy("chat_id", F.date_format("date", "HH:mm").alias("minute"))
            .agg(F.count("*").alias("n")))


def last_message(*exports: DataFrame) -> DataFrame:
    """The message with the highest id of every chat, over one or more exports."""
    rows = None
    for df in exports:
        part = df.select("chat_id", "id", "date", "text")
        rows = part if rows is None else rows.unionByName(part)
    return (rows.groupBy("chat_id")
            .agg(F.max(F.struct("id", "date", "text")).alias("m"))
            .select("chat_id", F.col("m.id").alias("id"), F.col("m.date").alias("date"),
                    F.col("m.text").alias("text")))
