"""Texts that other channels repeat without a forward header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .history import latest_per_message, valid_records

MIN_LENGTH = 40
# Messages of one text are spread over so many tasks when they meet its source.
SPREAD = 16


def text_identity(text, min_length: int = MIN_LENGTH):
    """A hash of a text's letters and digits in lower case; NULL when there are too few."""
    letters = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "")
    return F.when(F.length(letters) >= min_length, F.unhex(F.sha2(letters, 256)))


def uncredited_copies(records: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Messages with the same text as an earlier message of another channel, and no forward header.

    Each message counts as first fetched.  Case, white space, punctuation and
    emoji make no difference.  A text's source is its earliest message, ties by
    lower channel and id; repeats in the source's own channel are left out.
    """
    first = latest_per_message(valid_records(records), [
        "date", text_identity(F.col("message"), min_length).alias("text"), F.col("fwd_from").isNotNull().alias("forwarded")],
        earliest=True)
    messages = cut_lineage(first.where(~F.col("forwarded") & F.col("text").isNotNull())
                           .select("channel_id", "id", "date", "text"), "texts")
    sources = (messages.groupBy("text").agg(F.min(F.struct("date", "channel_id", "id")).alias("source"),
                                            F.min("channel_id").alias("low"), F.max("channel_id").alias("high"))
               .where(F.col("low") < F.col("high"))
               .select("text", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"),
                       F.col("source.channel_id").alias("source_channel_id"), F.col("source.id").alias("source_id"),
                       F.col("source.date").alias("source_date")))
    return (messages.withColumn("part", F.pmod(F.xxhash64("channel_id", "id"), F.lit(SPREAD)).cast("int"))
            .join(sources, ["text", "part"]).where(F.col("channel_id") != F.col("source_channel_id"))
            .select("channel_id", "id", "date", "source_channel_id", "source_id", "source_date"))
