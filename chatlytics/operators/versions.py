"""Versions of messages over time: edits and deletions, from repeated fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .history import KEY

CONTENT = ["message", "media", "post_author"]
STATES = ("channel_id bigint, id bigint, fetched_at timestamp, gone boolean, edit_date timestamp, "
          "message string, media string, post_author string")


def message_states(records: DataFrame) -> DataFrame:
    """What each record says about its message, without exact repeats.

    Records without an id, and those with neither a date nor word that the
    message is gone, say nothing.
    """
    gone = F.coalesce(F.col("_") == "MessageEmpty", F.lit(False))
    content = (F.when(~gone, F.col(c)).alias(c) for c in CONTENT)
    return (records.where(F.col("id").isNotNull() & (F.col("date").isNotNull() | gone))
            .select(*KEY, "fetched_at", gone.alias("gone"), F.when(~gone, F.col("edit_date")).alias("edit_date"), *content)
            .distinct())


def message_versions(states: DataFrame) -> DataFrame:
    """The versions of each message, numbered from 1, with the time from which and until which each held.

    Of several states fetched at one time that of a gone message counts, or else
    the one edited last, or else the greatest text.  Consecutive fetches of the
    same state are one version; a state that returns later is a new one.
    """
    one = (states.groupBy(*KEY, "fetched_at").agg(F.max(F.struct("gone", "edit_date", *CONTENT)).alias("s"))
           .select(*KEY, "fetched_at", F.struct("s.gone", *(f"s.{c}" for c in CONTENT)).alias("state")))
    in_time = Window.partitionBy(*KEY).orderBy("fetched_at")
    changed = one.withColumn("same", F.col("state").eqNullSafe(F.lag("state").over(in_time))).where(~F.col("same"))
    return changed.select(*KEY, F.row_number().over(in_time).cast("int").alias("version"), F.col("fetched_at").alias("valid_from"),
                          F.lead("fetched_at").over(in_time).alias("valid_to"), "state.*")
