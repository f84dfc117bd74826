"""The history of every message as a job over landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import versions as V
from ..session import cut_lineage, scratch_path
from ..storage import append_new, read_or_empty
from ..tables import read_table


def keep_history(records: DataFrame, store: str) -> DataFrame:
    """Take a batch of records into the history at ``store`` and return all versions.

    The store holds every state that was ever fetched, once, so batches may come
    in any order and repeatedly.  Versions are derived when it is read.
    """
    spark, key = records.sparkSession, [*V.KEY, "fetched_at", "state_hash"]
    states = cut_lineage(V.message_states(records).withColumn("state_hash", F.xxhash64("gone", "edit_date", *V.CONTENT)), "states")
    append_new(states, f"{store}/states", key, folder="channel_id")
    return V.message_versions(read_or_empty(spark, f"{store}/states", V.STATES))


def message_history_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Every state of each message over time, with later batches taken into the same ``store``."""
    return keep_history(read_table(spark, base, "api_messages"), store or scratch_path(spark, "message-history"))


MESSAGE_HISTORY_JOB_SQL = """WITH s AS (
  SELECT channel_id, id, fetched_at, coalesce(_ = 'MessageEmpty', false) AS gone, edit_date, message, media, post_author
  FROM api_messages WHERE id IS NOT NULL AND (date IS NOT NULL OR _ = 'MessageEmpty')),
one AS (SELECT channel_id, id, fetched_at, gone, CASE WHEN gone THEN NULL ELSE message END AS message,
    CASE WHEN gone THEN NULL ELSE media END AS media, CASE WHEN gone THEN NULL ELSE post_author END AS post_author
  FROM s QUALIFY row_number() OVER (PARTITION BY channel_id, id, fetched_at ORDER BY gone DESC, edit_date DESC NULLS LAST,
    message DESC NULLS LAST, media DESC NULLS LAST, post_author DESC NULLS LAST) = 1),
state AS (SELECT *, {'g': gone, 'm': message, 'd': media, 'a': post_author} AS state FROM one),
marked AS (SELECT *, lag(state) OVER (PARTITION BY channel_id, id ORDER BY fetched_at) AS before FROM state)
SELECT channel_id, id, CAST(row_number() OVER w AS INT) AS version, fetched_at AS valid_from,
  lead(fetched_at) OVER w AS valid_to, gone, message, media, post_author
FROM marked WHERE before IS DISTINCT FROM state WINDOW w AS (PARTITION BY channel_id, id ORDER BY fetched_at)"""
