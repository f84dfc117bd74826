"""Crawl registry queries: checkpoints, registrations, visits and batch progress.

Queries that change state append to a folder ``out`` (by default a new folder
under the session's checkpoint root) and return the rows they computed.
Appends skip rows whose key is already stored, so rerunning a job into the
same folder after a failure adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import registry as R
from ..session import scratch_path
from ..tables import read_table

# Fixed run time used when a caller gives none, so results are reproducible.
DEFAULT_RUN_TS = "2023-03-01 00:00:00"


def latest_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    """Current checkpoint of every registered channel."""
    return R.latest_checkpoints(read_table(spark, base, "crawl_checkpoints"))


def match_registry(spark: SparkSession, base: str, match_title: bool = False) -> DataFrame:
    """Channels with landed messages, known or new, with their checkpoint offset."""
    return R.match_registry(read_table(spark, base, "api_messages"),
                            latest_checkpoints(spark, base),
                            read_table(spark, base, "channel_catalog"), match_title)


# --- reference SQL -----------------------------------------------------------

LATEST_CHECKPOINTS_SQL = """SELECT channel_id, name, last_download_date, max_offset
FROM crawl_checkpoints
QUALIFY row_number() OVER (PARTITION BY channel_id
  ORDER BY last_download_date DESC, max_offset DESC, name DESC) = 1"""

MATCH_REGISTRY_SQL = """WITH l AS (""" + LATEST_CHECKPOINTS_SQL + """)
SELECT c.channel_id, l.channel_id IS NOT NULL AS known, l.max_offset
FROM (SELECT DISTINCT channel_id FROM api_messages) c LEFT JOIN l USING (channel_id)"""

UPSERT_CHECKPOINTS_SQL = """WITH l AS (""" + LATEST_CHECKPOINTS_SQL + """),
b AS (SELECT channel_id, max(id) + 1 AS nxt FROM api_messages
  WHERE id IS NOT NULL AND date IS NOT NULL AND _ <> 'MessageEmpty' GROUP BY channel_id)
SELECT b.channel_id, coalesce(c.title, l.name) AS name,
  TIMESTAMPTZ '2023-03-01 00:00:00+00' AS last_download_date,
  greatest(b.nxt, coalesce(l.max_offset, b.nxt)) AS max_offset
FROM b LEFT JOIN l USING (channel_id) LEFT JOIN channel_catalog c USING (channel_id)
UNION ALL
SELECT * FROM l WHERE channel_id NOT IN (SELECT channel_id FROM b)"""

REGISTER_CHANNELS_SQL = """SELECT a.channel_id, c.title AS name,
  TIMESTAMPTZ '2023-03-01 00:00:00+00' AS first_seen
FROM (SELECT DISTINCT channel_id FROM api_messages) a
LEFT JOIN channel_catalog c USING (channel_id)
WHERE a.channel_id NOT IN (SELECT channel_id FROM crawl_checkpoints)"""

BATCH_PROGRESS_SQL = """WITH b AS (
  SELECT *, CAST(fetched_at AS DATE) AS fetch_day FROM api_messages WHERE id IS NOT NULL),
l AS (SELECT channel_id, fetch_day, id, arg_max({'f': fwd_from}, fetched_at).f AS f
  FROM b GROUP BY ALL),
k AS (SELECT channel_id, count(*) AS kept FROM l WHERE f.from_id.channel_id IS NOT NULL
  GROUP BY channel_id)
SELECT p.channel_id, coalesce(k.kept, 0) AS kept, p.progress
FROM (SELECT channel_id, max(id) AS progress FROM b GROUP BY channel_id) p
LEFT JOIN k USING (channel_id)"""
