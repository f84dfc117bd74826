"""Reports on the members of discussion groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import members as M
from ..operators.common import DEFAULT_CUTOFF
from ..session import cut_lineage, scratch_path
from ..tables import read_table


def member_report_job(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                      out: str | None = None) -> DataFrame:
    """Write who answers whom, and the report on every member.

    ``out`` receives ``replies/`` and ``members/`` and must not hold them yet; by
    default a new folder under the session's checkpoint root.  Returns the report.
    """
    out = out or scratch_path(spark, "members")
    messages = cut_lineage(M.member_messages(read_table(spark, base, "discussion_messages"), cutoff), "messages")
    M.reply_pairs(messages).write.parquet(f"{out}/replies")
    M.member_report(messages, spark.read.parquet(f"{out}/replies")).write.parquet(f"{out}/members")
    return spark.read.parquet(f"{out}/members")


def member_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many members of each monthly cohort write in later months."""
    return M.member_retention(read_table(spark, base, "discussion_messages"))


MEMBER_RETENTION_SQL = """WITH a AS (SELECT DISTINCT chat_id, sender_id, CAST(date_trunc('month', date) AS DATE) AS month
  FROM discussion_messages WHERE type = 'message' AND sender_id IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY chat_id, sender_id) AS cohort, max(month) OVER (PARTITION BY chat_id) AS latest FROM a),
s AS (SELECT chat_id, cohort, latest, count(DISTINCT sender_id) AS size FROM c GROUP BY ALL),
g AS (SELECT *, unnest(range(0, CAST(date_diff('month', cohort, latest) AS BIGINT) + 1)) AS months FROM s)
SELECT g.chat_id, g.cohort, CAST(g.months AS INT) AS months, size, count(c.sender_id) AS active, count(c.sender_id) / size AS share
FROM g LEFT JOIN c ON c.chat_id = g.chat_id AND c.cohort = g.cohort AND date_diff('month', c.cohort, c.month) = g.months
GROUP BY g.chat_id, g.cohort, g.months, size"""

MEMBER_REPORT_JOB_SQL = """WITH m AS (
  SELECT DISTINCT chat_id, id, date, sender, sender_id, reply_to_message_id FROM discussion_messages
  WHERE date >= TIMESTAMP '2022-01-01 00:00:00' AND sender_id IS NOT NULL),
pairs AS (SELECT a.chat_id, a.sender_id, b.sender_id AS replied_to, count(*) AS replies
  FROM m a JOIN m b ON b.chat_id = a.chat_id AND b.id = a.reply_to_message_id AND a.sender_id <> b.sender_id GROUP BY ALL),
partners AS (SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY chat_id, sender_id ORDER BY replies DESC, replied_to) = 1),
own AS (SELECT chat_id, sender_id, arg_max(sender, id) FILTER (sender IS NOT NULL) AS name, count(*) AS messages,
  count(DISTINCT CAST(date AS DATE)) AS active_days FROM m GROUP BY ALL)
SELECT o.chat_id, o.sender_id, o.name, o.messages, o.active_days,
  CAST(coalesce((SELECT sum(replies) FROM pairs p WHERE p.chat_id = o.chat_id AND p.sender_id = o.sender_id), 0) AS BIGINT) AS written,
  CAST(coalesce((SELECT sum(replies) FROM pairs p WHERE p.chat_id = o.chat_id AND p.replied_to = o.sender_id), 0) AS BIGINT) AS received,
  p.replied_to AS partner,
  CAST(row_number() OVER (PARTITION BY o.chat_id ORDER BY o.messages DESC, o.sender_id) AS INT) AS rank
FROM own o LEFT JOIN partners p ON p.chat_id = o.chat_id AND p.sender_id = o.sender_id"""
