"""Year-in-review report queries over a folder of tables.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the tables (as DuckDB views of the same names); the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity, authors, threads, timelines
from ..tables import read_table
from ..operators.common import DEFAULT_CUTOFF

LINK_PREFIX = "https://t.me/c/"


def _group(spark, base):
    return read_table(spark, base, "discussion_messages")


def _links(spark, base):
    return read_table(spark, base, "chat_links")


def recent_messages(spark: SparkSession, base: str) -> DataFrame:
    """Discussion messages on or after the report cutoff."""
    return threads.recent_messages(
        _group(spark, base), DEFAULT_CUTOFF,
        ["chat_id", "id", "date", "sender", "reply_to_message_id"])


def thread_roots(spark: SparkSession, base: str) -> DataFrame:
    """Channel posts mirrored into each discussion group since the cutoff."""
    return threads.thread_roots(_group(spark, base), _links(spark, base))


def direct_replies(spark: SparkSession, base: str) -> DataFrame:
    """Direct replies to each thread root."""
    return threads.direct_replies(_group(spark, base), _links(spark, base))


def reply_threads(spark: SparkSession, base: str) -> DataFrame:
    """Thread membership of every root and its descendants, with depth."""
    return threads.reply_threads(_group(spark, base), _links(spark, base))


def thread_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Messages per reply thread, the root included."""
    return threads.thread_sizes(reply_threads(spark, base))


def most_replied_posts(spark: SparkSession, base: str, k: int = 20,
                       link_prefix: str = LINK_PREFIX) -> DataFrame:
    """Each group's largest reply threads with a link to the root post."""
    return threads.most_replied_posts(thread_sizes(spark, base), link_prefix, k)


def _summaries(spark: SparkSession, base: str) -> DataFrame:
    return threads.thread_text(reply_threads(spark, base), _group(spark, base))


def thread_text(spark: SparkSession, base: str) -> DataFrame:
    """Each thread's size and identifying text."""
    return _summaries(spark, base).drop("is_list")


def first_thread_per_text(spark: SparkSession, base: str) -> DataFrame:
    """One thread per distinct thread text, the lowest root."""
    return threads.first_thread_per_text(_summaries(spark, base)).drop("is_list")


def thread_depths(spark: SparkSession, base: str) -> DataFrame:
    """Per group: threads, members and the deepest reply chain."""
    return threads.thread_depths(reply_threads(spark, base))


def thread_timelines(spark: SparkSession, base: str) -> DataFrame:
    """How each discussion unfolded."""
    return timelines.thread_timelines(reply_threads(spark, base), _group(spark, base))


def shared_links(spark: SparkSession, base: str) -> DataFrame:
    """Websites that each discussion group links to."""
    return timelines.shared_links(_group(spark, base))


def daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Messages per group and calendar day since the cutoff."""
    return activity.daily_activity(_group(spark, base))


def most_active_days(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """Each group's busiest days, listed by date."""
    return activity.most_active_days(daily_activity(spark, base), k)


def minute_activity(spark: SparkSession, base: str) -> DataFrame:
    """Messages per group and minute of the day since the cutoff."""
    return activity.minute_activity(_group(spark, base))


def last_message(spark: SparkSession, base: str) -> DataFrame:
    """The newest message of every exported chat."""
    return activity.last_message(_group(spark, base), read_table(spark, base, "channel_posts"))


def canonical_authors(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct post signature mapped to its canonical author."""
    return authors.canonical_authors(read_table(spark, base, "channel_posts"),
                                     read_table(spark, base, "alias_rules"))


def posts_by_author(spark: SparkSession, base: str) -> DataFrame:
    """Signed posts since the cutoff per channel and canonical author."""
    return authors.posts_by_author(read_table(spark, base, "channel_posts"),
                                   read_table(spark, base, "alias_rules"))


def author_share(spark: SparkSession, base: str) -> DataFrame:
    """Each canonical author's share of a channel's signed posts."""
    return authors.author_share(posts_by_author(spark, base))


def post_threads(spark: SparkSession, base: str) -> DataFrame:
    """Channel posts matched to the discussion threads they started."""
    return authors.post_threads(read_table(spark, base, "channel_posts"),
                                threads.first_thread_per_text(_summaries(spark, base)), _links(spark, base))


def comments_by_author(spark: SparkSession, base: str) -> DataFrame:
    """Thread sizes summed over each canonical author's matched posts."""
    return authors.comments_by_author(post_threads(spark, base),
                                      read_table(spark, base, "alias_rules"))


# --- reference SQL -----------------------------------------------------------

_RECENT = """
recent AS (
  SELECT DISTINCT chat_id, id, date, sender, forwarded_from, reply_to_message_id
  FROM discussion_messages WHERE date >= TIMESTAMP '2022-01-01 00:00:00'),
roots AS (
  SELECT r.chat_id, r.id FROM recent r JOIN chat_links l
    ON r.chat_id = l.group_chat_id AND r.sender = l.channel_name
   AND r.forwarded_from = l.channel_name)"""

_WALK = _RECENT + """,
walk AS (
  SELECT chat_id, id, id AS cur, 0 AS depth, [id] AS path FROM recent
  UNION ALL
  SELECT w.chat_id, w.id, p.id, w.depth + 1, list_append(w.path, p.id)
  FROM walk w
  JOIN recent c ON c.chat_id = w.chat_id AND c.id = w.cur
  JOIN recent p ON p.chat_id = c.chat_id AND p.id = c.reply_to_message_id
  WHERE NOT list_contains(w.path, p.id)),
threads AS (
  SELECT w.chat_id, w.cur AS root, w.id, CAST(w.depth AS INT) AS depth
  FROM walk w JOIN roots r ON r.chat_id = w.chat_id AND r.id = w.cur),
sizes AS (SELECT chat_id, root, count(*) AS size FROM threads GROUP BY chat_id, root)"""

RECENT_MESSAGES_SQL = """WITH recent AS (
  SELECT DISTINCT chat_id, id, date, sender, reply_to_message_id
  FROM discussion_messages WHERE date >= TIMESTAMP '2022-01-01 00:00:00')
SELECT * FROM recent"""

THREAD_ROOTS_SQL = "WITH" + _RECENT + "\nSELECT chat_id, id, id AS root FROM roots"

DIRECT_REPLIES_SQL = "WITH" + _RECENT + """
SELECT m.chat_id, m.id, m.reply_to_message_id AS root
FROM recent m JOIN roots r ON r.chat_id = m.chat_id AND r.id = m.reply_to_message_id"""

REPLY_THREADS_SQL = "WITH RECURSIVE" + _WALK + "\nSELECT chat_id, root, id, depth FROM threads"

THREAD_SIZES_SQL = "WITH RECURSIVE" + _WALK + "\nSELECT chat_id, root, size FROM sizes"

MOST_REPLIED_POSTS_SQL = "WITH RECURSIVE" + _WALK + """,
ranked AS (SELECT chat_id, root, size,
  row_number() OVER (PARTITION BY chat_id ORDER BY size DESC, root) AS rank FROM sizes)
SELECT chat_id, CAST(rank AS INT) AS rank, root, size,
  'https://t.me/c/' || CAST(root AS VARCHAR) AS link
FROM ranked WHERE rank <= 20"""

THREAD_DEPTHS_SQL = "WITH RECURSIVE" + _WALK + """,
mx AS (SELECT chat_id, max(depth) AS max_depth FROM threads GROUP BY chat_id)
SELECT t.chat_id, count(*) FILTER (WHERE t.depth = 0) AS threads,
  count(DISTINCT t.id) AS members, CAST(mx.max_depth AS INT) AS max_depth,
  min(t.root) FILTER (WHERE t.depth = mx.max_depth) AS deepest_root
FROM threads t JOIN mx USING (chat_id) GROUP BY t.chat_id, mx.max_depth"""

THREAD_TIMELINES_SQL = "WITH RECURSIVE" + _WALK + """,
details AS (SELECT DISTINCT chat_id, id, date, sender_id, reply_to_message_id AS parent FROM discussion_messages
  WHERE date >= TIMESTAMP '2022-01-01 00:00:00'),
m AS (SELECT t.chat_id, t.root, t.id, d.date, d.sender_id, d.parent,
    row_number() OVER (PARTITION BY t.chat_id, t.root, t.id = t.root ORDER BY d.date) AS place,
    count(*) OVER (PARTITION BY t.chat_id, t.root, t.id = t.root) AS size
  FROM threads t JOIN details d USING (chat_id, id)),
answers AS (SELECT b.chat_id, b.root, b.id, count(*) AS n FROM m a JOIN m b
    ON a.chat_id = b.chat_id AND a.root = b.root AND a.parent = b.id AND a.id <> b.id WHERE b.id <> b.root GROUP BY b.chat_id, b.root, b.id
  QUALIFY row_number() OVER (PARTITION BY b.chat_id, b.root ORDER BY n DESC, b.id) = 1)
SELECT m.chat_id, m.root, min(date) FILTER (m.id = m.root) AS started_at, count(*) FILTER (m.id <> m.root) AS replies,
  count(DISTINCT sender_id) FILTER (m.id <> m.root) AS participants, min(date) FILTER (m.id <> m.root) AS first_reply_at,
  min(date) FILTER (m.id <> m.root AND 2 * place >= size) AS half_at, max(date) FILTER (m.id <> m.root) AS last_reply_at,
  any_value(a.id) AS top_reply_id
FROM m LEFT JOIN answers a ON a.chat_id = m.chat_id AND a.root = m.root GROUP BY m.chat_id, m.root"""

SHARED_LINKS_SQL = r"""WITH m AS (SELECT DISTINCT ON (chat_id, id) chat_id, id, date, sender_id, text_parts FROM discussion_messages
  WHERE date >= TIMESTAMP '2022-01-01 00:00:00'),
p AS (SELECT chat_id, id, date, sender_id, unnest(text_parts) AS part FROM m),
s AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(lower(part.text), '^https?://', ''), '[/?#:].*$', '', 's'), '^www\.', '') AS site
  FROM p WHERE part.type IN ('link', 'text_link'))
SELECT chat_id, site, count(*) AS links, count(DISTINCT id) AS messages, count(DISTINCT sender_id) AS members,
  arg_min(id, {'d': date, 'i': id}) AS first_id, arg_min({'s': sender_id}, {'d': date, 'i': id}).s AS first_sender_id
FROM s WHERE contains(site, '.') AND NOT regexp_matches(site, '[@\s\p{Z}]') GROUP BY chat_id, site"""

_DAY = """WITH recent AS (
  SELECT DISTINCT chat_id, id, date FROM discussion_messages
  WHERE date >= TIMESTAMP '2022-01-01 00:00:00'),
daily AS (SELECT chat_id, CAST(date AS DATE) AS day, count(*) AS n FROM recent GROUP BY ALL)"""

DAILY_ACTIVITY_SQL = _DAY + "\nSELECT chat_id, day, n FROM daily"

MOST_ACTIVE_DAYS_SQL = _DAY + """,
top AS (SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY n DESC, day) AS r FROM daily)
SELECT chat_id, CAST(row_number() OVER (PARTITION BY chat_id ORDER BY day) AS INT) AS rank, day, n
FROM top WHERE r <= 50"""

MINUTE_ACTIVITY_SQL = """WITH recent AS (
  SELECT DISTINCT chat_id, id, date FROM discussion_messages
  WHERE date >= TIMESTAMP '2022-01-01 00:00:00')
SELECT chat_id, strftime(date, '%H:%M') AS minute, count(*) AS n FROM recent GROUP BY ALL"""

LAST_MESSAGE_SQL = """WITH allm AS (
  SELECT chat_id, id, date, text FROM discussion_messages
  UNION ALL SELECT chat_id, id, date, text FROM channel_posts)
SELECT chat_id, id, date, text FROM allm
QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY id DESC) = 1"""

_CANON = """
canon(author, canonical) AS (
  SELECT a.author, coalesce(
    (SELECT r.canonical FROM alias_rules r
     WHERE (r.kind = 'contains_all'
            AND len(list_filter(r.patterns, lambda p: contains(a.author, p))) = len(r.patterns))
        OR (r.kind = 'equals_any' AND list_contains(r.patterns, a.author))
     ORDER BY r.priority LIMIT 1), a.author)
  FROM (SELECT DISTINCT author FROM channel_posts WHERE author IS NOT NULL) a)"""

CANONICAL_AUTHORS_SQL = "WITH" + _CANON + "\nSELECT author, canonical FROM canon"

_POSTS_BY_AUTHOR = "WITH" + _CANON + """,
pba AS (SELECT p.chat_id, c.canonical, count(*) AS n
  FROM channel_posts p JOIN canon c ON c.author = p.author
  WHERE p.date >= TIMESTAMP '2022-01-01 00:00:00' GROUP BY ALL)"""

POSTS_BY_AUTHOR_SQL = _POSTS_BY_AUTHOR + "\nSELECT chat_id, canonical, n FROM pba"

AUTHOR_SHARE_SQL = _POSTS_BY_AUTHOR + """
SELECT chat_id, canonical, n, n / sum(n) OVER (PARTITION BY chat_id) AS share FROM pba"""
