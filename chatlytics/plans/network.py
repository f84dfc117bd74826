"""Forward-network queries over landed records and the channel directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import network as N
from ..session import scratch_path
from ..tables import read_table


def _forwards(spark, base):
    return N.channel_forwards(read_table(spark, base, "api_messages"))


def _edges(spark, base):
    return N.forward_edges(read_table(spark, base, "api_messages"))


def _sources(spark, base):
    return N.forward_sources(_edges(spark, base))


def _denied(spark, base):
    return N.read_deny_list(read_table(spark, base, "deny_lines"))


def channel_forwards(spark: SparkSession, base: str) -> DataFrame:
    """Messages forwarding a post from another channel."""
    return _forwards(spark, base)


def forward_counts(spark: SparkSession, base: str) -> DataFrame:
    """Weighted, ranked edge list of the forward network."""
    return N.forward_counts(_edges(spark, base))


def forward_sources(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (channel, origin) pairs."""
    return _sources(spark, base)


def top_forwarded_sources(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Origins forwarded by the most distinct channels."""
    return N.top_forwarded_sources(_edges(spark, base),
                                   read_table(spark, base, "channel_catalog"), k)


def approx_source_audience(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct forwarding channels per origin."""
    return N.approx_source_audience(_edges(spark, base))


def read_deny_list(spark: SparkSession, base: str) -> DataFrame:
    """Deny-list channel ids from raw lines."""
    return _denied(spark, base)


def discover_channels(spark: SparkSession, base: str, seeds=N.DEFAULT_SEEDS,
                      max_distance: int | None = None) -> DataFrame:
    """Channels reachable from the seeds with their least distance."""
    return N.discover_channels(_sources(spark, base), read_table(spark, base, "channel_catalog"),
                               _denied(spark, base), seeds, max_distance)


def reach_by_distance(spark: SparkSession, base: str) -> DataFrame:
    """Channels reached per distance, and cumulatively."""
    return N.reach_by_distance(discover_channels(spark, base))


def unseen_sources(spark: SparkSession, base: str) -> DataFrame:
    """Origins not yet visited and not denied."""
    return N.unseen_sources(_sources(spark, base), read_table(spark, base, "crawl_visits"),
                            _denied(spark, base))


def resolve_channels(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Classify every origin; append the resolutions and the newly private ids.

    ``out`` receives ``resolutions/`` and ``deny_list/`` (appends); by default
    a new folder under the session's checkpoint root.
    """
    from ..plans.crawl import record_resolutions
    out = out or scratch_path(spark, "resolutions")
    resolved = N.resolve_channels(_sources(spark, base), read_table(spark, base, "channel_catalog"))
    return record_resolutions(spark, resolved, _denied(spark, base), out)


def post_spread(spark: SparkSession, base: str) -> DataFrame:
    """How far and how fast each forwarded post spread."""
    return N.post_spread(read_table(spark, base, "api_messages"))


def forward_network_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the weighted edge list and the profile of every channel in it.

    ``out`` receives ``edges/`` and ``channels/`` and must not hold them yet; by
    default a new folder under the session's checkpoint root.  Returns the profiles.
    """
    out = out or scratch_path(spark, "forward-network")
    N.network_edges(_edges(spark, base)).write.parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    N.channel_profiles(edges, read_table(spark, base, "channel_catalog")).write.parquet(f"{out}/channels")
    return spark.read.parquet(f"{out}/channels")


def new_channels_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Resolvable origins whose title-based file name is not yet stored."""
    return N.new_channels_by_title(_sources(spark, base),
                                   read_table(spark, base, "channel_catalog"),
                                   read_table(spark, base, "crawl_checkpoints"))


# --- reference SQL -----------------------------------------------------------

_FWD = """WITH latest AS (
  SELECT channel_id, id, arg_max({'f': fwd_from}, fetched_at).f AS f FROM api_messages
  WHERE id IS NOT NULL GROUP BY channel_id, id),
fwd AS (SELECT channel_id, id, f.from_id.channel_id AS from_channel_id, f.date AS fwd_date,
  f.channel_post AS channel_post, f.post_author AS post_author
  FROM latest WHERE f.from_id.channel_id IS NOT NULL)"""

CHANNEL_FORWARDS_SQL = _FWD + "\nSELECT * FROM fwd"

FORWARD_COUNTS_SQL = _FWD + """,
e AS (SELECT channel_id, from_channel_id, count(*) AS n FROM fwd GROUP BY ALL)
SELECT channel_id, from_channel_id, n,
  CAST(row_number() OVER (PARTITION BY channel_id ORDER BY n DESC, from_channel_id) AS INT) AS rank
FROM e"""

FORWARD_SOURCES_SQL = _FWD + "\nSELECT DISTINCT channel_id, from_channel_id FROM fwd"

TOP_FORWARDED_SOURCES_SQL = _FWD + """,
o AS (SELECT from_channel_id,
  count(DISTINCT channel_id) FILTER (WHERE channel_id <> from_channel_id) AS audience,
  count(*) AS forwards FROM fwd GROUP BY from_channel_id),
r AS (SELECT *, row_number() OVER (ORDER BY audience DESC, forwards DESC, from_channel_id) AS rank
  FROM o)
SELECT CAST(rank AS INT) AS rank, from_channel_id, audience, forwards, c.title
FROM r LEFT JOIN channel_catalog c ON c.channel_id = r.from_channel_id WHERE rank <= 20"""

_DENY = """deny AS (SELECT DISTINCT CAST(CAST(trim(line, ' \t\n\r') AS DECIMAL(38, 6)) AS BIGINT) AS channel_id
  FROM deny_lines WHERE trim(line, ' \t\n\r') <> '')"""

READ_DENY_LIST_SQL = "WITH " + _DENY + "\nSELECT channel_id FROM deny"

POST_SPREAD_SQL = _FWD + """,
archived AS (SELECT channel_id, id, arg_min(date, fetched_at) AS date FROM api_messages
  WHERE id IS NOT NULL AND date IS NOT NULL AND _ <> 'MessageEmpty' GROUP BY ALL),
reached AS (SELECT from_channel_id, channel_post, channel_id, count(*) AS forwards, min(date) AS first_at
  FROM fwd JOIN archived USING (channel_id, id)
  WHERE channel_post IS NOT NULL AND from_channel_id <> channel_id GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY from_channel_id, channel_post ORDER BY first_at, channel_id) AS place,
  count(*) OVER (PARTITION BY from_channel_id, channel_post) AS channels FROM reached)
SELECT from_channel_id, channel_post, CAST(sum(forwards) AS BIGINT) AS forwards, count(*) AS channels,
  max(channel_id) FILTER (place = 1) AS first_channel_id, min(first_at) AS first_at,
  min(first_at) FILTER (2 * place >= channels) AS half_at
FROM placed GROUP BY ALL"""

UNSEEN_SOURCES_SQL = _FWD + ", " + _DENY + """
SELECT DISTINCT from_channel_id AS channel_id FROM fwd
WHERE from_channel_id NOT IN (SELECT channel_id FROM crawl_visits)
  AND from_channel_id NOT IN (SELECT channel_id FROM deny)"""

RESOLVE_CHANNELS_SQL = _FWD + """
SELECT s.channel_id, coalesce(c.status, 'failed') AS status,
  CASE WHEN c.channel_id IS NULL THEN 'not found' ELSE c.error END AS error, c.username, c.title
FROM (SELECT DISTINCT from_channel_id AS channel_id FROM fwd) s
LEFT JOIN channel_catalog c USING (channel_id)"""

NEW_CHANNELS_BY_TITLE_SQL = _FWD + """
SELECT c.channel_id, replace(c.title, '/', ' ') AS file_title
FROM (SELECT DISTINCT from_channel_id AS channel_id FROM fwd) s
JOIN channel_catalog c USING (channel_id)
WHERE c.status = 'ok'
  AND replace(c.title, '/', ' ') NOT IN (SELECT name FROM crawl_checkpoints)"""

DISCOVER_CHANNELS_SQL = _FWD.replace("WITH latest", "WITH RECURSIVE latest", 1) + ", " + _DENY + """,
ok AS (SELECT channel_id FROM channel_catalog
  WHERE status = 'ok' AND channel_id NOT IN (SELECT channel_id FROM deny)),
edges AS (SELECT DISTINCT channel_id, from_channel_id FROM fwd
  WHERE from_channel_id IN (SELECT channel_id FROM ok)),
bfs(channel_id, distance) AS (
  SELECT channel_id, 0 FROM ok WHERE channel_id = 1000000001
  UNION
  SELECT e.from_channel_id, b.distance + 1 FROM bfs b JOIN edges e ON e.channel_id = b.channel_id
  WHERE b.distance < (SELECT count(*) FROM ok))
SELECT channel_id, CAST(min(distance) AS INT) AS distance FROM bfs GROUP BY channel_id"""

REACH_BY_DISTANCE_SQL = DISCOVER_CHANNELS_SQL.replace(
    "SELECT channel_id, CAST(min(distance) AS INT) AS distance FROM bfs GROUP BY channel_id",
    """, d AS (SELECT channel_id, min(distance) AS distance FROM bfs GROUP BY channel_id),
per AS (SELECT distance, count(*) AS n FROM d GROUP BY distance)
SELECT CAST(distance AS INT) AS distance, n,
  CAST(sum(n) OVER (ORDER BY distance) AS BIGINT) AS cumulative FROM per""")
