"""The forward network: which channel reposts which, and what a crawl from
seed channels reaches.

Edges run from a forwarding channel to its origin channel.  The edge list is
aggregated from messages first (one row per channel pair), so the traversal
and the hub rankings work on a table that grows with channels, not messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, write_counted
from .common import top_k_per_group
from .graph import connected_components, influence
from .history import KEY, is_channel_forward, is_valid, latest_per_message

# Default crawl seed.
DEFAULT_SEEDS = (1000000001,)


def channel_forwards(records: DataFrame) -> DataFrame:
    """Messages whose latest record forwards a post from a channel."""
    latest = latest_per_message(records, [F.col("fwd_from").alias("fwd_from")])
    return (latest.where(is_channel_forward())
            .select("channel_id", "id",
                    F.col("fwd_from.from_id.channel_id").alias("from_channel_id"),
                    F.col("fwd_from.date").alias("fwd_date"),
                    F.col("fwd_from.channel_post").alias("channel_post"),
                    F.col("fwd_from.post_author").alias("post_author")))


def forward_edges(records: DataFrame) -> DataFrame:
    """(channel_id, id, from_channel_id) of every message whose latest record
    forwards from a channel: :func:`channel_forwards` without the header.

    Only the origin id, a fixed-width value, goes through the per-message
    pick, so Spark hashes the records instead of sorting them.  Counts,
    sources, hubs and the crawl need nothing else.
    """
    latest = latest_per_message(
        records, [F.col("fwd_from.from_id.channel_id").alias("from_channel_id")])
    return latest.where(F.col("from_channel_id").isNotNull())


def forward_counts(forwards: DataFrame) -> DataFrame:
    """Weighted edge list: forwarding messages per (channel, origin), ranked per channel."""
    edges = forwards.groupBy("channel_id", "from_channel_id").agg(F.count("*").alias("n"))
    w = Window.partitionBy("channel_id").orderBy(F.col("n").desc(), F.col("from_channel_id"))
    return edges.withColumn("rank", F.row_number().over(w).cast("int"))


def network_edges(forwards: DataFrame) -> DataFrame:
    """The forward network between different channels: channel, origin and number of forwards."""
    return (forwards.where(F.col("channel_id") != F.col("from_channel_id"))
            .groupBy("channel_id", "from_channel_id").agg(F.count("*").alias("n")))


def channel_communities(edges: DataFrame) -> DataFrame:
    """Communities of channels that exchange posts: ``channel_id``, ``community``.

    Every channel is linked to the one with which it exchanges most forwards,
    counted in both directions, ties to the lowest id.  Channels joined by such
    links form a community, named by its lowest id.
    """
    exchanged = (edges.unionByName(edges.select(F.col("from_channel_id").alias("channel_id"),
                                                F.col("channel_id").alias("from_channel_id"), "n"))
                 .groupBy("channel_id", "from_channel_id").agg(F.sum("n").alias("n")))
    closest = (exchanged.groupBy("channel_id")
               .agg(F.max(F.struct("n", (-F.col("from_channel_id")).alias("other"))).alias("most"))
               .select(F.col("channel_id").alias("a"), (-F.col("most.other")).alias("b")))
    return connected_components(closest).select(F.col("id").alias("channel_id"), F.col("component").alias("community"))


def channel_profiles(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every channel of the forward network, with its place in it.

    ``audience`` counts the channels that forward from it and ``sources`` those
    it forwards from.  ``influence`` is the share of visits of a reader who
    follows forwards to their origins, see :func:`.graph.influence`.
    """
    degrees = (edges.select("channel_id", F.lit(0).alias("audience"), F.lit(1).alias("sources"))
               .unionByName(edges.select(F.col("from_channel_id").alias("channel_id"), F.lit(1).alias("audience"),
                                         F.lit(0).alias("sources")))
               .groupBy("channel_id").agg(F.sum("audience").alias("audience"), F.sum("sources").alias("sources")))
    visits = influence(edges.select(F.col("channel_id").alias("source"), F.col("from_channel_id").alias("target"),
                                    F.col("n").alias("weight"))).withColumnRenamed("id", "channel_id")
    return (degrees.join(visits, "channel_id").join(channel_communities(edges), "channel_id")
            .join(catalog.select("channel_id", "title"), "channel_id", "left")
            .select("channel_id", "title", "audience", "sources", "influence", "community"))


def post_spread(records: DataFrame) -> DataFrame:
    """How far and how fast each post spread over other channels.

    A forwarding message counts once, with the origin in its latest record and
    the date in its earliest valid one.  ``half_at`` is the earliest date by
    which at least half of the channels had forwarded the post.  It comes from
    counts per date, which are combined within tasks first, so a post that
    everybody forwards doesn't meet in one task.
    """
    landed = F.when(is_valid(), F.col("fetched_at"))
    origin = F.struct(F.col("fwd_from.from_id.channel_id").alias("from_channel_id"), F.col("fwd_from.channel_post").alias("channel_post"))
    messages = (records.where(F.col("id").isNotNull()).groupBy(*KEY)
                .agg(F.max_by(origin, "fetched_at").alias("origin"), F.min_by("date", landed).alias("date"))
                .select("channel_id", "date", "origin.*")
                .where((F.col("from_channel_id") != F.col("channel_id")) & F.col("channel_post").isNotNull()
                       & F.col("date").isNotNull()))
    post = ["from_channel_id", "channel_post"]
    reached = messages.groupBy(*post, "channel_id").agg(F.count("*").alias("forwards"), F.min("date").alias("first_at"))
    half = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(first_at))")
    return (reached.groupBy(*post)
            .agg(F.sum("forwards").alias("forwards"), F.count("*").alias("channels"),
                 F.min(F.struct("first_at", "channel_id")).alias("first"), half.alias("half_at"))
            .select(*post, "forwards", "channels", F.col("first.channel_id").alias("first_channel_id"), "first.first_at",
                    F.timestamp_micros(F.col("half_at").cast("bigint")).alias("half_at")))


def forward_sources(forwards: DataFrame) -> DataFrame:
    """Distinct (channel, origin) pairs: the crawl's expansion step."""
    return (forwards.select("channel_id", F.col("from_channel_id").cast("bigint"))
            .where(F.col("from_channel_id").isNotNull()).distinct())


def top_forwarded_sources(forwards: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """The hubs: origins with the most distinct other channels forwarding from them.

    Two-level aggregation (pairs, then origins) keeps a hub's many forwards
    from meeting in one task; only the ``k`` winners meet the catalog.
    """
    pairs = forwards.groupBy("from_channel_id", "channel_id").agg(F.count("*").alias("m"))
    per_origin = pairs.groupBy("from_channel_id").agg(
        F.count_if(F.col("channel_id") != F.col("from_channel_id")).alias("audience"),
        F.sum("m").alias("forwards"))
    top = per_origin.orderBy(F.col("audience").desc(), F.col("forwards").desc(),
                             F.col("from_channel_id")).limit(k)
    titles = catalog.select(F.col("channel_id").alias("from_channel_id"), "title")
    ranked = top.join(titles, "from_channel_id", "left")
    w = Window.orderBy(F.col("audience").desc(), F.col("forwards").desc(), F.col("from_channel_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "from_channel_id",
                         "audience", F.col("forwards").cast("bigint").alias("forwards"), "title")


def approx_source_audience(forwards: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Estimated distinct forwarding channels per origin (HyperLogLog sketches).

    Each task keeps one sketch per origin and only sketches are shuffled.  A
    sketch lists its few values while the audience is small, which keeps it
    small and nearly exact; it has ``2 ** lg_buckets`` buckets at most.
    """
    return forwards.groupBy("from_channel_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("channel_id", F.lit(lg_buckets)))
        .cast("bigint").alias("audience_est"))


def read_deny_list(lines: DataFrame) -> DataFrame:
    """Channel ids from raw deny-list lines: trimmed, blanks skipped, '123.0' read as 123."""
    text = F.regexp_replace(F.col("line"), r"(?U)^\s+|\s+$", "")
    num = text.try_cast("decimal(38,6)")
    return (lines.where(F.length(text) > 0)
            .select(num.cast("bigint").alias("channel_id"))
            .where(F.col("channel_id").isNotNull()).distinct())


def eligible_channels(catalog: DataFrame, denied: DataFrame) -> DataFrame:
    """Channels a crawl may visit: status 'ok' in the directory and not denied."""
    return (catalog.where(F.col("status") == "ok").select("channel_id")
            .join(denied.select("channel_id"), "channel_id", "left_anti"))


def discover_channels(sources: DataFrame, catalog: DataFrame, denied: DataFrame,
                      seeds=DEFAULT_SEEDS, max_distance: int | None = None) -> DataFrame:
    """Breadth-first search from ``seeds`` to the channels they forward from.

    Returns (channel_id, distance), each eligible reachable channel at its
    least distance.  Ineligible channels are neither returned nor crossed.
    One round per distance (the seeds share the first): the frontier joins
    the edge list, the result is filtered to eligible, unvisited channels,
    and written out, so the driver only learns whether the next frontier is
    empty.
    """
    spark = sources.sparkSession
    ok = eligible_channels(catalog, denied).persist()
    edges = cut_lineage(sources.select("channel_id", "from_channel_id")
                        .join(ok.withColumnRenamed("channel_id", "from_channel_id"),
                              "from_channel_id", "left_semi"), "edges")

    def expand(frontier, visited, d):
        return (frontier.join(edges, "channel_id")
                .select(F.col("from_channel_id").alias("channel_id")).distinct()
                .join(visited, "channel_id", "left_anti")
                .withColumn("distance", F.lit(d)))

    seed_df = spark.createDataFrame([(int(s),) for s in seeds], "channel_id bigint")
    start = (seed_df.join(ok, "channel_id", "left_semi").distinct()
             .withColumn("distance", F.lit(0)))
    # The seeds are a literal list, so the first job writes them together
    # with the first level instead of spending a job on them alone.
    d = 0 if max_distance == 0 else 1
    if d:
        start = start.unionByName(expand(start, start.select("channel_id"), 1))
    path, m = write_counted(start, "frontier", deepest=F.count_if(F.col("distance") == d))
    paths, rows = [path], m["deepest"]
    frontier = spark.read.parquet(path).where(F.col("distance") == d)
    while (max_distance is None or d < max_distance) and rows:
        d += 1
        visited = spark.read.parquet(*paths).select("channel_id")
        path, m = write_counted(expand(frontier, visited, d), "frontier")
        paths.append(path)
        frontier, rows = spark.read.parquet(path), m["rows"]
    ok.unpersist()
    return spark.read.parquet(*paths).select("channel_id", F.col("distance").cast("int"))


def reach_by_distance(visited: DataFrame) -> DataFrame:
    """Channels per distance, and cumulatively up to it."""
    per = visited.groupBy("distance").agg(F.count("*").alias("n"))
    w = Window.orderBy("distance").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("distance", "n", F.sum("n").over(w).cast("bigint").alias("cumulative"))


def unseen_sources(sources: DataFrame, visits: DataFrame, denied: DataFrame) -> DataFrame:
    """Origins never visited by any crawl run and not on the deny list."""
    return (sources.select(F.col("from_channel_id").alias("channel_id")).distinct()
            .join(visits.select("channel_id"), "channel_id", "left_anti")
            .join(denied.select("channel_id"), "channel_id", "left_anti"))


def resolve_channels(sources: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every origin classified ok, private or failed against the directory."""
    ids = sources.select(F.col("from_channel_id").alias("channel_id")).distinct()
    cat = catalog.select("channel_id", "status", "error", "username", "title",
                         F.lit(True).alias("found"))
    return (ids.join(cat, "channel_id", "left")
            .select("channel_id",
                    F.coalesce(F.col("status"), F.lit("failed")).alias("status"),
                    F.when(F.col("found").isNull(), F.lit("not found"))
                    .otherwise(F.col("error")).alias("error"),
                    "username", "title"))


def new_channels_by_title(sources: DataFrame, catalog: DataFrame,
                          checkpoints: DataFrame) -> DataFrame:
    """Resolvable origins whose title-based file name is not a stored channel name."""
    ids = sources.select(F.col("from_channel_id").alias("channel_id")).distinct()
    named = (catalog.where(F.col("status") == "ok")
             .select("channel_id", F.translate("title", "/", " ").alias("file_title")))
    existing = checkpoints.select(F.col("name").alias("file_title")).distinct()
    return (ids.join(named, "channel_id")
            .join(existing, "file_title", "left_anti")
            .select("channel_id", "file_title"))
