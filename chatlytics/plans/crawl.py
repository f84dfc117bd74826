"""The forward crawl as one resumable job over stored message records.

State lives in a folder of append-only tables:

* ``forwards/``           forward records of visited channels, by hash bucket and channel;
* ``resolutions/``        each looked-up origin with its status at the time of the run;
* ``deny_list/``          channel ids found private;
* ``crawl_visits/``       visit-log rows, one run number per crawl;
* ``crawl_checkpoints/``  registry rows written after each channel's records.

Every append skips rows already stored under the table's key, and a crawl is
identified by its ``run_ts``, so a rerun after a stop at any point completes
the same run without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import network as N
from ..operators import registry as R
from ..schemas import REGISTRY_SCHEMA, VISIT_SCHEMA
from ..session import cut_lineage, scratch_path
from ..storage import append_new, read_or_empty
from ..tables import read_table
from .registry import DEFAULT_RUN_TS


def record_resolutions(spark: SparkSession, resolved: DataFrame, denied: DataFrame,
                       store: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Append resolutions with their time, and newly private ids; return this run's resolutions, one per channel."""
    resolved = cut_lineage(resolved, "resolved")
    append_new(resolved.withColumn("resolved_at", R.run_timestamp(run_ts)), f"{store}/resolutions",
               ["channel_id", "status", "resolved_at"])
    private = (resolved.where(F.col("status") == "private").select("channel_id")
               .join(denied.select("channel_id"), "channel_id", "left_anti"))
    append_new(private, f"{store}/deny_list", ["channel_id"])
    return resolved


def forward_crawl(records: DataFrame, catalog: DataFrame, deny_lines: DataFrame,
                  visits: DataFrame, checkpoints: DataFrame, store: str,
                  seeds=N.DEFAULT_SEEDS, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Crawl from ``seeds`` and record forwards, resolutions, visits and checkpoints.

    Returns (channel_id, distance) for every visited channel.
    """
    spark = records.sparkSession
    stored_deny = read_or_empty(spark, f"{store}/deny_list", "channel_id bigint")
    denied = N.read_deny_list(deny_lines).unionByName(stored_deny).distinct()
    # The latest record per message is picked once; every table below comes from it.
    forwards = cut_lineage(N.channel_forwards(records), "forwards")
    sources = N.forward_sources(forwards)
    visited = N.discover_channels(sources, catalog, denied, seeds)
    ids = visited.select("channel_id")

    # Forward records of visited channels, each stored once.
    mine = forwards.join(ids, "channel_id", "left_semi")
    append_new(mine, f"{store}/forwards", ["channel_id", "id"], folder="channel_id")

    # Every origin looked up from a visited channel, with its status.
    looked_up = sources.join(ids, "channel_id", "left_semi")
    record_resolutions(spark, N.resolve_channels(looked_up, catalog), denied, store, run_ts)

    # Visit log: this crawl's run number is reused on a rerun with the same run_ts.
    ts = R.run_timestamp(run_ts)
    log = visits.unionByName(read_or_empty(spark, f"{store}/crawl_visits", VISIT_SCHEMA))
    same_run = log.where(F.col("visited_at") == ts).agg(F.max("run_id").alias("r")).first()["r"]
    run_id = same_run if same_run is not None else R.next_run_id(log)
    rows = visited.select(F.lit(run_id).cast("int").alias("run_id"), "channel_id",
                          ts.alias("visited_at"))
    append_new(rows, f"{store}/crawl_visits", ["run_id", "channel_id"])

    # Checkpoints last, after the channel's records are stored.
    registry = checkpoints.unionByName(
        read_or_empty(spark, f"{store}/crawl_checkpoints", REGISTRY_SCHEMA))
    updates = R.checkpoint_updates(registry.where(F.col("last_download_date") != ts),
                                   records.join(ids, "channel_id", "left_semi"), catalog, run_ts)
    append_new(updates, f"{store}/crawl_checkpoints", ["channel_id", "last_download_date"])
    return visited


def forward_crawl_job(spark: SparkSession, base: str, seeds=N.DEFAULT_SEEDS,
                      run_ts: str = DEFAULT_RUN_TS, store: str | None = None) -> DataFrame:
    """Run the crawl over the tables in ``base`` into ``store``."""
    store = store or scratch_path(spark, "crawl")
    return forward_crawl(read_table(spark, base, "api_messages"),
                         read_table(spark, base, "channel_catalog"),
                         read_table(spark, base, "deny_lines"),
                         read_table(spark, base, "crawl_visits"),
                         read_table(spark, base, "crawl_checkpoints"),
                         store, seeds, run_ts)
