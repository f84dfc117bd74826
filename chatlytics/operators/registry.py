"""Crawl bookkeeping: the append-only download registry, first-seen
registrations, the visit log, and per-batch progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .history import is_channel_forward, utc_day, valid_records


def run_timestamp(run_ts) -> Column:
    """A run time as a column: a literal string/datetime, or now when None."""
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, Column):
        return run_ts
    return F.lit(run_ts).cast("timestamp")


def latest_checkpoints(registry: DataFrame) -> DataFrame:
    """Each channel's current checkpoint: latest download, ties by larger offset."""
    return (registry.groupBy("channel_id")
            .agg(F.max(F.struct("last_download_date", "max_offset", "name")).alias("c"))
            .select("channel_id", F.col("c.name").alias("name"),
                    F.col("c.last_download_date").alias("last_download_date"),
                    F.col("c.max_offset").alias("max_offset")))


def match_registry(channels: DataFrame, latest: DataFrame, catalog: DataFrame,
                   match_title: bool = False) -> DataFrame:
    """Mark channels known or new and fetch their checkpoint offset.

    Matching is by id.  With ``match_title`` a channel without an id match is
    also known when its directory title equals a registered name; the lowest
    such registered id supplies the offset.  Two equi-joins and a coalesce,
    never one OR join, which would plan as a nested loop.
    """
    ids = channels.select("channel_id").distinct()
    by_id = latest.select("channel_id", F.col("max_offset").alias("id_offset"),
                          F.lit(True).alias("id_hit"))
    out = ids.join(by_id, "channel_id", "left")
    if match_title:
        by_name = (latest.groupBy(F.col("name").alias("title"))
                   .agg(F.min(F.struct("channel_id", "max_offset")).alias("m"))
                   .select("title", F.col("m.max_offset").alias("title_offset"),
                           F.lit(True).alias("title_hit")))
        titles = catalog.select("channel_id", "title")
        out = out.join(titles, "channel_id", "left").join(by_name, "title", "left")
        known = F.coalesce(F.col("id_hit"), F.col("title_hit"), F.lit(False))
        offset = F.when(F.col("id_hit"), F.col("id_offset")).otherwise(F.col("title_offset"))
    else:
        known = F.coalesce(F.col("id_hit"), F.lit(False))
        offset = F.col("id_offset")
    return out.select("channel_id", known.alias("known"), offset.alias("max_offset"))


def checkpoint_updates(registry: DataFrame, batch: DataFrame, catalog: DataFrame,
                       run_ts=None) -> DataFrame:
    """The registry rows to append after ``batch``: one per channel in it.

    name is the directory title (else the latest registered name); the next
    offset is the batch's largest id plus 1, never below the registered one.
    """
    latest = latest_checkpoints(registry)
    per = valid_records(batch).groupBy("channel_id").agg((F.max("id") + 1).alias("next_offset"))
    titles = catalog.select("channel_id", "title")
    return (per.join(latest, "channel_id", "left").join(titles, "channel_id", "left")
            .select("channel_id",
                    F.coalesce(F.col("title"), F.col("name")).alias("name"),
                    run_timestamp(run_ts).alias("last_download_date"),
                    F.greatest(F.col("next_offset"),
                               F.coalesce(F.col("max_offset"), F.col("next_offset")))
                    .alias("max_offset")))


def upsert_checkpoints(registry: DataFrame, batch: DataFrame, catalog: DataFrame,
                       run_ts=None) -> DataFrame:
    """The registry's current state after ``batch``: updated rows for batch
    channels, the latest row for every other channel."""
    updates = checkpoint_updates(registry, batch, catalog, run_ts)
    others = latest_checkpoints(registry).join(updates.select("channel_id"), "channel_id",
                                               "left_anti")
    return updates.unionByName(others)


def register_channels(channels: DataFrame, registry: DataFrame, catalog: DataFrame,
                      run_ts=None) -> DataFrame:
    """First-seen rows for channels not yet registered; old rows never change."""
    return (channels.select("channel_id").distinct()
            .join(registry.select("channel_id"), "channel_id", "left_anti")
            .join(catalog.select("channel_id", F.col("title").alias("name")), "channel_id", "left")
            .select("channel_id", "name", run_timestamp(run_ts).alias("first_seen")))


def next_run_id(log: DataFrame) -> int:
    """The visit log's next run number: its largest plus 1, or 0 when empty."""
    row = log.agg(F.max("run_id").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def log_visits(log: DataFrame, visited: DataFrame, run_ts=None, run_id: int | None = None) -> DataFrame:
    """Visit-log rows for the channels of one crawl, under ``run_id`` or else a new run number."""
    number = next_run_id(log) if run_id is None else run_id
    return visited.select(F.lit(number).cast("int").alias("run_id"),
                          "channel_id", run_timestamp(run_ts).alias("visited_at"))


def batches(records: DataFrame) -> DataFrame:
    """Records with a batch key: one channel's records landed on one UTC day."""
    return records.where(F.col("id").isNotNull()).withColumn("fetch_day", utc_day("fetched_at"))


def batch_forwards(batched: DataFrame) -> DataFrame:
    """Per batch, its channel forwards: one row per distinct (channel_id, id),
    judged by the message's latest record within the batch."""
    latest = (batched.groupBy("channel_id", "fetch_day", "id")
              .agg(F.max_by(F.col("fwd_from"), F.col("fetched_at")).alias("fwd_from")))
    return (latest.where(is_channel_forward())
            .select("channel_id", "fetch_day", "id",
                    F.col("fwd_from.from_id.channel_id").alias("from_channel_id"),
                    F.col("fwd_from.date").alias("fwd_date"),
                    F.col("fwd_from.channel_post").alias("channel_post")))


def batch_progress(batched: DataFrame, kept: DataFrame) -> DataFrame:
    """Per channel: rows kept over all batches, and progress, the largest input id."""
    progress = batched.groupBy("channel_id").agg(F.max("id").alias("progress"))
    counts = kept.groupBy("channel_id").agg(F.count("*").alias("kept"))
    return (progress.join(counts, "channel_id", "left")
            .select("channel_id", F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
                    "progress"))


def process_batches(records: DataFrame, transform=None) -> DataFrame:
    """Apply a caller's table-to-table ``transform`` to every landed batch.

    All batches are handled in one job: the records carry their batch key
    (``channel_id``, ``fetch_day``) and the transform must keep those columns
    and include them in any grouping, so no batch sees another's rows.  The
    default transform keeps each batch's channel forwards.
    """
    return (transform or batch_forwards)(batches(records))
