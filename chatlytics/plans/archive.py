"""The message archive as a batch job over landed records.

Store layout (append-only Parquet folders):

* ``archive/``            conformed messages, by hash bucket and channel;
* ``quarantine/``         broken records with the reason;
* ``registrations/``      first-seen rows of new channels;
* ``crawl_checkpoints/``  registry rows: next offset per archived channel.

The archive keeps, per (channel_id, id), the record fetched first.  A batch
appends a message's record only when the message is new or the record is
earlier than the stored one, and readers take the earliest stored row, so any
split of the input into batches, in any order, and any rerun give the same
archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import registry as R
from ..schemas import ARCHIVE_SCHEMA, REGISTRY_SCHEMA
from ..session import scratch_path
from ..sources.history import append_messages
from ..storage import append_new, read_or_empty, read_touched
from ..tables import read_table
from .registry import DEFAULT_RUN_TS



def record_hash() -> F.Column:
    """Identity of a raw record, for idempotent appends of records without a key."""
    return F.xxhash64(F.to_json(F.struct("*")))


def archive_view(spark: SparkSession, archive: str, columns: list[str] | None = None) -> DataFrame:
    """The archive as stored: the earliest-fetched row per (channel_id, id).

    Name the ``columns`` wanted besides the key: Spark reads and shuffles all that
    are picked together, even if only some are selected afterwards.
    """
    stored = read_or_empty(spark, archive, ARCHIVE_SCHEMA)
    cols = columns or [c for c in stored.columns if c not in H.KEY]
    return (stored.groupBy(*H.KEY)
            .agg(F.min_by(F.struct(*cols), F.col("fetched_at")).alias("r"))
            .select(*H.KEY, "r.*"))


def archive_records(records: DataFrame, store: str) -> str:
    """Quarantine broken records and append earlier-or-new messages to the
    archive; return the archive's path."""
    valid, broken = H.quarantine(records)
    append_new(broken.withColumn("record_hash", record_hash()), f"{store}/quarantine",
               ["channel_id", "record_hash"])
    first = H.latest_per_message(valid, [c for c in valid.columns if c not in H.KEY],
                                 earliest=True)
    rows = H.conform_history(first, keep=("fetched_at",))
    path = f"{store}/archive"
    stored = read_touched(records, path, "channel_id bigint, id bigint, fetched_at timestamp", "channel_id")
    have = stored.groupBy(*H.KEY).agg(F.min("fetched_at").alias("stored_at"))
    fresh = (rows.join(have, H.KEY, "left")
             .where(F.col("stored_at").isNull() | (F.col("fetched_at") < F.col("stored_at")))
             .drop("stored_at"))
    # The stored files are listed when this write is planned, so the rows it
    # adds are never read back by the same job.
    append_messages(fresh, path)
    return path


def archive_ingest(records: DataFrame, catalog: DataFrame, registry: DataFrame, store: str,
                   run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Archive records, register new channels and advance checkpoints."""
    spark = records.sparkSession
    # The stored files are listed here, before the batch adds its own.  Every valid
    # record's message is archived afterwards, so the new files, one or more for each
    # channel, needn't be read back for the bookkeeping.
    before = read_or_empty(spark, f"{store}/archive", "channel_id bigint, id bigint")
    path = archive_records(records, store)
    marks = (before.unionByName(H.valid_records(records).select(*H.KEY)).groupBy("channel_id")
             .agg((F.max("id") + 1).alias("max_offset")).persist())
    channels = marks.select("channel_id")
    registered = registry.select("channel_id").unionByName(
        read_or_empty(spark, f"{store}/registrations", "channel_id bigint").select("channel_id"))
    append_new(R.register_channels(channels, registered, catalog, run_ts),
               f"{store}/registrations", ["channel_id"])
    latest = R.latest_checkpoints(registry.unionByName(
        read_or_empty(spark, f"{store}/crawl_checkpoints", REGISTRY_SCHEMA)))
    nxt = (marks.join(catalog.select("channel_id", "title"), "channel_id", "left")
           .join(latest.select("channel_id", "name"), "channel_id", "left")
           .select("channel_id", F.coalesce("title", "name").alias("name"),
                   R.run_timestamp(run_ts).alias("last_download_date"), "max_offset"))
    append_new(nxt, f"{store}/crawl_checkpoints", ["channel_id", "max_offset"])
    marks.unpersist()
    return archive_view(spark, path, ["date", "message", "fetched_at"])


def archive_ingest_job(spark: SparkSession, base: str, run_ts: str = DEFAULT_RUN_TS,
                       store: str | None = None) -> DataFrame:
    """Run the archive job over the tables in ``base`` into ``store``."""
    store = store or scratch_path(spark, "archive")
    return archive_ingest(read_table(spark, base, "api_messages"),
                          read_table(spark, base, "channel_catalog"),
                          read_table(spark, base, "crawl_checkpoints"), store, run_ts)


ARCHIVE_INGEST_JOB_SQL = """SELECT channel_id, id, arg_min({'d': date}, fetched_at).d AS date,
  arg_min({'m': message}, fetched_at).m AS message, min(fetched_at) AS fetched_at
FROM api_messages WHERE id IS NOT NULL AND date IS NOT NULL AND _ <> 'MessageEmpty'
GROUP BY channel_id, id"""
