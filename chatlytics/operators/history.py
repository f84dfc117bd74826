"""Landed API message records: validation, latest state, high-water marks,
backfill windows, batch audits and conformance to the archive schema.

A message is keyed by (channel_id, id).  The same message can land several
times (re-fetches with grown counters); operators that need one record per
message pick it with ``max_by``/``min_by`` on ``fetched_at``, an aggregate that
is combined map-side, so a hot channel never gathers in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ARCHIVE_COLUMNS
from .common import DEFAULT_CUTOFF, top_k_per_group, utc

KEY = ["channel_id", "id"]

# The first default 'as of' instant for splitting stored from landed records.
DEFAULT_AS_OF = "2022-07-01 00:00:00"


CORRUPT = "_corrupt_record"


# A channel's ids are searched for gaps in pages of this size, and the pages at their ends.
GAP_PAGE = 1_000_000


# Nested times keep their microseconds in JSON text.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def broken_reason(records: DataFrame | None = None) -> Column:
    """Why a record cannot be archived, or NULL when it is valid.

    When ``records`` carries the reader's corrupt-record column, lines that
    did not parse are broken with reason 'unparsable'.
    """
    reason = (F.when(F.col("id").isNull(), F.lit("missing_id"))
              .when(F.col("date").isNull(), F.lit("missing_date"))
              .when(F.col("_") == "MessageEmpty", F.lit("empty")))
    if records is not None and CORRUPT in records.columns:
        return F.when(F.col(CORRUPT).isNotNull(), F.lit("unparsable")).otherwise(reason)
    return reason


def is_valid(records: DataFrame | None = None) -> Column:
    ok = (F.col("id").isNotNull() & F.col("date").isNotNull()
          & F.coalesce(F.col("_") != "MessageEmpty", F.lit(True)))
    if records is not None and CORRUPT in records.columns:
        ok = ok & F.col(CORRUPT).isNull()
    return ok


def valid_records(records: DataFrame) -> DataFrame:
    return records.where(is_valid(records))


def quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (valid, broken-with-reason); together they hold
    every input record exactly once."""
    valid = records.where(is_valid(records))
    broken = records.where(~is_valid(records)).withColumn("reason", broken_reason(records))
    if CORRUPT in records.columns:
        valid = valid.drop(CORRUPT)
    return valid, broken


def quarantine_records(records: DataFrame) -> DataFrame:
    """The broken records with their reason (first failing check wins)."""
    return (records.select("channel_id", "id", "fetched_at",
                           broken_reason(records).alias("reason"))
            .where(F.col("reason").isNotNull()))


def latest_per_message(records: DataFrame, columns: list, order: str = "fetched_at",
                       earliest: bool = False) -> DataFrame:
    """One row per (channel_id, id): ``columns`` taken from the record with
    the latest (or earliest) ``order`` value.  Ties pick any record.

    Several columns travel as one struct, so they come from the same record;
    a single column travels alone, and when it is fixed-width (an id, a
    number) Spark aggregates by hashing rather than sorting every record.
    """
    pick = F.min_by if earliest else F.max_by
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    valid = records.where(F.col("id").isNotNull())
    if len(cols) == 1:
        name = valid.select(cols[0]).columns[0]
        return valid.groupBy(*KEY).agg(pick(cols[0], F.col(order)).alias(name))
    return (valid.groupBy(*KEY).agg(pick(F.struct(*cols), F.col(order)).alias("r"))
            .select(*KEY, "r.*"))


def latest_message_records(records: DataFrame) -> DataFrame:
    """The most recently fetched state of every valid message."""
    return latest_per_message(
        valid_records(records),
        ["views", "forwards", F.col("replies.replies").alias("replies"), "fetched_at"])


def id_window(records: DataFrame, offset: int = 101, limit: int = 100) -> DataFrame:
    """One backfill page per channel: ``offset - limit <= id < offset``."""
    return (records.where(F.col("id").between(offset - limit, offset - 1))
            .select("channel_id", "id", "fetched_at"))


def message_senders(records: DataFrame) -> DataFrame:
    """The sender of every message that has one (user or channel), per message."""
    latest = latest_per_message(records, [F.col("from_id").alias("from_id")])
    return (latest.where(F.col("from_id").isNotNull())
            .select(*KEY, F.col("from_id.user_id").alias("from_user_id"),
                    F.col("from_id.channel_id").alias("from_channel_id")))


def high_water_marks(records: DataFrame) -> DataFrame:
    """Largest valid stored id per channel."""
    return valid_records(records).groupBy("channel_id").agg(F.max("id").alias("max_id"))


def utc_day(c) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def is_channel_forward() -> Column:
    return F.col("fwd_from.from_id.channel_id").isNotNull()


def batch_summary(records: DataFrame) -> DataFrame:
    """Audit of each landed batch (channel, UTC landing day)."""
    return (records.where(F.col("id").isNotNull())
            .groupBy("channel_id", utc_day("fetched_at").alias("fetch_day"))
            .agg(F.min("id").alias("min_id"), F.max("id").alias("max_id"),
                 F.max("date").alias("latest_date"), F.count("*").alias("records"),
                 F.count_if(is_channel_forward()).alias("forwards")))


def new_messages(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed messages above their channel's stored high-water mark.

    The mark is a per-channel maximum (one row per channel), so the join is
    against a table that grows with channels, not messages.  Each new message
    comes from its earliest landed record: its fetch time is the minimum, and
    its date is picked by that minimum; both are fixed-width, so Spark
    aggregates by hashing.
    """
    marks = high_water_marks(stored)
    fresh = (valid_records(landed).join(marks, "channel_id", "left")
             .where(F.col("id") > F.coalesce(F.col("max_id"), F.lit(0))))
    return fresh.groupBy(*KEY).agg(F.min_by("date", "fetched_at").alias("date"),
                                   F.min("fetched_at").alias("fetched_at"))


def split_as_of(records: DataFrame, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(stored, landed): records fetched before, and at or after, ``as_of`` (UTC)."""
    t = utc(as_of)
    return records.where(F.col("fetched_at") < t), records.where(F.col("fetched_at") >= t)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack batches by column name; a column a batch lacks is NULL; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def _as_text(name: str, dtype: str) -> Column:
    return F.col(name).cast("string") if dtype != "struct" else F.to_json(F.col(name))


def conform_history(records: DataFrame, keep: tuple = ()) -> DataFrame:
    """Fit records to the archive's fixed columns and types.

    Same-named scalars are cast to the archive type, flags stored as text
    become 'true'/'false', nested values become JSON text (NULL stays NULL),
    ``replies`` is the reply count, and missing columns are NULL.  Columns
    named in ``keep`` (such as ``fetched_at``) are carried along unchanged.
    """
    present = {f.name: f.dataType for f in records.schema.fields}
    out = []
    for name, dtype in ARCHIVE_COLUMNS:
        if name not in present:
            out.append(F.lit(None).cast(dtype).alias(name))
            continue
        src = present[name]
        if name == "replies" and src.typeName() == "struct":
            out.append(F.col("replies.replies").cast("double").alias(name))
        elif src.typeName() in ("struct", "array", "map"):
            out.append(F.to_json(F.col(name), {"timestampFormat": JSON_TIMESTAMP}).alias(name))
        else:
            out.append(F.col(name).cast(dtype).alias(name))
    return records.select(*out, *keep)


def reaction_counts(records: DataFrame) -> DataFrame:
    """Emoji-to-count table of every message's latest record; custom (NULL) emoji ignored."""
    latest = latest_per_message(records, [F.col("reactions.reactions").alias("rs")])
    return (latest.select(*KEY, F.inline(F.col("rs")))
            .where(F.col("emoji").isNotNull())
            .groupBy(*KEY, "emoji").agg(F.sum("count").alias("n")))


def reaction_maps(records: DataFrame) -> DataFrame:
    """The same table as one emoji->count map per message."""
    counts = reaction_counts(records)
    return counts.groupBy(*KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("emoji", "n"))).alias("reactions"))


def most_reacted_posts(records: DataFrame, k: int = 1) -> DataFrame:
    """Each channel's ``k`` messages with the most reactions (ties by lower id).

    Every record's total is computed before the per-message pick, so only a
    number goes through it and Spark aggregates by hashing.
    """
    total = F.aggregate(F.col("reactions.reactions"), F.lit(0).cast("bigint"),
                        lambda acc, r: acc + F.coalesce(r["count"], F.lit(0).cast("bigint")))
    scored = latest_per_message(records, [total.alias("total")]).where(F.col("total") > 0)
    top = top_k_per_group(scored, ["channel_id"], [F.col("total").desc(), F.col("id")], k)
    return top.select("channel_id", F.col("rank").cast("int").alias("rank"), "id", "total")


def refetch_plan(records: DataFrame) -> DataFrame:
    """Runs of ids that a channel's archive lacks: ``first_id``, ``last_id`` and their number ``ids``.

    An id is settled when a record of it has a date or says that the message is
    gone.  Gaps lie between neighbouring settled ids, so missing ids are never
    listed one by one, and a channel with many messages is searched in pages.
    """
    ids = records.where(F.col("id") >= 1)
    settled = F.col("date").isNotNull() | F.coalesce(F.col("_") == "MessageEmpty", F.lit(False))
    # The id after a channel's last one ends its last gap.
    ends = ids.groupBy("channel_id").agg((F.max("id") + 1).alias("id"))
    marks = (ids.where(settled).select("channel_id", "id").unionByName(ends)
             .withColumn("page", F.floor(F.col("id") / GAP_PAGE)))
    in_page = Window.partitionBy("channel_id", "page").orderBy("id")
    pages = marks.groupBy("channel_id", "page").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    by_page = Window.partitionBy("channel_id").orderBy("page")
    neighbours = (marks.select("channel_id", "id", F.lag("id").over(in_page).alias("before"))
                  .unionByName(pages.select("channel_id", "id", F.lag("last", 1, 0).over(by_page).alias("before"))))
    return neighbours.where(F.col("id") - F.col("before") > 1).select(
        "channel_id", (F.col("before") + 1).alias("first_id"), (F.col("id") - 1).alias("last_id"),
        (F.col("id") - F.col("before") - 1).alias("ids"))


def channel_engagement(records: DataFrame, catalog: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each channel's reach by month (UTC): messages, views, forwards, replies, reactions, top message.

    A message counts once, with the date of its earliest valid record and the
    counters of its latest one.
    """
    landed = F.when(is_valid(), F.col("fetched_at"))
    emoji = F.filter(F.col("reactions.reactions"), lambda r: r["emoji"].isNotNull())
    zero = F.lit(0).cast("bigint")
    total = F.aggregate(emoji, zero, lambda sum_, r: sum_ + F.coalesce(r["count"], zero))
    counters = F.struct("views", "forwards", F.col("replies.replies").alias("replies"))
    messages = (records.where(F.col("id").isNotNull()).groupBy(*KEY)
                .agg(F.min_by("date", landed).alias("date"), F.max_by(counters, landed).alias("latest"),
                     F.max_by(total, "fetched_at").alias("reactions"))
                .where(F.col("date") >= utc(cutoff))
                .select(*KEY, F.trunc(utc_day("date"), "month").alias("month"), "latest.*", "reactions"))
    most = F.max(F.when(F.col("views").isNotNull(), F.struct("views", (-F.col("id")).alias("id"))))
    months = messages.groupBy("channel_id", "month").agg(
        F.count("*").alias("messages"), F.sum("views").alias("views"), F.sum("forwards").alias("forwards"),
        F.sum("replies").alias("replies"), F.coalesce(F.sum("reactions"), zero).alias("reactions"), most.alias("top"))
    return (months.join(catalog.select("channel_id", "title"), "channel_id", "left")
            .select("channel_id", "month", "title", "messages", "views", "forwards", "replies", "reactions",
                    (-F.col("top.id")).alias("top_id")))
