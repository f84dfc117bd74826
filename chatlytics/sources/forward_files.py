"""Per-channel forward record files, ``fwd_<channel_id>.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import FORWARD_FILE


def decimal_id(c) -> F.Column:
    """A channel id written as '123' or '123.0' (or with spaces) as BIGINT."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col).try_cast("decimal(38,6)").cast("bigint")


def read_forward_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every ``fwd_*.csv`` file in ``folder``; the channel id is
    taken from the file name, and other files are ignored."""
    df = (spark.read.schema(FORWARD_FILE).option("header", "true").option("multiLine", "true")
          .option("escape", '"').option("pathGlobFilter", "fwd_*.csv").csv(folder))
    name = F.col("_metadata.file_name")
    return df.select(F.regexp_extract(name, r"^fwd_(-?\d+)\.csv$", 1).cast("bigint").alias("channel_id"),
                     "id", decimal_id("from_channel_id").alias("from_channel_id"),
                     "fwd_date", "channel_post")


# Columns and types of stored forward records, in file order.
FORWARD_RECORD_COLUMNS = (("channel_id", "bigint"), ("id", "bigint"), ("fwd_date", "timestamp"),
                          ("from_channel_id", "bigint"), ("channel_post", "bigint"))


def append_forwards(forwards: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append forward records under one ``channel_id=`` folder per channel.

    Every batch is written with the same columns and types (origin ids as
    integers, never '123.0'), with a header when ``fmt`` is CSV, so files of
    different batches read back together.  An empty batch writes nothing.
    A rebalance on the channel keeps each task to a few folders and splits a
    busy channel over several tasks.
    """
    if forwards.isEmpty():
        return
    fixed = forwards.select(*[F.col(c).cast(t).alias(c) for c, t in FORWARD_RECORD_COLUMNS])
    (fixed.hint("rebalance", "channel_id").sortWithinPartitions("channel_id", "id")
     .write.mode("append").partitionBy("channel_id").format(fmt)
     .option("header", "true").save(path))
