"""A word index over archived messages that takes in batch after batch.

Each batch gets a folder of its own in the store:

* ``postings/``    the words of its new and edited messages, by hash bucket of the word;
* ``texts/``       these messages' texts and fetch times, by hash bucket of the channel;
* ``replaced/``    the earlier versions that edited messages had;
* ``dictionary/``  by how much the number of messages with each word has changed.

The table ``batches`` lists the finished ones.  A batch that was stopped is not on
it, so it is never read and can simply be repeated.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import words as W
from ..operators.history import KEY, valid_records
from ..session import cut_lineage, scratch_path
from ..storage import append_in_buckets, bucket, read_or_empty
from ..tables import read_table

TEXTS = "channel_id bigint, id bigint, fetched_at timestamp, message string"
POSTINGS = "word string, channel_id bigint, id bigint, version bigint, n bigint, words bigint, bucket int"
REPLACED = "channel_id bigint, id bigint, version bigint"
DICTIONARY = "word string, messages bigint"


def _read(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    batches = [r[0] for r in read_or_empty(spark, f"{store}/batches", "batch string").collect()]
    if not batches:
        return spark.createDataFrame([], schema)
    parts = [read_or_empty(spark, f"{store}/{batch}/{name}", schema) for batch in batches]
    return reduce(DataFrame.unionByName, parts)


def add_to_index(records: DataFrame, store: str) -> None:
    """Take a batch of records into the index at ``store``.

    A message is indexed when it is new, or when the batch has a later record of
    it.  Batches may come in any order and repeatedly.
    """
    spark, folder = records.sparkSession, f"{store}/batch-{uuid.uuid4().hex}"
    landed = W.latest_texts(valid_records(records))
    touched = [r[0] for r in records.select(bucket("channel_id")).distinct().collect()]
    stored = _read(spark, store, "texts", f"{TEXTS}, bucket int").where(F.col("bucket").isin(touched))
    before = W.latest_texts(stored).select(*KEY, F.struct("fetched_at", "message").alias("old"))
    state = F.struct("fetched_at", "message")
    version = lambda time, text: F.xxhash64(time, text)
    fresh = cut_lineage(landed.join(before, KEY, "left").where(F.col("old").isNull() | (state > F.col("old"))), "fresh")
    words = cut_lineage(W.message_words(fresh.select(*KEY, version("fetched_at", "message").alias("version"), "message")), "words")
    (words.withColumn("bucket", bucket("word")).hint("rebalance", "bucket").sortWithinPartitions("bucket", "word")
     .write.partitionBy("bucket").parquet(f"{folder}/postings"))
    edited = fresh.where(F.col("old").isNotNull())
    edited.select(*KEY, version("old.fetched_at", "old.message").alias("version")).write.parquet(f"{folder}/replaced")
    gone = W.message_words(edited.select(*KEY, F.col("old.message").alias("message")))
    (words.select("word", F.lit(1).alias("change")).unionByName(gone.select("word", F.lit(-1).alias("change")))
     .groupBy("word").agg(F.sum("change").alias("messages")).write.parquet(f"{folder}/dictionary"))
    append_in_buckets(fresh.drop("old"), f"{folder}/texts", "channel_id", ["id"], own_folders=False)
    spark.createDataFrame([(folder.rsplit("/", 1)[1],)], "batch string").coalesce(1).write.mode("append").parquet(f"{store}/batches")


def read_index(spark: SparkSession, store: str, word: str | None = None) -> DataFrame:
    """The current index, or only the rows of one ``word``, for which one bucket is read."""
    postings = _read(spark, store, "postings", POSTINGS)
    if word is not None:
        own = spark.range(1).select(F.lit(word).alias("word")).select(bucket("word")).first()[0]
        postings = postings.where((F.col("bucket") == own) & (F.col("word") == word))
    return (postings.join(_read(spark, store, "replaced", REPLACED), [*KEY, "version"], "left_anti")
            .select("word", *KEY, "n", "words"))


def read_dictionary(spark: SparkSession, store: str) -> DataFrame:
    """Every word with the number of messages that contain it."""
    return (_read(spark, store, "dictionary", DICTIONARY).groupBy("word").agg(F.sum("messages").alias("messages"))
            .where(F.col("messages") > 0))


def search_index_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Index the words of all valid messages in ``base``, and return the index."""
    store = store or scratch_path(spark, "search-index")
    add_to_index(read_table(spark, base, "api_messages"), store)
    return read_index(spark, store)
