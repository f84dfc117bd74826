"""Drop lines that many documents share, such as menus, notices and footers.

Line hashes are kept in sorted runs on levels.  Documents come in batches: a
batch's hashes are merge-anti-joined with those that the runs already know as
frequent, and the rest becomes a new run with the number of documents of each
hash.  Runs of one level are merged into one of the next level as soon as there
are enough of them, so each hash is rewritten only a few times however many
batches come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path
from .batches import read_corpus

LEAST_DOCUMENTS = 10
LEAST_CHARS = 1
BATCHES = 4
RUNS_PER_LEVEL = 2
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the text without blanks at its ends, with A to Z in lower case."""
    key = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id``, position from 0 and 64-bit hash of every line whose key is long enough."""
    lines = docs.select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("pos", "raw"))
    return (lines.select("doc_id", "pos", line_key(F.col("raw")).alias("key"))
            .where(F.col("doc_id").isNotNull() & (F.length("key") >= least_chars))
            .select("doc_id", "pos", F.xxhash64("key").alias("line")))


class LineRuns:
    """Numbers of documents by line hash, in sorted runs on levels.

    ``levels`` lists the folders of each level's runs.  Passing it to a new
    object goes on where an earlier job stopped.
    """

    def __init__(self, spark: SparkSession, least_documents: int = LEAST_DOCUMENTS,
                 levels: list[list[str]] | None = None):
        self.spark, self.least, self.levels = spark, least_documents, levels or []

    def counts(self) -> DataFrame:
        """``line`` and ``n`` of all runs; a line may have a row in each."""
        paths = [path for level in self.levels for path in level]
        if not paths:
            return self.spark.createDataFrame([], "line long, n long")
        return self.spark.read.schema("line long, n long").parquet(*paths)

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of new documents, given as :func:`hashed_lines`."""
        own = (lines.select("line", "doc_id").distinct().groupBy("line").agg(F.count("*").alias("n")))
        known = self.counts().where(F.col("n") >= self.least).select("line")
        self._store(own.join(known.hint("merge"), "line", "left_anti"), 0)

    def _store(self, counts: DataFrame, level: int) -> None:
        path = scratch_path(self.spark, f"lines-{level}")
        counts.select("line", "n").sortWithinPartitions("line").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= RUNS_PER_LEVEL:
            runs = self.spark.read.schema("line long, n long").parquet(*self.levels[level])
            self.levels[level] = []
            self._store(runs.groupBy("line").agg(F.sum("n").alias("n")), level + 1)

    def frequent(self) -> DataFrame:
        """Hashes of the lines that enough documents have."""
        return (self.counts().groupBy("line").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= self.least).select("line"))


def drop_frequent_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                        least_chars: int = LEAST_CHARS, batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that at least ``least_documents`` documents have.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` (before) and
    ``n_dropped``.  Lines are compared by :func:`line_key`; those whose key has
    fewer than ``least_chars`` characters always stay.  A null or empty text is
    one empty line.  Repeated rows count as one document and all lose the
    same lines; rows without a ``doc_id`` neither count nor lose lines.  Rows that
    share a ``doc_id`` must have the same text.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    lines = cut_lineage(hashed_lines(texts, least_chars)
                        .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "lines")
    runs = LineRuns(docs.sparkSession, least_documents)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    gone = (lines.join(runs.frequent(), "line").groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("pos")).alias("gone")))
    split = texts.join(gone, "doc_id", "left").select(
        "doc_id", "text", split_lines(F.col("text")).alias("lines"), F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))
    bounds = split.select("*", F.concat(F.array(F.lit(-1)), "gone", F.array(F.size("lines"))).alias("ends"))
    # What lies between one dropped line and the next stays.
    between = F.transform(F.sequence(F.lit(1), F.size("gone") + 1), lambda i: F.slice(
        "lines", F.get("ends", i - 1) + 2, F.get("ends", i) - F.get("ends", i - 1) - 1))
    return bounds.select(
        "doc_id",
        F.when(F.size("gone") == 0, F.coalesce("text", F.lit("")))
        .otherwise(F.array_join(F.flatten(between), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"))


def documents_without_frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, lines dropped, and a digest of what stays."""
    return drop_frequent_lines(read_corpus(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
