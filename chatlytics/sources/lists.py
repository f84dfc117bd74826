"""One-value-per-line lists: the deny list of private channels and stopwords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.network import read_deny_list as deny_ids
from ..operators.terms import read_stopwords as stopword_rows


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files as a ``line`` column (nothing trimmed)."""
    return spark.read.text(path, wholetext=False).select(F.col("value").alias("line"))


def read_deny_list_file(spark: SparkSession, path: str) -> DataFrame:
    """Denied channel ids from a text file."""
    return deny_ids(read_lines(spark, path))


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """Stopwords from a text file, kept exactly as written."""
    return stopword_rows(read_lines(spark, path).select(F.col("line").alias("word")))
