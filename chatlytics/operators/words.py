"""Words of messages for searching, without regard to case and accents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .history import KEY


@F.pandas_udf(StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Letters and their marks as separate characters; Spark has no function for this."""
    return text.str.normalize("NFD")


def search_words(text: Column) -> Column:
    """The runs of letters and numbers of a text, in lower case and without marks."""
    lower = F.lower(text)
    # Plain ASCII has no marks, so only the other texts go through Python.
    split = decomposed(F.when(F.octet_length(lower) > F.length(lower), lower))
    return F.regexp_extract_all(F.regexp_replace(F.coalesce(split, lower), r"\p{M}", ""), F.lit(r"[\p{L}\p{N}]+"), 0)


def message_words(messages: DataFrame) -> DataFrame:
    """How often each word occurs in each message, ``n``, and how many words that has, ``words``.

    ``messages`` has the text ``message`` and any columns that name a message;
    these are kept.
    """
    names = [c for c in messages.columns if c != "message"]
    found = messages.select(*names, search_words(F.col("message")).alias("found"))
    return (found.select(*names, F.size("found").cast("bigint").alias("words"), F.explode("found").alias("word"))
            .groupBy("word", *names, "words").agg(F.count("*").alias("n")))


def latest_texts(records: DataFrame) -> DataFrame:
    """The text of each message's latest record, with its time; of equally late ones the greatest."""
    return (records.groupBy(*KEY).agg(F.max(F.struct("fetched_at", "message")).alias("r")).select(*KEY, "r.*"))
