"""Prepare a document corpus for language-model training, stage by stage.

Each stage reads what the one before it has written.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlytics.llm.batches import read_corpus
from chatlytics.llm.decontamination import drop_contaminated
from chatlytics.llm.near_dedup import keep_one_per_class
from chatlytics.llm.sentencepiece_codec import encode_corpus
from chatlytics.llm.substring_dedup import cut_repeated_passages
from chatlytics.llm.toxicity import drop_toxic
from chatlytics.session import cut_lineage


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(spark, docs, sf_dir)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_one_per_class(spark, docs, sf_dir)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return cut_repeated_passages(spark, docs, sf_dir)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(spark, docs, sf_dir)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts into vocabulary pieces."""
    return encode_corpus(spark, docs, sf_dir)


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_items", without_benchmark_items),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
