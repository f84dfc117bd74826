"""Named input tables, one Parquet file or folder per table under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "discussion_messages", "channel_posts", "chat_links", "api_messages",
    "channel_catalog", "crawl_checkpoints", "crawl_visits", "deny_lines",
    "alias_rules", "stop_terms",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one named table from ``base``."""
    return spark.read.parquet(table_path(base, name))
