"""Relational tables over JDBC: create-if-absent appends and pruned reads.

Works with any JDBC database whose driver is on the classpath.  The table is
created with declared column types when absent; appends skip keys already
stored, so a rerun stores nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared types of the archive's key columns in a relational table.
ARCHIVE_COLUMN_TYPES = "channel_id BIGINT, id BIGINT, date TIMESTAMP, message VARCHAR(32000)"


def _table_exists(spark: SparkSession, url: str, table: str, props: dict) -> bool:
    try:
        (spark.read.format("jdbc").options(url=url, dbtable=table, **props)
         .load().schema)
        return True
    except Exception:
        return False


def read_jdbc(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
              where: str | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
              props: dict | None = None) -> DataFrame:
    """Read a table with column pruning and a pushed-down filter; with a
    partition column and bounds, read in ``num_partitions`` parallel ranges."""
    props = dict(props or {})
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if partition_column is not None:
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(lower),
                                upperBound=str(upper), numPartitions=str(num_partitions))
    df = reader.load()
    if columns:
        df = df.select(*columns)
    if where:
        df = df.where(where)
    return df


def append_jdbc(df: DataFrame, url: str, table: str, key: list[str],
                column_types: str | None = None, props: dict | None = None) -> DataFrame:
    """Create ``table`` if absent (with ``column_types``) and append the rows
    whose ``key`` is not stored yet.  Returns the appended rows."""
    spark = df.sparkSession
    props = dict(props or {})
    fresh = df
    if _table_exists(spark, url, table, props):
        # Read the stored keys completely before the append starts.
        stored = read_jdbc(spark, url, table, key, props=props).distinct().persist()
        stored.count()
        fresh = df.join(stored, key, "left_anti").select(*df.columns)
    writer = fresh.write.format("jdbc").options(url=url, dbtable=table, **props).mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
    return fresh


def high_water_marks_jdbc(spark: SparkSession, url: str, table: str,
                          props: dict | None = None) -> DataFrame:
    """Largest stored id per channel, computed by the database.

    Spark's JDBC source pushes filters and column pruning but not aggregates,
    so the grouping is sent as the source query: one row per channel crosses
    the wire instead of every stored id.
    """
    props = dict(props or {})
    query = f"SELECT channel_id, MAX(id) AS max_id FROM {table} GROUP BY channel_id"
    df = spark.read.format("jdbc").options(url=url, query=query, **props).load()
    return df.select(F.col("channel_id").cast("bigint"), F.col("max_id").cast("bigint"))
