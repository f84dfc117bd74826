"""Small helpers shared by operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The year-in-review cutoff: messages dated on or after it are reported.
DEFAULT_CUTOFF = "2022-01-01 00:00:00"

_TS = re.compile(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$")


def ntz(ts: str) -> Column:
    """A zone-less timestamp literal, folded by Catalyst and pushed to scans."""
    if not _TS.match(ts):
        raise ValueError(f"not a timestamp literal: {ts!r}")
    return F.expr(f"TIMESTAMP_NTZ '{ts}'")


def utc(ts: str) -> Column:
    """A UTC timestamp literal."""
    if not _TS.match(ts):
        raise ValueError(f"not a timestamp literal: {ts!r}")
    return F.expr(f"TIMESTAMP '{ts} UTC'") if " " in ts else F.expr(f"TIMESTAMP '{ts} 00:00:00 UTC'")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group in ``order`` and number them from 1.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a hot group never ships more than ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
