"""Message tables as CSV files with a header row.

Written RFC 4180 style: fields with quotes, commas or newlines are quoted and
inner quotes doubled; leading and trailing spaces are kept; an empty string is
written as ``""`` and NULL as an empty field, so both survive a round trip.
Nested values are written as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MESSAGE_CSV

# Read-side NULL marker: a NUL character, which never occurs in message text,
# so only unquoted empty fields read as NULL and quoted empty ones as ''.
_NO_NULL_TOKEN = "\u0000"

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _writer_options():
    return {"header": "true", "escape": '"', "quote": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT + "XXX"}


def to_flat(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text columns named ``<name>_json``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f"{f.name}_json"))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_message_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write messages as CSV files with a header, nested values as JSON."""
    to_flat(df).write.mode(mode).options(**_writer_options()).csv(path)


def read_message_csv(spark: SparkSession, paths, schema: T.StructType = MESSAGE_CSV) -> DataFrame:
    """Read one or many message CSV files by column name with explicit types."""
    opts = dict(_writer_options())
    opts.update({"multiLine": "true", "nullValue": _NO_NULL_TOKEN, "mode": "FAILFAST",
                 "enforceSchema": "false"})
    return spark.read.schema(schema).options(**opts).csv(paths)
