"""Shared plumbing: read the corpus tables and run a function over text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Characters of text handled at once inside a task; a longer single text is
# still handled whole, in a slice of its own.
SLICE_CHARS = 1_000_000


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ...) of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def numbered(docs: DataFrame, own: tuple[str, ...] = ("doc_id", "text", "n_chars")) -> DataFrame:
    """``docs`` with numbers for the names of all columns but its ``own``, so that added ones can't clash."""
    return docs.toDF(*(name if name in own else f"column {i}" for i, name in enumerate(docs.columns)))


def text_slices(batches: Iterator[pa.RecordBatch],
                most: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Cut record batches into slices of about ``most`` characters of text.

    Yields each slice with its ``text`` column as a Python list.
    """
    for batch in batches:
        texts = batch.column("text").to_pylist()
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text or "") > most:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text or "")
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list], dict]], schema: str,
              keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add columns computed from whole texts.

    ``make`` runs once per task and returns a function from a list of texts
    (or nulls) to a dict of column name to a list or array of that length.  The
    result has the ``keep`` columns and those of ``schema``.
    """
    from pyspark.sql import types as T

    added = T._parse_datatype_string(schema)
    kept = docs.select(*keep)
    out = T.StructType(kept.schema.fields + added.fields)
    arrow = _arrow_schema(out)

    def run(batches):
        apply = make()
        for batch, texts in text_slices(batches):
            columns = apply(texts)
            arrays = [batch.column(name) for name in keep]
            arrays += [pa.array(columns[f.name], arrow.field(len(keep) + i).type, from_pandas=True)
                       for i, f in enumerate(added.fields)]
            yield pa.RecordBatch.from_arrays(arrays, names=arrow.names)

    return docs.select(*dict.fromkeys((*keep, "text"))).mapInArrow(run, out)


def _arrow_schema(schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
