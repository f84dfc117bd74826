"""Find repeated windows of a fixed length in token sequences, without listing all windows.

Every window of ``length`` tokens has an anchor: of the short runs that start
in its first ``reach`` positions, the one with the smallest hash.  Equal
windows have equal anchors at the same place, so only anchors are compared.
Around each anchor lies a context that holds all windows it can stand for:

1. anchors whose run occurs once are dropped;
2. if the whole context occurs elsewhere, so do all its windows;
3. the other contexts, which lie at the ends of repeated passages, are handed
   to a comparison that looks at their windows one by one.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .batches import text_slices

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
SLICE = 1_000_000


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` tokens, with anchors among their first ``reach`` positions."""

    length: int
    reach: int

    @property
    def run(self) -> int:
        """Tokens from the anchor on that all windows with this anchor share."""
        return self.length - self.reach + 1


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps don't recompute it.

    Spark deletes the shuffle files of a finished step when the driver collects
    its garbage, which can take half an hour; asking for it here keeps the
    files of all steps from adding up.
    """
    table = cut_lineage(df, name)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SpanHashes:
    """Hashes of any stretches of a sequence of 64-bit tokens."""

    def __init__(self, tokens: np.ndarray):
        n = len(tokens) + 1
        power = np.full(n, BASE, np.uint64)
        power[0] = 1
        self.back = np.full(n, INVERSE, np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(power, out=power)
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(tokens * power[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def anchors(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, w: Windows) -> tuple:
    """Sequence number, position, run hash and context hash of every anchor.

    ``tokens`` holds all sequences one after another; ``starts`` and ``ends``
    bound them.
    """
    hashes, n = SpanHashes(tokens), len(tokens)
    at = np.arange(max(0, n - w.run + 1))
    runs = hashes.of(at, at + w.run)
    least = (runs >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    size = 1
    while size < w.reach:  # the least value of ever longer stretches
        step = min(size, w.reach - size)
        least = np.minimum(least[:max(0, len(least) - step)], least[step:])
        size += step
    owner = np.repeat(np.arange(len(starts)), ends - starts)
    whole = np.arange(len(least)) + w.length <= ends[owner[:len(least)]]
    found = (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    found = found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found
    owner = owner[found]
    low = np.maximum(found - w.reach + 1, starts[owner])
    high = np.minimum(found + w.length, ends[owner])
    context = hashes.of(low, high) ^ mix((found - low + (high - found) * 4096).astype(np.uint64))
    return owner, found - starts[owner], runs[found], context


def repeated_anchors(docs: DataFrame, tokenize: Callable[[], Callable], w: Windows,
                     repeated: Column) -> DataFrame:
    """Anchors whose run is repeated: ``doc_id``, ``pos``, ``run`` and ``context``.

    ``tokenize`` runs once per task and returns a function from texts to a
    list of 64-bit token arrays.  ``repeated`` says which runs count as
    repeated, from the columns ``n``, ``low_doc`` and ``high_doc``.
    """
    def find(batches):
        split = tokenize()
        for batch, texts in text_slices(batches, SLICE):
            parts = split(texts)
            ends = np.cumsum([len(p) for p in parts])
            starts = ends - [len(p) for p in parts]
            owner, pos, run, context = anchors(np.concatenate(parts), starts, ends, w)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner], pa.int64()), pa.array(pos.astype(np.int32)),
                 pa.array(run.view(np.int64)), pa.array(context.view(np.int64))],
                names=["doc_id", "pos", "run", "context"])

    found = docs.select("doc_id", "text").where("text IS NOT NULL").mapInArrow(
        find, "doc_id long, pos int, run long, context long")
    runs = (found.groupBy("run").agg(F.count("*").alias("n"), F.min("doc_id").alias("low_doc"),
                                     F.max("doc_id").alias("high_doc"))
            .where(repeated).select("run"))
    return written(found.join(runs, "run"), "anchors")


def apply_cuts(docs: DataFrame, spans: DataFrame, finish: Callable[[], Callable], schema: str) -> DataFrame:
    """Bring each document together with its repeated stretches.

    ``spans`` has ``doc_id``, ``low`` and ``high`` (token positions, may reach
    over the ends).  ``finish`` runs once per task and returns a function from
    a text and its sorted spans to a tuple of the columns of ``schema``.
    """
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema

    per_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    out = T._parse_datatype_string(f"doc_id long, {schema}")
    arrow = to_arrow_schema(out)

    def run(batches):
        one = finish()
        for batch, texts in text_slices(batches, SLICE):
            rows = []
            for text, cuts in zip(texts, batch.column("spans")):
                cuts = cuts.values
                if cuts is None:
                    rows.append(one(text or "", np.zeros((0, 2), np.int64)))
                    continue
                bounds = np.column_stack([cuts.field("low").to_numpy(), cuts.field("high").to_numpy()])
                rows.append(one(text or "", bounds[np.argsort(bounds[:, 0], kind="stable")].astype(np.int64)))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=arrow.names)

    return docs.select("doc_id", "text").join(per_doc, "doc_id", "left").mapInArrow(run, out)


def covered(size: int, spans: np.ndarray) -> np.ndarray:
    """Mark the positions below ``size`` that lie in any of the spans."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, np.clip(spans[:, 0], 0, size), 1)
    np.add.at(steps, np.clip(spans[:, 1], 0, size), -1)
    return np.cumsum(steps[:-1]) > 0


def window_spans(repeated: np.ndarray, pos: np.ndarray, w: Windows) -> tuple[np.ndarray, ...]:
    """Turn marks (context, offset of the anchor in the window) into row, low and high of spans."""
    edges = np.diff(np.pad(repeated.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, first = np.nonzero(edges == 1)
    _, after = np.nonzero(edges == -1)
    return row, pos[row] - after + 1, pos[row] - first + w.length


def whole_groups(batches, key: str):
    """Regroup sorted record batches so that no value of ``key`` is split between tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        if held and keys[0].as_py() == held[-1].column(key)[-1].as_py():
            same = keys.to_pylist()
            cut = next((i for i, k in enumerate(same) if k != same[0]), len(same))
            held.append(batch.slice(0, cut))
            batch = batch.slice(cut)
            if not batch.num_rows:
                continue
        if sum(b.num_rows for b in held) >= 10_000:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
