"""Remove byte strings that also start elsewhere in the corpus, by sorting suffixes.

Suffixes are taken at anchor positions only.  Those that can belong to a
repeated string but are not settled by their whole surroundings are dealt out
by their leading bytes, with splitters that Spark samples.  All suffixes that
can share a string have the same leading bytes and so meet in one bucket; none
has to be compared across a boundary.  Inside a bucket a multikey quicksort
orders the suffixes, and the text before them backwards, and common prefix
lengths of neighbours tell which strings are equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_corpus, text_slices
from .repeats import SLICE, Windows, apply_cuts, covered, repeated_anchors, whole_groups, window_spans, written

LENGTH = 200
WINDOWS = Windows(LENGTH, reach=150)
BEFORE = WINDOWS.reach - 1
PADDING = 0xFF  # occurs in no UTF-8 text


def byte_hasher():
    """A function from texts to arrays with a random number for each byte."""
    numbers = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64)
    return lambda texts: [numbers[np.frombuffer((t or "").encode(), np.uint8)] for t in texts]


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """Order of byte strings of equal length, by quicksort on eight bytes at a time.

    Every round sorts only the rows that are still tied with another one.
    """
    width = -rows.shape[1] % 8
    keys = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, width)))).view(">u8").astype(np.uint64)
    order = np.argsort(keys[:, 0], kind="stable")
    starts = np.r_[True, np.diff(keys[order, 0]) != 0]
    for column in range(1, keys.shape[1]):
        tied = np.flatnonzero(~(starts & np.r_[starts[1:], True]))
        if not len(tied):
            break
        group = np.cumsum(starts)[tied]
        own = order[tied]
        own = own[np.lexsort((keys[own, column], group))]
        order[tied] = own
        key = keys[own, column]
        starts[tied] |= np.r_[True, (np.diff(key) != 0) | (np.diff(group) != 0)]
    return order


def common_prefixes(rows: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row of ``order`` shares with the one before it; -1 for the first."""
    same = rows[order[1:]] == rows[order[:-1]]
    shared = np.where(same.all(axis=1), rows.shape[1], same.argmin(axis=1))
    return np.r_[-1, np.minimum(shared, np.minimum(sizes[order[1:]], sizes[order[:-1]]))]


def repeated_windows(before: np.ndarray, n_before: np.ndarray,
                     after: np.ndarray, n_after: np.ndarray) -> np.ndarray:
    """Marks (row, shift): the window that starts ``shift`` bytes before the anchor is in another row too.

    ``before`` holds the text before each anchor backwards, ``after`` the text from it on.
    """
    count = len(after)
    marks = np.zeros((count, WINDOWS.reach), bool)
    orders = [multikey_order(after), multikey_order(before)]
    shared = [common_prefixes(after, n_after, orders[0]), common_prefixes(before, n_before, orders[1])]
    for shift in range(WINDOWS.reach):
        inside = np.flatnonzero((n_before >= shift) & (n_after >= LENGTH - shift))
        classes = np.zeros((2, count), np.int64)
        for side, least in enumerate((LENGTH - shift, shift)):
            classes[side, orders[side]] = np.cumsum(shared[side] < least)
        key = (classes[0] * (count + 1) + classes[1])[inside]
        order = np.argsort(key, kind="stable")
        equal = np.diff(key[order]) == 0
        marks[inside[order], shift] = np.r_[False, equal] | np.r_[equal, False]
    return marks


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Byte stretches of ``docs`` made of strings that also start elsewhere: ``doc_id``, ``low``, ``high``.

    Positions count UTF-8 bytes from 0 and may reach over a document's ends;
    stretches may overlap.
    """
    found = repeated_anchors(docs, byte_hasher, WINDOWS, F.col("n") > 1)
    contexts = found.groupBy("run", "context").agg(
        F.count("*").alias("n"), F.first("doc_id").alias("first_doc"), F.first("pos").alias("first_pos"))
    runs = contexts.groupBy("run").agg(F.count("*").alias("n_contexts"), F.min("n").alias("least"))
    matched = written(found.join(contexts.join(runs, "run"), ["run", "context"]), "matches")
    whole = matched.where("n > 1").select(
        "doc_id", (F.col("pos") - BEFORE).alias("low"), (F.col("pos") + LENGTH).alias("high"))
    # Surroundings that occur once are compared with one of each other kind.
    open_ = matched.where("n_contexts > 1 AND least = 1 AND doc_id = first_doc AND pos = first_pos")
    per_doc = open_.groupBy("doc_id").agg(F.collect_list("pos").alias("places"))
    suffixes = docs.select("doc_id", "text").join(per_doc, "doc_id").mapInArrow(
        _cut_suffixes, "lead binary, doc_id long, pos int, before binary, after binary")
    parts = (suffixes.repartitionByRange("lead").sortWithinPartitions("lead")
             .mapInArrow(_compare_suffixes, "doc_id long, low int, high int"))
    return written(whole.unionByName(parts), "spans")


def _cut_suffixes(batches):
    for batch, texts in text_slices(batches, SLICE):
        rows = []
        for doc, text, places in zip(batch.column("doc_id").to_pylist(), texts, batch.column("places").to_pylist()):
            raw = text.encode()
            rows += [(raw[p:p + WINDOWS.run], doc, p, raw[max(0, p - BEFORE):p][::-1], raw[p:p + LENGTH])
                     for p in places]
        kinds = (pa.binary(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                         names=["lead", "doc_id", "pos", "before", "after"])


def _matrix(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as padded rows, and their lengths."""
    strings = column.to_pylist()
    packed = b"".join(s.ljust(width, b"\xff") for s in strings)
    return np.frombuffer(packed, np.uint8).reshape(-1, width), np.array([len(s) for s in strings])


def _compare_suffixes(batches):
    for table in whole_groups(batches, "lead"):
        marks = repeated_windows(*_matrix(table["before"], BEFORE), *_matrix(table["after"], LENGTH))
        row, low, high = window_spans(marks, table["pos"].to_numpy(), WINDOWS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(table["doc_id"].to_numpy()[row]), pa.array(low, pa.int32()), pa.array(high, pa.int32())],
            names=["doc_id", "low", "high"])


def _kept_bytes():
    def finish(text: str, spans: np.ndarray) -> tuple:
        raw = text.encode()
        if not len(spans):
            return len(raw), 0, 0, hashlib.sha256(raw).hexdigest(), raw
        gone = covered(len(raw), spans)
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum())
        return len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept

    return finish


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a 200-byte string which also starts anywhere else.

    Elsewhere may be in the same document; strings are judged on the input and
    never cross documents.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches), ``kept_sha256`` and the remaining bytes
    ``kept``, which may end within a character.  A null text counts as empty;
    ``doc_id`` must be unique and not null.
    """
    return apply_cuts(docs, repeated_strings(docs), _kept_bytes,
                      "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document, bytes removed, and a digest of those that stay."""
    return remove_repeated_strings(read_corpus(spark, folder, "documents")).drop("kept")
