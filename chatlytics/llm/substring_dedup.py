"""Remove passages that an earlier document already has, by seed and extend.

Documents are joined on winnowed anchors.  Each match is extended both ways
around its anchor, and every stretch of at least ``LENGTH`` words that also
starts in a document with a smaller id is removed.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import numbered, read_corpus, text_slices
from .repeats import SLICE, SpanHashes, Windows, apply_cuts, covered, mix, repeated_anchors, whole_groups, window_spans, written

LENGTH = 13
WINDOWS = Windows(LENGTH, reach=10)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_hasher():
    """A function from texts to arrays of word hashes; one per task."""
    numbers = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64)
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True

    def split(texts: list) -> list[np.ndarray]:
        raw = [(t or "").encode() + b" " for t in texts]
        flat = np.frombuffer(b"".join(raw), np.uint8)
        gap = np.r_[True, space[flat]]
        start = np.flatnonzero(gap[:-1] & ~gap[1:])
        end = np.flatnonzero(~gap[:-1] & gap[1:])
        words = SpanHashes(numbers[flat]).of(start, end)
        return np.split(words, np.searchsorted(start, np.cumsum([len(r) for r in raw])))[:-1]

    return split


def earlier_passages(docs: DataFrame) -> DataFrame:
    """Word stretches of ``docs`` that an earlier document also has: ``doc_id``, ``low``, ``high``.

    Positions count words from 0 and may reach over a document's ends;
    stretches may overlap.
    """
    found = repeated_anchors(docs, word_hasher, WINDOWS, F.col("low_doc") < F.col("high_doc"))
    first = found.groupBy("run", "context").agg(F.min("doc_id").alias("first_doc"))
    seeds = first.groupBy("run").agg(F.min("first_doc").alias("low_doc"), F.max("first_doc").alias("high_doc"))
    matched = written(found.join(first.join(seeds, "run"), ["run", "context"]), "matches")
    # The whole context is in an earlier document.
    whole = matched.where("doc_id > first_doc").select(
        "doc_id", (F.col("pos") - (WINDOWS.reach - 1)).alias("low"), (F.col("pos") + LENGTH).alias("high"))
    # Only a part can be: extend the match word by word.
    ends = matched.where("doc_id = first_doc AND low_doc < high_doc").groupBy("doc_id").agg(
        F.collect_list(F.struct("pos", "run")).alias("seeds"))
    contexts = docs.select("doc_id", "text").join(ends, "doc_id").mapInArrow(
        _cut_contexts, "run long, doc_id long, pos int, before int, words array<long>")
    parts = (contexts.repartition("run").sortWithinPartitions("run")
             .mapInArrow(_extend, "doc_id long, low int, high int"))
    return written(whole.unionByName(parts), "spans")


def _cut_contexts(batches):
    split = word_hasher()
    for batch, texts in text_slices(batches, SLICE):
        runs, ids, places, before, words = [], [], [], [], []
        for doc, tokens, seeds in zip(batch.column("doc_id").to_pylist(), split(texts), batch.column("seeds")):
            pos = seeds.values.field("pos").to_numpy()
            runs.append(seeds.values.field("run").to_numpy())
            ids.append(np.full(len(pos), doc))
            places.append(pos)
            low = np.maximum(pos - WINDOWS.reach + 1, 0)
            before.append(pos - low)
            words += [tokens[a:b] for a, b in zip(low, pos + LENGTH)]
        offsets = np.cumsum([0, *map(len, words)], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(runs), pa.int64()), pa.array(np.concatenate(ids), pa.int64()),
             pa.array(np.concatenate(places), pa.int32()), pa.array(np.concatenate(before), pa.int32()),
             pa.ListArray.from_arrays(offsets, np.concatenate(words).view(np.int64))],
            names=["run", "doc_id", "pos", "before", "words"])


def _extend(batches):
    for table in whole_groups(batches, "run"):
        table = table.combine_chunks()
        doc, pos = table["doc_id"].to_numpy(), table["pos"].to_numpy()
        words = table["words"].chunk(0)
        offsets = words.offsets.to_numpy().astype(np.int64)
        hashes = SpanHashes(words.values.to_numpy().view(np.uint64))
        anchor = offsets[:-1] + table["before"].to_numpy()
        # A window may start up to reach - 1 words before the anchor.
        start = anchor[:, None] - np.arange(WINDOWS.reach)
        inside = (start >= offsets[:-1, None]) & (start + LENGTH <= offsets[1:, None])
        row, shift = np.nonzero(inside)
        start = start[inside]
        key = hashes.of(start, start + LENGTH) ^ mix(shift.astype(np.uint64))
        order = np.lexsort((doc[row], key))
        first = np.r_[True, np.diff(key[order]) != 0][:len(order)]
        earliest = doc[row[order]][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        marks = np.zeros(inside.shape, bool)
        marks[row[order], shift[order]] = earliest < doc[row[order]]
        row, low, high = window_spans(marks, pos, WINDOWS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[row]), pa.array(low, pa.int32()), pa.array(high, pa.int32())],
            names=["doc_id", "low", "high"])


def _kept_words():
    def finish(text: str, spans: np.ndarray) -> tuple:
        words = WORD.findall(text)
        gone = covered(len(words), spans)
        kept = " ".join(w for w, g in zip(words, gone) if not g) if len(spans) else " ".join(words)
        return len(words), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest()

    return finish


def _kept_text():
    def finish(text: str, spans: np.ndarray) -> tuple:
        if not len(spans):
            return text, 0
        bounds = np.array([m.span() for m in WORD.finditer(text)])
        gone = covered(len(bounds), spans)
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
        parts, at = [], 0
        for first, after in zip(edges[::2], edges[1::2]):
            parts.append(text[at:bounds[first][0]])
            at = bounds[after][0] if after < len(bounds) else len(text)
        return "".join([*parts, text[at:]]), int(gone.sum())

    return finish


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text`` and ``n_removed`` words of every document.

    A word is removed if it lies in a run of 13 words that also starts in a
    document with a smaller ``doc_id``.  Runs are judged on the input.  White
    space before a removed stretch stays.  A null or empty text gives an empty
    text; ``doc_id`` must be unique and not null.
    """
    return apply_cuts(docs, earlier_passages(docs), _kept_text, "text string, n_removed long")


def deduplicated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, words removed, and a digest of those that stay."""
    docs = read_corpus(spark, folder, "documents")
    return apply_cuts(docs, earlier_passages(docs), _kept_words,
                      "n_words long, n_removed long, kept_sha256 string")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with repeated passages cut from their texts; those left without a word go.

    Null and empty texts stay as they are.  All columns are kept, whatever they
    are called, and ``n_chars`` follows the text.  ``doc_id`` must be unique and not null.
    """
    cut = remove_earlier_passages(docs).select("doc_id", F.col("text").alias("kept_text"), "n_removed")
    changed, plain = F.col("n_removed") > 0, numbered(docs)
    return (plain.join(cut, "doc_id")
            .where(~changed | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.when(changed, F.length("kept_text")).otherwise(F.col("n_chars")))
            .withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
            .select(*plain.columns).toDF(*docs.columns))
