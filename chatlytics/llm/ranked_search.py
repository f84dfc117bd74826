"""Rank all documents for each of many search items by the terms they share.

Documents are reduced to the terms that any item has.  Those with the same
counts of these terms and the same length factor form a class: they score alike
for every item.  Each class is scored once, and only the best classes are
expanded to their documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, write_counted
from .batches import read_corpus, text_slices

BEST = 10
# ASCII digits and letters, and every byte of other characters.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
PART = 1 << 20  # bytes of a text split at once
LENGTH_SHARE = 90  # percent of the length factor that depends on a document's length
MARKS = 25  # bits of a hash that the set of wanted terms tells apart
REMEMBERED = 400_000
PAIRS = 1 << 18  # pairs of item and term that a task knows at once
CELLS = 1 << 22  # pairs of class and item, or of their terms, handled at once
BAG = "array<struct<term: long, tf: int>>"


class TermHashes(dict):
    """Signed 64-bit hash of each term met so far; None for those that surely aren't wanted."""

    def __init__(self, marks: np.ndarray | None = None):
        super().__init__()
        self.marks = marks

    def __missing__(self, term: bytes) -> int | None:
        if len(self) >= REMEMBERED:
            self.clear()
        value = xxhash.xxh64_intdigest(term)
        wanted = self.marks is None or self.marks[value & ((1 << MARKS) - 1)]
        self[term] = (value - (1 << 64) if value >> 63 else value) if wanted else None
        return self[term]


def count_terms(text: str | None) -> Counter:
    """Occurrences of each term of a text, with A to Z in lower case."""
    raw, counts, at = (text or "").encode().lower(), Counter(), 0
    while at < len(raw):
        gap = GAP.search(raw, at + PART)
        end = gap.start() if gap else len(raw)
        counts.update(TERM.findall(raw, at, end))
        at = end
    return counts


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct pairs of ``item_id`` and ``term``, a hash."""
    def find(batches):
        hashes = TermHashes()
        for batch, texts in text_slices(batches):
            found = [[hashes[t] for t in count_terms(text)] for text in texts]
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)),
                                              pa.array([t for f in found for t in f], pa.int64())],
                                             names=["item_id", "term"])

    return (items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
            .mapInArrow(find, "item_id long, term long").distinct())


def term_marks(terms: DataFrame) -> np.ndarray:
    """For each possible end of a hash, whether a wanted term has it: 4 MB, however many terms there are."""
    place = F.col("term").bitwiseAND((1 << MARKS) - 1)
    maps = (terms.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND((1 << 15) - 1).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    marks = np.zeros((1 << (MARKS - 15), 1 << 15), bool)
    for row in maps:
        marks[row["part"]] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    return marks.ravel()


def term_bags(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """``doc_id``, number of terms ``n`` and the counts of wanted terms ``bag`` of every document."""
    marks = np.packbits(marks)

    def find(batches):
        hashes = TermHashes(np.unpackbits(marks).view(bool))
        for batch, texts in text_slices(batches):
            sizes, bags = [], []
            for text in texts:
                counts = count_terms(text)
                sizes.append(counts.total())
                bags.append(sorted((hashes[t], n) for t, n in counts.items() if hashes[t] is not None))
            offsets = np.cumsum([0, *map(len, bags)], dtype=np.int32)
            flat = np.array([pair for bag in bags for pair in bag], np.int64).reshape(-1, 2)
            pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1].astype(np.int32))], ["term", "tf"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.ListArray.from_arrays(offsets, pairs)], names=["doc_id", "n", "bag"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, n long, bag {BAG}")


class BestClasses:
    """Scores classes for the items of one block and keeps the best of each item."""

    def __init__(self, items: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int):
        order = np.argsort(terms, kind="stable")
        self.ids, self.item = np.unique(items[order], return_inverse=True)
        self.terms, self.first, self.uses = np.unique(terms[order], return_index=True, return_counts=True)
        self.weight, self.k = weights[order], k
        self.kept = np.zeros((3, 0), np.int64)  # item, score, class
        self.least = np.ones(len(self.ids), np.int64)

    def add(self, owner: np.ndarray, term: np.ndarray, gain: np.ndarray, names: np.ndarray) -> None:
        """Take in classes ``names``, whose terms add ``gain`` times their weight to a score."""
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[at] == term
        at, owner, gain = at[known], owner[known], gain[known]
        uses = self.uses[at]
        entry = np.repeat(np.arange(len(at)), uses)
        use = np.arange(len(entry)) - np.repeat(np.cumsum(uses) - uses, uses) + self.first[at][entry]
        # Sums over up to 100,000 terms stay below 2**53, where doubles are exact.
        scores = np.bincount(owner[entry] * len(self.ids) + self.item[use], gain[entry] * self.weight[use],
                             len(names) * len(self.ids)).astype(np.int64).reshape(len(names), -1)
        row, item = np.nonzero(scores >= self.least)
        item, score, name = np.column_stack([self.kept, [item, scores[row, item], names[row]]])
        order = np.lexsort((name, -score, item))
        item, score, name = item[order], score[order], name[order]
        start = np.flatnonzero(np.r_[True, np.diff(item) != 0][:len(item)])
        place = np.arange(len(item)) - np.repeat(start, np.diff(np.r_[start, len(item)]))
        self.kept = np.stack([item, score, name])[:, place < self.k]
        self.least[item[place == self.k - 1]] = score[place == self.k - 1]


def best_classes(classes: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """The ``k`` best classes of each item: ``item_id``, ``class_id``, ``score``.

    ``classes`` has ``class_id``, ``m`` and ``bag``; ``weights`` has ``item_id``,
    ``term`` and ``w``.  Items are taken in blocks of about ``PAIRS`` terms.
    """
    blocks = max(1, math.ceil(weights.count() / PAIRS))
    found = None
    for block in range(blocks):
        own = weights.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if not own.num_rows:
            continue
        items, terms, w = (own[name].to_numpy() for name in ("item_id", "term", "w"))

        def score(batches, items=items, terms=terms, w=w):
            best = BestClasses(items, terms, w, k)
            size = max(1, CELLS // len(terms))
            for batch in batches:
                for at in range(0, batch.num_rows, size):
                    part = batch.slice(at, size)
                    bag = part.column("bag")
                    owner = np.repeat(np.arange(part.num_rows), bag.value_lengths().to_numpy())
                    term, tf = (c.to_numpy() for c in bag.flatten().flatten())
                    tf = tf.astype(np.int64)
                    gain = 1_000_000_000 * tf // (1000 * tf + 8 * part.column("m").to_numpy()[owner])
                    best.add(owner, term, gain, part.column("class_id").to_numpy())
            item, points, name = best.kept
            yield pa.RecordBatch.from_arrays([pa.array(best.ids[item]), pa.array(name), pa.array(points)],
                                             names=["item_id", "class_id", "score"])

        rows = classes.select("class_id", "m", "bag").mapInArrow(score, "item_id long, class_id long, score long")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return classes.sparkSession.createDataFrame([], "item_id long, class_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "class_id")
    return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k).drop("nth")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores go
    by ascending ``doc_id``.  Terms are runs of ASCII digits and letters and of all
    other characters.  A term counts for more the fewer documents have it, the more
    often the document has it, and the shorter the document is.

    Null and empty texts have no terms; documents without an id count for the
    statistics only.  A repeated document counts as another one with the same id.
    Items that share an id are one item with the terms of all.  Items that share no
    term with a document have no row.  Other columns are ignored.
    """
    spark = docs.sparkSession
    wanted = cut_lineage(item_terms(items), "wanted")
    path, total = write_counted(term_bags(docs, term_marks(wanted)), "bags",
                                documents=F.count_if(F.col("n") > 0), terms=F.coalesce(F.sum("n"), F.lit(0)))
    documents, terms = total["documents"], max(1, total["terms"])
    length = F.expr(f"{100 - LENGTH_SHARE}L + ({LENGTH_SHARE}L * n * {documents}L) div {terms}L")
    # The hash brings equal bags together; joins and groups then compare the bags themselves.
    bags = (spark.read.parquet(path).where(F.size("bag") > 0)
            .select("doc_id", length.alias("m"), "bag").withColumn("hash", F.xxhash64("m", "bag")))
    classes = cut_lineage(bags.groupBy("hash", "m", "bag").agg(F.count("*").alias("members"), F.min("doc_id").alias("class_id")),
                          "classes")
    spread = classes.select("members", F.inline("bag")).groupBy("term").agg(F.sum("members").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    weights = cut_lineage(wanted.join(spread, "term").select("item_id", "term", weight.cast("long").alias("w")), "weights")
    best = cut_lineage(best_classes(classes.where("class_id IS NOT NULL"), weights, k), "best")
    chosen = classes.join(best.select("class_id").distinct(), "class_id").select("class_id", "hash", "m", "bag")
    by_id = Window.partitionBy("class_id").orderBy("doc_id")
    members = (bags.where("doc_id IS NOT NULL").join(chosen, ["hash", "m", "bag"]).select("class_id", "doc_id")
               .withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.join(members, "class_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
