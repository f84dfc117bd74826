"""Group near-duplicate documents by consistent weighted sampling of their shingles.

Shingles of five words weigh their count in the text times how rare their
words are in the corpus.  Each of several samplers picks one shingle per text so
that two texts agree with a probability equal to their weighted Jaccard
similarity.  Texts that agree on a whole band of samples are compared exactly,
and the pairs that are similar enough link documents to classes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import write_counted
from .batches import read_corpus, text_slices
from .repeats import SpanHashes, written

SHINGLE = 5
SIMILARITY = 0.8
# A pair at the threshold shares one of these bands with a probability of 0.997.
BANDS, BAND = 8, 3
SAMPLES = BANDS * BAND
# Pairs that agree on fewer samples are not compared; one at the threshold
# agrees on fewer with a probability of 0.004.
LEAST_AGREEMENT = 14
# Sums of weights may be off by this share.
ROUNDING = 1e-5
# Two texts are similar enough only if they share this part of their summed weights.
LEAST_SHARED = SIMILARITY / (1 + SIMILARITY) - ROUNDING
LEAST_REST = 2 * LEAST_SHARED
# Every task knows the counts of at most so many words; those of rarer ones come with the texts.
FREQUENT_WORDS = 1 << 18
DRAWS = 1 << 16
# Longs of the bitmap by which every task tells texts that are needed again from most others.
BITMAP = 1 << 18
RARE = "doc_id long, rare array<struct<word: long, weight: float>>"


class WordWeights(NamedTuple):
    """Weights of the frequent words, by ascending hash, and the weight of a word that one text has."""

    words: np.ndarray
    weights: np.ndarray
    single: np.float32


def look_up(words: np.ndarray, weights: np.ndarray, wanted: np.ndarray, default) -> np.ndarray:
    """Weights of the ``wanted`` words, and ``default`` for those that aren't among ``words``."""
    if not len(words):
        return np.broadcast_to(default, wanted.shape)
    at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
    return np.where(words[at] == wanted, weights[at], default)


def word_hasher():
    """A function from texts to arrays with a hash of each word; one per task.

    Words are runs of letters, digits and underscores, in lower case.  Of other
    characters, those above U+007F count as letters, but for the quotes, dashes
    and spaces from U+2000 to U+203F.
    """
    numbers = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
    letters = np.array([b >= 0x80 or chr(b).isalnum() or chr(b) == "_" for b in range(256)])

    def split(texts: list) -> list[np.ndarray]:
        raw = [(t or "").lower().encode("utf-8", "surrogatepass") + b" " for t in texts]
        flat = np.frombuffer(b"".join(raw), np.uint8)
        inside = letters[flat]
        mark = np.flatnonzero((flat[:-1] == 0xE2) & (flat[1:] == 0x80))
        inside[mark] = inside[mark + 1] = inside[mark + 2] = False
        edges = np.flatnonzero(np.diff(np.r_[False, inside].view(np.int8)))
        words = SpanHashes(numbers[flat]).of(edges[::2], edges[1::2])
        return np.split(words, np.searchsorted(edges[::2], np.cumsum([len(r) for r in raw])))[:-1]

    return split


class Shingler:
    """Turns texts into weighted shingles; one per task."""

    def __init__(self, weights: WordWeights | None = None):
        self.weights, self.words = weights, word_hasher()

    def shingles(self, texts: list, rare: pa.ListArray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, hash and weight of every distinct shingle, by text.

        A text of one to four words is a single shingle.  ``rare`` has the
        weights of the texts' words that are neither frequent nor in one text only.
        """
        # Short texts are filled up with zeros, which no word hashes to.
        words = [np.pad(w, (0, SHINGLE - len(w))) if 0 < len(w) < SHINGLE else w for w in self.words(texts)]
        sizes = np.array([max(0, len(w) - SHINGLE + 1) for w in words])
        owner = np.repeat(np.arange(len(words)), sizes)
        if not len(owner):
            return owner, np.zeros(0, np.uint64), np.zeros(0)
        flat = np.concatenate(words)
        skipped = np.cumsum([len(w) - s for w, s in zip(words, sizes)]) - [len(w) - s for w, s in zip(words, sizes)]
        at = np.arange(len(owner)) + skipped[owner]
        rarity = look_up(self.weights.words, self.weights.weights, flat, self.weights.single)
        if rare is not None:
            word, own = (part.to_numpy(zero_copy_only=False) for part in rare.flatten().flatten())
            word, first = np.unique(word.view(np.uint64), return_index=True)
            rarity = look_up(word, own[first], flat, rarity)
        value, weight = np.zeros(len(at), np.uint64), np.zeros(len(at), np.float32)
        for i in range(SHINGLE):
            value = (value ^ flat[at + i]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(31)
            weight += rarity[at + i]
        order = np.lexsort((value, owner))
        owner, value, weight = owner[order], value[order], weight[order]
        first = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(value) != 0)])
        count = np.diff(np.r_[first, len(owner)])
        return owner[first], value[first], weight[first] * count / SHINGLE


class WeightedSampler:
    """Improved consistent weighted sampling with draws looked up by shingle hash."""

    def __init__(self):
        random = np.random.default_rng(5)
        self.scale = random.gamma(2.0, 1.0, DRAWS).astype(np.float32)
        self.offset = random.random(DRAWS, np.float32)
        self.level = np.log(random.gamma(2.0, 1.0, DRAWS)).astype(np.float32)
        self.factors = random.integers(1, 2**63, SAMPLES, np.uint64) * 2 + 1

    def sample(self, count: int, owner: np.ndarray, value: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Array (text, sampler) of the picked shingles; zeros for texts without any."""
        picked = np.zeros((count, SAMPLES), np.uint32)
        if not len(owner):
            return picked
        first = np.flatnonzero(np.r_[True, np.diff(owner) != 0])
        log = np.log(weight).astype(np.float32)
        for k, factor in enumerate(self.factors):
            own = value * factor
            draw = (own >> np.uint64(48)).astype(np.int64)
            scale, offset = self.scale[draw], self.offset[draw]
            step = np.floor(log / scale + offset)
            cost = self.level[draw] - scale * (step - offset) - scale
            # Costs order like their bits, once those of negative numbers are turned.
            bits = cost.astype(np.float32).view(np.int32)
            bits = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64)
            pick = (own >> np.uint64(8)).astype(np.uint32) ^ (step.astype(np.int32).view(np.uint32) * np.uint32(2654435761))
            picked[owner[first], k] = (np.minimum.reduceat((bits << 32) | pick, first) & 0xFFFFFFFF).astype(np.uint32)
        return picked


def word_rarity(docs: DataFrame) -> tuple[WordWeights, DataFrame]:
    """Weight of each word: the logarithm of how few texts have it.

    Returns the frequent words' weights, and for each ``doc_id`` the array
    ``rare`` with ``word`` and ``weight`` of its other words that several texts have.
    """
    def count(batches):
        shingler = Shingler()
        for _, texts in text_slices(batches):
            words, n = np.unique(np.concatenate([np.unique(ws) for ws in shingler.words(texts)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    counts = written(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word")
                         .agg(F.sum("n").alias("n")), "words").withColumn("level", F.floor(F.log2("n") * 4))
    texts = max(1, docs.where("text IS NOT NULL").count())
    least, left, between = 0, FREQUENT_WORDS, False
    for row in counts.groupBy("level").agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect():
        left -= row["n"]
        if left < 0:
            least, between = max(least, row["level"] + 1), between or row["level"] > 0
    found = counts.where(F.col("level") >= least).select("word", "n").toArrow()
    words, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(words)
    weights = WordWeights(words[order], np.log1p(texts / n[order]).astype(np.float32), np.float32(np.log1p(texts)))
    if not between:
        return weights, docs.sparkSession.createDataFrame([], RARE)

    def others(batches):
        shingler = Shingler()
        for batch, found in text_slices(batches):
            words = [np.unique(ws) for ws in shingler.words(found)]
            owner, flat = np.repeat(np.arange(len(words)), [len(ws) for ws in words]), np.concatenate(words)
            other = look_up(weights.words, weights.weights, flat, np.float32(0)) == 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner[other])),
                                              pa.array(flat[other].view(np.int64))], names=["doc_id", "word"])

    shared = counts.where((F.col("level") < least) & (F.col("n") > 1)).select(
        "word", F.log1p(F.lit(texts) / F.col("n")).cast("float").alias("weight"))
    return weights, written(docs.select("doc_id", "text").mapInArrow(others, "doc_id long, word long")
                                .join(shared, "word").groupBy("doc_id")
                                .agg(F.collect_list(F.struct("word", "weight")).alias("rare")), "rare")


def _compare(weights: WordWeights):
    """Weighted Jaccard similarity of the columns ``text`` and ``other`` of each batch."""
    def run(batches):
        shingler = Shingler(weights)
        for batch, texts in text_slices(batches):
            sides = []
            for part in (texts, batch.column("other").to_pylist()):
                owner, value, weight = shingler.shingles(part, batch.column("rare"))
                sides.append((owner, value, weight, np.bincount(owner, weight, len(texts))))
            owner = np.concatenate([s[0] for s in sides])
            value = np.concatenate([s[1] for s in sides])
            weight = np.concatenate([s[2] for s in sides])
            order = np.lexsort((value, owner))
            owner, value, weight = owner[order], value[order], weight[order]
            both = np.flatnonzero((np.diff(owner) == 0) & (np.diff(value) == 0))
            shared = np.bincount(owner[both], np.minimum(weight[both], weight[both + 1]), len(texts))
            similarity = shared / np.maximum(sides[0][3] + sides[1][3] - shared, 1e-12)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similarity)],
                                             names=["a", "b", "similarity"])

    return run


def contested_shingles(texts: DataFrame, contested: DataFrame, weights: WordWeights) -> DataFrame:
    """New, finer buckets for texts whose band buckets still hold several classes.

    ``contested`` has ``id``, ``class_id``, ``central`` and ``samples``.  With its shingles in order
    of how few contested texts have them, a text must share one of its first with
    every text that is similar enough: those after them weigh too little.  Texts
    of one family thus part by their own changes, not by what all have in common.
    ``rest`` is the share of a text's weight from the bucket's shingle on, which is
    all that it can have in common with texts it did not meet at an earlier one.
    """
    def shingle(batches):
        shingler = Shingler(weights)
        for batch, found in text_slices(batches):
            owner, value, weight = shingler.shingles(found, batch.column("rare"))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), pa.array(value.view(np.int64)),
                                              pa.array(weight.astype(np.float64))], names=["id", "bucket", "weight"])

    shingles = written(texts.select("id", "text", "rare").join(contested.select("id"), "id")
                           .mapInArrow(shingle, "id long, bucket long, weight double"), "shingles")
    spread = shingles.groupBy("bucket").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("id")
    running = whole.orderBy("n", "bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = (shingles.join(spread, "bucket")
             .withColumn("before", F.sum("weight").over(running) - F.col("weight"))
             .withColumn("total", F.sum("weight").over(whole))
             .withColumn("rest", 1 - F.col("before") / F.col("total"))
             .where((F.col("rest") >= SIMILARITY - ROUNDING) & (F.col("n") > 1)))
    return first.select("id", "bucket", "rest", "total").join(contested, "id")


def in_mixed_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one class and a text that could still find a partner.

    The lighter text of a similar pair has at least the share ``LEAST_REST`` left.
    """
    mixed = (members.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"),
                                           F.max("rest").alias("rest"))
             .where((F.col("low") < F.col("high")) & (F.col("rest") >= LEAST_REST)).select("bucket"))
    return members.join(mixed, "bucket")


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in ``ids``, and some others.

    Ids are hashed to the bits of a bitmap of limited size that every task gets, so
    that a join with ``ids`` needn't shuffle all rows to find a few.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(BITMAP * 64))
    place, mask = F.shiftright(bit, 6), F.expr("shiftleft(1L, int(bit % 64))")
    bitmap = ids.withColumn("bit", bit).groupBy(place.alias("place")).agg(F.bit_or(mask).alias("bits"))
    return (rows.withColumn("bit", bit).withColumn("place", place).join(F.broadcast(bitmap), "place")
            .where(F.col("bits").bitwiseAND(mask) != 0).drop("bit", "place", "bits"))


def similar_links(texts: DataFrame, pairs: DataFrame, weights: WordWeights) -> DataFrame:
    """The ``pairs`` of ids ``a`` and ``b`` whose texts are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Without this, a few pairs would send all texts over the network.
    texts = texts.join(wanted, "id", "left_semi")
    return (pairs.join(texts.select(F.col("id").alias("a"), "text", F.col("rare").alias("ra")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("other"), F.col("rare").alias("rb")), "b")
            .select("a", "b", "text", "other",
                    F.concat(*(F.coalesce(r, F.array()) for r in ("ra", "rb"))).alias("rare"))
            .mapInArrow(_compare(weights), "a long, b long, similarity double")
            .where(F.col("similarity") >= SIMILARITY).select("a", "b"))


def similar_classes(docs: DataFrame, signatures: DataFrame, weights: WordWeights, rare: DataFrame) -> DataFrame:
    """Classes of the documents whose text is similar enough to another text: ``id``, ``class_id``.

    Members of a band's bucket are compared with the bucket's most central text.  A
    bucket is settled once all its members are of one class, as further links
    could not change that; a bucket of near copies thus takes about one pair per
    member.  Texts of the other buckets are dealt into finer ones by
    :func:`contested_shingles`, where members are compared with more and more
    leaders of other classes, until all are compared.
    """
    spark = docs.sparkSession
    buckets = written(signatures.select("id", F.posexplode("bands").alias("band", "key"))
                          .select("id", F.xxhash64("band", "key").alias("bucket")), "buckets")
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(buckets.join(crowded, "bucket"), "shared")
    # The text that others were copied from shares its bands with the most texts.
    central = shared.groupBy("id").agg(F.sum("n").alias("central")).join(signatures.select("id", "samples"), "id")
    members = written(shared.drop("n").join(central, "id").withColumns(
        {"class_id": F.col("id"), "rest": F.lit(1.0), "total": F.lit(1.0)}), "members")
    met = members.select("id").distinct()
    texts = written(likely_among(docs.select(F.col("doc_id").alias("id"), "text"), met).join(met, "id")
                        .join(rare.withColumnRenamed("doc_id", "id"), "id", "left"), "texts")
    shared_weight = F.least(F.expr("m.rest * m.total"), F.expr("l.rest * l.total"))
    agreement = F.expr(" + ".join(f"int(m.samples[{i}] = l.samples[{i}])" for i in range(SAMPLES)))
    classes, leaders = spark.createDataFrame([], "id long, class_id long"), 1
    while True:
        order = Window.partitionBy("bucket").orderBy(F.desc("rest"), F.desc("central"), "id")
        lead = members.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= leaders)
        pairs = written(members.alias("m").join(lead.alias("l"), "bucket").where("m.class_id <> l.class_id")
                        .where(shared_weight >= F.expr("m.total + l.total") * LEAST_SHARED)
                        .where(agreement >= LEAST_AGREEMENT)
                        .select(F.least("m.id", "l.id").alias("a"), F.greatest("m.id", "l.id").alias("b")).distinct(),
                        "pairs")
        # The leaders have met everyone.
        left = members.join(lead.select("bucket", "id"), ["bucket", "id"], "left_anti")
        links = None if pairs.isEmpty() else written(similar_links(texts, pairs, weights), "links")
        if links is not None and not links.isEmpty():
            known = classes.where("id <> class_id").select(F.col("id").alias("a"), F.col("class_id").alias("b"))
            classes = connected_components(links.unionByName(known)).withColumnRenamed("component", "class_id")
            left = (left.drop("class_id").join(classes, "id", "left")
                    .withColumn("class_id", F.coalesce("class_id", "id")))
        left = in_mixed_buckets(left)
        if leaders == 1:
            contested = written(left.select("id", "class_id", "central", "samples").distinct(), "contested")
            left = in_mixed_buckets(written(contested_shingles(texts, contested, weights), "finer"))
        path, seen = write_counted(left, "members", rows=F.count(F.lit(1)))
        if not seen["rows"]:
            return classes
        members, leaders = spark.read.parquet(path), leaders * 4


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every document.

    Returns ``doc_id`` and ``class_id``, the smallest ``doc_id`` of its class.
    Copies of one text always share a class.  A text without a word shares
    one only with its copies; null and empty texts are classes of their own.  ``doc_id`` must be unique; rows without one are left out.
    """
    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    weights, rare = word_rarity(rows)

    def sign(batches):
        shingler, sampler = Shingler(weights), WeightedSampler()
        for batch, texts in text_slices(batches):
            picked = sampler.sample(len(texts), *shingler.shingles(texts, batch.column("rare"))).view(np.int32)
            keys = [xxhash.xxh128_digest(t.encode("utf-8", "surrogatepass")) if t else None for t in texts]
            samples = [p if p.any() else None for p in picked]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.binary()),
                                              pa.array(samples, pa.list_(pa.int32()))],
                                             names=["doc_id", "text_key", "samples"])

    signed = written(rows.join(rare, "doc_id", "left").mapInArrow(
        sign, "doc_id long, text_key binary, samples array<int>"), "signatures")
    # One document stands for all copies of its text.
    copies = (signed.where("text_key IS NOT NULL").groupBy("text_key")
              .agg(F.min("doc_id").alias("id"), F.first("samples").alias("samples")))
    band = lambda b: F.xxhash64(*(F.col("samples")[b * BAND + i] for i in range(BAND)))
    # Texts without a word have no samples and meet no others.
    bands = F.when(F.col("samples").isNotNull(), F.array(*(band(b) for b in range(BANDS))))
    originals = written(copies.withColumn("bands", bands), "originals")
    of_text = (originals.select("text_key", "id").join(similar_classes(rows, originals, weights, rare), "id", "left")
               .select("text_key", F.coalesce("class_id", "id").alias("class_id")))
    return signed.select("doc_id", "text_key").join(of_text, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate class."""
    return near_duplicates(read_corpus(spark, folder, "documents"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are the first of their near-duplicate class, with all their columns.

    Null and empty texts stay.  ``doc_id`` must be unique; rows without one go.
    """
    firsts = near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").select(*docs.columns)
