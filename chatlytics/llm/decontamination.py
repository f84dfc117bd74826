"""Find benchmark items inside documents, even when some words were changed.

Every document is searched with windows of each item's own size.  A random
walk turns a window and an item into sequences of equal length in which words
that an edit has shifted line up again, so that a small edit distance becomes
a small Hamming distance.  Windows and items that agree at sampled places of
the walk, in any of several repetitions, are candidates; their edit distance
is then computed exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_corpus, text_slices

SIMILARITY = 0.8
# Places of the walk that must agree.
SAMPLES = 2
# Benchmark items that are sent to the tasks at once.
BLOCK_ITEMS = 2_000
# Window words that walk at once inside a task.
WALKING = 2_000_000
WORD = re.compile(r"\w+")
# Thai, Lao, Burmese, Khmer, kana and Chinese characters: scripts without spaces between words.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
            "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD_OR_CHARACTER = re.compile(rf"[^\W{UNSPACED}]+|(?=\w)[{UNSPACED}]")


def split_words(text: str) -> list[str]:
    """Words in lower case; in scripts without spaces, each character is one."""
    return (WORD_OR_CHARACTER if HAS_UNSPACED.search(text) else WORD).findall(text.lower())


def most_edits(n_words: int) -> int:
    """Edits that an item of ``n_words`` words may differ by."""
    return int((1 - SIMILARITY) * n_words + 1e-9)


def repetitions(n_words: np.ndarray) -> np.ndarray:
    """Walks that find an item of ``n_words`` words in a window that is just similar enough.

    The longer an item, the fewer places of a walk still agree.  In simulated
    walks over random words with a fifth of them replaced, added or left out, 98 %
    of the items are found after 13 walks at 20 words, 31 at 100, 49 at 200,
    84 at 400, 149 at 800 and 267 at 1,600.
    """
    return 20 + n_words // 5


def edit_distances(items: np.ndarray, sizes: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edits between each item and any part of its region, and where that part ends.

    ``items`` and ``regions`` are padded rows of word numbers; ``sizes`` gives
    the items' lengths.
    """
    width = regions.shape[1]
    steps = np.arange(width + 1)
    row = np.zeros((len(items), width + 1), np.int32)
    for i in range(items.shape[1]):
        changed = row[:, :-1] + (regions != items[:, i:i + 1])
        after = np.empty_like(row)
        after[:, 0] = i + 1
        after[:, 1:] = np.minimum(changed, row[:, 1:] + 1)
        # A word left over in the region costs one more than its left neighbour.
        after = np.minimum.accumulate(after - steps, axis=1) + steps
        row = np.where((i < sizes)[:, None], after, row)
    return row.min(axis=1), row.argmin(axis=1)


class ItemIndex:
    """Walks, sampled places and seeds of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(key, split_words(text)) for key, text in items]
        split = [(key, words) for key, words in split if words]
        # Windows of similar length walk together.
        split.sort(key=lambda item: len(item[1]))
        self.keys = np.array([key for key, _ in split], np.int64)
        self.numbers = {w: i + 1 for i, w in enumerate(sorted({w for _, ws in split for w in ws}))}
        self.sizes = np.array([len(ws) for _, ws in split], np.int64)
        self.edits = np.array([most_edits(n) for n in self.sizes], np.int64)
        self.repetitions = repetitions(self.sizes)
        self.words = np.full((len(split), int(self.sizes.max(initial=1))), -1, np.int32)
        for row, (_, ws) in enumerate(split):
            self.words[row, :len(ws)] = [self.numbers[w] for w in ws]
        self.walked = self.walk(self.words, np.arange(len(split))) if len(split) else None
        self.seeds = self._seeds()

    def walk(self, windows: np.ndarray, item: np.ndarray) -> np.ndarray:
        """The words met at the sampled places: array (repetition, window, sample).

        Windows of shorter items take fewer repetitions; the rest of theirs is 0.
        """
        count, width = windows.shape
        padded = np.column_stack([windows, np.full(count, -1, windows.dtype)]).astype(np.uint32)
        flat, start = padded.ravel(), np.arange(count) * (width + 1)
        most = int(self.repetitions[item].max(initial=0))
        met = np.zeros((most, count, SAMPLES), np.uint32)
        for r in range(most):
            random = np.random.default_rng((7, r))
            places = random.random(SAMPLES)
            # Whether the walk moves on after a step is a random bit of the step and the word.
            factor, shift = random.integers(0, 2**64, (2 * width, 2), np.uint64).T
            walking = np.flatnonzero(self.repetitions[item] > r)
            # Items take 2 steps a word on average; places are spread over those.
            wanted = (places * 2 * self.sizes[item[walking], None]).astype(np.int64)
            first, at = start[walking], np.zeros(len(walking), np.int64)
            seen = np.zeros((len(walking), SAMPLES), np.uint32)
            for step in range(int(wanted.max(initial=-1)) + 1):
                word = flat[first + at]
                for sample in range(SAMPLES):
                    np.copyto(seen[:, sample], word, where=wanted[:, sample] == step)
                moves = (word * factor[step] + shift[step]) >> np.uint64(63)
                at = np.minimum(at + moves.astype(np.int64), width)
            met[r, walking] = seen
        return met

    def _seeds(self) -> list[tuple]:
        """Word runs of which any similar window shares at least one, by run length.

        ``d`` edits leave ``n - d`` words in at most ``d + 1`` runs, so one run
        has at least ``(n - d) / (d + 1)`` words.  Windows without such a run
        need no walk.
        """
        found = []
        runs = -(-(self.sizes - self.edits) // (self.edits + 1))
        for run in np.unique(runs):
            items = np.flatnonzero(runs == run)
            parts = [(self.hashed(self.words[i, :self.sizes[i]], run), i) for i in items]
            hashes = np.concatenate([h for h, _ in parts])
            owner = np.repeat([i for _, i in parts], [len(h) for h, _ in parts])
            offset = np.concatenate([np.arange(len(h)) for h, _ in parts])
            order = np.argsort(hashes, kind="stable")
            found.append((int(run), hashes[order], owner[order], offset[order]))
        return found

    @staticmethod
    def hashed(words: np.ndarray, run: int) -> np.ndarray:
        """A hash of each run of ``run`` words."""
        n = max(0, len(words) - run + 1)
        value = np.zeros(n, np.uint64)
        for i in range(run):
            value = (value ^ words[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        return value

    def windows(self, words: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Windows that share a seed with an item: rows of item, document and start position.

        ``words`` holds all documents, with a 0 after each; ``doc`` gives the
        document of every position.
        """
        found = [np.zeros((0, 3), np.int64)]
        for run, hashes, owner, offset in self.seeds:
            known = words > 0
            whole = known[:len(words) - run + 1].copy()
            for i in range(1, run):
                whole &= known[i:i + len(whole)]
            at = np.flatnonzero(whole)
            wanted = self.hashed(words, run)[at]
            first = np.searchsorted(hashes, wanted)
            hit = hashes[np.minimum(first, len(hashes) - 1)] == wanted
            at, first, wanted = at[hit], first[hit], wanted[hit]
            counts = np.searchsorted(hashes, wanted, "right") - first
            entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            place = np.repeat(at, counts)
            found.append(np.column_stack([owner[entry], doc[place], place - offset[entry]]))
        rows = np.unique(np.concatenate(found), axis=0)
        # Items too short for an edit are found whole; their first place in a document is enough.
        again = np.r_[False, (rows[1:, :2] == rows[:-1, :2]).all(axis=1)]
        return rows[~again[:len(rows)] | (self.edits[rows[:, 0]] > 0)]

    def search(self, words: np.ndarray, owner_start: np.ndarray, owner_end: np.ndarray,
               item: np.ndarray, start: np.ndarray) -> Iterator[tuple]:
        """Windows that lie within the allowed edits: (window number, edits, end position)."""
        width = self.words.shape[1]
        for at in range(0, len(item), max(1, WALKING // width)):
            part = slice(at, at + max(1, WALKING // width))
            i, s, low, high = item[part], start[part], owner_start[part], owner_end[part]
            window = self._cut(words, s, self.sizes[i], width, low, high)
            met = self.walk(window, i)
            agree = (met == self.walked[:len(met), i]).all(axis=2)
            near = np.flatnonzero((agree & (np.arange(len(met))[:, None] < self.repetitions[i])).any(axis=0))
            if not len(near):
                continue
            i, s, low, high = i[near], s[near], low[near], high[near]
            slack = self.edits[i]
            region = self._cut(words, s - slack, self.sizes[i] + 2 * slack,
                               width + 2 * int(slack.max()), low, high)
            edits, end = edit_distances(self.words[i], self.sizes[i], region)
            for k in np.flatnonzero(edits <= slack):
                yield at + int(near[k]), int(edits[k]), int(s[k] - slack[k] + end[k])

    @staticmethod
    def _cut(words, start, size, width, low, high) -> np.ndarray:
        """Rows of ``width`` words from ``start``, -1 or padding outside size and document."""
        at = start[:, None] + np.arange(width)
        inside = (at >= low[:, None]) & (at < high[:, None]) & (np.arange(width) < size[:, None])
        return np.where(inside, words[np.clip(at, 0, len(words) - 1)], -1)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents contain which benchmark items, give or take a fifth of the item's words.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Words are compared in lower case without punctuation; in scripts
    without spaces, each character counts as a word.  Returns
    ``doc_id``, ``item_id``, ``n_edits`` and ``similarity`` of the best place,
    and ``end_word``, the position after its last word.  Null and empty texts contain nothing; items
    under five words must occur word for word.  A repeated document or item gives one row.

    The benchmark is read in blocks of bounded size, each of which is compared
    with all documents.
    """
    schema = "doc_id long, item_id long, n_edits int, similarity double, end_word long"
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    rows = ((r["item_id"], r["text"]) for r in items.distinct().toLocalIterator())
    hits = None
    while block := list(islice(rows, BLOCK_ITEMS)):
        found = texts.mapInArrow(_searcher(block), schema)
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return docs.sparkSession.createDataFrame([], schema)
    return (hits.groupBy("doc_id", "item_id")
            .agg(F.min(F.struct("n_edits", "end_word", "similarity")).alias("best"))
            .select("doc_id", "item_id", "best.n_edits", "best.similarity", "best.end_word"))


def _searcher(block: list[tuple[int, str]]):
    def run(batches):
        index = ItemIndex(block)
        for batch, texts in text_slices(batches):
            if not len(index.keys):
                continue
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            split = [np.fromiter(map(index.numbers.get, ws, repeat(0)), np.int32, len(ws))
                     for ws in map(split_words, texts)]
            sizes = np.array([len(w) + 1 for w in split])
            ends = np.cumsum(sizes) - 1
            starts = ends - sizes + 1
            words = np.concatenate([part for w in split for part in (w, np.zeros(1, np.int32))])
            item, doc, start = index.windows(words, np.repeat(np.arange(len(split)), sizes)).T
            hits = list(index.search(words, starts[doc], ends[doc], item, start))
            at = np.array([h[0] for h in hits], np.int64)
            edits = np.array([h[1] for h in hits], np.int32)
            last = np.array([h[2] for h in hits], np.int64) - starts[doc[at]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[doc[at]], pa.int64()), pa.array(index.keys[item[at]]), pa.array(edits),
                 pa.array(1 - edits / index.sizes[item[at]]), pa.array(last)],
                names=["doc_id", "item_id", "n_edits", "similarity", "end_word"])

    return run


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity."""
    return find_benchmark_items(read_corpus(spark, folder, "documents"),
                                read_corpus(spark, folder, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    found = find_benchmark_items(docs, read_corpus(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
