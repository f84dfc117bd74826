"""Identify the language of whole texts with segmentation-marginalised unigram models.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability in a language is the sum over all its segmentations into
pieces, computed with a forward pass; a text's is the product over its words.
Piece probabilities are learned by expectation maximisation from word counts.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_texts, read_corpus, text_slices
from .pieces import SPACE, load_pieces

UNDETERMINED = "und"
# Labelled texts a model is fitted on, about, with all their words; chosen by a hash of their text.
TRAINING_ROWS = 4_000
ROUNDS = 3
# Added to each piece's expected count, so that none is impossible.
SMOOTHING = 0.02
# Probability of a character that is no piece by itself, in every language.
UNKNOWN = 1e-7
REMEMBERED = 400_000
WORD = re.compile(r"[^\W\d_]+")
# Longer words are learned from in parts of this length; scoring takes them whole.
TRAINED_PART = 48
BLOCK_CHARS = 1_000_000  # words scored at once, times the length of the longest


def words_of(text: str | None) -> list[str]:
    """The text's runs of letters, in lower case."""
    text = (text or "").lower()
    found = WORD.findall(text)
    if text.isascii() or all(map(str.isalpha, found)):
        return found
    # The pattern also takes in number signs such as ½.
    return [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]


class PieceLattice:
    """Finds the vocabulary pieces inside many words at once."""

    def __init__(self, path: str | None = None):
        vocabulary = load_pieces(path)
        self.ids = {t: i for i, t in enumerate(vocabulary.ids)}
        self.size, self.longest = len(self.ids), vocabulary.longest

    def spans(self, words: list[str]) -> list[tuple]:
        """Arrays (word, start, piece) of the pieces found, by end position and length.

        Every character has at least the piece number ``size``, which stands
        for any unknown character.
        """
        by_size: dict[int, list[int]] = {}
        for row, word in enumerate(words):
            by_size.setdefault(len(word), []).append(row)
        found: dict[tuple[int, int], list] = {}
        for size, rows in by_size.items():
            group, rows = [words[r] for r in rows], np.array(rows)
            for start in range(size):
                for end in range(start + 1, min(start + self.longest, size) + 1):
                    missing = self.size if end == start + 1 else -1
                    pieces = np.fromiter(map(self.ids.get, [w[start:end] for w in group], repeat(missing)),
                                         np.int64, len(group))
                    known = pieces >= 0
                    if known.any():
                        found.setdefault((end, end - start), []).append((rows[known], pieces[known]))
        return [(end, length, *map(np.concatenate, zip(*parts)))
                for (end, length), parts in sorted(found.items())]


def _forward(spans: list[tuple], ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Probability mass of every prefix: array (word, position, language)."""
    mass = np.zeros((len(ends), int(ends.max()) + 1, table.shape[1]))
    mass[:, 0] = 1.0
    for end, length, rows, pieces in spans:
        mass[rows, end] += mass[rows, end - length] * table[pieces]
    return mass


def _log_probabilities(spans: list[tuple], ends: np.ndarray, table: np.ndarray, longest: int) -> np.ndarray:
    """Logarithm of the summed probability of all segmentations: array (word, language).

    The forward pass holds the masses of the last ``longest`` positions only.
    They are scaled up again and again, so words of any length keep theirs.
    """
    shape = (len(ends), table.shape[1])
    mass, scale, logs = np.zeros((longest + 1, *shape)), np.zeros(shape), np.zeros(shape)
    mass[0] = 1.0
    for end, group in groupby(spans, itemgetter(0)):
        here = mass[end % len(mass)]
        here[:] = 0.0
        for _, length, rows, pieces in group:
            here[rows] += mass[(end - length) % len(mass), rows] * table[pieces]
        done = ends == end
        logs[done] = np.log(here[done]) + scale[done]
        if end % 8 == 0:
            top = mass.max(axis=0)
            top[top == 0] = 1.0  # words that ended before
            mass /= top
            scale += np.log(top)
    return logs


def _expected_counts(spans, ends, table, weights) -> np.ndarray:
    """Expected uses of each piece, with ``weights`` (word, language) word counts."""
    mass = _forward(spans, ends, table)
    rest = np.zeros_like(mass)
    rest[np.arange(len(ends)), ends] = 1.0
    for end, length, rows, pieces in reversed(spans):
        rest[rows, end - length] += rest[rows, end] * table[pieces]
    scale = weights / mass[np.arange(len(ends)), ends]
    counts = np.zeros_like(table)
    for end, length, rows, pieces in spans:
        uses = mass[rows, end - length] * table[pieces] * rest[rows, end] * scale[rows]
        for language in range(table.shape[1]):
            counts[:, language] += np.bincount(pieces, uses[:, language], len(table))
    return counts


class LanguageModel:
    """Piece probabilities per language; small enough to send to every task."""

    def __init__(self, languages: list[str], table: np.ndarray, path: str | None):
        self.languages, self.table, self.path = languages, table, path

    @classmethod
    def fit(cls, counts: dict[str, Counter], path: str | None = None) -> "LanguageModel":
        """Learn from word counts per language."""
        languages = sorted(counts)
        lattice = PieceLattice(path)
        parts_of = {k: Counter() for k in languages}
        for k, found in counts.items():
            for word, n in found.items():
                marked = SPACE + word
                for at in range(0, len(marked), TRAINED_PART):
                    parts_of[k][marked[at:at + TRAINED_PART]] += n
        words = sorted(set().union(*parts_of.values()))
        weights = np.array([[parts_of[k][w] for k in languages] for w in words], float)
        # Vocabularies list their pieces by falling frequency.
        table = np.repeat(1.0 / np.arange(10, lattice.size + 10)[:, None], len(languages), axis=1)
        table = np.vstack([table / table.sum(axis=0), np.full((1, len(languages)), UNKNOWN)])
        parts = [slice(i, i + 20_000) for i in range(0, len(words), 20_000)]
        lattices = [(lattice.spans(words[p]), np.array([len(w) for w in words[p]]), weights[p])
                    for p in parts]
        for _ in range(ROUNDS):
            total = sum(_expected_counts(spans, ends, table, w) for spans, ends, w in lattices)
            total = total[:-1] + SMOOTHING
            table[:-1] = total / total.sum(axis=0)
        return cls(languages, table.astype(np.float64), path)

    def scorer(self):
        """A function from texts to (languages, scores); one per task."""
        lattice, rows, logs = PieceLattice(self.path), {}, [np.zeros((0, len(self.languages)))]

        def learn(words: list[str]) -> None:
            marked = [SPACE + w for w in words]
            scores = _log_probabilities(lattice.spans(marked), np.array([len(w) for w in marked]), self.table, lattice.longest)
            rows.update(zip(words, range(len(logs[0]), len(logs[0]) + len(words))))
            logs[0] = np.concatenate([logs[0], scores])

        def score(texts: list) -> dict:
            found = [words_of(t) for t in texts]
            if len(rows) > REMEMBERED:
                rows.clear()
                logs[0] = logs[0][:0]
            new = sorted(set().union(*found).difference(rows), key=len)
            while new:
                size = max(1, BLOCK_CHARS // (len(new[-1]) + 1))
                learn(new[-size:])
                del new[-size:]
            names, scores = [], []
            for words in found:
                if not words or not self.languages:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                log = logs[0][list(map(rows.__getitem__, words))].sum(axis=0)
                best = int(log.argmax())
                names.append(self.languages[best])
                scores.append(float(1.0 / np.exp(log - log[best]).sum()))
            return {"lang_pred": names, "score": scores}

        return score


def fit_language_model(docs: DataFrame, vocabulary: str | None = None,
                       max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of about ``max_rows`` rows.

    Rows without a text or a language are left out.  The rows are chosen by a
    hash of their text, so that all copies of a text count or none does, and
    every language gets an equal share of ``max_rows`` as far as it has rows.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1, 0)), vocabulary)
    share = max_rows / len(sizes)
    wanted = F.lit(False)
    for language, n in sizes.items():
        per_million = min(1_000_000, int(1_000_000 * share / n) + 1)
        wanted |= ((F.col("lang") == language)
                   & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < per_million))

    def count(batches):
        import pyarrow as pa

        for batch, texts in text_slices(batches):
            counts: dict[str, Counter] = {}
            for language, text in zip(batch.column("lang").to_pylist(), texts):
                counts.setdefault(language, Counter()).update(words_of(text))
            rows = [(k, w, n) for k, c in counts.items() for w, n in c.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.int64())], names=["lang", "word", "n"])

    words = (labelled.where(wanted).mapInArrow(count, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    learned: dict[str, Counter] = {language: Counter() for language in sizes}
    for row in words.collect():
        learned[row["lang"]][row["word"]] = row["n"]
    return LanguageModel.fit(learned, vocabulary)


def identify_language(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``lang_pred`` and ``score`` of every whole text.

    ``score`` is the language's share of the probability of all languages.  A
    text that is null or has no letter is ``und`` with score 0.  Equal
    probabilities go to the alphabetically first language.
    """
    return map_texts(docs, model.scorer, "lang_pred string, score double", keep=keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out quarter."""
    docs = read_corpus(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model, keep=("doc_id", "held_out"))
