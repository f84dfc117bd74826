"""Flag toxic texts with a chain of linear classifiers.

The categories are predicted in order.  Each category's linear model sees the
marks found in a text and the probabilities of all earlier categories.  In
training those probabilities come from models that did not see the row
(out of fold), so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import map_texts, numbered, read_corpus, text_slices
from .repeats import written

# Labelled texts the models are fitted on, about; chosen by a hash of their text.
TRAINING_ROWS = 24_000
FOLDS = 4
# Marks that a model of one category may have by default, and the log-likelihood
# ratio each needs at least.
MARKS = 2_000
LEAST_EVIDENCE = 20.0
THRESHOLD = 0.5
STEPS = 300
PENALTY = 0.3
REMEMBERED = 200_000
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
STEMS = range(3, 8)


def token_marks(token: str) -> list[str]:
    """The token itself and its beginnings of three to seven letters, as word stems."""
    return [token] + [f"{token[:n]}*" for n in STEMS if n < len(token) and token[0].isalpha()]


def _tokens(text: str | None) -> set[str]:
    return set(TOKEN.findall((text or "").lower()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


class Linear:
    """Logistic regression on the marks of each row and a few dense columns."""

    def __init__(self, width: int, dense: int):
        self.marks, self.dense, self.bias = np.zeros(width), np.zeros(dense), 0.0

    def margin(self, rows: np.ndarray, columns: np.ndarray, dense: np.ndarray) -> np.ndarray:
        return (np.bincount(rows, self.marks[columns], len(dense)) + dense @ self.dense + self.bias)

    def fit(self, rows, columns, dense, target) -> "Linear":
        """Minimise the penalised log loss with accelerated gradient steps."""
        n = max(1, len(target))
        present = np.bincount(rows, minlength=n)
        step = 4.0 / (1.0 + dense.shape[1] + np.sqrt(present.max(initial=0) * max(1, np.bincount(columns, minlength=1).max()) / n))
        state = np.zeros(len(self.marks) + len(self.dense) + 1)
        ahead = state.copy()
        for k in range(STEPS):
            self._load(ahead)
            error = _sigmoid(self.margin(rows, columns, dense)) - target
            slope = np.concatenate([np.bincount(columns, error[rows], len(self.marks)), error @ dense, [error.sum()]])
            slope[:-1] += PENALTY * ahead[:-1]
            after = ahead - step * slope / n
            ahead = after + k / (k + 3) * (after - state)
            state = after
        self._load(state)
        return self

    def _load(self, state: np.ndarray) -> None:
        width = len(self.marks)
        self.marks, self.dense, self.bias = state[:width], state[width:-1], float(state[-1])


class ToxicityChain:
    """Fitted models, one for each category in chain order."""

    def __init__(self, categories: list[str], marks: dict[str, int], models: list[Linear]):
        self.categories, self.marks, self.models = categories, marks, models

    @classmethod
    def fit(cls, categories: list[str], marks: list[str], found: list[list[int]],
            targets: np.ndarray, folds: np.ndarray) -> "ToxicityChain":
        """``found``: mark numbers by row; ``targets``: (row, category) of 0 and 1, nan if unknown."""
        lengths = np.array([len(f) for f in found], int)
        rows = np.repeat(np.arange(len(found)), lengths)
        columns = np.array([c for f in found for c in f], int)
        earlier, models = np.zeros((len(found), 0)), []

        def train(use: np.ndarray, category: int) -> Linear:
            use = use & ~np.isnan(targets[:, category])
            at = np.cumsum(use) - 1
            kept = use[rows]
            return Linear(len(marks), earlier.shape[1]).fit(
                at[rows[kept]], columns[kept], earlier[use], targets[use, category])

        for category in range(len(categories)):
            unseen = np.zeros(len(found))
            for fold in range(FOLDS):
                out = folds == fold
                unseen[out] = _sigmoid(train(~out, category).margin(rows, columns, earlier))[out]
            models.append(train(np.ones(len(found), bool), category))
            earlier = np.column_stack([earlier, unseen])
        return cls(categories, {m: i for i, m in enumerate(marks)}, models)

    def scorer(self):
        """A function from texts to the probability of each category; one per task."""
        known: dict[str, tuple] = {}

        def score(texts: list) -> dict:
            if len(known) > REMEMBERED:
                known.clear()
            rows, columns = [], []
            for row, text in enumerate(texts):
                tokens = _tokens(text)
                for token in tokens.difference(known):
                    known[token] = tuple(self.marks[m] for m in token_marks(token) if m in self.marks)
                marks = set().union(*filter(None, map(known.__getitem__, tokens)))
                rows += [row] * len(marks)
                columns += marks
            rows, columns = np.array(rows, int), np.array(columns, int)
            earlier = np.zeros((len(texts), 0))
            for model in self.models:
                earlier = np.column_stack([earlier, _sigmoid(model.margin(rows, columns, earlier))])
            return {f"p_{c}": earlier[:, i] for i, c in enumerate(self.categories)}

        return score


def fit_toxicity_chain(labelled: DataFrame, categories: list[str],
                       max_rows: int = TRAINING_ROWS, max_marks: int = MARKS) -> ToxicityChain:
    """Fit a chain on ``text`` and one 0/1 column per category, in chain order.

    About ``max_rows`` distinct texts are used, chosen by a hash of the text, and
    of each category's marks the ``max_marks`` with the strongest evidence.
    Rows without a text are left out; a null label only leaves its row out of
    that category.  Of copies of one text the highest labels count.

    ``labelled`` may have the texts' hashes as ``key``.  If it comes from a join, add
    them before: then only the hashes and the chosen texts are shuffled.
    """
    if "key" not in labelled.columns:
        labelled = labelled.withColumn("key", F.xxhash64("text"))
    labelled = labelled.where("text IS NOT NULL")
    rows = labelled.groupBy("key").agg(
        F.first("text").alias("text"), *(F.max(F.col(c).cast("int")).alias(c) for c in categories))
    total = labelled.select("key").distinct().count()
    per_million = min(1_000_000, int(1_000_000 * max_rows / max(1, total)) + 1)
    rows = written(rows.where(F.pmod("key", F.lit(1_000_000)) < per_million), "training-texts")

    def count(batches):
        for batch, texts in text_slices(batches):
            labels = [batch.column(c).to_pylist() for c in categories]
            totals: dict[str, list[int]] = {}
            for row, text in enumerate(texts):
                add = [1] + [int(column[row] or 0) for column in labels]
                for mark in {m for t in _tokens(text) for m in token_marks(t)}:
                    old = totals.get(mark)
                    totals[mark] = add if old is None else [a + b for a, b in zip(old, add)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.string()),
                 *(pa.array([v[i] for v in totals.values()], pa.int64()) for i in range(len(categories) + 1))],
                names=["mark", "n", *(f"n{i}" for i in range(len(categories)))])

    fields = ", ".join(f"n{i} long" for i in range(len(categories)))
    marks = written(rows.select("text", *categories).mapInArrow(count, f"mark string, n long, {fields}")
                    .groupBy("mark").agg(*(F.sum(c).alias(c) for c in ["n", *(f"n{i}" for i in range(len(categories)))])),
                    "marks")
    sizes = rows.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    chosen: set[str] = set()
    for i, category in enumerate(categories):
        share = (sizes[category] or 0) / max(1, sizes["n"])
        if not 0 < share < 1:
            continue
        hits, misses = F.col(f"n{i}"), F.col("n") - F.col(f"n{i}")
        term = lambda seen, rate: F.when(seen > 0, seen * F.log(seen / (F.col("n") * rate))).otherwise(0.0)
        evidence = 2 * (term(hits, share) + term(misses, 1 - share))
        best = (marks.where((hits > F.col("n") * share) & (evidence >= LEAST_EVIDENCE))
                .orderBy(F.desc(evidence), "mark").limit(max_marks))
        chosen |= {r["mark"] for r in best.select("mark").collect()}
    names = sorted(chosen)
    number = {m: i for i, m in enumerate(names)}

    def find():
        return lambda texts: {"marks": [sorted({number[m] for t in _tokens(text) for m in token_marks(t)
                                                if m in number}) for text in texts]}

    sample = map_texts(rows, find, "marks array<int>", keep=("key", *categories)).orderBy("key").toPandas()
    targets = sample[categories].to_numpy(float, na_value=np.nan)
    return ToxicityChain.fit(categories, names, [list(m) for m in sample["marks"]], targets,
                             sample["key"].to_numpy() % FOLDS)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``p_<category>`` of every whole text.

    Null and empty texts have no marks and get the low probabilities of plain
    texts.  Rows are judged one by one, so repeated rows get equal results.
    """
    return map_texts(docs, chain.scorer, ", ".join(f"p_{c} double" for c in chain.categories), keep=keep)


def corpus_chain(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """The chain for the corpus: first whether a text is junk, then whether it is toxic."""
    labelled = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).join(
        labels.select("doc_id", (F.col("quality") == 0).cast("int").alias("junk"), "toxic"), "doc_id")
    return fit_toxicity_chain(labelled, ["junk", "toxic"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Category probabilities of every document and the verdict ``toxic``."""
    docs = read_corpus(spark, folder, "documents")
    chain = corpus_chain(docs, read_corpus(spark, folder, "labels"))
    return score_toxicity(docs, chain).withColumn("toxic", F.col("p_toxic") >= THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not toxic, with all their columns, whatever these are called.

    Null and empty texts stay.  Repeated rows stay or go together.
    """
    chain, plain = corpus_chain(docs, read_corpus(spark, folder, "labels")), numbered(docs)
    return (score_toxicity(plain, chain, keep=tuple(plain.columns))
            .where(F.col("p_toxic") < THRESHOLD).select(*plain.columns).toDF(*docs.columns))
