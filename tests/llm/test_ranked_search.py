"""Ranked search against brute force, on small made-up texts with odd rows."""

import math
import random
import re
from collections import Counter

import pytest

from chatlytics.llm import ranked_search
from chatlytics.llm.ranked_search import count_terms, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k=10):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    spread = Counter(t for _, b in bags for t in b)
    found = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * bag.total() * n_docs // total if total else 10
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if bag[t])
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


def corpus():
    rnd = random.Random(7)
    words = ["The", "the", "Élan", "élan", "漢字", "a1", "x_y", "don't", *(f"w{i}" for i in range(60))]
    some = lambda n: rnd.choice([" ", ", ", "\n"]).join(rnd.choice(words) for _ in range(n))
    docs = [some(rnd.randrange(1, 60)) for _ in range(150)]
    docs += [docs[0]] * 15 + [docs[1] + " unknown"] * 13 + [None, "", "...", "🎉🎉", docs[2][::-1]]
    items = [some(rnd.randrange(1, 12)) for _ in range(12)] + [docs[0], docs[1], None, "", "nowhere", "the"]
    return list(enumerate(docs)), list(enumerate(items))


@pytest.mark.parametrize("pairs,cells", [(ranked_search.PAIRS, ranked_search.CELLS), (40, 400)])
def test_matches_brute_force(spark, monkeypatch, pairs, cells):
    """The second case takes items in several blocks and classes in several parts."""
    monkeypatch.setattr(ranked_search, "PAIRS", pairs)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    docs, items = corpus()
    found = rank_documents(spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, m int, bag string"),
                           spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, term string"))
    assert sorted(map(tuple, found.collect())) == expected(docs, items)


@pytest.mark.parametrize("part", [1, 5, 1 << 20])
def test_long_texts_are_split_between_terms(monkeypatch, part):
    monkeypatch.setattr(ranked_search, "PART", part)
    for _, text in corpus()[0]:
        assert count_terms(text) == Counter(t.encode() for t in terms(text))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "c"), (4, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "c"), (None, "a")], "item_id long, text string")
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in rank_documents(docs, items).orderBy("rank").collect()]
    assert found == [(1, 1, 3), (1, 2, 2), (1, 3, 2)]
