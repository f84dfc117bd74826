"""Deduplication against brute force, on small made-up texts with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from chatlytics.llm import near_dedup
from chatlytics.llm.near_dedup import SIMILARITY, Shingler, likely_among, near_duplicates, word_rarity
from chatlytics.llm.substring_dedup import cut_repeated_passages, earlier_passages, remove_earlier_passages
from chatlytics.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, low int, run string"  # two names that the operators use inside


def corpus():
    """Made-up texts: shared passages, copies, repeats inside a text, nulls and blanks."""
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    some = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    shared = [some(n) for n in (12, 13, 14, 40, 90)]
    texts = [f"{some(rnd.randrange(40))} {rnd.choice(shared)}\n{some(rnd.randrange(30))} {rnd.choice(shared)}"
             for _ in range(60)]
    texts += [texts[3], texts[3], None, "", "   ", "one", "é" * 450, "ab" * 300, texts[5][:-3] + " end", shared[4] * 2]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in corpus()], SCHEMA)


def test_repeated_strings_match_brute_force(docs):
    raw = {i: (t or "").encode() for i, t in corpus()}
    seen = Counter(b[k:k + 200] for b in raw.values() for k in range(len(b) - 199))
    found = {r["doc_id"]: r for r in remove_repeated_strings(docs).collect()}
    assert len(found) == len(raw)
    for i, text in raw.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        assert bytes(found[i]["kept"]) == kept and found[i]["n_removed"] == sum(gone)
        assert found[i]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_earlier_passages_match_brute_force(docs):
    first, wanted = {}, {}
    for i, text in corpus():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone[k:k + 13] = [True] * 13
        wanted[i] = [w for w, g in zip(words, gone) if not g]
    found = {r["doc_id"]: r["text"].split() for r in remove_earlier_passages(docs).collect()}
    assert found == {i: [w for w in ws] for i, ws in wanted.items()}


def test_near_duplicates(spark):
    rnd = random.Random(9)
    base = [[f"t{rnd.randrange(5000)}" for _ in range(200)] for _ in range(5)]
    rows = [(10 * i, " ".join(ws)) for i, ws in enumerate(base)]
    rows += [(10 * i + 1, " ".join([*ws[:100], "new", *ws[101:]])) for i, ws in enumerate(base)]
    rows += [(900, rows[0][1]), (901, None), (902, None), (903, ""), (904, "...")]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: 0 if i == 900 else i if i > 900 else i // 10 * 10 for i, _ in rows}


def test_copies_without_words_share_a_class(spark):
    texts = ["...", "!?", "...", "🎉🎉", "🎉🎉", " ", "", "", None, None, "a word"]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["class_id"] for r in found.orderBy("doc_id").collect()] == [0, 1, 0, 3, 3, 5, 6, 7, 8, 9, 10]


def test_classes_come_without_partial_counts(spark):
    """Only the links that form a class are looked for, so none are counted."""
    docs = spark.createDataFrame([(i, f"one two three four five {'six ' * 50}") for i in range(3)], "doc_id long, text string")
    assert near_duplicates(docs).columns == ["doc_id", "class_id"]


def test_words_weigh_by_the_texts_that_have_them(spark):
    rnd = random.Random(6)
    texts = [[f"t{n}" for n in rnd.sample(range(60_000), 5)] for _ in range(20_000)]
    spread = Counter(w for ws in texts for w in ws)
    docs = spark.createDataFrame([(i, " ".join(ws)) for i, ws in enumerate(texts)], "doc_id long, text string")
    _, _, weight = Shingler(word_rarity(docs)[0]).shingles([" ".join(ws) for ws in texts])
    assert weight == pytest.approx([sum(math.log1p(len(texts) / spread[w]) for w in ws) / 5 for ws in texts], rel=1e-5)


@pytest.mark.parametrize("frequent", [near_dedup.FREQUENT_WORDS, 50])
def test_classes_of_families_match_brute_force(spark, monkeypatch, frequent):
    """Made-up edits of two texts, most of them too far from each other but close to some."""
    rnd = random.Random(3)
    rows = []
    for base in ([f"t{rnd.randrange(900)}" for _ in range(150)] for _ in range(2)):
        for _ in range(70):
            edits = dict.fromkeys(rnd.sample(range(150), rnd.randrange(7)))
            rows.append((len(rows), " ".join(f"n{rnd.randrange(40)}" if i in edits else w for i, w in enumerate(base))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    owner, value, weight = Shingler(word_rarity(docs)[0]).shingles([t for _, t in rows])
    bags = [dict(zip(value[owner == i], weight[owner == i])) for i, _ in rows]
    classes = [i for i, _ in rows]
    for a, one in enumerate(bags):
        for b, other in enumerate(bags[:a]):
            shared = sum(min(one[s], other[s]) for s in one.keys() & other.keys())
            if shared >= SIMILARITY * (sum(one.values()) + sum(other.values()) - shared):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    assert 2 < len(set(classes)) < 100
    monkeypatch.setattr(near_dedup, "FREQUENT_WORDS", frequent)
    assert [r["class_id"] for r in near_duplicates(docs).orderBy("doc_id").collect()] == classes


def test_classes_are_merged_only_after_new_links(spark, monkeypatch):
    """Made-up texts of one bucket: two near copies, and others that are too far from all."""
    rnd = random.Random(8)
    base = [f"t{rnd.randrange(5000)}" for _ in range(300)]
    edited = lambda places: " ".join(f"n{rnd.randrange(10**6)}" if i in places else w for i, w in enumerate(base))
    texts = [edited([]), edited([150])] + [edited(range(k, 300, 50)) for k in (5, 15, 25, 35, 45)]
    merged = []
    monkeypatch.setattr(near_dedup, "connected_components",
                        lambda links, merge=near_dedup.connected_components: merged.append(links.count()) or merge(links))
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["class_id"] for r in found.orderBy("doc_id").collect()] == [0, 0, 2, 3, 4, 5, 6]
    assert merged == [1]


def test_few_texts_are_shuffled_to_find_those_needed(spark):
    rows, ids = spark.range(-50_000, 50_000), spark.range(-50_000, 50_000, 100)
    found = {r["id"] for r in likely_among(rows, ids).collect()}
    assert found >= {r["id"] for r in ids.collect()} and len(found) < 1_100


@pytest.mark.parametrize("operator", [remove_repeated_strings, remove_earlier_passages, near_duplicates, earlier_passages])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cutting_keeps_other_columns(spark):
    rows = [(1, "a b c", "en", 5), (2, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    assert sorted(map(tuple, cut_repeated_passages(spark, docs, "").collect())) == rows[:1] + rows[1:]
