"""Tokens, pieces, languages, toxicity and benchmark items on made-up texts with odd rows."""

import itertools
import math
import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatlytics.llm import toxicity
from chatlytics.llm.decontamination import find_benchmark_items
from chatlytics.llm.language_id import PieceLattice, _log_probabilities, fit_language_model, identify_language
from chatlytics.llm.sentencepiece_codec import PieceCodec, decode_texts, encode_texts
from chatlytics.llm.token_counts import VOCABULARY, TokenCounter, count_tokens
from chatlytics.llm.toxicity import fit_toxicity_chain, score_toxicity

ODD = ["", " ", "aaaaaaa aaaa", "ΑΣ ΟΔΟΣ", "İstanbul", "<|endoftext|> hi<|startoftext|>x", "áb", "don't we'LL",
       "x y\x85z﻿q", "٣٤ ½ 漢字かな", "👩‍👩‍👧 ok", "ab" * 2000, "\x00\x01", "a  b ▁ c", "\n\ttab ", "\ua7cb\ua7dc Ꟛ", "\U0010fffe▁ \U0010fffe"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")


def test_token_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    wanted = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(ODD, add_special_tokens=False)]
    assert TokenCounter(path).count(ODD).tolist() == wanted
    found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(table(spark, [*ODD, None])).collect()}
    assert [found[i] for i in range(len(ODD) + 1)] == [*wanted, 0]


def test_pieces_round_trip(spark):
    decoded = decode_texts(encode_texts(table(spark, [*ODD, None]))).collect()
    assert {r["doc_id"]: r["decoded"] for r in decoded} == dict(enumerate([*ODD, ""]))


@pytest.mark.parametrize("word", ["▁thing", "▁nation", "▁éa漢"])
def test_pieces_have_the_best_score(word):
    codec = PieceCodec()
    scores = codec.vocabulary.scores

    def total(cuts):
        parts = [word[a:b] for a, b in itertools.pairwise([0, *cuts, len(word)])]
        return sum(scores.get(p, codec.unknown if len(p) == 1 else float("-inf")) for p in parts)

    best = max(total(cuts) for n in range(len(word)) for cuts in itertools.combinations(range(1, len(word)), n))
    back, at, found = codec._best_paths(word), len(word), 0.0
    while at:
        start, piece = back[at]
        found += codec.unknown if piece is None else scores[word[start:at]]
        at = start
    assert found == best


def test_long_stretches_are_committed_early():
    codec, text = PieceCodec(), "▁" + "interestingly" * 100
    parts = list(codec.segments(text))
    assert len(parts) > 3
    assert codec.decode([i for p in parts for i in p]) == text[1:]


def test_word_probability_sums_all_segmentations():
    """Also for words much longer than any piece, whose probability no double can hold."""
    lattice = PieceLattice()
    table = np.random.default_rng(2).random((lattice.size + 1, 2)) * 1e-3
    words = ["▁the", "▁nations", "▁漢字é", "▁" + "inter" * 7, "▁" + "nation" * 200]
    found = _log_probabilities(lattice.spans(words), np.array([len(w) for w in words]), table, lattice.longest)
    assert np.isfinite(found).all() and found[-1].max() < -1000
    for word, logs in zip(words[:-1], found):
        for language in range(2):
            mass = [Fraction(1)]
            for end in range(1, len(word) + 1):
                pieces = [(start, lattice.ids.get(word[start:end], lattice.size if end == start + 1 else None))
                          for start in range(max(0, end - lattice.longest), end)]
                mass.append(sum(mass[start] * Fraction(table[p, language]) for start, p in pieces if p is not None))
            assert logs[language] == pytest.approx(math.log(mass[-1].numerator) - math.log(mass[-1].denominator))


def test_languages_of_unseen_texts(spark):
    rnd = random.Random(1)
    words = {"aa": ["kato", "mira", "lopu", "tesik"], "bb": ["schwert", "brecht", "strumpf", "knacht"]}
    rows = [(i, " ".join(rnd.choices(words[k], k=20)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame([*rows, (97, "½ ² 12", "aa"), (98, None, "aa"), (99, "12 !", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_language(docs, fit_language_model(docs.where("doc_id < 20"))).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in rows)
    assert found[97]["lang_pred"] == found[98]["lang_pred"] == found[99]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_toxicity_of_unseen_texts(spark):
    rnd = random.Random(2)
    # Made-up words stand for insults and junk.
    plain = lambda: " ".join(f"v{chr(97 + rnd.randrange(26))}{chr(97 + rnd.randrange(26))}" for _ in range(30))
    rows = [(i, plain() + (" grumblax" if i % 4 == 0 else "") + (" ###" if i % 5 == 0 else ""),
             int(i % 5 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, None, 0, None)], "doc_id long, text string, junk int, toxic int")
    chain = fit_toxicity_chain(docs.where("doc_id < 200 OR doc_id = 999"), ["junk", "toxic"])
    found = {r["doc_id"]: r for r in score_toxicity(docs, chain).collect()}
    assert all((found[i]["p_toxic"] > 0.5) == bool(t) and (found[i]["p_junk"] > 0.5) == bool(j) for i, _, j, t in rows)
    assert found[999]["p_toxic"] < 0.5


def test_benchmark_items_with_edits(spark):
    rnd = random.Random(3)
    word = lambda: f"q{rnd.randrange(3000)}"
    items = [[word() for _ in range(n)] for n in (5, 12, 30, 60) for _ in range(20)]
    docs, wanted = [], set()
    for i, item in enumerate(items):
        changed = list(item)
        for place in rnd.sample(range(len(item)), int(len(item) * 0.2)):
            changed[place] = rnd.choice(["", "other", f"{item[place]} more"])
        docs.append((i, " ".join([*(word() for _ in range(50)), *changed, *(word() for _ in range(50))]).upper()))
        wanted.add((i, i))
    docs += [(1000, None), (1001, ""), (1002, " ".join(word() for _ in range(500)))]
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)] + [(500, None), (501, "two words")]
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(benchmark, "item_id long, text string")).collect()}
    assert found <= wanted and len(found) >= 0.9 * len(wanted)


@pytest.mark.parametrize("length", [200, 400])
def test_long_benchmark_items_with_edits(spark, length):
    """A fifth of each item's words, which are made up, is replaced."""
    rnd = random.Random(length)
    items = [[f"q{rnd.randrange(3000)}" for _ in range(length)] for _ in range(100)]
    docs = []
    for i, item in enumerate(items):
        changed = dict.fromkeys(rnd.sample(range(length), length // 5), "other")
        docs.append((i, " ".join(["before", *(changed.get(k, w) for k, w in enumerate(item)), "after"])))
    found = {(r["doc_id"], r["item_id"], r["n_edits"]) for r in find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")).collect()}
    assert found <= {(i, i, length // 5) for i in range(100)} and len(found) >= 96


def test_short_and_unspaced_benchmark_items(spark):
    docs = ["Well, two words. And two words again", "two other words", "他说今天的天气非常好我们去公园散步吧。", "words", "ไปโรงเรียนทุกวัน"]
    items = ["Two words!", "今天的天气真的好我们去公园", "words", "天气好", "...", "โรงเรียน"]
    found = {(r["doc_id"], r["item_id"], r["n_edits"]) for r in find_benchmark_items(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert found == {(0, 0, 0), (2, 1, 2), (0, 2, 0), (1, 2, 0), (3, 2, 0), (4, 5, 0)}


def test_labels_meet_hashes_of_texts_not_texts(spark, monkeypatch):
    """Sizing the sample must not shuffle every text."""
    joined = []
    monkeypatch.setattr(toxicity, "fit_toxicity_chain", lambda labelled, categories: joined.append(labelled))
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    toxicity.corpus_chain(docs, spark.createDataFrame([(1, 0, True)], "doc_id long, quality int, toxic boolean"))
    keys = joined[0].where("text IS NOT NULL").select("key").distinct()
    plan = keys._jdf.queryExecution().optimizedPlan().toString()
    below_join = plan[plan.index("Join"):]
    assert re.search(r"Project \[doc_id#\d+L?, xxhash64\(text#\d+, 42\) AS key#\d+L?\]", below_join)
