"""Shared lines against brute force, on small made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from chatlytics.llm.line_dedup import LineRuns, drop_frequent_lines, hashed_lines

SCHEMA = "doc_id long, text string, line string, gone int"  # two names that the operator uses inside


def key(line: str) -> str:
    return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def corpus() -> list:
    rnd = random.Random(2)
    menu = ["Home", " home\t", "HOME", "Élan Vital", "élan vital", "\x0bÉlan VITAL\r", "a ", "漢字", "x", "", "  "]
    texts = ["\n".join(rnd.choice(menu) if rnd.random() < .3 else f"own {rnd.randrange(400)}"
                       for _ in range(rnd.randrange(1, 9))) for _ in range(120)]
    texts += [None, "", "\n", "Home", "Home\nHome\n", "end\nHome", "\n\nHome\n\n", "x\n" * 3000 + "y"]
    return list(enumerate(texts))


def expected(rows, least_documents, least_chars):
    owners = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            owners[key(line)].add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(owners[key(x)]) < least_documents]
        yield i, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("least_documents,least_chars,batches", [(10, 1, 4), (3, 2, 1), (10, 0, 7)])
def test_matches_brute_force(spark, least_documents, least_chars, batches):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = sorted(map(tuple, drop_frequent_lines(docs, least_documents, least_chars, batches).collect()))
    assert found == list(expected(rows, least_documents, least_chars))


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "a\nb")] * 3 + [(2, "a"), (None, "a\nb"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(map(tuple, drop_frequent_lines(docs, least_documents=2).collect()))
    assert found == {(1, "b", 2, 1): 3, (2, "", 1, 1): 1, (None, "a\nb", 2, 0): 1, (None, "", 1, 0): 1}


def test_empty_table(spark):
    assert drop_frequent_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_go_on_from_earlier_jobs(spark):
    batch = lambda ids: hashed_lines(spark.createDataFrame([(i, f"same\nown {i}") for i in ids], "doc_id long, text string"))
    runs = LineRuns(spark, 4)
    runs.add(batch(range(3)))
    assert runs.frequent().count() == 0
    later = LineRuns(spark, 4, runs.levels)
    later.add(batch(range(3, 5)))
    assert later.frequent().count() == 1
    later.add(batch(range(5, 7)))  # known as frequent by now, so it isn't counted again
    assert later.frequent().count() == 1 and later.counts().where("n >= 4").count() == 1
    assert [len(level) for level in later.levels] == [1, 1]
