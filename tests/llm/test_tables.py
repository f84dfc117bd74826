"""URL filters and nearest vectors on small tables with odd rows."""

import datetime as dt
import math

import numpy as np

from chatlytics.llm.nearest import nearest_vectors
from chatlytics.llm.url_filters import filter_urls


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda n: dt.datetime(2022, 1, n)
    changes = [("bad.org", day(5), "block"), ("bad.org", day(10), "remove"), ("ok.bad.org", day(1), "allow"),
               ("Site.net/Ads/", day(1), "block"), ("[2001:DB8::1]", day(1), "block"), (None, day(1), "block"), ("x.com", None, "block")]
    captures = [(1, "http://bad.org/a", day(4)), (2, "http://bad.org/a", day(5)), (3, "https://WWW.Bad.org.", day(9)),
                (4, "http://bad.org/a", day(10)), (5, "http://ok.bad.org/", day(6)), (6, "http://site.net/Ads/1?x=2", day(2)), (11, "http://site.net/ads/1", day(2)), (12, "http://[2001:db8::1]:80/a", day(2)),
                (7, "http://site.net/adsense", day(2)), (8, None, day(6)), (9, "no url", day(6)),
                (10, "http://bad.org/a", None), (2, "http://bad.org/a", day(5))]
    found = filter_urls(spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp"),
                        spark.createDataFrame(changes, "pattern string, changed_at timestamp, action string")).collect()
    assert sorted(r["capture_id"] for r in found) == sorted(c[0] for c in captures)
    assert {r["capture_id"] for r in found if r["blocked"]} == {2, 3, 6, 12}


def test_nearest_vectors_match_brute_force(spark):
    rnd = np.random.default_rng(1)
    vectors = rnd.normal(size=(600, 8)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 8), (902, [math.nan] * 8), (903, [None] + [1.0] * 7), (905, rows[5][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    usable = {i: np.array(v, float) for i, v in rows if i < 900 or i == 905}
    hits = total = 0
    for q in (i for i in usable if i % 20 == 0):
        scores = {i: float(v @ usable[q]) for i, v in usable.items() if i != q}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:20]
        hits += len(set(best) & set(found[q].values()))
        total += 20
        assert sorted(found[q]) == list(range(1, 21))
    assert set(found) == {i for i in usable if i % 20 == 0} and hits / total > 0.95


def test_equally_near_vectors_go_by_id(spark):
    """60 vectors differ only in a component that the query lacks."""
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [1.0, math.sin(i), math.cos(i)]) for i in range(1, 61)]
    rows += [(i, [0.5, math.sin(i), math.cos(i)]) for i in range(61, 90)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(1, 21))
