"""Alias rules against rule-by-rule matching."""

import random

from chatlytics.functions.aliases import canonical_names


def test_names_match_rule_by_rule(spark):
    rnd = random.Random(11)
    some = lambda n: "".join(rnd.choice("abAB é️") for _ in range(n))
    authors = [some(rnd.randrange(9)) for _ in range(300)] + ["", "漢字かな", "a" * 5000 + "b"]
    rules = [(n, rnd.choice(["contains_all", "contains_all", "equals_any"]), [some(rnd.randrange(1, 6)) for _ in range(rnd.randrange(1, 4))], f"name {n}")
             for n in range(120)]
    rules += [(500, "contains_all", ["字か"], "kana"), (501, "equals_any", [], "never"), (502, "contains_all", ["a", None], "never"),
              (503, "equals_any", ["", None], "blank"), (900, "contains_all", ["b", ""], "has b")]
    rnd.shuffle(rules)

    def name(author):
        for _, kind, patterns, canonical in sorted(rules):
            held = [p is not None and (p in author if kind == "contains_all" else p == author) for p in patterns]
            if all(held) if kind == "contains_all" else any(held):
                return canonical
        return author

    found = canonical_names(spark.createDataFrame([(a,) for a in authors * 2] + [(None,)], "author string"),
                            spark.createDataFrame(rules, "priority int, kind string, patterns array<string>, canonical string"))
    assert {r.author: r.canonical for r in found.collect()} == {a: name(a) for a in authors}
    assert found.count() == len(set(authors))


def test_rule_without_patterns_matches_all(spark):
    rules = spark.createDataFrame([(1, "contains_all", [], "everyone")], "priority int, kind string, patterns array<string>, canonical string")
    assert canonical_names(spark.createDataFrame([("x",)], "author string"), rules).first()["canonical"] == "everyone"
