"""Influence and communities of the forward network against direct calculations."""

import os
import random
import tempfile

import numpy as np
import pytest

from chatlytics.operators import network as N
from chatlytics.operators.graph import connected_components, influence
from chatlytics.plans import network


def exact_influence(edges):
    """Solve the visit shares of a reader as a system of equations."""
    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    at = {n: i for i, n in enumerate(nodes)}
    moves = np.zeros((len(nodes), len(nodes)))
    for a, b, n in edges:
        moves[at[b], at[a]] += n
    total = moves.sum(axis=0)
    moves = np.where(total > 0, .85 * moves / np.where(total > 0, total, 1), .85 / len(nodes)) + .15 / len(nodes)
    equations = np.vstack([moves - np.eye(len(nodes)), np.ones(len(nodes))])
    return dict(zip(nodes, np.linalg.lstsq(equations, np.r_[np.zeros(len(nodes)), 1], rcond=None)[0]))


def communities(edges):
    both = {}
    for a, b, n in edges:
        for pair in ((a, b), (b, a)):
            both[pair] = both.get(pair, 0) + n
    label = {a: a for a, _ in both}
    links = [(a, max((n, -b) for (x, b), n in both.items() if x == a)) for a in label]
    for _ in label:
        for a, (_, b) in links:
            label[a] = label[-b] = min(label[a], label[-b])
    return label


def graphs():
    rnd = random.Random(5)
    yield [(i, i + 1, 1) for i in range(1, 40)]  # a chain
    yield [(i, i % 30 + 1, 2) for i in range(1, 31)]  # a cycle
    yield [(i, 1, 1) for i in range(2, 60)] + [(1, 2, 5)]  # a hub that forwards once
    yield [(a, b, rnd.randrange(1, 9)) for a in range(80) for b in rnd.sample(range(80), rnd.randrange(4)) if a != b]


@pytest.mark.parametrize("edges", list(graphs()), ids=["chain", "cycle", "hub", "random"])
def test_profiles_match_direct_calculation(spark, edges):
    table = spark.createDataFrame(edges, "channel_id bigint, from_channel_id bigint, n bigint")
    catalog = spark.createDataFrame([(1, "One")], "channel_id bigint, title string")
    found = {r.channel_id: r for r in N.channel_profiles(table, catalog).collect()}
    wanted = exact_influence(edges)
    assert {i: r.influence for i, r in found.items()} == pytest.approx(wanted, rel=1e-3)
    assert sum(r.influence for r in found.values()) == pytest.approx(1)
    assert {i: r.community for i, r in found.items()} == communities(edges)
    assert all(r.sources == sum(a == i for a, _, _ in edges) and r.audience == sum(b == i for _, b, _ in edges)
               for i, r in found.items())
    assert found[1].title == "One" and found[2].title is None


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (901, 900), (950, 950)], "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {
        **dict.fromkeys(range(301), 0), 900: 900, 901: 900, 950: 950}


def test_empty_network(spark):
    edges = spark.createDataFrame([], "source long, target long, weight long")
    assert influence(edges).count() == 0


def test_network_job_writes_both_tables(spark, sf001):
    out = tempfile.mkdtemp() + "/network"
    found = network.forward_network_job(spark, sf001, out)
    edges = [tuple(r) for r in spark.read.parquet(f"{out}/edges").collect()]
    counts = network.forward_counts(spark, sf001).where("channel_id <> from_channel_id").drop("rank")
    assert sorted(edges) == sorted(map(tuple, counts.collect()))
    assert sorted(os.listdir(out)) == ["channels", "edges"]
    rows = found.collect()
    assert {r.channel_id: r.influence for r in rows} == pytest.approx(exact_influence(edges), rel=1e-3)
    assert {r.channel_id: r.community for r in rows} == communities(edges)
