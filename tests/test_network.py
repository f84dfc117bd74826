import datetime as dt

from pyspark.sql import Row

from chatlytics.operators import history, network

T0 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def header(channel=None, user=None, name=None, post=None):
    return Row(date=T0, from_id=Row(channel_id=channel, user_id=user) if (channel or user) else None,
               from_name=name, channel_post=post, post_author=None)


def graph(spark):
    edges = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 3), (2, 4), (3, 1), (3, 5), (4, 6), (5, 7)],
                                  "channel_id bigint, from_channel_id bigint")
    catalog = spark.createDataFrame(
        [(i, f"c{i}", f"T/{i}", "private" if i == 4 else "ok", None) for i in range(1, 7)],
        "channel_id bigint, username string, title string, status string, error string")
    return edges, catalog


def test_discover_channels(spark):
    edges, catalog = graph(spark)
    denied = spark.createDataFrame([], "channel_id bigint")
    got = {r.channel_id: r.distance for r in
           network.discover_channels(edges, catalog, denied, seeds=(1,)).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 5: 2}
    capped = {r.channel_id for r in
              network.discover_channels(edges, catalog, denied, seeds=(1,), max_distance=1).collect()}
    assert capped == {1, 2, 3}
    seeds_only = [(r.channel_id, r.distance) for r in network.discover_channels(
        edges, catalog, denied, seeds=(1, 999), max_distance=0).collect()]
    assert seeds_only == [(1, 0)]
    denied3 = spark.createDataFrame([(3,)], "channel_id bigint")
    assert {r.channel_id for r in network.discover_channels(edges, catalog, denied3, (1,)).collect()} == {1, 2}
    reach = [(r.distance, r.n, r.cumulative) for r in
             network.reach_by_distance(network.discover_channels(edges, catalog, denied, (1,)))
             .orderBy("distance").collect()]
    assert reach == [(0, 1, 1), (1, 2, 3), (2, 1, 4)]


def test_resolve_channels(spark):
    _, catalog = graph(spark)
    ids = spark.createDataFrame([(1, 4), (1, 5), (1, 7)], "channel_id bigint, from_channel_id bigint")
    got = {r.channel_id: (r.status, r.error) for r in network.resolve_channels(ids, catalog).collect()}
    assert got == {4: ("private", None), 5: ("ok", None), 7: ("failed", "not found")}


def test_read_deny_list(spark):
    # Raw lines as the deny-list file holds them (made up for the test).
    lines = spark.createDataFrame([(" 123.0 ",), ("",), ("   ",), ("123",), ("\t456\n",), ("789",)], "line string")
    assert sorted(r.channel_id for r in network.read_deny_list(lines).collect()) == [123, 456, 789]


def test_approx_audience_close(spark):
    rows = [(c, 1000 + (c % 7)) for c in range(5000)] + [(c, 1) for c in range(300)]
    fwd = spark.createDataFrame(rows, "channel_id bigint, from_channel_id bigint")
    exact = {}
    for c, o in rows:
        exact.setdefault(o, set()).add(c)
    for r in network.approx_source_audience(fwd).collect():
        e = len(exact[r.from_channel_id])
        assert abs(r.audience_est - e) <= 0.05 * e


def test_top_forwarded_sources(spark):
    fwd = spark.createDataFrame([(1, 9), (2, 9), (2, 9), (9, 9), (1, 8), (3, 8)],
                                "channel_id bigint, from_channel_id bigint")
    _, catalog = graph(spark)
    got = [(r.rank, r.from_channel_id, r.audience, r.forwards)
           for r in network.top_forwarded_sources(fwd, catalog, 5).orderBy("rank").collect()]
    assert got == [(1, 9, 2, 4), (2, 8, 2, 2)]
