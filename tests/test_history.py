import datetime as dt

from chatlytics.operators import history, registry
from tests.test_network import T0


def test_union_batches(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, message string")
    b = spark.createDataFrame([("act", 3)], "action string, id bigint")
    u = history.union_batches(a, b)
    assert u.columns == ["id", "message", "action"] and u.count() == 3


def test_log_visits_numbers_runs(spark):
    visited = spark.createDataFrame([(7, 0), (8, 1)], "channel_id bigint, distance int")
    log = spark.createDataFrame([(0, 1, T0), (3, 2, T0), (3, 2, T0)],
                                "run_id int, channel_id bigint, visited_at timestamp")
    run = "2023-01-01 00:00:00"
    rows = sorted(tuple(r) for r in registry.log_visits(log, visited, run).collect())
    stamp = dt.datetime(2023, 1, 1)
    assert [(r[0], r[1]) for r in rows] == [(4, 7), (4, 8)]
    assert all(r[2].replace(tzinfo=None) == stamp for r in rows)
    empty = log.limit(0)
    assert {r.run_id for r in registry.log_visits(empty, visited, run).collect()} == {0}
