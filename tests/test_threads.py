import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from chatlytics.operators import activity, authors, threads

MSG_SCHEMA = ("chat_id bigint, id bigint, type string, date timestamp_ntz, sender string, "
              "forwarded_from string, reply_to_message_id bigint, text string, "
              "text_parts array<struct<type:string,text:string>>")


def ts(s):
    return dt.datetime.fromisoformat(s)


def small_group(spark):
    """The twelve-message discussion of a channel named Main (made up for the test)."""
    rows = [
        (1, "2021-12-31T23:59:59", "Main", "Main", None, "old"),
        (2, "2022-01-01T00:00:00", "u1", None, 1, "late"),
        (3, "2022-01-01T10:05:00", "Main", "Main", None, "hello"),
        (4, "2022-01-01T10:05:30", "u1", None, 3, "a"),
        (5, "2022-01-02T10:05:00", "u2", None, 4, "b"),
        (6, "2022-01-02T11:00:00", "Main", "Main", 3, "nested"),
        (7, "2022-01-02T11:01:00", "u2", None, 6, "c"),
        (8, "2022-01-04T09:00:00", "Main", "Main", None, "hello"),
        (9, "2022-01-04T09:10:00", "Main", "Main", None, None),
        (10, "2022-01-04T09:11:00", "u1", None, 9, "nice"),
        (11, "2022-01-04T09:20:00", "Main", "Main", None, None),
        (12, "2022-01-04T09:30:00", "u3", "Main", None, "hello"),
    ]
    data = [(7, i, "message", ts(d), s, f, r, t, None) for i, d, s, f, r, t in rows]
    data.append(data[3])  # an exact repeat of message 4
    return spark.createDataFrame(data, MSG_SCHEMA)


def links(spark):
    return spark.createDataFrame([(7, 70, "Main", "Main chat")],
                                 "group_chat_id bigint, channel_chat_id bigint, "
                                 "channel_name string, group_title string")


def test_roots_and_sizes(spark):
    g, l = small_group(spark), links(spark)
    roots = sorted(r.id for r in threads.thread_roots(g, l).collect())
    assert roots == [3, 6, 8, 9, 11]
    sizes = {r.root: r.size for r in threads.thread_sizes(threads.reply_threads(g, l)).collect()}
    assert sizes == {3: 5, 6: 2, 8: 1, 9: 2, 11: 1}
    top = threads.most_replied_posts(threads.thread_sizes(threads.reply_threads(g, l)), "L/", 3)
    assert [(r.rank, r.root, r.link) for r in top.orderBy("rank").collect()] == [
        (1, 3, "L/3"), (2, 6, "L/6"), (3, 9, "L/9")]


def test_depths_and_membership(spark):
    g, l = small_group(spark), links(spark)
    rows = {(r.root, r.id): r.depth for r in threads.reply_threads(g, l).collect()}
    assert rows[(3, 7)] == 2 and rows[(6, 7)] == 1 and rows[(3, 5)] == 2
    assert (1, 2) not in rows and all(i != 2 for _, i in rows)
    d = threads.thread_depths(threads.reply_threads(g, l)).collect()[0]
    assert (d.threads, d.members, d.max_depth, d.deepest_root) == (5, 9, 2, 3)


def test_text_and_first_thread(spark):
    g, l = small_group(spark), links(spark)
    tt = {r.root: r.text_key for r in threads.thread_text(threads.reply_threads(g, l), g).collect()}
    assert tt == {3: "hello", 6: "nested", 8: "hello", 9: "nice", 11: None}
    kept = sorted(r.root for r in threads.first_thread_per_text(
        threads.thread_text(threads.reply_threads(g, l), g)).collect())
    assert kept == [3, 6, 9, 11]


def test_post_threads_and_comments(spark):
    g, l = small_group(spark), links(spark)
    posts = spark.createDataFrame(
        [(70, i, "message", ts("2022-01-03T00:00:00"), a, t, None) for i, (a, t) in enumerate(
            [("ann", "hello"), ("bo", "hello"), ("ann", "nested"), ("bo", None), (None, "hello"),
             ("cy", "unmatched")], start=1)],
        "chat_id bigint, id bigint, type string, date timestamp_ntz, author string, text string, "
        "text_parts array<struct<type:string,text:string>>")
    kept = threads.first_thread_per_text(threads.thread_text(threads.reply_threads(g, l), g))
    matched = authors.post_threads(posts, kept, l)
    assert matched.count() == 5
    rules = spark.createDataFrame([], "priority int, kind string, patterns array<string>, canonical string")
    got = {r.canonical: r.comments for r in authors.comments_by_author(matched, rules).collect()}
    assert got == {"ann": 7, "bo": 6}
    counts = {r.canonical: r.n for r in authors.posts_by_author(posts, rules).collect()}
    assert counts == {"ann": 2, "bo": 2, "cy": 1}


def test_activity(spark):
    g = small_group(spark)
    days = {str(r.day): r.n for r in activity.daily_activity(g).collect()}
    assert days == {"2022-01-01": 3, "2022-01-02": 3, "2022-01-04": 5}
    top = activity.most_active_days(activity.daily_activity(g), 2).orderBy("rank").collect()
    assert [str(r.day) for r in top] == ["2022-01-01", "2022-01-04"]
    minutes = {r.minute: r.n for r in activity.minute_activity(g).collect()}
    assert minutes["10:05"] == 3 and len(minutes) == 9


def brute_force(msgs, roots):
    """Walk up from every message until a repeat; record every root met."""
    parent = dict(msgs)
    out = set()
    for m in parent:
        seen, cur, depth = set(), m, 0
        while cur is not None and cur in parent and cur not in seen:
            seen.add(cur)
            if cur in roots:
                out.add((cur, m, depth))
            cur, depth = parent[cur], depth + 1
    return out


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_membership_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = rnd.randint(1, 40)
    msgs = []
    for i in range(1, n + 1):
        r = rnd.random()
        parent = (None if r < 0.15 else rnd.randint(1, n + 5) if r < 0.35
                  else i if r < 0.4 else rnd.randint(1, i))
        msgs.append((i, parent))
    roots = {i for i, _ in msgs if rnd.random() < 0.25}
    nodes = spark.createDataFrame([(1, i, p) for i, p in msgs], "chat_id bigint, id bigint, parent bigint")
    rdf = spark.createDataFrame([(1, r) for r in sorted(roots)] or [(1, -1)], "chat_id bigint, id bigint")
    got = {(r.root, r.id, r.depth) for r in threads.thread_membership(nodes, rdf).collect()}
    assert got == brute_force(msgs, roots)


def test_cycles_end(spark):
    # 2 -> 3 -> 4 -> 2 is a cycle through root 3; 5 replies to itself as a root.
    msgs = [(1, None), (2, 4), (3, 2), (4, 3), (5, 5), (6, 5), (7, 8), (8, 7)]
    nodes = spark.createDataFrame([(1, i, p) for i, p in msgs], "chat_id bigint, id bigint, parent bigint")
    roots = spark.createDataFrame([(1, 3), (1, 5)], "chat_id bigint, id bigint")
    got = {(r.root, r.id, r.depth) for r in threads.thread_membership(nodes, roots).collect()}
    assert got == brute_force(msgs, {3, 5})


def test_a_thousand_nested_roots_take_few_rounds(spark, monkeypatch):
    """Each root replies to the one before; a second group's roots reply in a circle."""
    n, written = 1000, []
    count = threads.write_counted
    monkeypatch.setattr(threads, "write_counted", lambda df, name, *a, **k: written.append(name) or count(df, name, *a, **k))
    nodes = spark.createDataFrame([(1, i, i - 1 if i else None) for i in range(n)] + [(2, i, (i + 1) % 5) for i in range(5)],
                                  "chat_id bigint, id bigint, parent bigint")
    found = threads.thread_membership(nodes, nodes.select("chat_id", "id"))
    assert written.count("closure") <= 12
    sizes = {(r.chat_id, r.root): r["count"] for r in found.groupBy("chat_id", "root").count().collect()}
    assert sizes == {**{(1, i): n - i for i in range(n)}, **{(2, i): 5 for i in range(5)}}
    assert found.where("chat_id = 1 AND depth <> id - root").count() == 0
