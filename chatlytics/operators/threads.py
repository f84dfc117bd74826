"""Reply threads of discussion groups.

A *root* is a channel post mirrored into its linked discussion group: its
sender and its forward origin both carry the channel's name.  A message belongs
to every root on its chain of ``reply_to_message_id`` links, at the number of
links it takes to get there.

Membership is resolved without one join per reply level.  Pointer doubling
finds each message's nearest root in O(log depth) rounds, and a short closure
over the roots alone (roots replying inside other threads) adds the outer
threads.  Every round is checkpointed to the shared checkpoint folder, so plans
stay small and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import text_is_list, text_value
from ..session import write_counted
from .common import DEFAULT_CUTOFF, ntz, top_k_per_group

MESSAGE_KEY = ["chat_id", "id"]


def recent_messages(messages: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                    columns: list[str] | None = None,
                    deduplicated: bool = False) -> DataFrame:
    """Messages dated on or after ``cutoff`` (zone-less), one row per (chat_id, id).

    The date filter runs before de-duplication so that it reaches the scan;
    repeated rows are identical copies, so any copy may be kept.  De-duplication
    shuffles the whole table, so a job that runs several reports writes one
    de-duplicated copy and passes ``deduplicated=True`` to every step.
    """
    df = messages.where(F.col("date") >= ntz(cutoff))
    if columns:
        df = df.select(*columns)
    return df if deduplicated else df.dropDuplicates(MESSAGE_KEY)


def _roots(messages: DataFrame, links: DataFrame, cutoff: str,
           deduplicated: bool = False) -> DataFrame:
    candidates = recent_messages(
        messages.where(F.col("sender") == F.col("forwarded_from")), cutoff,
        ["chat_id", "id", "sender"], deduplicated)
    groups = links.select(F.col("group_chat_id").alias("chat_id"),
                          F.col("channel_name").alias("sender"))
    return candidates.join(groups, ["chat_id", "sender"]).select("chat_id", "id")


def thread_roots(messages: DataFrame, links: DataFrame,
                 cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Channel posts mirrored into their discussion group since the cutoff."""
    return _roots(messages, links, cutoff).withColumn("root", F.col("id"))


def direct_replies(messages: DataFrame, links: DataFrame,
                   cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Messages that reply directly to a thread root, with the root they answer."""
    msgs = recent_messages(messages, cutoff, ["chat_id", "id", "reply_to_message_id"])
    parents = _roots(messages, links, cutoff).withColumnRenamed("id", "reply_to_message_id")
    return (msgs.join(parents, ["chat_id", "reply_to_message_id"], "left_semi")
            .select("chat_id", "id", F.col("reply_to_message_id").alias("root")))


def nearest_roots(nodes: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For every node, the first root on its parent chain and the distance to it.

    ``nodes`` has (chat_id, id, parent); ``roots`` has (chat_id, id).  Returns
    ``(nearest, root_links)``: nearest is (chat_id, id, nr, dist) for nodes
    whose chain reaches a root (chains that end at a missing parent, or loop
    without a root, give no row); root_links is (chat_id, id, parent) for the
    roots that reply to another message, read from the first round's output
    so that the nodes are scanned only once.

    Pointer doubling: an unresolved node jumps to its pointer's pointer each
    round, doubling the distance it covers, so a chain of length L resolves
    by round ceil(log2 L).  The first jump is made in the same job that
    builds the pointers, so nothing is written before it.  Each round writes
    only the nodes still unresolved; resolved nodes are written once, into
    that round's ``done=true`` folder.
    A node whose pointer comes back to itself sits on a root-less cycle and is
    dropped; every round resolves at least one node until only such cycles
    are left, so a round without progress ends the loop.
    """
    spark = nodes.sparkSession
    is_root = roots.select("chat_id", "id", F.lit(True).alias("is_root"))
    state = (nodes.join(is_root, MESSAGE_KEY, "left")
             .select("chat_id", "id",
                     F.when(F.col("is_root"), F.col("id")).alias("nr"),
                     F.when(F.col("is_root"), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
                     F.col("parent").alias("jump")))
    done = F.col("nr").isNotNull()
    live = done | (F.col("jump").isNotNull() & (F.col("jump") != F.col("id")))
    metrics = {"pending": F.count_if(~done), "resolved": F.count_if(done)}

    def write(df):
        path, m = write_counted(df.where(live).withColumn("done", done), "nearest",
                                partition_by="done", **metrics)
        return f"{path}/done=true", f"{path}/done=false", m

    def jump(todo, look):
        look = look.select("chat_id", F.col("id").alias("jump"), F.col("nr").alias("l_nr"),
                           F.col("dist").alias("l_dist"), F.col("jump").alias("l_jump"))
        return (todo.drop("nr").join(look, ["chat_id", "jump"], "inner")
                .select("chat_id", "id",
                        F.col("l_nr").alias("nr"),
                        (F.col("dist") + F.col("l_dist")).alias("dist"),
                        F.when(F.col("l_nr").isNull(), F.col("l_jump")).alias("jump")))

    # Roots keep their parent in ``jump``: no round follows a resolved node's
    # jump, and the closure over nested roots reads it back from here.
    first = state.where(done).unionByName(jump(state.where(~done), state.where(live)))
    resolved_path, pending_path, m = write(first)
    resolved = [resolved_path] if m["resolved"] else []
    root_links = (spark.read.parquet(resolved_path).where(F.col("jump").isNotNull())
                  .select("chat_id", "id", F.col("jump").alias("parent")) if resolved
                  else spark.createDataFrame([], "chat_id bigint, id bigint, parent bigint"))
    pending = m["pending"]
    while pending:
        todo = spark.read.parquet(pending_path)
        look = spark.read.parquet(*resolved, pending_path) if resolved else todo
        resolved_path, pending_path, m = write(jump(todo, look))
        if m["resolved"]:
            resolved.append(resolved_path)
        if m["pending"] == pending and not m["resolved"]:
            break
        pending = m["pending"]
    if not resolved:
        return (spark.createDataFrame([], "chat_id bigint, id bigint, nr bigint, dist int"),
                root_links)
    return spark.read.parquet(*resolved).select("chat_id", "id", "nr", "dist"), root_links


def root_closure(root_links: DataFrame, nearest: DataFrame) -> DataFrame:
    """(chat_id, r, a, cd): root ``a`` lies ``cd`` links above root ``r``.

    ``root_links`` is (chat_id, id, parent) of roots.  Only roots that reply
    into another thread contribute, so this iterates over a small table.  A
    chain stops at the first root already on it.

    Each round doubles the reach: a root takes over all that its farthest root
    has found so far, so n nested roots take about log2(n) rounds.  ``hops``
    counts the roots on the way; pairs at the full reach are where the next
    round goes on.
    """
    up = (root_links
          .join(nearest.select("chat_id", F.col("id").alias("parent"), "nr", "dist"),
                ["chat_id", "parent"])
          .where(F.col("nr") != F.col("id"))
          .select("chat_id", F.col("id").alias("r"), F.col("nr").alias("a"),
                  (F.col("dist") + 1).alias("cd"), F.lit(1).alias("hops")))
    spark, paths, reach = up.sparkSession, [], 1
    while True:
        path, m = write_counted(up, "closure", far=F.count_if(F.col("hops") == reach))
        paths.append(path)
        if not m["far"]:
            return spark.read.parquet(*paths).select("chat_id", "r", "a", "cd")
        known = spark.read.parquet(*paths)
        ends = known.where(F.col("hops") == reach)
        up = (ends.alias("f")
              .join(known.alias("u"), (F.col("f.chat_id") == F.col("u.chat_id")) & (F.col("f.a") == F.col("u.r")))
              .select("f.chat_id", "f.r", "u.a", (F.col("f.cd") + F.col("u.cd")).alias("cd"),
                      (F.col("f.hops") + F.col("u.hops")).alias("hops"))
              .where(F.col("a") != F.col("r"))
              .join(known.select("chat_id", "r", "a"), ["chat_id", "r", "a"], "left_anti"))
        reach *= 2


def thread_membership(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """(chat_id, root, id, depth) for every root and every message below it."""
    nearest, root_links = nearest_roots(nodes.select("chat_id", "id", "parent"),
                                        roots.select("chat_id", "id"))
    closure = root_closure(root_links, nearest)
    direct = nearest.select("chat_id", F.col("nr").alias("root"), "id",
                            F.col("dist").alias("depth"))
    outer = (nearest.join(closure.withColumnRenamed("r", "nr"), ["chat_id", "nr"])
             .select("chat_id", F.col("a").alias("root"), "id",
                     (F.col("dist") + F.col("cd")).alias("depth")))
    return direct.unionByName(outer).select(
        "chat_id", "root", "id", F.col("depth").cast("int").alias("depth"))


def reply_threads(messages: DataFrame, links: DataFrame,
                  cutoff: str = DEFAULT_CUTOFF, deduplicated: bool = False) -> DataFrame:
    """Every root and all its descendants, to any depth, with the depth."""
    msgs = recent_messages(messages, cutoff, ["chat_id", "id", "reply_to_message_id"],
                           deduplicated)
    nodes = msgs.select("chat_id", "id", F.col("reply_to_message_id").alias("parent"))
    return thread_membership(nodes, _roots(messages, links, cutoff, deduplicated))


def thread_sizes(threads: DataFrame) -> DataFrame:
    """Messages per thread, the root included."""
    return threads.groupBy("chat_id", "root").agg(F.count("*").alias("size"))


def most_replied_posts(sizes: DataFrame, link_prefix: str, k: int = 20) -> DataFrame:
    """Each group's ``k`` largest threads, ties by lower root, with a link to the root."""
    top = top_k_per_group(sizes, ["chat_id"], [F.col("size").desc(), F.col("root")], k)
    return top.select("chat_id", F.col("rank").cast("int").alias("rank"), "root", "size",
                      F.concat(F.lit(link_prefix), F.col("root").cast("string")).alias("link"))


def thread_text(threads: DataFrame, messages: DataFrame,
                cutoff: str = DEFAULT_CUTOFF, deduplicated: bool = False) -> DataFrame:
    """Each thread's size and identifying text: that of the member with the
    smallest (depth, id) among members that have text.

    Only a has-text flag travels with the membership rows; the (possibly long)
    text is joined once per thread, for the chosen member alone.  Repeated rows
    are identical, so it is enough to drop repeats of the flags and of the
    threads, never of whole texts.
    """
    texts = (messages.where(F.col("date") >= ntz(cutoff))
             .select("chat_id", "id", text_value().alias("text_key"), text_is_list().alias("is_list"))
             .where(F.col("text_key").isNotNull()))
    has_text = texts.select("chat_id", "id", F.lit(True).alias("has_text"))
    has_text = has_text if deduplicated else has_text.distinct()
    pick = (threads.join(has_text, MESSAGE_KEY, "left")
            .groupBy("chat_id", "root")
            .agg(F.count("*").alias("size"),
                 F.min(F.when(F.col("has_text"), F.struct("depth", "id"))).alias("first")))
    pick = pick.select("chat_id", "root", "size", F.col("first.id").alias("id"))
    found = pick.join(texts, MESSAGE_KEY, "left").select("chat_id", "root", "size", "text_key", "is_list")
    return found if deduplicated else found.dropDuplicates(["chat_id", "root"])


def first_thread_per_text(summary: DataFrame) -> DataFrame:
    """One thread per distinct text per chat, the lowest root; NULL texts form one group.

    An aggregate rather than a window, so partial aggregation absorbs a hot
    text (or the NULL group) before the shuffle.  Roots are unique within a
    chat, so the lowest root and its size are two fixed-width picks, which
    Spark aggregates by hashing.
    """
    return (summary.groupBy("chat_id", "text_key", "is_list")
            .agg(F.min("root").alias("root"), F.min_by("size", "root").alias("size"))
            .select("chat_id", "root", "size", "text_key", "is_list"))


def thread_depths(threads: DataFrame) -> DataFrame:
    """Per group: roots, distinct messages in threads, deepest chain and its root."""
    return (threads.groupBy("chat_id")
            .agg(F.count_if(F.col("depth") == 0).alias("threads"),
                 F.countDistinct("id").alias("members"),
                 F.max(F.struct(F.col("depth"), (-F.col("root")).alias("neg_root"))).alias("d"))
            .select("chat_id", "threads", "members",
                    F.col("d.depth").cast("int").alias("max_depth"),
                    (-F.col("d.neg_root")).alias("deepest_root")))
