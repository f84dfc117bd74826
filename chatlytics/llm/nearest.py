"""Approximate nearest neighbours with one navigable small-world graph per shard.

Vectors are spread over shards of bounded size.  Each shard holds a layered
graph as flat arrays of neighbour numbers.  Blocks of queries walk every
shard's graph, many queries in step, and the shard results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import read_corpus

SHARD_VECTORS = 5_000
QUERY_BLOCK = 1_000
LINKS = 16  # per vector on upper layers; twice as many on the lowest
BUILD_WIDTH = 64  # candidates kept while a vector is linked
SEARCH_WIDTH = 96  # candidates kept while a query walks
NEAREST = 20


class LayeredGraph:
    """A navigable small-world graph over the rows of one array.

    Vectors get one more component that gives all of them the same length.
    The nearest vectors are then those with the largest inner product.  Rows
    are numbered from the top layer down: layer ``k`` holds the first
    ``layers[k].shape[0]`` rows.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "LayeredGraph":
        squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        extra = np.sqrt(np.maximum(squares.max() - squares, 0))
        lifted = np.column_stack([vectors, extra]).astype(np.float32)
        n, sizes = len(lifted), [len(lifted)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(-(-sizes[-1] // LINKS))
        graph = cls(lifted, [np.full((size, LINKS * (1 if k else 2)), -1, np.int32)
                             for k, size in enumerate(sizes)])
        at = 0
        while at < n:
            # Rows of one batch also see each other, so batches may grow.
            upto = min(n, at + max(LINKS, at // 4))
            graph._insert(at, upto)
            at = upto
        return graph

    def _insert(self, low: int, high: int) -> None:
        new = np.arange(low, high)
        points = self.vectors[low:high]
        among = points @ points.T
        np.fill_diagonal(among, -np.inf)
        peers = np.argsort(-among, axis=1)[:, :LINKS] + low
        peers = np.where(np.arange(peers.shape[1]) < len(new) - 1, peers, -1)
        for k, links in enumerate(self.layers):
            rows = new[new < len(links)]
            if not len(rows):
                continue
            beside = peers[:len(rows)]
            beside = np.where(beside < len(links), beside, -1)
            if low:
                met, _ = self.search(self.vectors[rows], BUILD_WIDTH if k == 0 else LINKS * 2, layer=k)
                beside = np.column_stack([met, beside])
            links[rows] = self._choose(rows, beside, links.shape[1])
            self._link_back(links, rows)

    def _choose(self, rows: np.ndarray, others: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` links per row, to candidates that are nearer to it than to a chosen one."""
        near = np.einsum("rd,rcd->rc", self.vectors[rows], self.vectors[others])
        near[others < 0] = -np.inf
        order = np.argsort(-near, axis=1)
        others, near = np.take_along_axis(others, order, 1), np.take_along_axis(near, order, 1)
        between = np.einsum("rcd,red->rce", self.vectors[others], self.vectors[others])
        kept = np.zeros(others.shape, bool)
        for c in range(others.shape[1]):
            nearer = np.where(kept, between[:, c], -np.inf).max(axis=1) < near[:, c]
            kept[:, c] = nearer & (others[:, c] >= 0) & (kept.sum(axis=1) < most)
        # Free places go to the nearest of the rest.
        order = np.argsort(np.where(others < 0, 2, ~kept), axis=1, kind="stable")[:, :most]
        chosen = np.take_along_axis(others, order, 1)
        return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, rows: np.ndarray) -> None:
        source = np.repeat(rows, links.shape[1])
        target = links[rows].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("id,id->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        first = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.r_[first, len(target)]))
        most = links.shape[1]
        use = place < most
        touched = target[first]
        back = np.full((len(touched), most), -1, np.int32)
        back[np.searchsorted(touched, target[use]), place[use]] = source[use]
        for at in range(0, len(touched), 1_000):
            part = slice(at, at + 1_000)
            old = links[touched[part]]
            twice = (back[part][:, :, None] == old[:, None, :]).any(axis=2)
            links[touched[part]] = self._choose(
                touched[part], np.column_stack([old, np.where(twice, -1, back[part])]), most)

    def search(self, queries: np.ndarray, width: int, layer: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest rows met on ``layer`` for each lifted query, nearest first."""
        ids = np.zeros((len(queries), 1), np.int32)
        for k in range(len(self.layers) - 1, layer - 1, -1):
            ids, near = self._walk(queries, ids, self.layers[k], width if k == layer else 4)
        return ids, near

    def _walk(self, queries, entries, links, width) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        ids = np.full((n, width), -1, np.int32)
        near = np.full((n, width), -np.inf, np.float32)
        open_ = np.zeros((n, width), bool)
        seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for no link
        seen[:, -1] = True
        start = entries[:, :width]
        ids[:, :start.shape[1]] = start
        near[:, :start.shape[1]] = np.where(
            start < 0, -np.inf, np.einsum("qd,qed->qe", queries, self.vectors[start]))
        open_[:, :start.shape[1]] = start >= 0
        np.put_along_axis(seen, start.astype(np.int64), True, 1)
        active = np.arange(n)
        while len(active):
            best = np.where(open_[active], near[active], -np.inf).argmax(axis=1)
            going = open_[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            open_[active, best] = False
            met = links[ids[active, best]]
            fresh = ~seen[active[:, None], met]
            seen[active[:, None], met] = True
            score = np.einsum("qd,qmd->qm", queries[active], self.vectors[met])
            score[~fresh] = -np.inf
            all_near = np.concatenate([near[active], score], axis=1)
            top = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            near[active] = np.take_along_axis(all_near, top, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], met], axis=1), top, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], axis=1), top, 1)
        order = np.argsort(-near, axis=1, kind="stable")
        return (np.where(np.isneginf(near), -1, ids)[np.arange(n)[:, None], order],
                np.take_along_axis(near, order, 1))


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(candidates: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query, as far as found.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the exact inner product in double
    precision; ties go to the smaller ``vec_id``, and a query's own id is never
    returned.  Vectors that are null, zero or not finite take no part; vectors
    of different lengths are never compared.  Repeated rows count once.
    """
    spark = candidates.sparkSession
    rows = candidates.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    shards = max(1, math.ceil(rows.count() / SHARD_VECTORS))
    # A vector that many rows share is indexed once, with its smallest ids:
    # no result can hold more than k of them, besides the query's own.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    members = (rows.withColumn("nth", F.dense_rank().over(same)).where(F.col("nth") <= k + 1)
               .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
               .withColumn("length", F.size("embedding"))
               .withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")))

    def build(key, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("ids", key=lambda s: s.str[0])
        # The order of insertion decides the layers and must be random.
        part = part.iloc[np.random.default_rng(11).permutation(len(part))]
        vectors = np.stack(part["embedding"].to_numpy()).astype(np.float32)
        graph = LayeredGraph.build(vectors)
        ids = np.full((len(part), k + 1), -1, np.int64)
        for row, own in enumerate(part["ids"]):
            ids[row, :len(own)] = own
        return pd.DataFrame({"length": [int(key[0])], "shard": [int(key[1])], "vectors": [graph.vectors.tobytes()],
                             "links": [[layer.tobytes() for layer in graph.layers]], "ids": [ids.tobytes()]})

    graphs = members.groupBy("length", "shard").applyInPandas(
        build, "length int, shard int, vectors binary, links array<binary>, ids binary")
    wanted = (queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
              .groupBy("vec_id").agg(F.first("embedding").alias("embedding"))
              .withColumn("length", F.size("embedding")))
    n_blocks = max(1, math.ceil(wanted.count() / QUERY_BLOCK))
    blocks = (wanted.groupBy("length", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                yield _search_shard(one, k)

    found = (blocks.join(graphs, ["length", "shard"])
             .select("length", "queries", "vectors", "links", "ids")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_shard(row: dict, k: int) -> pa.RecordBatch:
    length = row["length"].as_py()
    vectors = np.frombuffer(row["vectors"].as_buffer(), np.float32).reshape(-1, length + 1)
    layers = []
    for layer, packed in enumerate(row["links"].values):
        layers.append(np.frombuffer(packed.as_buffer(), np.int32).reshape(-1, LINKS * (1 if layer else 2)))
    ids = np.frombuffer(row["ids"].as_buffer(), np.int64).reshape(-1, k + 1)
    asked = row["queries"].values
    query_ids = asked.field("vec_id").to_numpy()
    queries = asked.field("embedding").flatten().to_numpy().reshape(-1, length).astype(np.float32)
    lifted = np.column_stack([queries, np.zeros(len(queries), np.float32)])
    met, _ = LayeredGraph(vectors, layers).search(lifted, max(SEARCH_WIDTH, 2 * k))
    exact = np.einsum("qd,qmd->qm", queries.astype(np.float64), vectors[met][:, :, :length].astype(np.float64))
    owners = ids[met]
    use = (met >= 0)[:, :, None] & (owners >= 0) & (owners != query_ids[:, None, None])
    query, place, _ = np.nonzero(use)
    result = pd.DataFrame({"query_id": query_ids[query], "vec_id": owners[use], "score": exact[query, place]})
    result = result.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return pa.RecordBatch.from_pandas(result.groupby("query_id").head(k), preserve_index=False)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_corpus(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
