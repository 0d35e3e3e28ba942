"""Approximate nearest neighbours with a robust-pruned directed graph in every shard.

Vectors are dealt to shards by a hash of their id.  Each shard links its
vectors to a graph: a greedy search from a central vector proposes neighbours,
and pruning keeps one only if no neighbour already kept is much closer to it,
so that the edges point in different directions.  Queries walk the graph of
every shard with a beam, and the best results of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.runtime import durable, read_table
from farebox.llm.vectors import best_per_query, matrix, same_width, usable

TOP = 20
LEAST_SHARDS, ROWS_PER_SHARD = 8, 100_000
DEGREE, BUILD_BEAM, SEARCH_BEAM, SLACK = 32, 48, 64, 1.2
SEEN_CELLS = 32_000_000  # bound on the table of visited nodes of the queries that walk together


class NeighbourGraph:
    """A directed graph over the rows of a matrix for search by inner product.

    One more component gives all rows the same length, so that the largest
    inner product is also the smallest distance.
    """

    def __init__(self, points: np.ndarray):
        squares = (points**2).sum(axis=1)
        lift = np.sqrt(np.maximum(0, squares.max() - squares))
        self.points = np.column_stack([points, lift]).astype(np.float32)
        self.square = float(squares.max())
        n = len(points)
        self.edges = np.full((n, DEGREE), -1, np.int32)
        order = np.random.default_rng(0).permutation(n)
        centre = self.points.mean(axis=0)
        start = int(np.argmax(self.points @ centre))
        self.start = np.array([start])
        order = np.append(start, order[order != start])
        done = 1
        while done < n:  # each batch doubles the graph
            batch = order[done : min(n, 2 * done, done + 2048)]
            self._link(batch, 1.0 if 2 * done < n else SLACK)
            done += len(batch)
        for a in range(0, n, 2048):
            self._link(order[a : a + 2048], SLACK)

    def _link(self, batch: np.ndarray, slack: float) -> None:
        found, _ = self.search(self.points[batch], BUILD_BEAM)
        self.edges[batch] = self._pruned(batch, np.column_stack([found, self.edges[batch], np.roll(batch, 1)]), slack)
        # Back links, a few at a time for each target.
        source, target = np.repeat(batch, DEGREE), self.edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        for turn in range(0, int(count.max(initial=0)), DEGREE):
            more = count > turn
            at = first[more][:, None] + turn + np.arange(DEGREE)
            inside = turn + np.arange(DEGREE) < count[more][:, None]
            new = np.where(inside, source[np.minimum(at, len(source) - 1)], -1)
            self.edges[nodes[more]] = self._pruned(nodes[more], np.column_stack([self.edges[nodes[more]], new]), slack)

    def _pruned(self, nodes: np.ndarray, options: np.ndarray, slack: float) -> np.ndarray:
        """Out of each node's options, up to `DEGREE` near ones that lie in different directions."""
        out = np.full((len(nodes), DEGREE), -1, np.int32)
        for a in range(0, len(nodes), 512):
            node, ids = nodes[a : a + 512], np.sort(options[a : a + 512], axis=1)
            ids = np.where((ids == node[:, None]) | (np.diff(ids, axis=1, prepend=-2) == 0), -1, ids)
            x = self.points[ids]
            far = np.where(ids < 0, np.inf, self.square - np.einsum("ncd,nd->nc", x, self.points[node]))
            between = self.square - x @ x.transpose(0, 2, 1)
            left, rows = far.copy(), np.arange(len(node))
            for k in range(DEGREE):
                pick = left.argmin(axis=1)
                live = np.isfinite(left[rows, pick])
                if not live.any():
                    break
                out[a : a + 512][live, k] = ids[rows, pick][live]
                # Distances are squared, and so is the slack.
                left[slack**2 * between[rows, pick] <= far] = np.inf
                left[rows, pick] = np.inf
        return out

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best `beam` nodes that each query's walk meets, with their products; -1 where it met fewer."""
        ids, scores = [], []
        step = max(1, min(1024, SEEN_CELLS // len(self.points)))
        for a in range(0, len(queries), step):
            i, s = self._walk(queries[a : a + step], beam)
            ids.append(i)
            scores.append(s)
        return np.concatenate(ids), np.concatenate(scores)

    def _walk(self, q: np.ndarray, beam: int, wide: int = 4) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(q))[:, None]
        seen = np.zeros((len(q), len(self.points) + 1), bool)  # the last column takes the missing edges
        seen[:, -1] = seen[:, self.start] = True
        ids = np.full((len(q), beam), -1, np.int32)
        scores = np.full((len(q), beam), -np.inf, np.float32)
        fresh = np.zeros((len(q), beam), bool)
        ids[:, : len(self.start)], scores[:, : len(self.start)] = self.start, q @ self.points[self.start].T
        fresh[:, : len(self.start)] = True
        while fresh.any():
            at = np.argpartition(np.where(fresh, -scores, np.inf), wide, axis=1)[:, :wide]
            new = np.where(fresh[rows, at][:, :, None], self.edges[ids[rows, at]], -1).reshape(len(q), -1)
            fresh[rows, at] = False
            new.sort(axis=1)
            new[np.diff(new, axis=1, prepend=-2) == 0] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            who, where = np.nonzero(new >= 0)
            value = np.full(new.shape, -np.inf, np.float32)
            value[who, where] = np.einsum("nd,nd->n", self.points[new[who, where]], q[who])
            all_scores = np.concatenate([scores, value], axis=1)
            keep = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            scores = all_scores[rows, keep]
            ids = np.concatenate([ids, new], axis=1)[rows, keep]
            fresh = np.concatenate([fresh, new >= 0], axis=1)[rows, keep] & (ids >= 0)
        return ids, scores


def _search_shard(k: int):
    def search(queries: pa.Table, data: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(data):
            asked, ids = queries["id"].to_numpy(), data["other"].to_numpy()
            q, x = same_width(matrix(queries["vector"]), matrix(data["point"]))
            # Equal vectors are one node; the smallest ids of its rows stand for them.
            points, node = np.unique(x, axis=0, return_inverse=True)
            order = np.lexsort((ids, node.ravel()))
            first = np.searchsorted(node.ravel()[order], np.arange(len(points) + 1))
            graph = NeighbourGraph(points)
            found, _ = graph.search(np.column_stack([q, np.zeros(len(q))]).astype(np.float32), max(SEARCH_BEAM, 2 * k))
            for i, nodes in enumerate(found):
                nodes = nodes[nodes >= 0]
                scores = points[nodes] @ q[i]
                best = np.argsort(-scores, kind="stable")[: k + 1]
                rows = [order[first[n] : min(first[n + 1], first[n] + k + 1)] for n in nodes[best]]
                score = np.repeat(scores[best], list(map(len, rows)))
                row = ids[np.concatenate(rows)]
                other = row != asked[i]
                pick = np.lexsort((row[other], -score[other]))[:k]
                out.append((np.full(len(pick), asked[i]), row[other][pick], score[other][pick]))
        query, row, score = (np.concatenate(c) for c in zip(*out))
        return pa.table({"query_id": query, "id": row, "score": score})
    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = TOP, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query row, about the `k` other rows with the largest inner product.

    Every row is indexed.  Returns `query_id`, `rank` (from 1), the id and
    `score`, the product in double precision; ties go to the smaller id.  Rows
    take no part if their id or vector is null, or if the vector is zero or
    holds a null, an infinity or a NaN.  A shorter vector counts as filled up
    with zeros.  Other columns are ignored.
    """
    rows = durable(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                                  F.coalesce(is_query, F.lit(False)).alias("asks"))
                          .where(F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)))
    shards = max(LEAST_SHARDS, -(-rows.count() // ROWS_PER_SHARD))
    data = rows.select(F.col("id").alias("other"), F.col("vector").alias("point"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    queries = rows.where("asks").select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    found = queries.groupBy("shard").cogroup(data.groupBy("shard")).applyInArrow(_search_shard(k), "query_id long, id long, score double")
    return best_per_query(found.withColumnRenamed("id", id_col), k, id_col)


def similar_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
