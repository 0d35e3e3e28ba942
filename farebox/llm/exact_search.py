"""Exact search for the largest inner products, as a Voronoi join.

All vectors are grouped by their nearest pivot.  From the pivots, the radius of
each group and its smallest distances to the pivot follow bounds on the scores
between a group of queries and a group of data.  A data group is copied to a
query group only if it may hold one of the best scores, and each pair of a
query group and a block of data is solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.runtime import durable, read_table
from farebox.llm.vectors import best_per_query, matrix, same_width, usable

TOP = 20
PIVOTS = 16
# A task compares this many queries and data vectors at most, give or take the hash's luck.
QUERIES_PER_GROUP, DATA_PER_BLOCK = 4096, 8192


def needed_groups(pivots: np.ndarray, reach: np.ndarray, radius: np.ndarray, nearest: list[list[float]], k: int) -> np.ndarray:
    """Which data groups (columns) each query group (rows) has to see.

    `reach` and `radius`: largest distance of a query and of a data vector to
    its pivot (negative: none); `nearest`: each data group's smallest distances.
    For a query q and a vector x at distance d from pivot p, q.x differs from
    q.p by |q| d at most, and q.p from the product of the pivots likewise.
    """
    norms, products = np.linalg.norm(pivots, axis=1), pivots @ pivots.T
    needed = np.zeros(products.shape, bool)
    for i in np.flatnonzero(reach >= 0):
        slack, length = reach[i] * norms, norms[i] + reach[i]
        sure = np.sort(np.concatenate([products[i, j] - slack[j] - length * np.array(d) for j, d in enumerate(nearest)]))[::-1]
        bound = sure[k] if len(sure) > k else -np.inf  # one more than k, as a query may meet itself
        best = products[i] + slack + length * radius
        needed[i] = (radius >= 0) & (best >= bound - 1e-9 * (abs(bound) + np.abs(best)) if len(sure) > k else radius >= 0)
    return needed


def _solve(k: int):
    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if len(queries) and len(data):
            ids, asked = data["other"].to_numpy(), queries["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            q, x = same_width(matrix(queries["vector"]), matrix(data["point"])[order])
            if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * max(1, q.shape[1]) >= 2**53:
                q, x = q.astype(np.int64), x.astype(np.int64)  # slower, and exact beyond doubles
            for a in range(0, len(q), 512):
                scores = q[a : a + 512] @ x.T
                least = len(ids) - min(k + 1, len(ids))
                floor = np.partition(scores, least, axis=1)[:, least]
                for query, row, bound in zip(asked[a : a + 512], scores, floor):
                    at = np.flatnonzero(row >= bound)
                    at = at[ids[at] != query]
                    at = at[np.argsort(-row[at], kind="stable")[:k]]
                    found.append(np.stack([np.full(len(at), query), ids[at], row[at].astype(np.int64)]))
        return pa.table(dict(zip(("query_id", "id", "score"), np.concatenate(found, axis=1))))
    return solve


def largest_products(vectors: DataFrame, is_query: Column, k: int = TOP, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For each query row, the `k` other rows with the largest inner product.

    `vectors` holds an id and a list of whole numbers.  Returns `query_id`,
    `rank` (from 1), the id and `score`; ties go to the smaller id.  Rows whose
    id or vector is null, or whose vector holds a null, take no part; a shorter
    vector counts as filled up with zeros.  Rows with the query's own id are
    never its results.  Scores have to fit in 64 bits.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
                   .where(F.col("id").isNotNull() & usable(F.col("vector"))))
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow()  # any vectors give right results
    pivots = np.unique(matrix(chosen["vector"]), axis=0) if len(chosen) else np.zeros((1, 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, p = same_width(matrix(batch.column("vector")), pivots)
            squares = (x**2).sum(axis=1)[:, None] - 2 * x @ p.T + (p**2).sum(axis=1)
            cell = squares.argmin(axis=1)
            distance = np.linalg.norm(x - p[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(distance)],
                                             [*batch.schema.names, "cell", "distance"])

    placed = durable(rows.mapInArrow(place, "id long, vector array<double>, asks boolean, cell int, distance double"))

    # Summaries: a bounded number of rows for each pivot.
    radius, reach = np.full(len(pivots), -1.0), np.full(len(pivots), -1.0)
    parts, total, nearest = np.ones(len(pivots), int), 0, [[] for _ in pivots]
    for r in placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("rows"), F.count_if("asks").alias("queries"),
                                        F.max(F.when(F.col("asks"), F.col("distance"))).alias("reach")).collect():
        radius[r.cell], total = r.radius, total + r.rows
        reach[r.cell] = -1 if r.reach is None else r.reach
        parts[r.cell] = max(1, -(-r.queries // QUERIES_PER_GROUP))
    close = Window.partitionBy("cell").orderBy("distance")
    for r in placed.select("cell", "distance", F.row_number().over(close).alias("n")).where(F.col("n") <= k + 1).collect():
        nearest[r.cell].append(r.distance)
    needed = needed_groups(pivots, reach, radius, nearest, k)
    blocks = max(1, -(-total // DATA_PER_BLOCK))

    # Query group: a cell, or a part of one.  Every data row goes to the groups that need its cell, in one block.
    first = np.append(0, np.cumsum(parts))
    targets = [[int(g) for i in np.flatnonzero(needed[:, j]) for g in range(first[i], first[i + 1])] for j in range(len(pivots))]
    lists = lambda values: F.from_json(F.lit(str(values)), "array<array<int>>")
    own = F.pmod(F.xxhash64(F.lit(1), "id"), F.element_at(F.lit([int(n) for n in parts]), F.col("cell") + 1))
    queries = placed.where("asks").select(
        "id", "vector", (F.element_at(F.lit([int(n) for n in first[:-1]]), F.col("cell") + 1) + own).cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    data = placed.select(F.col("id").alias("other"), F.col("vector").alias("point"), F.explode(F.element_at(lists(targets), F.col("cell") + 1)).alias("group"),
                         F.pmod(F.xxhash64(F.lit(2), "id"), F.lit(blocks)).cast("int").alias("block"))
    found = (queries.groupBy("group", "block").cogroup(data.groupBy("group", "block"))
                    .applyInArrow(_solve(k), "query_id long, id long, score long"))
    return best_per_query(found.withColumnRenamed("id", id_col), k, id_col)


def scaled_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest products of every twentieth embedding with all others, in steps of 1/64 for each component."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return largest_products(rows.select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)
