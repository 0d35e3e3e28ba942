"""Vector searches against all products, and the laws of the sharded shuffle."""

import random

import numpy as np
from pyspark.sql import functions as F

from farebox.llm import exact_search, sharding
from farebox.llm.exact_search import largest_products
from farebox.llm.graph_search import nearest_neighbours
from farebox.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards


def all_products(rows, k, step):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], float)
    out = {}
    for i in np.flatnonzero(ids % step == 0):
        scores = x @ x[i]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        out[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in best]
    return out


def ranked(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, float(r.score)))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_exact_search_with_ties_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "DATA_PER_BLOCK", 150)
    monkeypatch.setattr(exact_search, "QUERIES_PER_GROUP", 10)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.integers(-3, 4, 6) + 5 * (i % 3)).tolist()) for i in range(400)] + [(i, [1, 2, 3, 4, 5, 6]) for i in range(400, 600)]
    odd = [(None, [1] * 6), (1000, None), (1001, [1, None, 1, 1, 1, 1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").withColumn("distance", F.lit("x"))
    assert ranked(largest_products(df, F.col("vec_id") % 5 == 0, 7)) == all_products(rows, 7, 5)
    few = spark.createDataFrame(rows[:3], df.select("vec_id", "vector").schema)
    assert ranked(largest_products(few, F.col("vec_id") == 0, 7)) == {0: all_products(rows[:3], 7, 1)[0]}
    assert largest_products(df.limit(0), F.lit(True)).count() == 0
    huge = [(0, [2**31, 1]), (1, [2**31 - 1, 1]), (2, [2**31 - 1, 0])]
    got = largest_products(spark.createDataFrame(huge, "vec_id long, vector array<long>"), F.col("vec_id") == 0, 2).orderBy("rank")
    assert [(r.vec_id, r.score) for r in got.collect()] == [(1, 2**31 * (2**31 - 1) + 1), (2, 2**31 * (2**31 - 1))]


def test_graph_search_finds_the_nearest_rows(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(i, x[0].tolist()) for i in range(3000, 3400)]
    odd = [(None, [1.0]), (9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [float("inf")] + [0.0] * 23)]
    got = ranked(nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0))
    want = all_products(rows, 20, 20)
    assert got.keys() == want.keys()
    share = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(share) >= 0.9
    assert [i for i, _ in got[0]] == list(range(3000, 3020))  # of equal vectors, the smallest ids
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_hypergeometric_draws():
    rng = random.Random(1)
    for good, bad, drawn in ((50, 70, 30), (5, 1000, 400), (3000, 2000, 4000), (10**10, 3 * 10**10, 10**6), (7, 3, 9), (0, 5, 3)):
        x = np.array([draw_hypergeometric(rng, good, bad, drawn) for _ in range(20_000)])
        total = good + bad
        variance = drawn * good / total * bad / total * (total - drawn) / (total - 1)
        assert abs(x.mean() - drawn * good / total) <= 5 * (variance / len(x)) ** 0.5
        assert abs(x.var() - variance) <= 0.06 * variance
    matrix = np.array(communication_matrix([5, 0, 100, 33], [46, 46, 46], 7))
    assert matrix.sum(axis=1).tolist() == [5, 0, 100, 33] and matrix.sum(axis=0).tolist() == [46, 46, 46]


def test_shards_are_even_gapless_and_whole(spark, monkeypatch):
    rows = [(i, f"t{i}", i) for i in range(500)] + [(None, None, None), (7, "t7", 7), (7, "t7", 7)]
    df = spark.createDataFrame(rows, "id long, rank string, page long").withColumn("slot", F.lit("replaced"))
    for per_page in (50_000, 9):
        monkeypatch.setattr(sharding, "ROWS_PER_PAGE", per_page)
        got = shuffle_into_shards(df, 6, seed=3).collect()
        assert sorted((tuple(r)[:3] for r in got), key=repr) == sorted(rows, key=repr)
        slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(6)}
        assert all(v == list(range(len(v))) for v in slots.values())
        assert sorted(map(len, slots.values())) == [83, 84, 84, 84, 84, 84]
        again = shuffle_into_shards(df.repartition(5), 6, seed=3).collect()
        assert sorted(got, key=repr) == sorted(again, key=repr)  # the rows decide, not their partitions
    assert shuffle_into_shards(df.limit(0), 6).count() == 0


def test_every_row_is_as_likely_in_every_shard(spark):
    df, seen = spark.range(40), np.zeros((40, 4))
    for seed in range(40):
        for r in shuffle_into_shards(df, 4, seed=seed).collect():
            seen[r.id, r.shard] += 1
    assert ((seen - 10) ** 2 / 10).sum() < 200  # chi-squared with 117 degrees of freedom
