"""Uniform random shuffle of a table into shards of exact sizes.

Rows are first dealt to blocks by a hash of their key.  How many rows of each
block go to each shard is drawn as one matrix with the joint distribution that
a uniform shuffle of all rows would give (multivariate hypergeometric, with
the block sizes and the shard sizes as margins).  Each block then permutes its
own rows and cuts them by its row of the matrix; the rows travel to their
shards, and each shard permutes what it has received.  Only the block sizes
reach the driver.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.runtime import read_table

SHARDS = 24
# Blocks, and pages (the parts a shard is permuted in), hold about this many rows,
# but a table is cut in 64 blocks at least, so that small tables use all cores.
ROWS_PER_BLOCK, ROWS_PER_PAGE, LEAST_BLOCKS = 200_000, 50_000, 64


def draw_hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of `drawn` rows, taken at random without replacement, are among the `good` ones.

    Exact rejection sampling (Stadlober's ratio of uniforms); its cost does not
    depend on the numbers, which may be as large as the table.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mean = drawn * good / total
    variance = mean * (bad / total) * ((total - drawn) / max(1, total - 1))
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))

    def weight(k: int) -> float:
        return -(math.lgamma(k + 1) + math.lgamma(good - k + 1) + math.lgamma(drawn - k + 1) + math.lgamma(bad - drawn + k + 1))

    top, centre = weight(mode), mean + 0.5
    width = math.sqrt(8 / math.e) * math.sqrt(variance + 0.5) + 3 - 2 * math.sqrt(3 / math.e)
    while True:
        u, v = 1 - rng.random(), rng.random()
        k = math.floor(centre + width * (v - 0.5) / u)
        if low <= k <= high and 2 * math.log(u) <= weight(k) - top:
            return k


def communication_matrix(blocks: Sequence[int], shards: Sequence[int], seed: int) -> list[list[int]]:
    """A random matrix of counts with the given row sums (blocks) and column sums (shards)."""
    rng, left, matrix = random.Random(seed), list(shards), []
    for size in blocks:
        row, open_rows = [], sum(left)
        for s, room in enumerate(left):
            k = draw_hypergeometric(rng, room, open_rows - room, size - sum(row))
            open_rows -= room
            row.append(k)
            left[s] -= k
        matrix.append(row)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 0, keys: Sequence[str] | None = None,
                        shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Add to every row its shard (from 0) and its slot there (from 0, without gaps).

    Shard sizes differ by one row at most, and every assignment of the rows is
    equally likely over the seeds.  `keys` names the columns that tell rows
    apart (default: all); rows that agree in all of them are interchangeable.
    Nulls are values like any other.  A column of `df` that has one of the new
    names is replaced.  The result depends only on the rows and the seed, so a
    lost task gives the same rows again.
    """
    spark = df.sparkSession
    df = df.select(*(F.col(f"`{c}`") for c in df.columns if c not in (shard_col, slot_col)))
    tied = [f"`{k}`" for k in keys or df.columns]

    def drawn(purpose: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(purpose), *tied)

    rows = df.select(*tied).count()
    blocks = max(LEAST_BLOCKS, -(-rows // ROWS_PER_BLOCK))
    block = F.pmod(drawn(1), F.lit(blocks)).cast("int")
    counts = dict(df.groupBy(block.alias("block")).count().collect())
    sizes = [(rows + shards - 1 - s) // shards for s in range(shards)]
    matrix = communication_matrix([counts.get(b, 0) for b in range(blocks)], sizes, seed)
    ends = [list(itertools.accumulate(row)) for row in matrix]
    plan = spark.range(1).select(F.posexplode(F.from_json(F.lit(str(ends)), "array<array<long>>")).alias("block", "ends"))

    # The rows travel as one struct, so that their column names are free.
    pages = max(1, -(-rows // (shards * ROWS_PER_PAGE)))
    work = df.select(F.struct("*").alias("row"), block.alias("block"), drawn(2).alias("a"), drawn(3).alias("b"),
                     F.pmod(drawn(4), F.lit(pages)).alias("page"))
    in_block = Window.partitionBy("block").orderBy("a", "b")
    dealt = (work.withColumn("rank", F.row_number().over(in_block)).join(plan, "block")
                 .select("row", "page", "a", "b", F.size(F.filter("ends", lambda end: end < F.col("rank"))).alias("shard")))

    # A shard is permuted page by page: rows choose a page at random, then a place in it.
    again = F.xxhash64(F.lit(seed), "a", "b")
    in_page = Window.partitionBy("shard", "page").orderBy(again, "a", "b")
    placed = dealt.withColumn("slot", F.row_number().over(in_page).cast("long") - 1)
    if pages > 1:
        before = Window.partitionBy("shard").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
        starts = (dealt.groupBy("shard", "page").count()
                       .select("shard", "page", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
        placed = placed.join(starts, ["shard", "page"]).withColumn("slot", F.col("slot") + F.col("start"))
    return placed.select("row.*", F.col("shard").alias(shard_col), F.col("slot").alias(slot_col))


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, with the size and checksum of each text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    placed = shuffle_into_shards(docs, SHARDS, keys=["doc_id"])
    text = F.coalesce("text", F.lit("")).cast("binary")
    return placed.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
