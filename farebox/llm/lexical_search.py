"""Ranked search for the words of a query, term at a time with a limited set of accumulators.

One pass over the documents keeps, for each, its length and how often it holds
the terms of the queries.  Blocks of documents are then searched independently.
A query takes its terms from the rarest on, and documents gather scores in
accumulators.  Once what the remaining terms can add is less than the k-th best
score so far, no new accumulator is opened; those that exist are completed
exactly.  The best of all blocks are the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.bpe import text_parts
from farebox.llm.runtime import read_table, written
from farebox.llm.vectors import best_per_query

TOP = 50
# Queries are answered in rounds, so that the terms of one round fit into every task.
QUERIES_PER_ROUND, QUERY_BYTES_PER_ROUND = 10_000, 32_000_000
POSTINGS_PER_BLOCK = 4_000_000
# Letters, digits and everything beyond ASCII, in UTF-8; bytes.lower changes A-Z alone.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def terms(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode("utf-8").lower())


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that `holding` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_scores(weight: np.ndarray, times: np.ndarray, length_share: np.ndarray) -> np.ndarray:
    """What `times` occurrences of a term add to a document's score.  Whole numbers, rounded down."""
    return weight * (1_000_000_000 * times // (1000 * times + 20 * length_share))


class Postings(NamedTuple):
    """A block of documents in ascending order of id.  Term t stands in documents `owner[first[t]:first[t + 1]]` and adds `score` there."""

    ids: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    score: np.ndarray


def search_block(block: Postings, query: np.ndarray, k: int, beaten: int) -> tuple[np.ndarray, np.ndarray]:
    """The block's documents that may be among the `k` best for a query, and their exact scores.

    `query` lists terms from the rarest on.  Documents that score less than
    `beaten` are of no interest.
    """
    spans = [(block.first[t], block.first[t + 1]) for t in query]
    most = np.array([block.score[a:b].max(initial=0) for a, b in spans], np.int64)
    rest = np.append(np.cumsum(most[::-1])[::-1], 0)  # what the terms from here on can add
    total, opened = np.zeros(len(block.ids), np.int64), None
    for i, (a, b) in enumerate(spans):
        if opened is None:
            partial = total[total > 0]
            floor = max(beaten, int(np.partition(partial, -k)[-k]) if len(partial) >= k else 0)
            if rest[i] < floor:  # equal scores may still win by their id
                opened = total > 0
        owner, score = block.owner[a:b], block.score[a:b]
        if opened is not None:
            known = opened[owner]
            owner, score = owner[known], score[known]
        total[owner] += score  # a term lists a document once
    found = np.flatnonzero(total > 0)
    found = found[np.argsort(-total[found], kind="stable")[:k]]
    return block.ids[found], total[found]


def _numbered_terms(df: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document with terms its id, its length in terms, and the numbers and frequencies of the given terms."""
    shared = df.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            for first, texts in text_parts(batch.column(1)):
                length, ends, found, times = [], [0], [], []
                for text in texts:
                    seen = Counter(terms(text))
                    length.append(seen.total())
                    known = seen.keys() & number.keys()
                    found += map(number.__getitem__, known)
                    times += map(seen.__getitem__, known)
                    ends.append(len(found))
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(length, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["id", "length", "terms", "times"])

    return df.mapInArrow(count, "id long, length long, terms array<int>, times array<int>").where("length > 0")


def _search(documents: DataFrame, queries: dict, numbers: dict[bytes, int], k: int) -> DataFrame:
    """The `k` best documents for each query within each task: `query` (its position), `id` and `score`."""
    n, length = documents.agg(F.count("*"), F.sum("length")).first()
    holding = dict(documents.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())  # one row for each term of the queries
    weight = np.array([term_weight(n, holding.get(t, 0)) for t in range(len(numbers))], np.int64)
    ranked = [np.array(sorted((numbers[t] for t in asked), key=lambda t: (-weight[t], t)), np.int64) for asked in queries.values()]
    shared = documents.sparkSession.sparkContext.broadcast((weight, ranked))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= POSTINGS_PER_BLOCK:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def postings(table: pa.Table, weight: np.ndarray) -> Postings:
        table = table.combine_chunks().sort_by("id")
        lists, times = (table[c].combine_chunks() for c in ("terms", "times"))
        share = 100 - 50 + 50 * table["length"].to_numpy() * n // length
        term, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
        score = term_scores(weight[term], times.flatten().to_numpy().astype(np.int64), share[owner])
        order = np.argsort(term, kind="stable")
        return Postings(table["id"].to_numpy(), np.searchsorted(term[order], np.arange(len(weight) + 1)), owner[order], score[order])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, ranked = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ranked)
        for table in blocks(batches):
            block = postings(table, weight)
            for q, query in enumerate(ranked):
                ids, scores = best[q]
                more, their = search_block(block, query, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.concatenate([ids, more]), np.concatenate([scores, their])
                order = np.lexsort((ids, -scores))[:k]
                best[q] = ids[order], scores[order]
        for q, (ids, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    return documents.where("id IS NOT NULL").mapInArrow(search, "query long, id long, score long")


def best_matches(docs: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "doc_id", query_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """For each query, the `k` documents with the highest scores above 0, ties to the smaller id.

    Returns `query_col`, `rank` (from 1), `id_col` and `score`.  A score sums,
    over the query's distinct terms, the term's weight times its frequency in
    the document, damped by the document's length.  Queries that share an id,
    null included, are one query with the terms of all.  A document without an
    id counts in the statistics but is never found, and repeated ids are ranked
    one by one.  Texts that are null or without terms match nothing.
    """
    spark, kind = docs.sparkSession, queries.schema[query_col].dataType
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_col).alias("query_id"), F.col(text_col).cast("string").alias("text"))
    rows, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    rounds = max(1, -(-rows // QUERIES_PER_ROUND), -(-size // QUERY_BYTES_PER_ROUND))
    found = spark.createDataFrame([], f"query_id {kind.simpleString()}, {id_col} long, score long")
    for r in range(rounds):
        wanted: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("query_id"), F.lit(rounds)) == r).toLocalIterator():
            wanted.setdefault(row.query_id, set()).update(terms(row.text))
        numbers = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
        counted = written(_numbered_terms(texts, numbers), "query-terms")
        if not numbers or counted.isEmpty():
            continue
        names = spark.createDataFrame(list(enumerate(wanted)), f"query long, query_id {kind.simpleString()}")
        hits = _search(counted, wanted, numbers, k)
        found = found.unionByName(hits.join(F.broadcast(names), "query").select("query_id", F.col("id").alias(id_col), "score"))  # a round's queries are bounded
    return best_per_query(found, k, id_col).withColumnRenamed("query_id", query_col)


def benchmark_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
