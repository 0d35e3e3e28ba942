"""How a chain of document filters interacts, whatever order its filters run in.

Every document has a mask of the filters that it fails.  The masks of a part of
the corpus form a decision diagram with one level for each filter, whose paths
carry document counts.  Swapping two neighbouring levels turns the diagram for
one order of filters into that of the next, until all orders are done.  The path
of documents that pass everything then shows what each filter removes and leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.runtime import read_table

WORD = r"[^\x20\x09-\x0D]+"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 100, 80, 10
STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"

Counts = tuple[int, ...]  # all documents, good ones, toxic ones


class FailureDiagram:
    """A decision diagram over failure masks, which knows the counts below each node.

    `levels[i]` holds the nodes that ask for filter `order[i]`, each a list of
    two children: for documents that pass it and for those that fail.  Below the
    last level stand the counts themselves.  Equal subdiagrams are one node.
    """

    def __init__(self, filters: int, masks: dict[int, Counts]):
        self.order = list(range(filters))
        self.levels: list[list[list]] = [[] for _ in self.order]
        self.nothing = (0,) * len(next(iter(masks.values()), (0,)))
        self.top = self._build(0, masks, [{} for _ in self.order])

    def _build(self, level: int, masks: dict[int, Counts], made: list[dict]) -> list | Counts:
        if level == len(self.order):
            return next(iter(masks.values()), self.nothing)
        bit = 1 << self.order[level]
        passed = self._build(level + 1, {m: n for m, n in masks.items() if not m & bit}, made)
        failed = self._build(level + 1, {m: n for m, n in masks.items() if m & bit}, made)
        return self._node(level, passed, failed, made[level])

    def _node(self, level: int, passed: list | Counts, failed: list | Counts, made: dict) -> list:
        key = tuple(child if isinstance(child, tuple) else id(child) for child in (passed, failed))
        if key not in made:
            made[key] = [passed, failed]
            self.levels[level].append(made[key])
        return made[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of `level` and the next one.  Only the nodes of these two levels change."""
        self.order[level : level + 2] = reversed(self.order[level : level + 2])
        self.levels[level + 1], made = [], {}
        for node in self.levels[level]:
            (both_pass, then_fails), (fails_first, both_fail) = node
            node[:] = self._node(level + 1, both_pass, fails_first, made), self._node(level + 1, then_fails, both_fail, made)

    def total(self, node: list | Counts) -> Counts:
        return node if isinstance(node, tuple) else tuple(map(sum, zip(*map(self.total, node))))

    def steps(self) -> Iterator[tuple[int, Counts, Counts]]:
        """Along the path of documents that pass everything: each filter, what it leaves and what it removes."""
        node = self.top
        for f in self.order:
            passed, failed = node
            yield f, self.total(passed), self.total(failed)
            node = passed


def swaps_through_all_orders(n: int) -> Iterator[int]:
    """Positions of neighbours to swap, one after another, so that n things take all their orders once."""
    if n < 2:
        return
    inner = swaps_through_all_orders(n - 1)
    for turn in range(math.factorial(n - 1)):
        yield from range(n - 2, -1, -1) if turn % 2 == 0 else range(n - 1)
        if turn < math.factorial(n - 1) - 1:
            yield next(inner) + (turn % 2 == 0)  # the last thing stands in front after each run to the left


def audit_orders(masks: dict[int, Counts], names: str) -> list[tuple]:
    """A row for each step of each order of filters: the columns of `STEPS` without the part."""
    diagram = FailureDiagram(len(names), masks)
    fails = [sum(n[0] for m, n in masks.items() if m >> f & 1) for f in range(len(names))]
    alone = [masks.get(1 << f, (0,))[0] for f in range(len(names))]
    rows, removed_in_all = [], [0] * len(names)

    def walk() -> None:
        order = "".join(names[f] for f in diagram.order)
        for step, (f, kept, removed) in enumerate(diagram.steps(), 1):
            removed_in_all[f] += removed[0]
            rows.append((order, step, f, kept[0], removed[0], fails[f] - removed[0], alone[f], removed[1], removed[2]))

    walk()
    for level in swaps_through_all_orders(len(names)):
        diagram.swap(level)
        walk()
    return [(order, step, *counts, removed_in_all[f]) for order, step, f, *counts in rows]


def audit_filters(masks: DataFrame, names: str) -> DataFrame:
    """Audit all orders of the filters that `names` gives one letter each.

    `masks` has the columns `part`, `mask` (bit i: the document fails filter i),
    `good`, `toxic` (0 or 1) and `n`, the number of such documents.  Returns the
    columns of `STEPS`, a row for every part, order and step; the documents of a
    null part count as those of the empty string.
    """
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [f.split()[0] for f in STEPS.split(", ")]
        kinds = [{"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[f.split()[1]] for f in STEPS.split(", ")]
        for batch in batches:
            for part in batch.to_pylist():
                rows = [(part["part"], *row) for row in audit_orders({m["mask"]: (m["n"], m["good"], m["toxic"]) for m in part["masks"]}, names)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], columns)

    counted = (masks.groupBy(F.coalesce("part", F.lit("")).alias("part"), F.col("mask").cast("int").alias("mask"))
                    .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))
    # One row for each part, with at most one entry for each mask.
    return counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks")).mapInArrow(audit, STEPS)


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself.

    0: under 100 words; 1: under 80% distinct words; 2: over 10% capital
    letters; 3: a sign of markup or code.  Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [F.size(words) < LEAST_WORDS, 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
             100 * capitals > MOST_CAPITALS_PERCENT * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failure_masks(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """How many documents of each part fail which filters: those of `text_failures`, and bit 4 for copies.

    `docs` has `doc_id`, `text` and a part.  A document is a copy if its text is
    that of a smaller id, wherever that one stands; a null id is larger than all
    others.  `labels` (`doc_id`, `quality`, `toxic`) may say nothing about a
    document, or repeat itself.
    """
    judged = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                                          F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    seen = docs.select("doc_id", F.col(f"`{part_col}`").cast("string").alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(F.col("text")).alias("mask"))
    known = (seen.join(judged, "doc_id", "left").fillna(0, ["good", "toxic"])
                 .select("*", F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id").alias("id")))
    # Copies are counted before they meet, so that a text of a third of all documents is a few rows by then.
    kind = ["digest", "part", "mask", "good", "toxic"]
    groups = known.groupBy(*kind, "id").agg(F.count("*").alias("n")).groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    first = groups.withColumn("least", F.min("first.id").over(Window.partitionBy("digest")))
    originals = F.when(F.col("first.id") == F.col("least"), F.col("first.n")).otherwise(0)
    split = first.select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", originals.alias("n")), F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - originals).alias("n")))).alias("x"))
    return split.select("part", "good", "toxic", "x.mask", "x.n").where("n > 0 OR mask < 16")


def filter_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five filters over all documents by language: length, repetition, capitals, markup and exact copies."""
    return audit_filters(failure_masks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")), "ABCDE")


FILTER_INTERACTIONS_SQL = r"""
WITH doc AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failed AS (
    SELECT part, coalesce(quality = 1, FALSE)::INT AS good, coalesce(l.toxic = 1, FALSE)::INT AS toxic,
           {'A': len(words) < 100,
            'B': 100 * list_unique(words) < 80 * len(words),
            'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
            'D': regexp_matches(text, '[#$%&*|]'),
            'E': d.doc_id > min(d.doc_id) OVER (PARTITION BY text)} AS f
    FROM doc d LEFT JOIN labels l ON d.doc_id = l.doc_id
), fails AS (
    SELECT part, good, toxic, concat(CASE WHEN f.A THEN 'A' END, CASE WHEN f.B THEN 'B' END, CASE WHEN f.C THEN 'C' END,
                                     CASE WHEN f.D THEN 'D' END, CASE WHEN f.E THEN 'E' END) AS mask, count(*) AS n
    FROM failed GROUP BY ALL
), letter AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letter a, letter b, letter c, letter d, letter e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (SELECT filter_order, unnest(range(1, 6)) AS step FROM orders),
hit AS (
    SELECT part, filter_order, step, n, good, toxic, mask, filter_order[step] AS filter,
           contains(mask, filter_order[step]) AS fails_it,
           length(mask) > length(translate(mask, filter_order[1:step - 1], '')) AS gone
    FROM fails, steps
), counted AS (
    SELECT part, filter_order, step, filter,
           coalesce(sum(n) FILTER (NOT gone AND NOT fails_it), 0) AS kept,
           coalesce(sum(n) FILTER (NOT gone AND fails_it), 0) AS removed,
           coalesce(sum(n) FILTER (gone AND fails_it), 0) AS redundant,
           coalesce(sum(n) FILTER (mask = filter), 0) AS unique_fails,
           coalesce(sum(n * good) FILTER (NOT gone AND fails_it), 0) AS good_lost,
           coalesce(sum(n * toxic) FILTER (NOT gone AND fails_it), 0) AS toxic_lost
    FROM hit GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, filter) AS shapley
FROM counted
"""
