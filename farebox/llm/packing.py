"""Packing tokenized documents into sequences of one length, with best-fit decreasing.

A document longer than a sequence is first cut into full windows and one rest.
Pieces are then placed from the longest to the shortest, each in the open
window with the least room that still takes it.  Equal lengths are
interchangeable, so the placement is worked out on the counts of each length
(at most one per token of a sequence, whatever the number of documents), and
every piece looks its place up by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.bpe import library_words, shared_encoder, text_parts, tokenizer_path
from farebox.llm.runtime import durable, read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
# Ranks are counted within parts of about this many rows, but in 64 parts at least.
ROWS_PER_PART, LEAST_PARTS = 200_000, 64


class Placement(NamedTuple):
    """Pieces of one length, from rank `first` on, that go `per_window` each to `windows` windows from `window` on."""

    length: int
    first: int
    windows: int
    per_window: int
    window: int
    offset: int


class RoomTree:
    """Segment tree over the room left: which rooms have an open window, and the least such room from a given one."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.size)

    def mark(self, room: int, there: bool) -> None:
        i = room + self.size
        self.any[i] = there
        while i > 1:
            i //= 2
            self.any[i] = self.any[2 * i] or self.any[2 * i + 1]

    def tightest(self, least: int) -> int | None:
        i = least + self.size
        while not self.any[i]:
            while i & 1:  # a right child: climb
                i //= 2
            if not i:
                return None
            i += 1
            if i & (i - 1) == 0:  # past the last leaf of its level
                return None
        while i < self.size:
            i = 2 * i if self.any[2 * i] else 2 * i + 1
        return i - self.size


def best_fit_placements(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Best-fit decreasing on the number of pieces of each length, from 1 to `capacity`."""
    open_windows: dict[int, list[tuple[int, int]]] = {}  # by room, ranges of windows: first, number
    tree, made, placements = RoomTree(capacity), 0, []
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room = tree.tightest(length)
            if room is None:
                room, new = capacity, -(-(total - done) // (capacity // length))
                open_windows[room] = [(made, new)]
                made += new
            # A window that has taken one piece is the tightest for the next, until it is full.
            each = room // length
            window, n = open_windows[room].pop()
            take = min(n, (total - done) // each)
            if not take:
                take, each = 1, total - done
            if take < n:
                open_windows[room].append((window + take, n - take))
            tree.mark(room, bool(open_windows[room]))
            placements.append(Placement(length, done, take, each, window, capacity - room))
            done += take * each
            if left := room - each * length:
                open_windows.setdefault(left, []).append((window, take))
                tree.mark(left, True)
    return placements


def token_pieces(df: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 text_col: str = "text") -> DataFrame:
    """Encode each text, close it with `end_id` and cut it into pieces of at most `capacity` tokens.

    Returns a row per piece: the other columns of `df`, `start`, `length`,
    `doc_tokens` and `ids` (little-endian 32-bit token ids).  A null or empty
    text is one piece that holds only `end_id`.
    """
    shared = shared_encoder(df.sparkSession, tokenizer, library_words)
    made = ("start", "length", "doc_tokens", "ids")
    rest = [c for c in df.columns if c != text_col and c not in made]
    packed = df.select(F.col(f"`{text_col}`").alias("text"), F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared(), end_id.to_bytes(4, "little")
        for batch in batches:
            for first, texts in text_parts(batch.column(0)):
                owner, start, total, ids = [], [], [], []
                for i, text in enumerate(texts, first):
                    found = encoder.encode(text) + end
                    for at in range(0, len(found), 4 * capacity):
                        owner.append(i)
                        start.append(at // 4)
                        total.append(len(found) // 4)
                        ids.append(found[at : at + 4 * capacity])
                lengths = np.array(list(map(len, ids)), np.int64) // 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()), pa.array(lengths),
                     pa.array(total, pa.int64()), pa.array(ids, pa.binary())], ["rest", *made])

    kinds = packed.select("rest").schema.add("start", "long").add("length", "long").add("doc_tokens", "long").add("ids", "binary")
    return packed.mapInArrow(cut, kinds).select("rest.*", *made)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length") -> DataFrame:
    """Add `sequence_id` (from 0) and `offset` (the tokens before the piece in its sequence) to every piece.

    Lengths lie between 1 and `capacity`; other lengths, and null, raise an
    error.  Columns of `pieces` with the new names are replaced.  Which of
    several pieces of one length takes which place is arbitrary.
    """
    spark, length = pieces.sparkSession, F.col(f"`{length_col}`")
    rest = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    row = durable(pieces.select(F.struct(*rest).alias("row"), length.cast("long").alias("length")))
    counts = {r["length"]: r["count"] for r in row.groupBy("length").count().collect()}
    if bad := [n for n in counts if n is None or not 1 <= n <= capacity]:
        raise ValueError(f"pieces must have 1 to {capacity} tokens, not {bad[0]}")
    plan = json.dumps(best_fit_placements(counts, capacity))
    placement = "struct<length:long, first:long, windows:long, each:long, window:long, offset:long>"
    places = (spark.range(1).select(F.explode(F.from_json(F.lit(plan), "array<array<long>>")).alias("p"))
                   .select(F.struct(*(F.col("p")[i] for i in range(6))).cast(placement).alias("p"))
                   .groupBy(F.col("p.length").alias("length")).agg(F.sort_array(F.collect_list(F.struct("p.first", "p"))).alias("places")))

    parts = max(LEAST_PARTS, sum(counts.values()) // ROWS_PER_PART)
    work = row.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (work.groupBy("length", "part").count()
                  .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead")))
    ranked = (work.withColumn("within", F.row_number().over(Window.partitionBy("length", "part").orderBy(F.xxhash64(F.lit(1), "row"))) - 1)
                  .join(starts, ["length", "part"]).withColumn("rank", F.col("within") + F.col("ahead")))
    placed = (ranked.join(F.broadcast(places), "length")  # at most one row for each length
                    .withColumn("p", F.element_at(F.filter("places", lambda x: x["first"] <= F.col("rank")), -1)["p"])
                    .withColumn("nth", F.col("rank") - F.col("p.first")))
    return placed.select("row.*", F.expr("p.window + nth DIV p.each").alias("sequence_id"),
                         F.expr("p.offset + (nth % p.each) * length").alias("offset"))


def packed_documents_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; each piece with the checksum of its ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer or tokenizer_path())
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
