"""Groups of near-duplicate documents, by one-permutation MinHash.

Every text is cut into word shingles.  One hash of each shingle fills a fixed
number of bins; empty bins borrow from a filled one chosen by a hash of their
own (optimal densification).  Runs of bins form the bands, and documents that
agree on a band share a bucket.  Each bucket proposes a star: every member with
the bucket's smallest id, so proposals grow with the members, not their pairs.
All proposals are confirmed on the full shingle sets.  Buckets whose members
then still belong to different groups compare members across those groups, so
no link hidden by the star is lost.  There, a bitmap of each set first rules out
pairs that cannot be similar enough: a bit that only one set has stands for a
shingle that only this one has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.graph import connected_components
from farebox.llm.runtime import durable, read_table
from farebox.llm.shingles import WordHasher, mix, shared

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# With 32 bands of 4 bins, a pair at the similarity bound misses every bucket
# with a probability of (1 - 0.75**4)**32, about 5 in a million.
BANDS, BAND_BINS = 32, 4
BITMAP_WORDS = 16  # 64 bits each


class BandHasher:
    """Turns a shingle set into band hashes."""

    def __init__(self, bands: int, bins_per_band: int):
        bins = 1 << (bands * bins_per_band - 1).bit_length()
        self.shape = bands, bins_per_band
        self.edges = (np.arange(bins, dtype=np.uint64) * np.uint64((1 << 64) // bins))
        lenders = mix(np.arange(bins * bins, dtype=np.uint64) + np.uint64(7)).reshape(bins, bins)
        self.lenders = np.argsort(lenders, axis=1)  # the order in which an empty bin asks the others
        self.salt = mix(np.arange(bands * bins_per_band, dtype=np.uint64) + np.uint64(99)) | np.uint64(1)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """`shingles`: hashes in ascending order, at least one; a bin's minimum is then its first."""
        at = np.searchsorted(shingles, self.edges)
        filled = np.append(at[1:], len(shingles)) > at
        empty = np.flatnonzero(~filled)
        if len(empty):
            order = self.lenders[empty]
            at[empty] = at[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
        values = mix(shingles[at[: len(self.salt)]]) * self.salt
        return mix(values.reshape(self.shape).sum(axis=1, dtype=np.uint64))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, a 128-bit key of the set, its band hashes (none for an empty set) and its bitmap."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, hasher = WordHasher(), BandHasher(BANDS, BAND_BINS)
        for batch in batches:
            sizes, keys, bands, bits = [], [], [], []
            for s in words.shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                keys.append((int(mix(s).sum(dtype=np.uint64)), int(mix(s + np.uint64(11)).sum(dtype=np.uint64))))
                bands.append(hasher.bands(s).view(np.int64) if len(s) else None)
                bitmap = np.zeros(64 * BITMAP_WORDS, np.uint8)
                bitmap[s % np.uint64(64 * BITMAP_WORDS)] = 1
                bits.append(np.packbits(bitmap).view(np.int64))
            key = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(key[:, 0]), pa.array(key[:, 1]),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["id", "size", "key_1", "key_2", "bands", "bits"])

    return docs.mapInArrow(sketch, "id long, size long, key_1 long, key_2 long, bands array<long>, bits array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHasher()
        last, held = None, None  # the second documents come sorted, and a star has one of them for many
        for batch in batches:
            keep = []
            seconds = batch.column("b").to_pylist()
            for i, one in enumerate(words.shingle_sets(batch.column("text_a"), width)):
                if seconds[i] != last:
                    last, held = seconds[i], next(words.shingle_sets(batch.column("text_b").slice(i, 1), width))
                both = shared(one, held)
                keep.append(100 * both >= percent * (len(one) + len(held) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    text = docs.toDF("id", "text")
    with_first = pairs.join(text, F.col("a") == F.col("id")).select("a", "b", F.col("text").alias("text_a"))
    with_both = with_first.join(text, F.col("b") == F.col("id")).select("a", "b", "text_a", F.col("text").alias("text_b"))
    return with_both.mapInArrow(confirm, "a long, b long")


def _may_be_similar(percent: int) -> str:
    """Whether x and y, by their sizes and bitmaps, can have `percent` of their union in common."""
    alone = {a: " - ".join([f"{a}.size", *(f"bit_count({a}.w{i} & ~{b}.w{i})" for i in range(BITMAP_WORDS))]) for a, b in ("xy", "yx")}
    return f"{100 + percent} * least({alone['x']}, {alone['y']}) >= {percent} * (x.size + y.size)"


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Link documents whose shingle sets have at least `percent` of their union in common.

    Returns a row for each row of `docs`: the id, `n_shingles` (the size of its
    set), `component_id` (the smallest id reachable over links, itself
    included) and `kept` (whether that is its own id).  Texts that are null or
    hold no word have an empty set and link with nothing.  Rows without an id
    link with nothing either: their component is null and they are kept.  Rows
    that repeat an id count as copies of one document.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = durable(_sketches(docs, width))
    filled = sketches.where("size > 0 AND id IS NOT NULL")

    # Equal sets form one class, which its smallest id stands for from here on.
    key = ["key_1", "key_2", "size"]
    classes = durable(filled.groupBy(*key).agg(F.min("id").alias("head"), F.min_by("bands", "id").alias("bands"),
                                               F.min_by("bits", "id").alias("bits")))
    members = classes.select("head", F.col("size"), F.explode("bands").alias("bucket"))
    stars = members.groupBy("bucket").agg(F.min("head").alias("centre"), F.max("head").alias("last")).where("centre <> last")
    members = durable(members.join(stars, "bucket").select("bucket", "head", "size", "centre"))

    proposed = (members.where("head <> centre").select(F.col("head").alias("a"), F.col("centre").alias("b")).distinct())
    links = durable(_confirmed(proposed, docs, width, percent))
    groups = connected_components(links)

    # Buckets that still hold several groups: compare members across groups.
    placed = members.join(groups, F.col("head") == F.col("node"), "left").select(
        "bucket", "head", "size", "centre", F.coalesce("component", "head").alias("part"))
    mixed = placed.groupBy("bucket").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("bucket")
    bitmaps = classes.select("head", *[F.col("bits")[i].alias(f"w{i}") for i in range(BITMAP_WORDS)])
    placed = placed.join(mixed, "bucket").join(bitmaps, "head")
    across = (placed.alias("x").join(placed.alias("y"), F.expr(
        f"x.bucket = y.bucket AND x.part <> y.part AND x.head > y.head AND x.head <> y.centre AND y.head <> x.centre AND {_may_be_similar(percent)}"))
        .select(F.col("x.head").alias("a"), F.col("y.head").alias("b")).distinct())
    more = durable(_confirmed(across, docs, width, percent))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    heads = classes.join(groups, F.col("head") == F.col("node"), "left").select(
        *key, F.coalesce("component", "head").alias("component"))
    found = sketches.select("id", *key).join(heads, key, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
