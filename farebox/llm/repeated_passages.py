"""Removal of passages that stand more than once in a corpus, down to the byte.

A passage is repeated if its `window` bytes also start anywhere else.  Every
window is led by an anchor, the stretch inside it with the smallest hash, so
equal windows have equal anchors at equal distances.  Consecutive windows with
the same anchor make up a segment.  Segments that are equal as a whole are
counted by their hash.  Only where different segments share an anchor are their
texts brought together: a suffix array over blocks of bytes, aligned to the
anchor, finds the stretches long enough to hold a repeated window, and the
windows there are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.runtime import durable, read_table
from farebox.llm.shingles import mix, text_slices
from farebox.llm.suffixes import longest_repeats

WINDOW, ANCHOR, BLOCK = 400, 64, 16
_STEP = 0x9E3779B97F4A7C15


class ByteHasher:
    """Hashes of any stretch of a text in constant time."""

    def __init__(self):
        self.value = mix(np.arange(1, 257, dtype=np.uint64))
        self.power = self.inverse = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(self.power) <= len(data):
            for name, base in (("power", _STEP), ("inverse", pow(_STEP, -1, 1 << 64))):
                steps = np.full(2 * len(data) + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.power[: len(data)], out=self.total[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start])


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of every `width` neighbouring ones."""
    n = len(x)
    padded = np.full(-(-n // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:n] = x
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def segments(hasher: ByteHasher, data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Of all segments: the text's index, the anchor, the first and the last window's start (all within `data`)."""
    none = (np.empty(0, np.int64),) * 4
    if len(data) < window:
        return none
    hasher.load(data)
    at = np.arange(len(data) - ANCHOR + 1)
    bits = np.uint64(int(len(data)).bit_length())
    keys = (hasher.hashes(at, at + ANCHOR) >> bits << bits) | at.astype(np.uint64)  # of equal hashes, the first counts
    anchor = (sliding_least(keys, window - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    whole = np.arange(len(anchor)) + window <= offsets[owner + 1]  # windows that stay within their text
    start = np.flatnonzero(whole)
    if not len(start):
        return none
    new = np.flatnonzero(np.append(True, (np.diff(anchor[start]) != 0) | (np.diff(owner[start]) != 0) | (np.diff(start) != 1)))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    return owner[first], anchor[first], first, last


def _segment_rows(docs: DataFrame, window: int) -> DataFrame:
    """id, anchor (its hash), whole (hash of the segment) and place of every segment.

    A place packs where the segment starts, the bytes before its anchor and the
    number of its windows into one number, since there are many segments.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ByteHasher()
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column(1)):
                owner, anchor, first, last = segments(hasher, data, offsets, window)
                if len(owner):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(owner + done)), pa.array(hasher.hashes(anchor, anchor + ANCHOR).view(np.int64)),
                         pa.array(hasher.hashes(first, last + window).view(np.int64)),
                         pa.array((first - offsets[owner]) << 32 | (anchor - first) << 16 | last - first + 1)],
                        ["id", "anchor", "whole", "place"])
                done += len(offsets) - 1

    return docs.mapInArrow(find, "id long, anchor long, whole long, place long")


def _compare(window: int):
    """For the different segments of one anchor, the runs of their windows that another one repeats."""

    def compare(table: pa.Table) -> pa.Table:
        texts, lead, windows = table["text"].to_pylist(), table["lead"].to_numpy(), table["windows"].to_numpy()
        blocks, sizes = [], []
        for text, before in zip(texts, lead):
            skip = int(before) % BLOCK
            n = (len(text) - skip) // BLOCK
            blocks.append(np.frombuffer(text, f"V{BLOCK}", n, skip))
            sizes.append(n)
        known: dict[bytes, int] = {}
        symbols: list[int] = []
        for own in blocks:
            symbols += [known.setdefault(b, len(known) + 1) for b in own.tolist()]
            symbols.append(0)
        runs, hasher, at = longest_repeats(symbols), ByteHasher(), 0
        enough = (window - BLOCK + 1) // BLOCK  # full blocks in any window
        who, start, found = [], [], []
        for i, (text, n) in enumerate(zip(texts, sizes)):
            own = np.array(runs[at : at + n]) >= enough
            at += n + 1
            starts = np.arange(windows[i])
            first_block = -(-(starts - int(lead[i]) % BLOCK) // BLOCK)
            starts = starts[own[np.minimum(first_block, n - 1)]] if n else starts
            if len(starts):
                hasher.load(np.frombuffer(text, np.uint8))
                who.append(np.full(len(starts), i))
                start.append(starts)
                found.append(hasher.hashes(starts, starts + window))
        if not who:
            return table.select(["id", "start"]).slice(0, 0).append_column("windows", pa.array([], pa.int32()))
        who, start = np.concatenate(who), np.concatenate(start)
        _, same, count = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        who, start = who[count[same] > 1], start[count[same] > 1]
        new = np.flatnonzero(np.append(True, (np.diff(who) != 0) | (np.diff(start) != 1))) if len(who) else np.empty(0, np.int64)
        length = np.diff(np.append(new, len(who)))
        return pa.table({"id": table["id"].take(pa.array(who[new])), "start": pa.array((table["start"].to_numpy()[who[new]] + start[new]).astype(np.int32)),
                         "windows": pa.array(length.astype(np.int32))})
    return compare


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every byte out of the texts that lies in a `window`-byte string which also starts anywhere else.

    Strings are judged on the given texts as UTF-8, never across texts; the
    first copy goes as well.  The text loses these bytes, and the rest of any
    character that a cut divides; a text without a cut stays as it is.  Adds
    `kept` (the bytes left over, with parts of characters), `n_bytes`,
    `n_removed` and `n_spans` (removed stretches).  A null text counts as empty.  Ids have to be
    unique; texts without an id are neither cut nor compared.  Other columns stay.
    """
    if not 2 * ANCHOR <= window < 1 << 16:
        raise ValueError(f"window must be between {2 * ANCHOR} and {(1 << 16) - 1}")
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    rows = _segment_rows(docs, window)
    start, lead, windows = (F.expr(e).cast("int").alias(n) for n, e in (
        ("start", "shiftright(place, 32)"), ("lead", "shiftright(place, 16) & 65535"), ("windows", "place & 65535")))
    # Equal segments are counted as one class, with one of them to stand for it.
    classes = durable(rows.groupBy("whole").agg(F.count("*").alias("copies"), F.min(F.struct("id", "place", "anchor")).alias("one")))
    repeated = rows.join(classes.where("copies > 1").select("whole"), "whole", "left_semi").select("id", start, windows)

    # Different segments with one anchor: bring their texts together.
    ones = classes.select("one.*")
    several = ones.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = (ones.join(several, "anchor").select("id", F.struct(start, "anchor", lead, windows).alias("s"))
                  .groupBy("id").agg(F.collect_list("s").alias("s")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, text, own in zip(*(batch.column(c) for c in range(3))):
                data = text.as_py().encode("utf-8")
                out += [(i.as_py(), s["anchor"], s["lead"], s["start"], s["windows"], data[s["start"] : s["start"] + s["windows"] + window - 1])
                        for s in own.as_py()]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], kind) for k, kind in enumerate(kinds)],
                                             ["id", "anchor", "lead", "start", "windows", "text"])

    texts = docs.join(wanted, "id").mapInArrow(cut, "id long, anchor long, lead int, start int, windows int, text binary")
    partly = texts.groupBy("anchor").applyInArrow(_compare(window), "id long, start int, windows int")
    found = durable(repeated.unionByName(partly).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("runs")))

    rest = [c for c in df.columns if c not in (text_col, "kept", "n_bytes", "n_removed", "n_spans")]
    whole = df.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest"), F.col(f"`{text_col}`").alias("text"),
                      F.col(f"`{id_col}`").cast("long").alias("id")).join(found, "id", "left").select("rest", "text", "runs")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, left, counts = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode("utf-8")
                parts, end, removed, spans = [], 0, 0, 0
                for start, stop in sorted((r["start"], r["start"] + r["windows"] + window - 1) for r in runs.as_py() or ()):
                    if start > end or not spans:
                        spans += 1
                        parts.append(data[end:start])
                        end = start
                    removed += max(0, stop - end)
                    end = max(end, stop)
                parts.append(data[end:])
                kept.append(b"".join(parts))
                left.append("".join(p.decode("utf-8", "ignore") for p in parts) if spans else text.as_py())
                counts.append((len(data), removed, spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(left, pa.string()), pa.array(kept, pa.binary()), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3))],
                ["rest", "text", "kept", "n_bytes", "n_removed", "n_spans"])

    kinds = whole.select("rest").schema.add("text", "string").add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return whole.mapInArrow(remove, kinds).select("rest.*", F.col("text").alias(text_col), "kept", "n_bytes", "n_removed", "n_spans")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that stand elsewhere too."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "text")
