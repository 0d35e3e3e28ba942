"""Word shingles of texts as 64-bit hashes, computed over whole Arrow text columns.

Words are runs of characters other than the six ASCII blanks, with A-Z
lower-cased.  A text's shingles are its distinct runs of `width` words; a text
with fewer words has one shingle, the whole run; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000
_STEP = 0x9E3779B97F4A7C15  # odd, so that its powers are invertible modulo 2**64
_MIX_1, _MIX_2 = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finisher); one-to-one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(_MIX_1)
    x ^= x >> np.uint64(27)
    x *= np.uint64(_MIX_2)
    x ^= x >> np.uint64(31)
    return x


class WordHasher:
    """Hashes the words of many texts at once.  Built once per task."""

    def __init__(self):
        code = np.arange(256)
        lower = np.where((code >= 65) & (code <= 90), code + 32, code)
        self.value = mix(lower.astype(np.uint64) + np.uint64(1))
        self.blank = (code == 32) | ((code >= 9) & (code <= 13))
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.power) < n:
            def powers(base):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)
            self.power, self.inverse = powers(_STEP), powers(pow(_STEP, -1, 1 << 64))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes in reading order, and for each the index of its text."""
        if not len(data):
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        inside = ~self.blank[data]
        border = np.zeros(len(data) + 1, bool)  # where one text ends and the next begins
        border[offsets] = True
        start = np.flatnonzero(inside & (border[:-1] | ~np.append(False, inside[:-1])))
        end = np.flatnonzero(inside & (border[1:] | ~np.append(inside[1:], False))) + 1
        hashes = np.empty(len(start), np.uint64)
        k = 0
        while k < len(start):  # in stretches of words, so that memory stays small for long texts
            a = start[k]
            n = max(k + 1, int(np.searchsorted(end, a + SLICE_BYTES, "right")))
            b = end[n - 1]
            self._grow(b - a + 1)
            total = np.zeros(b - a + 1, np.uint64)
            np.cumsum(self.value[data[a:b]] * self.power[: b - a], out=total[1:])
            s = start[k:n] - a
            hashes[k:n] = (total[end[k:n] - a] - total[s]) * self.inverse[s]
            k = n
        return mix(hashes), np.searchsorted(offsets, start, "right") - 1

    def shingle_sets(self, texts: pa.Array, width: int) -> Iterator[np.ndarray]:
        """For each text, its distinct shingle hashes in ascending order."""
        for data, offsets in text_slices(texts):
            words, owner = self.words(data, offsets)
            first = np.searchsorted(owner, np.arange(len(offsets)))
            runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
            for j in range(width):
                runs += words[j : j + len(runs)] * np.uint64(pow(_STEP, j + 1, 1 << 64))
            runs = mix(runs)
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                if b - a >= width:
                    yield np.unique(runs[a : b - width + 1])
                elif b > a:
                    steps = np.array([pow(_STEP, j + 1, 1 << 64) for j in range(b - a)], np.uint64)
                    yield mix(np.array([(words[a:b] * steps).sum(dtype=np.uint64) + np.uint64(b - a)], np.uint64))
                else:
                    yield runs[:0]


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and offsets of consecutive texts, about `SLICE_BYTES` at a time; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two ascending arrays of distinct values have in common."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())
