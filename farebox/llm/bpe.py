"""Byte-pair encoding and decoding of texts with a tokenization automaton.

The merges of a tokenizer file are compiled into a deterministic automaton
over tokens: its states are the tokens, and an arc leads from one token to
another if the two may stand side by side in an encoded word.  A word has
exactly one path through the automaton that spells it, and that path is its
encoding.  Decoding writes out the labels of the tokens.

Supported are tokenizer files of one kind: byte-pair encoding of lower-cased
text with a word-end suffix, where white space only separates words.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from farebox.llm.runtime import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
HELD_CHUNKS = 200_000  # encoded chunks that a task remembers; more only saves time
SLICE_CHARS = 4_000_000
NEVER = 1 << 60


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it has a visible Latin-1 glyph, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


def later_characters() -> dict[str, str | dict[int, str]]:
    """How the tokenizers library reads characters that Python's older Unicode tables lack.

    `other` has the letters and digits that `regex` knows and the library does
    not, as ranges for a pattern; `lower` has small letters by capital.
    """
    unassigned = "".join(chr(c) for c in range(0x40000) if unicodedata.category(chr(c)) == "Cn")
    newer = "".join(regex.findall(r"[\p{L}\p{N}]", unassigned))
    known = {part for part, _ in Split(Regex(r"[\p{L}\p{N}]"), "removed", invert=True).pre_tokenize_str(newer)}
    codes = np.array([ord(c) for c in newer if c not in known], np.int64)
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1) if len(codes) else []
    small = {ord(c): Lowercase().normalize_str(c) for c in newer}
    return {"other": "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs), "lower": {c: s for c, s in small.items() if s != chr(c)}}


class TokenAutomaton:
    """The automaton of a list of merges.

    It starts with the single symbols, any of which may follow any other.  The
    gadget of merge k = (u, v) then adds the state uv: arcs that led to u lead
    to uv too, arcs that left v leave uv too, and the arc from u to v is cut.
    The copied arcs are not stored: `left`, `right` and `born` say what a state
    was copied from and when, `cut` holds the arcs that merges removed, and
    `follows` looks an arc up through them.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str):
        size = max(vocabulary.values()) + 1
        self.left, self.right, self.born = [0] * size, [0] * size, [-1] * size
        self.cut: dict[int, int] = {}
        self.arcs: dict[int, bool] = {}
        dead = set()
        for k, (a, b) in enumerate(merges):
            u, v, w = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if max(self.born[u], self.born[v]) >= k or self.born[w] >= 0:
                raise ValueError(f"merge {k} does not build a new token from earlier ones")
            if u in dead or v in dead or not self._follows(u, v, k):
                dead.add(w)  # no path reads u and then v any more
            self.cut[u << 32 | v] = k
            self.left[w], self.right[w], self.born[w] = u, v, k
        live = {t: i for t, i in vocabulary.items() if i not in dead}
        self.inner = {t: i for t, i in live.items() if not t.endswith(suffix)}
        self.final = {t.removesuffix(suffix): i for t, i in live.items() if t.endswith(suffix)}
        self.reach: dict[str, int] = {}  # by first four letters, the length of the longest token
        for t in (*self.inner, *self.final):
            if len(t) >= 4:
                self.reach[t[:4]] = max(len(t), self.reach.get(t[:4], 0))

    def _follows(self, t: int, s: int, step: int) -> bool:
        left, right, born, cut = self.left, self.right, self.born, self.cut
        while True:
            if cut.get(t << 32 | s, NEVER) < step:
                return False
            if born[t] < 0 and born[s] < 0:
                return True
            if born[t] >= born[s]:
                step, t = min(step, born[t]), right[t]
            else:  # of three equal symbols the first two merge, so this merge itself cuts as well
                step, s = min(step, born[s] + 1), left[s]

    def follows(self, t: int, s: int) -> bool:
        key = t << 32 | s
        found = self.arcs.get(key)
        if found is None:
            if len(self.arcs) > HELD_CHUNKS:
                self.arcs.clear()
            found = self.arcs[key] = self._follows(t, s, NEVER)
        return found

    def encode(self, word: str) -> list[int]:
        """Tokens of one word, given in byte letters: the longest arc first, stepping back from dead ends."""
        whole = self.final.get(word)
        if whole is not None:
            return [whole]
        inner, arcs, reach, n = self.inner, self.arcs, self.reach, len(word)
        path, starts, dead = [], [], set()
        p, most = 0, n
        while p < n:
            end = min(most, p + reach.get(word[p : p + 4], 3))
            while end > p:
                token = inner.get(word[p:end]) if end < n else self.final.get(word[p:])
                if token is not None and end not in dead and (
                        not path or arcs.get(path[-1] << 32 | token) or self.follows(path[-1], token)):
                    break
                end -= 1
            if end > p:
                path.append(token)
                starts.append(p)
                p, most = end, n
            else:
                dead.add(p)
                path.pop()
                most, p = p - 1, starts.pop()
        return path


def automaton_words(spec: dict) -> Callable[[str], list[int]]:
    """A function that encodes a word, given in byte letters, with the tokenization automaton."""
    model = spec["model"]
    return TokenAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"]).encode


def library_words(spec: dict) -> Callable[[str], list[int]]:
    """The same function on the model of the tokenizers library, which takes about a fifth of the time for a new word."""
    model = Tokenizer.from_str(json.dumps({k: v for k, v in spec.items() if k != "later"})).model
    return lambda word: [token.id for token in model.tokenize(word)]


class ChunkEncoder(dict):
    """Encodings of the stretches between white space, as little-endian 32-bit ids; filled as they are asked for."""

    def __init__(self, spec: dict, words: Callable[[dict], Callable[[str], list[int]]] = automaton_words):
        super().__init__()
        self.encode_word = words(spec)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.any_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pieces, later = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], spec["later"]
        for kind in (r"\p{L}", r"\p{N}") if later["other"] else ():
            pieces = pieces.replace(kind, f"[{kind}--[{later['other']}]]")
        self.small = later["lower"]
        self.pieces = regex.compile(pieces, regex.V1)
        self.white = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
        self.separators = regex.compile(r"[\x1c-\x1f]")  # white space to str.split only
        self.letters = byte_letters()
        self.packed = [i.to_bytes(4, "little") for i in range(max(spec["model"]["vocab"].values()) + 1)]
        self.signs: dict[str, bytes] = {}  # digits, signs and what else is not all letters

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isalpha():
            found = self._word(chunk)
        elif chunk[:-1].isalpha() and chunk[-1] in ".,":
            found = self[chunk[:-1]] + self._piece(chunk[-1])
        else:
            found = b"".join(map(self._piece, self.pieces.findall(chunk if chunk.isascii() else chunk.translate(self.small))))
        self[chunk] = found
        return found

    def _word(self, piece: str) -> bytes:
        word = piece if piece.isascii() and piece.isprintable() else "".join(self.letters[b] for b in piece.encode("utf-8"))
        packed = self.packed
        return b"".join([packed[i] for i in self.encode_word(word)])

    def _piece(self, piece: str) -> bytes:
        if piece.isalpha():  # held as a stretch of its own
            return self[piece]
        found = self.signs.get(piece)
        if found is None:
            found = self.signs[piece] = self._word(piece)
        return found

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")  # sigma has one lower case here
        text = text.lower()
        return b"".join(map(self.__getitem__, self.white.split(text) if self.separators.search(text) else text.split()))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text."""
        if len(self) > HELD_CHUNKS:
            self.clear()
        if len(self.signs) > HELD_CHUNKS:
            self.signs.clear()
        if not text:
            return b""
        if not self.any_special.search(text):
            return self._plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self._plain(part)
                        for part in self.any_special.split(text))


def read_spec(path: str) -> dict:
    """A tokenizer file, checked to be of the supported kind, and what its characters need under `later`."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, steps = spec["model"], [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
    if model["type"] != "BPE" or not model.get("end_of_word_suffix") or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
        raise ValueError(f"{path}: not a lower-casing byte-pair encoding with a word-end suffix")
    return spec | {"later": later_characters()}


def shared_encoder(spark: SparkSession, tokenizer: str,
                   words: Callable[[dict], Callable[[str], list[int]]] = automaton_words) -> Callable[[], ChunkEncoder]:
    """A function that gives tasks the encoder of a tokenizer file; `words` makes the function that encodes single words.

    Building one takes longer than many a task, so each Python worker builds it
    once, in its copy of a broadcast dictionary, and keeps it from task to task.
    """
    held = spark.sparkContext.broadcast({"spec": read_spec(tokenizer)})

    def encoder() -> ChunkEncoder:
        here = held.value
        if "encoder" not in here:
            here["encoder"] = ChunkEncoder(here["spec"], words)
        return here["encoder"]

    return encoder


def text_parts(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts, a bounded number of characters at a time, each part with its first position."""
    first, size, part = 0, 0, []
    for i in range(len(texts)):
        part.append(texts[i].as_py())
        size += len(part[-1] or "")
        if size >= SLICE_CHARS or i == len(texts) - 1:
            yield first, part
            first, size, part = i + 1, 0, []


def encode_texts(df: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace a text column by `ids_col`, the token ids of each whole text.

    Null and blank texts have no ids.  Texts of the tokenizer's special tokens
    count as those tokens.  All other columns stay as they are.
    """
    shared = shared_encoder(df.sparkSession, tokenizer)
    rest = [c for c in df.columns if c not in (text_col, ids_col)]
    packed = df.select(F.col(f"`{text_col}`").alias("text"), F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared()
        for batch in batches:
            for first, texts in text_parts(batch.column(0)):
                found = [encoder.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(texts)), ids], ["rest", "ids"])

    kinds = packed.select("rest").schema.add("ids", T.ArrayType(T.IntegerType()))
    return packed.mapInArrow(encode, kinds).select("rest.*", F.col("ids").alias(ids_col))


def decode_ids(df: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that a column of token ids stands for: the tokens' labels, joined by one space.

    A null list gives null, an empty one the empty text; an id that the
    tokenizer lacks is left out.
    """
    spec = read_spec(tokenizer)
    by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    labels = df.sparkSession.sparkContext.broadcast([by_id.get(i) for i in range(max(by_id) + 1)])
    rest = [c for c in df.columns if c != text_col]
    packed = df.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest"), F.col(f"`{ids_col}`").alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(labels.value, pa.string())
        for batch in batches:
            ids = batch.column(1)
            step = max(1, len(ids) * SLICE_CHARS // max(1, 4 * len(ids.flatten())))
            for first in range(0, len(ids), step):
                part = ids.slice(first, step)
                known = pc.if_else(pc.and_(pc.less(part.flatten(), len(table)), pc.greater_equal(part.flatten(), 0)), part.flatten(), None)
                words = table.take(known)
                sizes = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
                if words.null_count:
                    owner = np.repeat(np.arange(len(part)), sizes)
                    there = words.is_valid()
                    sizes = np.bincount(owner[there.to_numpy(zero_copy_only=False)], minlength=len(part))
                    words = words.drop_null()
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), words)
                text = pc.if_else(part.is_valid(), pc.binary_join(lists, " "), None)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, step), text], ["rest", "text"])

    kinds = packed.select("rest").schema.add("text", "string")
    return packed.mapInArrow(decode, kinds).select("rest.*", F.col("text").alias(text_col))


def encoded_documents_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: the number of tokens, and digests of the ids and of the decoded text."""
    tokenizer = tokenizer or tokenizer_path()
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    digested = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"))
    return decode_ids(digested, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
