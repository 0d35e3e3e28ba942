"""Language of texts, by a small bidirectional recurrent network over bytes.

The network reads the UTF-8 bytes of a word with its borders, forwards and
backwards, through gated recurrent units, and gives every byte a probability
for each language.  A document's probabilities come from the labels of all its
bytes together.  Since the state starts anew at each word, a word that repeats
is labelled once and counted as often as it stands there.

Training runs on the driver, by backpropagation through time, on a bounded
sample of labelled words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.bpe import text_parts
from farebox.llm.runtime import read_table

UNDETERMINED = "und"
# Bounds of the training sample: documents for each language, and words of each.
SAMPLE_DOCS, SAMPLE_WORDS = 400, 150
HIDDEN, STEPS, BATCH_WORDS, LEARNING_RATE = 16, 200, 256, 0.02
WORD_BYTES = 24  # longer words are read in pieces of this size
HELD_WORDS = 300_000


class Network(NamedTuple):
    """For each direction the input table, the recurrent weights and their bias; then the output layer."""

    inputs: np.ndarray      # direction, byte, 3 * hidden
    recurrent: np.ndarray   # direction, hidden, 3 * hidden
    bias: np.ndarray        # direction, hidden
    output: np.ndarray      # 2 * hidden, languages
    offset: np.ndarray      # languages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def word_bytes(words: list[str]) -> np.ndarray:
    """A row for each piece of a word: its bytes between two blanks, filled up with zeros.  No word is longer than a row."""
    rows = np.zeros((len(words), WORD_BYTES + 2), np.uint8)
    for i, w in enumerate(words):
        b = b" " + w.encode("utf-8")[:WORD_BYTES] + b" "
        rows[i, : len(b)] = np.frombuffer(b, np.uint8)
    return rows


def pieces(word: str) -> list[str]:
    """A word cut into pieces of at most `WORD_BYTES` bytes, between characters."""
    if 4 * len(word) <= WORD_BYTES or len(word.encode("utf-8")) <= WORD_BYTES:
        return [word]
    n = WORD_BYTES // 4
    return [word[i : i + n] for i in range(0, len(word), n)]


def run(net: Network, rows: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of both directions at every byte; `trace` takes what the way back needs."""
    n, length = rows.shape
    h = net.bias.shape[1]
    states, even = np.empty((2, length, n, h), net.bias.dtype), bool(rows.all())
    for way in (0, 1):
        state = np.zeros((n, h), net.bias.dtype)
        for t in range(length) if way == 0 else range(length - 1, -1, -1):
            x = net.inputs[way][rows[:, t]]
            r = state @ net.recurrent[way]
            gates = _sigmoid(x[:, : 2 * h] + r[:, : 2 * h])
            reset, keep = gates[:, :h], gates[:, h:]
            inner = r[:, 2 * h :] + net.bias[way]
            fresh = np.tanh(x[:, 2 * h :] + reset * inner)
            new = fresh + keep * (state - fresh)
            if not even:
                there = (rows[:, t] > 0)[:, None]
                new = np.where(there, new, state)
            if trace is not None:
                trace.append((way, t, state, reset, keep, inner, fresh, (rows[:, t] > 0)[:, None]))
            state = states[way, t] = new
    return states


def log_labels(net: Network, states: np.ndarray) -> np.ndarray:
    """Log probability of each language at each byte: length, rows, languages."""
    scores = np.concatenate([states[0], states[1]], axis=2) @ net.output + net.offset
    scores -= scores.max(axis=2, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))


def gradients(net: Network, rows: np.ndarray, target: np.ndarray) -> tuple[float, Network]:
    """Mean loss of the labels of all bytes, and its gradient by backpropagation through time."""
    trace: list = []
    states = run(net, rows, trace)
    labels, there, h = log_labels(net, states), (rows.T > 0)[:, :, None], net.bias.shape[1]
    n = there.sum()
    loss = -float((np.take_along_axis(labels, target[None, :, None], axis=2) * there).sum() / n)
    wrong = np.exp(labels)
    wrong[:, np.arange(len(target)), target] -= 1
    wrong *= there / n
    both = np.concatenate([states[0], states[1]], axis=2)
    grad = Network(*map(np.zeros_like, net))
    grad.output[:] = np.einsum("tnh,tnl->hl", both, wrong, optimize=True)
    grad.offset[:] = wrong.sum(axis=(0, 1))
    above = wrong @ net.output.T
    back = np.zeros((2, len(rows), h), np.float32)
    for way, t, state, reset, keep, inner, fresh, here in reversed(trace):
        total = back[way] + above[t, :, way * h : (way + 1) * h]
        moved = total * here
        d_fresh = moved * (1 - keep) * (1 - fresh**2)
        d_keep = moved * (state - fresh) * keep * (1 - keep)
        d_reset = d_fresh * inner * reset * (1 - reset)
        d_inner = d_fresh * reset
        d_recurrent = np.concatenate([d_reset, d_keep, d_inner], axis=1)
        grad.recurrent[way] += state.T @ d_recurrent
        grad.bias[way] += d_inner.sum(axis=0)
        np.add.at(grad.inputs[way], rows[:, t], np.concatenate([d_reset, d_keep, d_fresh], axis=1))
        back[way] = d_recurrent @ net.recurrent[way].T + np.where(here, total * keep, total)
    return loss, grad


def train(words: list[str], labels: np.ndarray, languages: int, seed: int = 0) -> Network:
    """Fit a network with Adam on single words and their languages; every language is drawn equally often."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(HIDDEN), shape).astype(np.float32)
    net = Network(draw(2, 256, 3 * HIDDEN), draw(2, HIDDEN, 3 * HIDDEN), np.zeros((2, HIDDEN), np.float32),
                  draw(2 * HIDDEN, languages), np.zeros(languages, np.float32))
    rows, sizes = word_bytes(words), np.array([len(w.encode()) + 2 for w in words])
    members = [np.flatnonzero(labels == k) for k in range(languages)]
    mean, square = ([np.zeros_like(p) for p in net] for _ in range(2))
    for step in range(1, STEPS + 1):
        target = rng.integers(0, languages, BATCH_WORDS)
        batch = np.array([rng.choice(members[k]) for k in target])
        _, grad = gradients(net, rows[batch, : sizes[batch].max()], target)
        rate = LEARNING_RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for p, g, m, s in zip(net, grad, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


class WordLabels(dict):
    """For each word its summed log probabilities and its number of bytes, as an index into a growing table."""

    def __init__(self, net: Network):
        super().__init__()
        self.net = net
        self.table = np.zeros((1024, len(net.offset) + 1), np.float32)

    def add(self, words: list[str]) -> None:
        """Label new words; words without a letter count for nothing."""
        if not words:
            return
        cut = [pieces(w) for w in words]
        flat = [b" " + p.encode("utf-8") + b" " for c in cut for p in c]
        sizes = np.array(list(map(len, flat)))
        sums = np.empty((len(flat), self.table.shape[1]), np.float32)
        sums[:, -1] = sizes
        for size in np.unique(sizes):  # words of one length together
            same = np.flatnonzero(sizes == size)
            for a in range(0, len(same), 1024):
                at = same[a : a + 1024]
                rows = np.frombuffer(b"".join([flat[i] for i in at.tolist()]), np.uint8).reshape(len(at), size)
                sums[at, :-1] = log_labels(self.net, run(self.net, np.maximum(rows, 1))).sum(axis=0)
        first = np.cumsum([0, *map(len, cut)])[:-1]
        if len(self) + len(words) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros((len(self.table) + len(words), self.table.shape[1]), np.float32)])
        lettered = np.array([any(map(str.isalpha, w)) for w in words])
        self.table[len(self) : len(self) + len(words)] = np.add.reduceat(sums, first, axis=0) * lettered[:, None]
        self.update(zip(words, range(len(self), len(self) + len(words))))


def labelled_words(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> list[tuple[str, list[str]]]:
    """About `SAMPLE_DOCS` documents of each language, each with up to `SAMPLE_WORDS` words from its whole length."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t.as_py().lower().split() for t in batch.column(1)]
            found = [[w for w in words if any(map(str.isalpha, w))] for words in found]
            found = [words[:: -(-len(words) // SAMPLE_WORDS) or 1] for words in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["lang", "words"])

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    chance = F.lit(None)
    for lang, n in sorted(known.groupBy("lang").count().collect()):
        chance = F.when(F.col("lang") == lang, SAMPLE_DOCS / n).otherwise(chance)
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    rows = known.where(drawn < chance).select("lang", "text").mapInArrow(pick, "lang string, words array<string>").collect()
    return sorted((r.lang, r.words) for r in rows)


def train_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], Network | None]:
    """The languages of the labelled documents, and a network that tells them apart (none without labels)."""
    sample = labelled_words(docs, id_col, text_col, lang_col)
    names = sorted({lang for lang, words in sample if words})
    if not names:
        return [], None
    words = [(p, names.index(lang)) for lang, found in sample for w in found for p in pieces(w)]
    return names, train([w for w, _ in words], np.array([k for _, k in words]), len(names))


def predict_language(df: DataFrame, names: list[str], net: Network | None, text_col: str = "text",
                     lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the language of each whole text, and a score from 0 to 1: its pooled probability over all bytes.

    A text that is null or has no letter is `und` with score 0, as is every
    text without a network.  All other columns stay; columns of the new names
    are replaced.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c not in (lang_col, score_col)]
    packed = df.select(F.struct(*rest).alias("rest"), F.col(f"`{text_col}`").alias("text"))
    model = df.sparkSession.sparkContext.broadcast(net and tuple(net))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordLabels(Network(*model.value)) if names else None
        for batch in batches:
            for first, texts in text_parts(batch.column(1)):
                found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                if known is not None:
                    if len(known) > HELD_WORDS:
                        known = WordLabels(Network(*model.value))
                    words = [(t or "").lower().split() for t in texts]
                    known.add(list(set().union(*words) - known.keys()))
                    for i, own in enumerate(words):
                        total = known.table[np.fromiter(map(known.__getitem__, own), np.int64, len(own))].sum(axis=0, dtype=np.float64)
                        if total[-1]:
                            chance = np.exp(total[:-1] / total[-1])
                            found[i], scores[i] = names[int(chance.argmax())], chance.max() / chance.sum()
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(found), pa.array(scores)],
                                                 ["rest", "found", "score"])

    kinds = packed.select("rest").schema.add("found", "string").add("score", "double")
    return packed.mapInArrow(predict, kinds).select("rest.*", F.col("found").alias(lang_col), F.col("score").alias(score_col))


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of the documents that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    names, net = train_on(docs.where(~held_out()))
    found = predict_language(docs.select("doc_id", "text"), names, net)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
