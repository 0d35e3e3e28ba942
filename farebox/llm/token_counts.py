"""Token counts of whole texts under a SentencePiece model, without encoding the texts.

No token of such a model joins a word to what stands before it, so a text falls
into pre-tokens that are encoded independently.  Each distinct pre-token is
encoded once.  Its number of tokens then meets the frequencies of the pre-tokens
in each document: within the task for the frequent ones, whose counts every task
holds, and in a join for all others.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.bpe import text_parts
from farebox.llm.runtime import read_table, written

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# Every task holds the counts of this many pre-tokens, the most frequent ones of about SAMPLED_ROWS random
# texts.  The choice decides where a pre-token's count is looked up, not what it is.
FREQUENT, SAMPLED_ROWS = 200_000, 10_000
# Spaces go with what follows them.  Latin letters and other ASCII characters stay apart, unless any other character touches them.
PRE_TOKEN = re.compile(r" *+(?:[A-Za-z\xc0-\u024f]++(?![\x80-\xbf\u0250-\U0010ffff])|[^A-Za-z\x80-\U0010ffff \n]++(?![\x80-\xbf\u0250-\U0010ffff])|[^ \n]+)| +|\n+")
SPACE = "▁"  # how the model writes a space
BREAK = "\n"  # stands in no token, so whatever follows it is encoded by itself


def model_path(folder: str | None = None) -> str:
    """The model file in `folder`, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def pre_tokens(text: str) -> list[str]:
    """The stretches of a text that are encoded independently; the model puts a space before every text."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


class PieceCounter:
    """Counts the tokens of single pre-tokens."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.before = len(self.model.encode(BREAK))

    def check(self) -> None:
        """Raise an error if the model changes characters, or if a token reaches across pre-tokens."""
        model = self.model
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
                piece = model.id_to_piece(i).replace(SPACE, " ")
                if BREAK in piece or PRE_TOKEN.match(piece).end() < len(piece):
                    raise ValueError(f"the token {piece!r} reaches across pre-tokens")
        if model.normalize(" ﬁ  A ") != f"{SPACE * 2}ﬁ{SPACE * 2}A{SPACE}":
            raise ValueError("only models that leave all characters as they are can be counted by pre-token")

    def count(self, words: list[str]) -> list[int]:
        return [len(ids) - self.before for ids in self.model.encode([BREAK + w for w in words], num_threads=1)]


class HeldCounts(dict):
    """Token counts by pre-token; those asked for in vain are counted as 0 and noted in `missing`."""

    missing: list[str]

    def __missing__(self, word: str) -> int:
        self.missing.append(word)
        return 0


def _count_words(words: DataFrame, model: bytes) -> DataFrame:
    """Add `pieces`, the number of tokens, to a table of distinct pre-tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counter.count(batch.column(0).to_pylist()), pa.int64())], ["word", "pieces"])

    return words.mapInArrow(count, "word string, pieces long")


def _frequent_words(df: DataFrame, text_col: str) -> DataFrame:
    """The most frequent pre-tokens of a random sample of about `SAMPLED_ROWS` texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_parts(batch.column(0)):
                seen = Counter()
                for text in texts:
                    seen.update(pre_tokens(text or ""))
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    sample = df.select(F.col(f"`{text_col}`").cast("string")).sample(min(1.0, SAMPLED_ROWS / max(1, df.count())), seed=1)
    return (sample.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
                  .orderBy(F.desc("n"), "word").limit(FREQUENT).select("word"))


def count_tokens(df: DataFrame, model_file: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Replace a text column by `count_col`, the number of tokens of each whole text.

    No begin or end tokens are counted, and texts of special tokens are plain
    text.  Null and empty texts have 0 tokens.  All other columns stay as they
    are, also in repeated rows.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    PieceCounter(model).check()
    table = _count_words(_frequent_words(df, text_col), model).toArrow()
    held = df.sparkSession.sparkContext.broadcast(dict(zip(table["word"].to_pylist(), table["pieces"].to_pylist())))
    rest = [c for c in df.columns if c not in (text_col, count_col)]
    packed = df.select(F.col(f"`{text_col}`").cast("string").alias("text"), F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in rest)).alias("rest"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = HeldCounts(held.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, texts in text_parts(batch.column(0)):
                known, owner, words, times = [], [], [], []
                for i, text in enumerate(texts, row):
                    seen = Counter(pre_tokens(text or ""))
                    counts.missing = []
                    known.append(math.sumprod(map(counts.__getitem__, seen), seen.values()))
                    words += counts.missing
                    times += map(seen.__getitem__, counts.missing)
                    owner += [i] * len(counts.missing)
                documents = pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(texts)), pa.int64()), batch.column(1).slice(first, len(texts)),
                     pa.nulls(len(texts), pa.string()), pa.array(known, pa.int64())], ["row", "rest", "word", "n"])
                yield documents
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner, pa.int64()), pa.nulls(len(owner), documents.schema.field("rest").type),
                     pa.array(words, pa.string()), pa.array(times, pa.int64())], ["row", "rest", "word", "n"])
                row += len(texts)

    # One table holds a row per document, with the tokens known so far, and a row per rarer pre-token in it.
    kinds = packed.select(F.lit(0).cast("long").alias("row"), "rest", F.col("text").alias("word"), F.lit(0).cast("long").alias("n")).schema
    for field in kinds:
        field.nullable = True
    found = written(packed.mapInArrow(look_up, kinds), "pre-tokens")
    rare = found.where("word IS NOT NULL").select("row", "word", "n")
    more = (rare.join(_count_words(rare.select("word").distinct(), model), "word")
                .groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("more")))
    return (found.where("word IS NULL").join(more, "row", "left")
                 .select("rest.*", (F.col("n") + F.coalesce("more", F.lit(0))).alias(count_col)).drop("_"))


def document_tokens_job(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Size and number of tokens of every document, and whether it exceeds 4,096 tokens."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), "text")
    return count_tokens(docs, model_file or model_path()).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
