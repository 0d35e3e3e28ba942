"""From raw documents to packed training sequences.

    corpus_pipeline.run(spark, "/data/corpus")

The folder holds the Parquet tables `documents` (doc_id, text, lang, source,
n_chars) and `labels` (doc_id, quality, toxic).  The stages drop documents of
poor quality and without a clear language, keep one of each group of near
duplicates, cut repeated passages, and pack what is left.  Every stage reads
the table that the one before it wrote.  All stages but the last return
documents with the columns they came with.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, language, near_duplicates, packing, quality, repeated_passages
from farebox.llm.runtime import read_table, written

# A text in two languages scores above a half for the main one; noise spreads over all.
LEAST_LANGUAGE_SCORE = 0.4
# Passages of more than 50 words are this long in nearly all texts.
PASSAGE_BYTES = 250


def carried(docs: DataFrame, *used: str) -> DataFrame:
    """Pack all columns but `used` into one, so that none clashes with what a stage adds."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))


def restored(df: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of `docs` again, after `carried`."""
    return df.select(*(F.col(c) if c in used else F.col(f"_rest.`{c}`") for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far above that of trusted texts, and those without text."""
    used = "doc_id", "text", "lang"
    return restored(quality.judged(carried(docs, *used), quality.trusted_documents(spark, sf_dir)).where("accepted"), docs, *used)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language; fill in missing languages.

    If no document says its language, there is nothing to learn from, and all stay.
    """
    names, net = language.train_on(docs)
    if not names:
        return docs
    used = "text", "lang"
    found = language.predict_language(carried(docs, *used), names, net, lang_col="_found", score_col="_score")
    clear = found.where((F.col("_found") != language.UNDETERMINED) & (F.col("_score") >= LEAST_LANGUAGE_SCORE))
    return restored(clear.withColumn("lang", F.coalesce("lang", "_found")), docs, *used)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of it if it came repeatedly."""
    dropped = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    kept = docs.where("doc_id IS NOT NULL").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of `PASSAGE_BYTES` or more that stand elsewhere too.  Other texts stay as they are."""
    used = "doc_id", "text", "n_chars"
    cut = repeated_passages.remove_repeats(carried(docs, *used), window=PASSAGE_BYTES)
    n_chars = F.when(F.col("n_spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return restored(cut.withColumn("n_chars", n_chars), docs, *used)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, in pieces with their places in sequences of 2,048 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs.select("doc_id", "text"), bpe.tokenizer_path()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
