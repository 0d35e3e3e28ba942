"""The corpus pipeline's stages on small corpora made up for the test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

KINDS = "doc_id long, text string, lang string, source string, n_chars long, perplexity string, n_spans string, _rest string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Twelve long texts, two of which share a passage of 60 short words, with odd rows."""
    rng = random.Random(11)
    passage = words(rng, 60)
    texts = [words(rng, 150) for _ in range(12)]
    texts[3], texts[7] = (f"{texts[i]} {passage} {words(rng, 80)}" for i in (3, 7))
    texts[5] += " � é"
    rows = [(i, t, "en", "a", len(t), "p", "s", "r") for i, t in enumerate(texts)]
    rows += [(20, None, "en", "a", None, "p", "s", "r"), (21, "", None, "a", 0, "p", "s", "r"), (None, texts[0][::-1], "en", "a", 7, "p", "s", "r")]
    return spark.createDataFrame(rows, KINDS), passage


def test_repeated_passages_go_and_other_texts_stay(spark, corpus):
    docs, passage = corpus
    got = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns
    before, after = ({r.doc_id: tuple(r) for r in df.collect()} for df in (docs, got))
    for i in (3, 7):
        assert passage in before[i][1] and passage[9:-9] not in after[i][1]
        assert len(before[i][1]) - len(after[i][1]) in range(len(passage), len(passage) + 12) and after[i][4] == len(after[i][1])
        assert after[i][5:] == ("p", "s", "r")
    assert {i: r for i, r in before.items() if i not in (3, 7)} == {i: r for i, r in after.items() if i not in (3, 7)}


def test_corpus_without_languages_passes(spark, corpus):
    docs = corpus[0].drop("lang").selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang", "source", "n_chars", "_rest")
    assert sorted(map(tuple, corpus_pipeline.keep_known_languages(spark, docs, "").collect()), key=repr) == sorted(map(tuple, docs.collect()), key=repr)


def test_stages_keep_columns_with_clashing_names(spark, corpus, scratch_dir):
    docs = corpus[0]
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.keep_known_languages, corpus_pipeline.keep_one_of_near_duplicates):
        got = stage(spark, docs, scratch_dir)
        rows = {r.doc_id: tuple(r) for r in got.collect()}
        assert got.columns == docs.columns and set(range(12)) <= rows.keys()
        assert {r[5:] for r in rows.values()} == {("p", "s", "r")}
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0


def test_sequences_of_odd_rows(spark, corpus):
    packed = corpus_pipeline.pack_sequences(spark, corpus[0].union(corpus[0]), "").groupBy("sequence_id").sum("length").collect()
    assert packed and all(r[1] <= 2048 for r in packed)
