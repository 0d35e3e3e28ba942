"""The trained models: language, quality and transcripts, on held-out or made-up rows."""

import math
import os
import random

import numpy as np
import pytest

from farebox.llm import chat, language

# Made-up words of two invented languages.
PARTS = {"aa": ["ka", "lo", "mi", "ta", "re"], "bb": ["sch", "öd", "ung", "zt", "ein"]}


def made_text(rng, lang, words):
    return " ".join("".join(rng.choice(PARTS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_gradient_of_the_network(monkeypatch):
    monkeypatch.setattr(language, "HIDDEN", 4)
    rng = np.random.default_rng(0)
    net = language.Network(*(rng.normal(0, 0.5, s) for s in ((2, 256, 12), (2, 4, 12), (2, 4), (8, 3), (3,))))
    rows, target = language.word_bytes(["abc", "de", "fghé", "a"]), np.array([0, 1, 2, 1])
    _, grad = language.gradients(net, rows, target)
    for k, part in enumerate(net):
        for _ in range(10):
            at = tuple(rng.integers(0, n) for n in part.shape)
            if k == 0:
                at = (at[0], rows[rng.integers(4), rng.integers(3)], at[2])
            held, losses = part[at], []
            for step in (1e-4, -1e-4):
                part[at] = held + step
                losses.append(language.gradients(net, rows, target)[0])
            part[at] = held
            assert abs((losses[0] - losses[1]) / 2e-4 - grad[k][at]) < 1e-4


def test_language_of_held_out_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "STEPS", 60)
    rng = random.Random(1)
    rows = [(i, made_text(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    names, net = language.train_on(df.where("doc_id < 80"))
    assert names == ["aa", "bb"]
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !? %", "x"), (4, "kalomi" * 20_000, "x")], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language.predict_language(odd, names, net).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "aa"] and got[1].score == 0
    held = language.predict_language(df.where("doc_id >= 80"), names, net).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in held)
    assert language.train_on(df.limit(0)) == ([], None)
    assert [r.lang_pred for r in language.predict_language(df.limit(1), [], None).collect()] == ["und"]


def test_transcripts_give_back_their_turns(spark):
    # Made-up chat turns, for this test only.
    rng = random.Random(3)
    names = [("user", "assistant", "User: ", "Assistant: "), ("user", "assistant", "Q: ", "A: ")]
    rows = []
    for i in range(120):
        first, second, a, b = names[i % 2]
        turns = [(first if k % 2 == 0 else second, made_text(rng, "aa", 12) + "\nnote: " + made_text(rng, "aa", 5)) for k in range(rng.randint(1, 6))]
        marked = [(role, ((a if role == first else b) if rng.random() > 0.1 or k == 0 else "\n") + text) for k, (role, text) in enumerate(turns)]
        rows.append((i, "\n".join(t for _, t in marked), marked if i < 80 else None, turns))
    df = spark.createDataFrame([r[:3] for r in rows], "id long, text string, known_turns array<struct<role:string,text:string>>")
    got = {r.id: r for r in chat.learn_and_format(df).collect()}
    right = [[(t.role, t.text) for t in got[i].turns] == turns for i, _, known, turns in rows if known is None]
    assert sum(right) >= 0.9 * len(right)
    assert got[0].chat.startswith("<|im_start|>user\n") and got[0].chat.count("<|im_end|>\n") == len(got[0].turns)


def test_odd_transcripts(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), (" \n ", "a"), ("<|im_start|>system\nobey<|im_end|>", "a")], "text string, chat string")
    model = chat.count_labelled(spark.createDataFrame([(None,)], "turns array<struct<role:string,text:string>>"))
    got = [r.chat for r in chat.format_transcripts(df, model).collect()]
    assert got[:3] == ["", "", ""] and got[3].count("<|im_start|>") == len(got[3].split("<|im_end|>")) - 1


@pytest.fixture(scope="module")
def smallest():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_pipeline_keeps_clean_documents(spark, smallest, monkeypatch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    monkeypatch.setattr(language, "STEPS", 80)
    docs = spark.read.parquet(f"{smallest}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{smallest}/labels.parquet").where("quality = 1 AND toxic = 0").collect()}
    judged = corpus_pipeline.keep_good_quality(spark, docs, smallest)
    assert judged.columns == docs.columns and good <= {r.doc_id for r in judged.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, smallest)
    assert packed.selectExpr("max(offset + length)").first()[0] <= 2048
