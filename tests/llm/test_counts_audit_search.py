"""Token counts, the filter audit and lexical search against the library, plain SQL and brute force."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import numpy as np
import pytest

from conftest import data_root
from farebox.llm import filter_audit, lexical_search, token_counts

# Made-up texts with signs at the borders of words, spaces in runs, and characters that the model has no token for.
SIGNS = ["the", "word", "  ", " ", " ", "\n", "\n\n", "\t", "\r", ";\r", "▁", "é", "é", "”", ".”", "12", "3", "ß,", "नमस्ते", "日本", "🙂", "<s>", "</s>", "<unk>", "<0x41>", "\x00", "_", "...", "١", "x" * 50]


@pytest.fixture(scope="module")
def model():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=token_counts.model_path())


def test_token_counts_equal_the_library(spark, model, monkeypatch):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices(SIGNS, k=rng.randint(0, 12)))) for i in range(3000)]
    rows += [(9000, None), (9001, ""), (9002, "word " * 40_000), (None, "word"), (9003, "same"), (9003, "same"), (9004, "z" * 30_000)]
    df = spark.createDataFrame([(i, t, "a", i) for i, t in rows], "doc_id long, text string, word string, n_tokens long")
    want = sorted([(i, "a", len(model.encode(t or ""))) for i, t in rows], key=repr)
    for held in (100, token_counts.FREQUENT):  # with few counts held in the tasks, most come from the join
        monkeypatch.setattr(token_counts, "FREQUENT", held)
        got = token_counts.count_tokens(df, token_counts.model_path())
        assert got.columns == ["doc_id", "word", "n_tokens"]
        assert sorted(map(tuple, got.collect()), key=repr) == want
    assert token_counts.count_tokens(df.limit(0), token_counts.model_path()).count() == 0


def test_document_tokens_equal_the_library(spark, odd, model):
    texts = duckdb.sql(f"SELECT doc_id, coalesce(text, '') FROM '{odd}/documents.parquet'").fetchall()
    got = sorted(map(tuple, token_counts.document_tokens_job(spark, odd).collect()))
    counts = {i: len(model.encode(t)) for i, t in texts}
    assert got == sorted((i, len(t.encode()), counts[i], counts[i] > 4096) for i, t in texts)


def audited_by_hand(masks, names):
    """Run every order over the masks, one filter after another."""
    rows = []
    for order in permutations(range(len(names))):
        left = dict(masks)
        for step, f in enumerate(order, 1):
            gone = {m: n for m, n in left.items() if m >> f & 1}
            left = {m: n for m, n in left.items() if m not in gone}
            fails = sum(n[0] for m, n in masks.items() if m >> f & 1)
            removed, good, toxic = (sum(n[i] for n in gone.values()) for i in range(3))
            rows.append(["".join(names[g] for g in order), step, sum(n[0] for n in left.values()), removed, fails - removed,
                         masks.get(1 << f, (0,))[0], good, toxic])
    everywhere = Counter()
    for order, step, _, removed, *_ in rows:
        everywhere[order[step - 1]] += removed
    return sorted((*row, everywhere[row[0][row[1] - 1]]) for row in rows)


def test_diagrams_equal_running_every_order():
    rng = random.Random(5)
    for n in (1, 2, 3, 4, 5):
        for size in (1, 3, 2**n):
            masks = {m: tuple(rng.choice([0, 1, 7, rng.randint(0, 99)]) for _ in range(3)) for m in rng.sample(range(2**n), min(size, 2**n))}
            assert sorted(filter_audit.audit_orders(masks, "ABCDE"[:n])) == audited_by_hand(masks, "ABCDE"[:n])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filter_interactions_equal_sql(spark, folder):
    con, data_dir = duckdb.connect(), f"{data_root()}/{folder}"
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    want = con.execute(filter_audit.FILTER_INTERACTIONS_SQL).fetchall()
    assert sorted(map(tuple, filter_audit.filter_interactions_job(spark, data_dir).collect())) == sorted(want)


def test_failure_masks_of_odd_rows(spark):
    rows = [(1, "a b", "en"), (2, "a b", None), (2, "a b", None), (None, "a b", "en"), (4, None, "en"), (5, "", "en"), (6, "X" * 100_000 + "|", "en")]
    docs = spark.createDataFrame([(*r, 1, "g") for r in rows], "doc_id long, text string, lang string, good int, digest string")
    labels = spark.createDataFrame([(2, 1, 0), (2, 1, 0), (4, None, 1), (77, 1, 1)], "doc_id long, quality int, toxic int")
    got = Counter()
    for r in filter_audit.failure_masks(docs, labels).where("n > 0").collect():
        got[r.part, r.mask, r.good, r.toxic] += r.n
    # Short texts fail filter 0, capitals filter 2, signs filter 3 and copies filter 4.
    assert got == {("en", 1, 0, 0): 1, (None, 17, 1, 0): 2, ("en", 17, 0, 0): 2, ("en", 1, 0, 1): 1, ("en", 13, 0, 0): 1}
    assert filter_audit.audit_filters(filter_audit.failure_masks(docs.limit(0), labels), "ABCDE").count() == 0


def matched_by_hand(docs, queries, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = [(i, Counter(w.translate(lower) for w in term.findall(t or ""))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    asked = {}
    for q, t in queries:
        asked.setdefault(q, set()).update(w.translate(lower) for w in term.findall(t or ""))
    rows = []
    for q, words in asked.items():
        scores = []
        for i, c in counts:
            m = 100 - 50 + 50 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words)
            if i is not None and score > 0:
                scores.append((-score, i))
        rows += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    words = [w + s for w in ("Ab", "ÄB", "c3", "日本", "q") for s in ("", "x", "yy", "Z", "9")]
    weights = [1 / (i + 1) ** 2 for i in range(len(words))]
    text = lambda n: rng.choice(" .\n-").join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([0, 1, 3, 20]))) for i in range(900)]
    docs += [(None, "Ab"), (None, "yy"), (5000, None), (5001, ""), (5002, "Ab " * 50_000), *docs[:30], (5003, "same ab"), (5004, "same ab")]
    queries = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(3, "q9"), (90, None), (91, "unheard-of"), (None, "same"), (None, "c3")]
    docs_df = spark.createDataFrame([(*d, "a") for d in docs], "doc_id long, text string, score string").repartition(3)
    queries_df = spark.createDataFrame(queries, "item_id long, text string")
    want = matched_by_hand(docs, queries, 7)
    for postings, per_round in ((4_000_000, 10_000), (50, 5)):  # in one block, and in many blocks and several rounds
        monkeypatch.setattr(lexical_search, "POSTINGS_PER_BLOCK", postings)
        monkeypatch.setattr(lexical_search, "QUERIES_PER_ROUND", per_round)
        assert sorted(map(tuple, lexical_search.best_matches(docs_df, queries_df, 7).collect()), key=repr) == want
    assert lexical_search.best_matches(docs_df.limit(0), queries_df).count() == 0
    assert lexical_search.best_matches(docs_df, queries_df.limit(0)).count() == 0


def test_accumulators_stop_opening():
    """Two documents hold the rare term; the common one, which all hold, no longer opens accumulators."""
    block = lexical_search.Postings(np.arange(100), np.array([0, 2, 102]), np.append([4, 9], np.arange(100)), np.append([500, 600], np.full(100, 10)))
    ids, scores = lexical_search.search_block(block, np.array([0, 1]), 2, 0)
    assert (ids.tolist(), scores.tolist()) == ([9, 4], [610, 510])
    ids, scores = lexical_search.search_block(block, np.array([1]), 3, 10)  # equal scores can win by their id
    assert (ids.tolist(), scores.tolist()) == ([0, 1, 2], [10, 10, 10])
