"""Near duplicates, repeated passages, suffix arrays and components against brute force."""

import random
from collections import Counter

import pytest

from farebox.llm.graph import connected_components
from farebox.llm.near_duplicates import near_duplicate_groups
from farebox.llm.repeated_passages import remove_repeats
from farebox.llm.suffixes import longest_repeats, suffix_array


def test_suffix_array_and_longest_repeats():
    rng = random.Random(1)
    for _ in range(3000):
        a = [rng.randint(0, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 30))]
        n = len(a)
        assert suffix_array(a) == sorted(range(n), key=lambda i: a[i:])

        def common(i, j):
            k = 0
            while max(i, j) + k < n and a[i + k] == a[j + k] != 0:
                k += 1
            return k
        assert longest_repeats(a) == [max((common(i, j) for j in range(n) if j != i), default=0) for i in range(n)]


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i + 1, i) for i in range(10, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "b long, a long")).collect()}
    want = {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)} | {7: 7, 200: 200, 201: 200}
    assert got == want


def brute_groups(rows, width=5):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = ({tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if len(words) >= width
                   else {tuple(words)} if words else set())
    head = {i: i for i in sets}

    def find(i):
        while head[i] != i:
            i = head[i]
        return i
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                head[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for base in range(8):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 4) for _ in range(rng.choice([3, 5, 12, 80, 200]))]
        for _ in range(12):  # near copies with more and more changed words, so that links form chains
            words = [w if rng.random() > 0.01 else "new" + str(rng.random()) for w in words]
            rows.append((len(rows), " ".join(words)))
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "One TWO"), (904, "one two"), (905, "one two "), (906, "x " * 60_000)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, size string")
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(df).collect()}
    assert got == brute_groups(rows)


def test_near_duplicates_of_odd_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_groups(df).collect()), key=repr) == sorted(
        [(1, 1, 1, True), (1, 1, 1, True), (None, 1, None, True), (None, 0, None, True)], key=repr)
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_document_delivered_twice_keeps_its_text(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(6)
    text, other = (" ".join(str(rng.random()) for _ in range(60)) for _ in range(2))
    rows = [(1, text, "en", "a", len(text)), (1, text, "en", "a", len(text)), (2, other, "en", "a", len(other)), (None, "x", "en", "a", 1), (None, "x", "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    got = corpus_pipeline.cut_repeated_passages(spark, single, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows[1:], key=repr)


def brute_repeats(rows, window):
    seen = Counter()
    for _, text in rows:
        data = (text or "").encode()
        seen.update(data[p : p + window] for p in range(len(data) - window + 1))
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        mark = bytearray(len(data))
        for p in range(len(data) - window + 1):
            if seen[data[p : p + window]] > 1:
                mark[p : p + window] = b"\1" * window
        out[i] = (bytes(b for b, m in zip(data, mark) if not m), len(data), sum(mark), (b"\0" + bytes(mark)).count(b"\0\1"))
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("abcdé \n") for _ in range(900)) for _ in range(5)]
    rows = [(i, "".join(rng.choice(base)[rng.randint(0, 300) : rng.randint(350, 900)] + rng.choice(["", "x", "yy" * rng.randint(0, 300)])
                        for _ in range(rng.randint(0, 4)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "ab" * 1000), (103, rows[5][1]), (104, "z" * 401), (105, "w" * 400)]
    df = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, runs string")
    for window in (400, 130):
        got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(df, window=window).collect()}
        assert got == brute_repeats(rows, window)


def test_repeated_passages_of_odd_rows(spark):
    df = spark.createDataFrame([(None, "a" * 900), (1, "b")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeats(df).collect()} == {None: 0, 1: 0}
    assert remove_repeats(df.limit(0)).count() == 0
