"""Encoding against the tokenizers library, and packing against a plain best-fit decreasing."""

import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.bpe import (
    ChunkEncoder, TokenAutomaton, automaton_words, decode_ids, encode_texts, library_words, read_spec, tokenizer_path,
)
from farebox.llm.packing import best_fit_placements, pack_pieces, token_pieces

# Made up: letters of several scripts, odd white space, combining marks and special tokens.
PARTS = [*"aaabbeehhtttthhiinngg'sstre  \n\x1c\x85\xa0ÀéßİΣσçñ0123½٣!!??%&中文字ни", "̧", "́", "ᄀ", "ᅡ", "ẛ", "😀",
         "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "ing", "tion"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def test_encoder_equals_the_library_on_random_texts(library):
    encoder, rng = ChunkEncoder(read_spec(tokenizer_path())), random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(4000)]
    texts += [part * n for part in ("a", "ha", "e", "!", "0", "ing") for n in range(1, 40)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_character_is_read_as_the_library_reads_it(library):
    encoder = ChunkEncoder(read_spec(tokenizer_path()))
    characters = [chr(c) for c in range(0x40000) if not 0xD800 <= c < 0xE000]
    for first in range(0, len(characters), 20_000):
        texts = [f"a{c}b {c}1" for c in characters[first : first + 20_000]]
        for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want.ids, ascii(text)


def test_words_of_the_library_model_equal_the_automaton_and_cost_less():
    rng, spec = random.Random(3), read_spec(tokenizer_path())
    words = ["".join(rng.choice(["th", "in", "er", "ou", "es", "q", "ä".encode().decode("latin-1")]) for _ in range(rng.randint(1, 9))) for _ in range(20_000)]
    found, seconds = [], []
    for make in (automaton_words, library_words):
        encode, start = make(spec), time.process_time()
        found.append([encode(word) for word in words])
        seconds.append(time.process_time() - start)
    assert found[0] == found[1] and seconds[1] < seconds[0]
    encoder = ChunkEncoder(spec, library_words)
    library = Tokenizer.from_file(tokenizer_path())
    for text in ("".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(4000)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_automaton_leaves_out_tokens_that_no_word_reaches():
    # After b and c have merged, a b never stands before c, so the last merge builds nothing.
    vocabulary = {t: i for i, t in enumerate(["a", "b", "c", "a$", "b$", "c$", "bc", "ab", "abc"])}
    automaton = TokenAutomaton(vocabulary, [["b", "c"], ["a", "b"], ["ab", "c"]], "$")
    assert "abc" not in automaton.inner and "ab" in automaton.inner


def test_encode_and_decode_keep_other_columns(spark, library):
    rows = [(1, "Hello, World's end", "x"), (2, None, None), (3, "", "y"), (3, "", "y"), (4, "word " * 50_000, "z")]
    df = spark.createDataFrame(rows, "rest long, text string, ids_2 string")
    got = decode_ids(encode_texts(df, tokenizer_path()), tokenizer_path()).collect()
    assert len(got) == 5 and got[0].__fields__ == ["rest", "ids_2", "ids", "decoded"]
    for row in got:
        text = {r[0]: r[1] for r in rows}[row.rest] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(df.limit(0), tokenizer_path()).count() == 0


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return sorted(rooms)


def test_placements_on_counts_equal_plain_best_fit():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.choice([7, 16, 20, 31, 64])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 150))]
        used, placed = Counter(), Counter()
        for p in best_fit_placements(Counter(lengths), capacity):
            for j in range(p.windows * p.per_window):
                window = p.window + j // p.per_window
                assert used[window] == p.offset + j % p.per_window * p.length
                used[window] += p.length
                placed[p.length] += 1
        assert placed == Counter(lengths)
        assert sorted(capacity - u for u in used.values()) == plain_best_fit(lengths, capacity)


def test_packed_pieces_hold_every_token_once(spark, library):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["apple", "tree", "zxqv"]) for _ in range(rng.randint(0, 90)))) for i in range(80)] + [(80, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("offset", F.lit("replaced"))
    got = pack_pieces(token_pieces(docs, tokenizer_path(), 32), 32).collect()
    ids = {i: [] for i, _ in rows}
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and 1 <= r.length <= 32
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 32 and sorted(ends) == list(range(len(ends)))


def test_pack_refuses_lengths_that_do_not_fit(spark):
    for length in (0, 33, None):
        with pytest.raises(ValueError):
            pack_pieces(spark.createDataFrame([(length,)], "length long"), 32)
    assert pack_pieces(spark.createDataFrame([], "length long"), 32).count() == 0
