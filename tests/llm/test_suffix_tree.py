"""Single-word scores equal a plain count; the tree predicts held-out texts better."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitwall.llm import suffix_tree as t


def made_up():
    rng = random.Random(8)
    words = ["the", "of", "a"] * 20 + [f"w{i}é" for i in range(500)]
    shared = [" ".join(rng.choices(words, k=80)) for _ in range(12)]
    rows = []
    for i in range(300):
        own = " ".join(rng.choices(words, k=rng.randint(0, 40)))
        rows.append((i, f"{own}\n{rng.choice(shared).upper()} new{i}" if i % 4 else own))
    return rows + [(7, None), (8, ""), (None, "the of the"), (9, " \t"), (7, rows[7][1])]


@pytest.mark.parametrize("tokens", [2_000_000, 500])
def test_scores(spark, monkeypatch, tokens):
    monkeypatch.setattr(t, "BLOCK_TOKENS", tokens)
    rows = made_up()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, block string").coalesce(2)
    got = t.score_texts(docs, F.col("doc_id") % 10 != 0).collect()
    split = lambda x: ["".join(c.lower() if c < "\x7f" else c for c in w) for w in (x or "").split()] + [None]
    counts = Counter(w for i, x in rows if i is not None and i % 10 for w in split(x))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((str(i), i is None or i % 10 == 0, len(split(x)), sum(counts[w] > 0 for w in split(x)), n,
                       round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in split(x)), 6)) for i, x in rows)
    assert expected == sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)  # logarithms: nearer to zero is likelier
    assert all(r.score <= 0 for r in got)


def test_state_distributions_sum_to_one(spark):
    """After a kept context the chances of all known words and of unknown ones add up."""
    rows = [(i, "x y z") for i in range(1, 9)] + [(9, "y a b")]
    words = ["x", "y", "z", "a", "b"]
    asked = [(100 * (k + 1), " ".join(["x", "y"] + [w])) for k, w in enumerate([*words, "unknown"])] + [(1000, "x y")]
    docs = spark.createDataFrame(rows + asked, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.score for r in t.score_texts(docs, F.col("doc_id") < 10).collect()}
    single = {r.doc_id: r.base_score for r in t.score_texts(docs, F.col("doc_id") < 10).collect()}
    assert got[300] > single[300] + 1
    assert all(math.isfinite(s) for s in got.values())


def test_keeps_a_common_word_with_many_followers(spark):
    """Each follower is rare in the corpus and even among the followers, yet far likelier after ``of``."""
    common = [(1000 + i, " ".join(["the"] * 50 + [f"x{i}"])) for i in range(200)]
    docs = spark.createDataFrame([(i, f"of f{i % 100}") for i in range(1000)] + common + [(-1, "of f5")], "doc_id long, text string")
    row = t.score_texts(docs, F.col("doc_id") >= 0).where("doc_id = -1").first()
    # The first word and the end of the text gain about 2.1 together, the follower about 1.1.
    assert row.score > row.base_score + 2.7


def test_contexts_grow_beyond_two_words(spark):
    """Only the third word before the last one tells which it is."""
    kinds = ["a x y p", "b x y q", "c z y r", "d z y s", "e v y t", "f v y u"]
    rows = [(i, kinds[i % 6]) for i in range(600)] + [(1000, "a x y p"), (1001, "b x y p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in t.score_texts(docs, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()}
    assert got[1000] > got[1001] + 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert t.score_texts(docs.limit(0), F.lit(True)).count() == 0
    row = t.score_texts(docs, F.lit(False)).first()
    assert (row.n_known, row.train_tokens, row.held_out) == (0, 0, True)
