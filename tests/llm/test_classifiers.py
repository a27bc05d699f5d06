"""Toxicity, quality classifier and quality rules on made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import cotraining, quality_rules, severity


def made_up(n=600):
    """Rows ``(doc_id, text, lang, source, n_chars, quality, toxic)``; the insults are invented for the test."""
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("ta", "mo", "ri", "se") for b in ("len", "dor", "ka", "vi", "sun")]
    rows = []
    for i in range(n):
        toxic, junk = i % 5 == 0, i % 7 == 0
        text = rng.choices(words, k=rng.randint(15, 120))
        if toxic:
            text[3:3] = rng.choices(["blorgface", "zurkhead", "gnarfo"], k=rng.randint(2, 6))
        if junk:
            text = [w + rng.choice(["###", "$$$", "|"]) for w in text]
        text = " ".join(text)
        rows.append((i, text, "en", f"s{i % 7 == 0}", len(text), int(not junk), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = made_up()
    odd = [(1000, None, None, None, None), (1001, "", "en", "s0", 0), (None, "talen modor", "en", "s0", 5), (1, rows[1][1], "en", "s0", 1)]
    docs = spark.createDataFrame([(*r[:5], "x") for r in rows] + [(*r, "x") for r in odd],
                                 "doc_id long, text string, lang string, source string, n_chars long, _text string")
    labels = spark.createDataFrame([(r[0], *r[5:]) for r in rows if r[0] % 2] + [(1001, None, None), (5000, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    return rows, docs, labels


def test_toxicity_of_held_out_documents(tables):
    rows, docs, labels = tables
    got = {r.doc_id: r for r in severity.with_severity(docs, severity.fit_severity(docs, labels)).collect()}
    held = [r for r in rows if r[0] % 2 == 0]
    assert np.mean([got[r[0]].toxic == bool(r[6]) for r in held]) > 0.97
    assert all(0 <= r.expected_severity <= 2 for r in got.values())
    assert not got[1000].toxic and not got[1001].toxic and not got[None].toxic


def test_toxic_documents_with_one_insult_each(spark):
    """No document is worse than another, so there are only two grades. The insult is made up."""
    rows = [(i, f"talen modor {'blorgface ' if i % 5 == 0 else ''}rika w{i}", i % 5 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, _grade string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows if i % 2], "doc_id long, toxic int")
    got = severity.with_severity(docs, severity.fit_severity(docs, labels)).collect()
    assert {r.doc_id for r in got if r.toxic} == {i for i, _, bad in rows if bad} and got[0]._grade == "x"


def test_ordinal_thresholds_are_ordered():
    rng = np.random.default_rng(1)
    x = rng.normal(size=900)
    grades = np.digitize(2 * x + rng.logistic(size=900) * 0.5, [-1, 1])
    weights, cuts = severity.fit_ordinal(np.arange(900), np.zeros(900, int), x, grades, 1)
    assert weights[0] > 2 and cuts[0] < 0 < cuts[1]


def test_quality_of_held_out_documents(tables):
    rows, docs, labels = tables
    got = {r.doc_id: r for r in cotraining.with_quality(docs, cotraining.fit_quality(docs, labels)).collect()}
    assert np.mean([got[r[0]].kept == bool(r[5]) for r in rows if r[0] % 2 == 0]) > 0.97
    assert len(got) == len(rows) + 3


def test_quality_by_the_words_of_a_text(spark):
    """Made-up texts that differ in nothing but which words of equal length they use."""
    rng = random.Random(3)
    words = [[f"{a}{b}{c}" for b in "aeiou" for c in ("lm", "rt", "sk", "nd")] for a in ("b", "g")]
    rows = [(i, " ".join(rng.choices(words[i // 2 % 2], k=20) + rng.choices(words[0] + words[1], k=20)), "en", "s", 200) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i // 2 % 2) for i in range(0, 600, 2)], "doc_id long, quality int")
    got = cotraining.with_quality(docs, cotraining.fit_quality(docs, labels)).where("doc_id % 2 = 1").collect()
    assert np.mean([r.kept == bool(r.doc_id // 2 % 2) for r in got]) > 0.95


def test_without_labels_or_documents(tables):
    _, docs, labels = tables
    assert severity.with_severity(docs, severity.fit_severity(docs, labels.limit(0))).where("toxic").count() == 0
    assert cotraining.fit_quality(docs, labels.where("quality = 1")) is None
    assert cotraining.with_quality(docs, None).where("NOT kept").count() == 0
    empty = docs.limit(0)
    assert severity.with_severity(empty, severity.fit_severity(empty, labels)).count() == 0
    assert cotraining.with_quality(empty, cotraining.fit_quality(empty, labels)).count() == 0


def plain_counts(text):
    words = (text or "").split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_rules(tables, spark):
    rows, docs, labels = tables
    rng = random.Random(1)
    repeated = [" ".join(rng.choices("ab", k=rng.randint(0, 30))) + rng.choice(["", "\n a\n a\n\n", "\té|<é"]) for _ in range(150)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(2000 + i, t) for i, t in enumerate(repeated)], "doc_id long, text string")).withColumn("score", F.lit("x"))
    ratios = quality_rules.log_ratios(docs, labels.where("quality = 1").select("doc_id"))
    got = quality_rules.judged(docs, ratios).collect()
    for r in got:
        counts = plain_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.kept and r.base_failed)
    kept = {r.doc_id: r.kept for r in got if not r.base_failed}
    assert np.mean([kept[r[0]] == bool(r[5]) for r in rows if r[0] in kept]) > 0.97
    assert quality_rules.judged(docs.limit(0), ratios).count() == 0
