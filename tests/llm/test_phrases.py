"""Phrases and their figures equal a plain count of made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitwall.llm import phrases as p


def made_up():
    rng = random.Random(4)
    words = ["the", "of", "a", "New", "York", "new", "é", "İI", "x\0y"] * 3 + [f"w{i}" for i in range(40)]
    fixed = ["once upon a time there", "New York City", "new york city hall", "a a a a", "one. two", "to be or not to be"]
    rows = []
    for i in range(500):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        rows.append((i, "".join(x + rng.choice([" ", " ", " ", "  ", "\t", "\n", ", "]) for x in parts), rng.choice(["en", "de", None, "und"]), 1))
    return rows + [(1, None, "en", 1), (2, "", None, 1), rows[3], rows[3], (3, "of the " * 20_000, "en", 1), (4, " \t\n", "fr", 1), (5, "x y " * 30, "a b", 1)]


def plainly(rows, least, best, covered=100):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        longer = defaultdict(int)
        for c, a in f.items():
            for i in range(len(c)):
                for j in range(i + 2, len(c) + 1):
                    if j - i < len(c) and a >= least:
                        longer[c[i:j]] = max(longer[c[i:j]], a)
        scored = []
        for c, a in f.items():
            if len(c) > 1 and a >= least and not 100 * longer[c] >= covered * a:
                score, _, left, right = min((1000 * a * total[lang] // (f[c[:k]] * f[c[k:]]), k, f[c[:k]], f[c[k:]]) for k in range(1, len(c)))
                scored.append((-score, -a, " ".join(c).encode(), left, right))
        out += [(lang, i, s[2].decode(), -s[1], s[3], s[4], total[lang], -s[0]) for i, s in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("least,best,covered", [(20, 2000, 100), (5, 7, 90)])
def test_equals_a_plain_count(spark, monkeypatch, least, best, covered):
    monkeypatch.setattr(p, "MERGED_AT_ONCE", 60)
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, block int")
    assert sorted(map(tuple, p.collocations(docs, least, 5, best, covered).collect())) == plainly(rows, least, best, covered)


def test_without_phrases(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    assert p.collocations(docs).count() == 0
    assert p.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 7, 31, 33, 64])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    mixed, parts = p.Permutation(bits), []
    for _ in range(3):
        numbers = rng.integers(0, (1 << bits) - 1, 2000, np.uint64, endpoint=True)
        keys, counts = np.unique(mixed.mix(numbers), return_counts=True)
        assert set(mixed.unmix(keys).tolist()) == set(numbers.tolist())
        parts.append((numbers, p.QuotientFilter.unpack(*p.QuotientFilter(keys, counts).pack(bits))))
    total, _ = p.QuotientFilter.merge([f for _, f in parts])
    expected = Counter(np.concatenate([n for n, _ in parts]).tolist())
    assert dict(zip(mixed.unmix(total.keys).tolist(), total.counts.tolist())) == expected


def test_small_filters_are_compact():
    keys = np.sort(np.random.default_rng(0).choice(1 << 30, 1 << 20, replace=False).astype(np.uint64))
    assert sum(map(len, p.QuotientFilter(keys, np.ones(len(keys), np.int64)).pack(30))) < 3 * len(keys)
