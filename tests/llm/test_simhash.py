"""Near-duplicate groups equal those of a comparison of all pairs."""

import random

import pytest
import xxhash

from pitwall.llm import simhash


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, distance=4):
    fps = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bin(fps[i] ^ fps[j]).count("1") <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            least[g] = min(doc, least.get(g, doc))
    return sorted(((str(d), f"{f:016x}", str(least.get(g))) for (d, _), f, g in zip(rows, fps, group)))


def corpus():
    """Made-up texts: unrelated ones, chains of small edits, exact copies and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    rows = [(100 + i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(60)]
    for start in range(6):
        text = rng.choices(words, k=300)
        for step in range(12):
            text = list(text)
            text[rng.randrange(300)] = rng.choice(words)
            rows.append((1000 - 50 * start + step, " ".join(text)))
    rows += [(5, None), (4, ""), (9, " \n\t"), (7, "one two"), (8, "ONE\ttwo"), (7, "one two"), (None, "one two"),
             (None, "alone here"), (3, "a b c d"), (100, "same id other text here")]
    return rows


@pytest.mark.parametrize("members", [2048, 4])
def test_groups_equal_all_pairs(spark, monkeypatch, members):
    monkeypatch.setattr(simhash, "PATTERN_MEMBERS", members)
    rows = corpus()
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, fp string, root int")
    got = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == plain_groups(rows)


def test_one_of_each_group_stays(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.one_of_each(docs).collect()
    groups = {(f, c) for _, f, c in plain_groups(rows)}
    assert len({plain_fingerprint(r.text) for r in kept}) == len(kept)
    assert len(kept) == len({c for _, c in groups if c != "None"} | {f for f, c in groups if c == "None"}) + sum(
        1 for c in {c for _, c in groups} if c == "100" and len({f for f, k in groups if k == c}) > 1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.one_of_each(docs).columns == ["doc_id", "text"]


@pytest.mark.parametrize("members,distance", [(10, 4), (10**7, 4), (10**11, 4), (10, 0), (10**9, 3)])
def test_masks_cover_every_close_pair(members, distance):
    masks = simhash.block_masks(distance, members)
    rng = random.Random(1)
    for _ in range(2000):
        difference = sum(1 << b for b in rng.sample(range(64), distance))
        assert any(difference & m == 0 for m in masks)
