"""The index finds what a plain scan of all items finds."""

import random

from pitwall.llm import decontaminate as d


def made_up(seed=4):
    rng = random.Random(seed)
    words = ["the", "of", "and", "is"] * 30 + [f"word{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, text(rng.randint(4, 40)), text(rng.randint(1, 12))) for i in range(60)]
    return rng, text, items


def test_wand_returns_all_items_above_the_threshold():
    rng, text, items = made_up()
    index = d.ItemIndex(items)
    for _ in range(300):
        terms = sorted({index.terms[w] for w in (text(60) + " " + rng.choice(items)[1]).split() if w in index.terms})
        scores = [0.0] * len(items)
        for t in terms:
            for item, weight in index.postings[index.names[t]]:
                scores[item] += weight
        for least in (0.2, 0.45, 0.6):
            assert sorted(index.search(terms, least)) == [i for i, s in enumerate(scores) if s >= least]


def test_finds_planted_items_only(spark):
    rng, text, items = made_up()
    rows, planted = [], set()
    for doc in range(120):
        before, after = text(rng.randint(0, 200)), text(rng.randint(0, 200))
        if doc % 3 == 0:
            item = rng.choice(items)
            rows.append((doc, f"{before} {item[1].upper()}, {item[2]}. {after}"))
            planted.add((doc, item[0]))
        elif doc % 3 == 1:  # the question without its answer
            rows.append((doc, f"{before} {max(items, key=lambda x: len(x[2]))[1]} {after}"))
        else:
            rows.append((doc, before))
    rows += [(500, None), (501, ""), (None, items[0][1] + " " + items[0][2])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    table = spark.createDataFrame([*items, (98, None, None), (99, "", "")], "item_id long, question string, answer string")
    found = {(r[0], r[1]) for r in d.contained_items(docs, table).collect()}
    assert found == planted | {(None, items[0][0])}
    kept = {r.doc_id for r in d.without_items(docs, table).collect()}
    assert kept == {r[0] for r in rows} - {x for x, _ in planted} - {None}
    assert d.contained_items(docs, table.limit(0)).count() == 0
    assert d.contained_items(docs.limit(0), table).count() == 0


def test_last_sentence_is_the_answer(spark):
    rows = [(1, "What is it? A cat."), (2, "no end"), (3, None), (4, "One. Two\nthree four")]
    got = d.question_and_answer(spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert [(r.question.strip(), r.answer) for r in got] == [("What is it?", "A cat."), ("no end", ""), ("", ""), ("One. Two", "three four")]


def test_parts_of_the_index_do_not_change_what_is_found(spark, monkeypatch):
    rng, text, items = made_up(8)
    named = [(f"item {i}", q, a) for i, q, a in items]
    table = spark.createDataFrame(named, "item_id string, question string, answer string")
    # Some words of the item are missing, so that its score lies near the threshold.
    rows = [(i, " ".join(w for w in f"{q} {a}".split() if rng.random() > 0.1 * (i % 3))) for i, q, a in items]
    docs = spark.createDataFrame([*rows, (99, text(50))], "doc_id long, text string")
    whole = sorted(map(tuple, d.contained_items(docs, table).collect()))
    assert len(whole) >= 20
    monkeypatch.setattr(d, "INDEX_ITEMS", 20)
    assert sorted(map(tuple, d.contained_items(docs, table).collect())) == whole
