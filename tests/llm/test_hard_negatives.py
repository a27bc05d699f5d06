"""Mined negatives equal a plain search over small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import hard_negatives as h

SCHEMA = "vec_id long, label int, embedding array<float>, place string"


def made_up(n=700, width=20):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (4, width))
    rows = [(i, int(i % 4), (centres[i % 4] + rng.normal(0, 0.2, width)).astype(np.float32).tolist(), "x") for i in range(n)]
    rows += [(n + i, 1, rows[i][2], "x") for i in range(min(n, 30))]  # copies under other labels
    rows += [(2000, None, [0.1] * width, "x"), (2100, 1, None, "x"), (2200, 1, [0.5, None], "x"), (2300, 1, [math.nan] * width, "x"),
             (2400, 1, [math.inf], "x"), (2500, 2, [], "x"), (2600, 2, [0.4, 0.3], "x"), (2700, 3, [0.0] * (width + 9), "x")]
    return rows


def plainly(rows, positives=5, negatives=10, percent=(30, 90)):
    sound = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in sound.items():
        if a % 100:
            continue
        scores = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in sound.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if sound[i][0] == label][:positives]:
            fits = [i for i in order if sound[i][0] != label and percent[0] * scores[p] <= 100 * scores[i] <= percent[1] * scores[p]]
            out += [(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("rows_per_block,group", [(4096, 1 << 16), (64, 66)])
def test_equals_a_plain_search(spark, monkeypatch, rows_per_block, group):
    monkeypatch.setattr(h, "BLOCK_ROWS", rows_per_block)
    monkeypatch.setattr(h, "GROUP_ANCHORS", group)
    rows = made_up()
    got = h.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == plainly(rows)


def test_bounds_hold_and_shut_out_pairs():
    rng = np.random.default_rng(1)
    values = np.repeat(np.floor(256 * rng.normal(0, 1, (300, 4))), 8, axis=1)  # alike within segments, so bounds are close
    vectors = h.Vectors.of(np.arange(300), np.zeros(300, np.int64), values)
    scores = values @ values.T
    limit = np.full(300, np.quantile(scores, 0.99))
    i, j, found = h.matches(vectors, vectors, limit, np.full(300, np.inf), same_label=True)
    wanted = {(a, b) for a, b in zip(*np.nonzero(scores >= limit[0])) if a != b}
    assert wanted <= set(zip(i, j)) and len(i) < 1.05 * len(wanted)
    assert (found == scores[i, j]).all()


def test_no_anchors(spark):
    rows = spark.createDataFrame(made_up(20), SCHEMA)
    assert h.mine_hard_negatives(rows, F.lit(None).cast("boolean")).count() == 0
    assert h.mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_are_rows_of_their_own(spark):
    rows = [(0, 1, [1.0, 0.0], "x"), (1, 1, [0.9, 0.1], "x"), (1, 1, [0.9, 0.1], "x"), (2, 2, [0.5, 0.0], "x"), (2, 2, [0.5, 0.0], "x")]
    got = h.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in got) == [(1, 1, 2), (1, 1, 2), (1, 2, 2), (1, 2, 2)]
