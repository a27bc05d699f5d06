"""The curve visits every cell without jumps, and shards are even and narrow."""

import random

import numpy as np
import pytest

from pitwall.llm import hilbert


@pytest.mark.parametrize("dimensions,bits", [(2, 1), (2, 5), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    index = hilbert.hilbert_index(grid, bits)
    assert sorted(index.tolist()) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_gapless_and_narrow(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randint(0, 500), rng.choice(["de", "en", "fr", None]), f"s{rng.randint(0, 40)}") for i in range(1000)]
    rows += [(7, "same", "en", "s1")] * 500 + [(None, None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = hilbert.sharded_documents(docs).toPandas()
    assert len(got) == len(rows) and got["size"].sum() == sum(len(r[1] or "") + 1 for r in rows)
    counts = got.groupby("shard").size()
    assert len(counts) == 16 and counts.max() - counts.min() <= 1
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    languages = got.dropna(subset=["lang"]).groupby("shard")["lang"].nunique()
    assert languages.mean() < 2.5


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert hilbert.sharded_documents(docs).count() == 0
