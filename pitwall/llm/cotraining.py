"""Document quality by co-training a text view and a metadata view.

Two classifiers look at different sides of a document: one at its text, by the
words and word pairs in it and by its make-up, the other at its metadata (language, source, length). Starting from the
labelled documents, each labels those of a pool of unlabelled ones that it is
sure of and hands them to the other to learn from, over several rounds. Labelled
documents that neither has learned from then calibrate and weigh both views, and
the combined model scores every document.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import free_name
from pitwall.llm.severity import fit_ordinal

WIDTH = 1 << 12
# Buckets for words and pairs of neighbouring words.
WORD_BITS = 18
# Bounds of what the driver learns from.
MAX_LABELLED = 20_000
MAX_POOL = 20_000
ROUNDS = 5
# Share of the pool that each view may hand over per round, and how sure it must be.
HANDED_SHARE = 0.05
SURE = 0.95
METADATA = ("lang", "source", "n_chars")

SHAPES = ((re.compile(r"\d+"), "0"), (re.compile(r"[^\W\d_]*[a-zß-öø-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_]{2,}"), "A"))


def text_view(text: str) -> dict[int, float]:
    """Hashed features of a text's make-up: shares of word shapes, repeats and lengths.

    A shape keeps signs and replaces letters and digits (``word``, ``WORD``,
    ``0``), so ``Price:`` and ``Total:`` agree while mark-up and noise stand out.
    """
    words = text.split()
    n = len(words)
    found: Counter = Counter()
    for word, times in Counter(words).items():
        shape = word
        if word.isascii() and word.isalpha():
            shape = "a" if not word.isupper() or len(word) == 1 else "A"
        else:
            for pattern, sign in SHAPES:
                shape = pattern.sub(sign, shape)
        found["shape " + shape[:8]] += times
        found["length %d" % min(len(word), 20)] += times
    found["repeated word"] = sum(a == b for a, b in zip(words, words[1:]))
    lines = [x for x in text.split("\n") if x.strip()]
    share = {name: times / n for name, times in found.items() if times}
    share["distinct"] = len(set(words)) / n if n else 0.0
    share["repeated line"] = 1 - len(set(lines)) / len(lines) if lines else 0.0
    share["words %d" % n.bit_length()] = 1.0
    hashed: dict[int, float] = {}
    for name, value in share.items():
        at = zlib.crc32(name.encode("utf-8", "replace")) % WIDTH
        hashed[at] = hashed.get(at, 0.0) + value ** 0.5
    return hashed


def content(text: str) -> np.ndarray:
    """Buckets of all words and pairs of neighbouring words of a text, each once."""
    words = text.lower().encode("utf-8", "replace").split()
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] + np.uint64(1)
    mixed = np.concatenate([one, two ^ (two >> np.uint64(32))]) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed >> np.uint64(64 - WORD_BITS)).astype(np.int32)


def _pack(buckets: np.ndarray) -> bytes:
    """Compress ascending buckets: their steps are small."""
    return zstandard.compress(np.diff(buckets, prepend=0).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<i4").ravel(), dtype=np.int32)


def metadata_view(values: tuple) -> dict[int, float]:
    """One hashed feature per metadata column; numbers by their order of magnitude, NULL as a value of its own."""
    named = (f"{i} {int(abs(v)).bit_length() if isinstance(v, (int, float)) and v == v else v}" for i, v in enumerate(values))
    return dict.fromkeys((zlib.crc32(x.encode("utf-8", "replace")) % WIDTH for x in named), 1.0)


class _Sparse:
    """Rows of hashed features as coordinates."""

    def __init__(self, rows: list[dict[int, float]] | pa.MapArray) -> None:
        self.size = len(rows)
        if isinstance(rows, pa.MapArray):
            self.row = np.repeat(np.arange(len(rows)), np.diff(rows.offsets.to_numpy()))
            self.at, self.value = rows.keys.to_numpy().astype(np.int64), rows.items.to_numpy()
            return
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.at = np.array([k for r in rows for k in r], np.int64)
        self.value = np.array([v for r in rows for v in r.values()], float)

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.row, weights[self.at] * self.value, minlength=self.size) - bias

    def fit(self, chosen: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
        """Logistic regression on the chosen rows."""
        place = np.full(self.size, -1)
        place[chosen] = np.arange(len(chosen))
        used = place[self.row] >= 0
        weights, bias = fit_ordinal(place[self.row[used]], self.at[used], self.value[used], good[chosen].astype(int),
                                    WIDTH, penalty=1e-4, steps=300)
        return weights, float(bias[0])


class _Texts(_Sparse):
    """Texts by their make-up and their content.

    The content counts as one more feature: how much likelier its words and pairs
    are in good documents than in others. A document that is learnt from gets it
    from all others, so that words of its own tell nothing about it.
    """

    def __init__(self, rows: list[dict[int, float]] | pa.MapArray, contents: list[np.ndarray]) -> None:
        super().__init__(rows)
        self.contents = contents

    def scores(self, weights: np.ndarray, bias: float, ratios: np.ndarray) -> np.ndarray:
        found = np.array([ratios[c].sum() / max(len(c), 1) ** 0.5 for c in self.contents])
        return super().scores(weights, bias) + weights[WIDTH] * found

    def fit(self, chosen: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        counts = np.zeros((2, 1 << WORD_BITS))
        for i in chosen:
            counts[int(good[i]), self.contents[i]] += 1
        share = (np.bincount(good[chosen].astype(int), minlength=2) + 1) / (len(chosen) + 2)
        ratio = lambda bad, fine: np.log((fine + share[1]) / (bad + share[0]) * (share[0] / share[1]))
        found = np.zeros(len(chosen))
        for k, i in enumerate(chosen):
            bad, fine = counts[:, self.contents[i]]
            found[k] = ratio(bad - (not good[i]), fine - bool(good[i])).sum() / max(len(bad), 1) ** 0.5
        place = np.full(self.size, -1)
        place[chosen] = np.arange(len(chosen))
        used = place[self.row] >= 0
        weights, bias = fit_ordinal(
            np.concatenate([place[self.row[used]], np.arange(len(chosen))]), np.concatenate([self.at[used], np.full(len(chosen), WIDTH)]),
            np.concatenate([self.value[used], found]), good[chosen].astype(int), WIDTH + 1, penalty=1e-4, steps=300)
        return weights, float(bias[0]), ratio(*counts)


@dataclass(frozen=True)
class QualityModel:
    """Both views and how their scores combine: ``text, metadata, constant``."""

    text: tuple[np.ndarray, float, np.ndarray]
    metadata: tuple[np.ndarray, float]
    blend: tuple[float, float, float]

    def chance(self, texts: _Texts, metadata: _Sparse) -> np.ndarray:
        """Probability that each document is good."""
        a, b, c = self.blend
        return _sigmoid(a * texts.scores(*self.text) + b * metadata.scores(*self.metadata) + c)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def co_train(texts: _Texts, metadata: _Sparse, good: np.ndarray, labelled: int) -> QualityModel:
    """Fit on rows of which the first ``labelled`` have a known ``good``; a fifth of those is kept for calibration."""
    known = np.arange(labelled)
    held, seed, pool = known[known % 5 == 0], known[known % 5 != 0], np.arange(labelled, texts.size)
    views, taught = (texts, metadata), [seed, seed]
    labels = [good.copy(), good.copy()]
    models = [v.fit(seed, good) for v in views]
    for _ in range(ROUNDS):
        for me, other in ((0, 1), (1, 0)):
            chance = _sigmoid(views[me].scores(*models[me]))
            free = np.setdiff1d(pool, taught[other])
            for sure, value in ((chance[free], True), (1 - chance[free], False)):
                # Both kinds are handed over in the proportion in which they are labelled.
                most = int(HANDED_SHARE * len(pool) * (good[seed] == value).mean())
                picked = free[np.argsort(-sure, kind="stable")[:most]]
                picked = picked[(chance[picked] if value else 1 - chance[picked]) >= SURE]
                labels[other][picked] = value
                taught[other] = np.union1d(taught[other], picked)
        models = [v.fit(t, y) for v, t, y in zip(views, taught, labels)]
    scores = np.column_stack([v.scores(*m)[held] for v, m in zip(views, models)])
    if len(set(good[held].tolist())) < 2:
        return QualityModel(*models, (1.0, 0.0, 0.0))
    rows, at = np.repeat(np.arange(len(held)), 2), np.tile([0, 1], len(held))
    blend, cut = fit_ordinal(rows, at, scores.ravel(), good[held].astype(int), 2, penalty=1e-3)
    return QualityModel(*models, (float(blend[0]), float(blend[1]), -float(cut[0])))


def _views(text_column: str, metadata: tuple[str, ...]) -> tuple[Column, Column]:
    return F.coalesce(F.col(text_column), F.lit("")), F.struct(*[F.col(c).alias(f"m{i}") for i, c in enumerate(metadata)])


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                metadata: tuple[str, ...] = METADATA) -> QualityModel | None:
    """Learn from ``labels`` (id and ``quality``, 0 or 1; NULL is left out) and unlabelled documents.

    At most ``MAX_LABELLED`` labels and about ``MAX_POOL`` other documents, chosen
    by hash, reach the driver, as hashed features. Returns None where the labels do
    not have both kinds.
    """
    known = labels.where("quality IS NOT NULL").groupBy(F.col(id_column).alias("_id")).agg((F.min("quality") > 0).alias("_good"))
    known = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id").limit(MAX_LABELLED))
    text, values = _views(text_column, metadata)
    marked = docs.select(F.col(id_column).alias("_id"), text.alias("_text"), values.alias("_metadata")).join(known, "_id", "left")
    narrow = marked.select(F.xxhash64("_id", "_text").alias("pick"), "_good", "_text", "_metadata")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            views = [text_view(t) for t in texts]
            values = [metadata_view(tuple(m.values())) for m in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([list(v.items()) for v in views], pa.map_(pa.int32(), pa.float64())),
                 pa.array([list(v.items()) for v in values], pa.map_(pa.int32(), pa.float64())),
                 pa.array([_pack(content(t)) for t in texts], pa.binary())], ["pick", "good", "text", "metadata", "content"])

    total = narrow.groupBy("_good").count().collect()
    count = {r["_good"]: r["count"] for r in total}
    if not count.get(True) or not count.get(False):
        return None
    # Hashes below this share of their range pick the pool.
    share = min(1.0, 0.9 * MAX_POOL / max(count.get(None, 0), 1))
    wanted = F.col("_good").isNotNull() | (F.col("pick").bitwiseAND(F.lit((1 << 62) - 1)) <= int(share * 2 ** 62))
    rows = narrow.where(wanted).mapInArrow(run, "pick bigint, good boolean, text map<int,double>, metadata map<int,double>, content binary")
    rows = rows.orderBy(F.isnull("good"), "pick").limit(MAX_LABELLED + MAX_POOL).toArrow()
    good = rows.column("good").to_pylist()
    labelled = sum(g is not None for g in good)
    contents = [_unpack(x.as_py()) for x in rows.column("content")]
    texts, values = _Texts(rows.column("text").combine_chunks(), contents), _Sparse(rows.column("metadata").combine_chunks())
    del rows
    return co_train(texts, values, np.array([bool(g) for g in good]), labelled)


def with_quality(docs: DataFrame, model: QualityModel | None, text_column: str = "text",
                 metadata: tuple[str, ...] = METADATA, least: float = 0.5, prefix: str = "") -> DataFrame:
    """``docs`` with ``quality_score`` (probability of being good) and ``kept`` (at least ``least``).

    NULL texts count as empty, NULL metadata as a value of its own. Without a
    model nothing speaks against a document: it scores 1. Names that clash with
    a column of ``docs`` can be avoided with ``prefix``.
    """
    if model is None:
        return docs.withColumns({f"{prefix}quality_score": F.lit(1.0), f"{prefix}kept": F.lit(True)})

    @F.pandas_udf("double")
    def chance(texts: pd.Series, values: pd.DataFrame) -> pd.Series:
        rows = values.astype(object).where(values.notna(), None).itertuples(index=False, name=None)
        return pd.Series(model.chance(_Texts([text_view(t) for t in texts], [content(t) for t in texts]), _Sparse([metadata_view(v) for v in rows])))

    found = free_name(docs, "chance")
    return docs.withColumn(found, chance(*_views(text_column, metadata))).withColumns(
        {f"{prefix}quality_score": F.col(found), f"{prefix}kept": F.col(found) >= least}).drop(found)
