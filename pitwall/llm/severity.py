"""Toxicity of documents by cumulative-link ordinal regression.

Grades run from harmless to severe. One weight per text feature is shared by all
grades, and ordered thresholds part them: P(grade <= k) = sigmoid(threshold_k -
score). The result is the expected grade of every document.

Features are the words of a text and their openings (inflected forms share
them), each counted by how many words carry it on a logarithmic scale, so a few
insults weigh the same in a note and in a book. Only features that tell labelled
toxic documents from the others take part; they are chosen by a log-likelihood
ratio over the labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import free_name, store

WORD = re.compile(r"[^\W\d_]+")
OPENINGS = (5, 6, 7)
# Bounds of what is fitted on: features, and labelled documents.
MAX_FEATURES = 2000
MAX_SAMPLE = 20_000
# A feature must occur in so many labelled documents, with such a log-likelihood ratio (p < 0.0001).
MIN_DOCUMENTS = 5
MIN_RATIO = 15.1


def features(text: str) -> Counter:
    """How many words of the text are, or begin with, each feature (openings end in ``*``)."""
    found: Counter = Counter()
    for word, n in Counter(WORD.findall(text.lower())).items():
        found[word] += n
        for size in OPENINGS:
            if len(word) >= size:
                found[word[:size] + "*"] += n
    return found


@dataclass(frozen=True)
class OrdinalModel:
    """Weights per feature and the ordered thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Probability of every grade, one row per score."""
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - np.array(self.thresholds), -500, 500)))
        edges = np.column_stack([np.zeros(len(scores)), below, np.ones(len(scores))])
        return np.diff(edges, axis=1)

    def score(self, text: str) -> float:
        """Weighted features of a text; zero without any."""
        counts: dict[str, int] = {}
        for word in WORD.findall(text.lower()):
            for name in (word, word[:5] + "*", word[:6] + "*", word[:7] + "*"):
                if name in self.weights and (name[-1] != "*" or len(word) >= len(name) - 1):
                    counts[name] = counts.get(name, 0) + 1
        return sum(self.weights[name] * np.log2(1 + n) for name, n in counts.items())


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int,
                penalty: float = 2e-5, steps: int = 800, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the penalised likelihood (Adam, full batches).

    The sparse matrix is given as coordinates; ``grades`` run from 0. Thresholds
    stay in order because their gaps are fitted as logarithms.
    """
    top = int(grades.max())
    state = np.concatenate([np.zeros(width), [1.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    n = len(grades)
    for step in range(1, steps + 1):
        gaps = np.exp(state[width + 1:])
        cuts = state[width] + np.concatenate([[0.0], np.cumsum(gaps)])
        scores = np.bincount(rows, state[columns] * values, minlength=n)
        below = 1 / (1 + np.exp(np.clip(scores[:, None] - cuts, -50, 50)))
        edges = np.column_stack([np.zeros(n), below, np.ones(n)])
        slope = edges * (1 - edges)
        chance = np.maximum(edges[np.arange(n), grades + 1] - edges[np.arange(n), grades], 1e-12)
        upper, lower = slope[np.arange(n), grades + 1] / chance, slope[np.arange(n), grades] / chance
        by_score = (upper - lower) / n  # of the negative log-likelihood
        by_cut = np.array([(lower[grades == k + 1].sum() - upper[grades == k].sum()) / n for k in range(top)])
        by_gap = np.cumsum(by_cut[::-1])[::-1][1:] * gaps
        gradient = np.concatenate([np.bincount(columns, by_score[rows] * values, minlength=width)
                                   + penalty * state[:width], [by_cut.sum()], by_gap])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        state -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return state[:width], state[width] + np.concatenate([[0.0], np.cumsum(np.exp(state[width + 1:]))])


def telling_features(labelled: DataFrame) -> list[str]:
    """Features more common in toxic documents than their share explains, strongest first.

    ``labelled`` has ``text`` and a boolean ``toxic``. Each document counts once
    per feature. At most ``MAX_FEATURES`` come to the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, bad in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if bad else clean).update(features(text or "").keys())
            names = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[x] for x in names], pa.int64()),
                                              pa.array([clean[x] for x in names], pa.int64())], ["name", "bad", "good"])

    totals = labelled.agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")).first()
    if not totals.bad or not totals.good:
        return []
    share = totals.bad / (totals.bad + totals.good)
    seen = labelled.select("text", "toxic").mapInArrow(run, "name string, bad bigint, good bigint").groupBy("name").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    n, part = F.col("bad") + F.col("good"), lambda x, of: F.when(x > 0, x * F.log(x / of)).otherwise(0.0)
    ratio = 2 * (part(F.col("bad"), n * share) + part(F.col("good"), n * (1 - share)))
    chosen = seen.where((n >= MIN_DOCUMENTS) & (F.col("bad") > n * share) & (ratio >= MIN_RATIO))
    return [r.name for r in chosen.select("name", ratio.alias("ratio")).orderBy(F.desc("ratio"), "name").limit(MAX_FEATURES).collect()]


def fit_severity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> OrdinalModel:
    """Fit grades 0 (harmless), 1 (toxic) and 2 (severe) from labels that only say toxic or not.

    ``labels`` has the id and ``toxic`` (0 or 1; rows with NULL are left out).
    Toxic documents with more telling words than the median toxic document are
    graded severe; where all have equally many, there are two grades. ``MAX_SAMPLE`` labels at most take part, chosen by a hash of
    the id, so that documents meet them without being moved. Without both kinds of label every document is harmless.
    """
    known = labels.where("toxic IS NOT NULL").groupBy(id_column).agg((F.max("toxic") > 0).alias("toxic"))
    known = F.broadcast(known.orderBy(F.xxhash64(id_column), id_column).limit(MAX_SAMPLE))
    labelled = store(docs.select(F.col(id_column), F.col(text_column).alias("text")).join(known, id_column).select(
        F.xxhash64(id_column).alias("pick"), "text", "toxic"), "labelled")
    names = telling_features(labelled)
    if not names:
        return OrdinalModel({}, (30.0, 31.0))
    places = {name: i for i, name in enumerate(names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(places[x], n) for x, n in features(text or "").items() if x in places]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.array([[x for x, _ in f] for f in found], pa.list_(pa.int64())),
                 pa.array([[n for _, n in f] for f in found], pa.list_(pa.int64()))], ["pick", "toxic", "at", "n"])

    sample = labelled.mapInArrow(run, "pick bigint, toxic boolean, at array<bigint>, n array<bigint>").orderBy(
        "pick", "toxic").limit(MAX_SAMPLE).toArrow()
    sizes = np.array([len(x) for x in sample.column("at").to_pylist()])
    flat = lambda c: np.array([v for x in sample.column(c).to_pylist() for v in x], np.int64)
    rows, columns, counts = np.repeat(np.arange(len(sizes)), sizes), flat("at"), flat("n")
    toxic = np.array(sample.column("toxic").to_pylist(), bool)
    telling = np.bincount(rows, counts, minlength=len(sizes))
    grades = toxic.astype(int) + (toxic & (telling > np.median(telling[toxic]) if toxic.any() else toxic))
    weights, thresholds = fit_ordinal(rows, columns, np.log2(1 + counts), grades, len(names))
    return OrdinalModel(dict(zip(names, weights.tolist())), tuple(thresholds.tolist()))


def with_severity(docs: DataFrame, model: OrdinalModel, text_column: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with ``expected_severity`` (0 to 2) and ``toxic`` (more likely toxic than harmless).

    NULL and empty texts have no features and get the severity of harmless text.
    Names that clash with a column of ``docs`` can be avoided with ``prefix``.
    """
    @F.pandas_udf("struct<severity: double, toxic: boolean>")
    def grade(texts: pd.Series) -> pd.DataFrame:
        chances = model.chances(np.array([model.score(t or "") for t in texts]))
        return pd.DataFrame({"severity": chances @ np.arange(chances.shape[1]), "toxic": chances[:, 0] < 0.5})

    found = free_name(docs, "grade")
    got = docs.withColumn(found, grade(F.coalesce(F.col(text_column), F.lit(""))))
    return got.withColumns({f"{prefix}expected_severity": F.col(f"{found}.severity"), f"{prefix}toxic": F.col(f"{found}.toxic")}).drop(found)
