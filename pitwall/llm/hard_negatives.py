"""Hard negatives for training embeddings, found by segment summaries.

Each vector is cut into segments, first long, then short ones, and the mean and
deviation of every segment are stored beside it. For two vectors, the products of
the means, plus or minus the products of the deviations, bound the score. Pairs
whose bounds miss the wanted range of scores are dropped at the coarsest level
that tells; only the rest is scored exactly.

Anchors are searched for in groups of bounded size, each sent to all tasks, which
read the vectors where they are stored. A first look at a sixteenth of the vectors
finds how good a match must be at least, so that all tasks together return little
more than the matches asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import store
from pitwall.session import fresh_folder

# Components of a segment, level by level.
SEGMENTS = (8, 2)
# Vectors stored side by side, and anchors compared with them at a time.
BLOCK_ROWS, TILE_ANCHORS = 4096, 256
# Anchors that every task holds at once.
GROUP_ANCHORS = 1 << 16
# Scores stay whole numbers in double precision up to this size of a component.
LARGEST = 1 << 20
# Below this share of a tile, pairs are looked at one by one.
FEW = 1 / 16
BLOCK = "ids binary, labels binary, width int, vectors binary, summaries binary"


@dataclass
class Vectors:
    """Whole-numbered vectors in rows, with the summaries of each level side by side."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> Vectors:
        return cls(ids, labels, values, np.hstack([summary(values, size) for size in SEGMENTS]).astype(np.float32))

    def pack(self) -> list:
        return [self.ids.tobytes(), self.labels.tobytes(), self.values.shape[1], self.values.astype(np.float32).tobytes(),
                self.summaries.tobytes()]

    @classmethod
    def unpack(cls, ids: bytes, labels: bytes, width: int, vectors: bytes, summaries: bytes) -> Vectors:
        read = lambda data, kind: np.frombuffer(data, kind)
        ids = read(ids, np.int64)
        return cls(ids, read(labels, np.int64), read(vectors, np.float32).reshape(len(ids), width).astype(float),
                   read(summaries, np.float32).reshape(len(ids), -1))

    def __getitem__(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows], self.summaries[rows])

    def level(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Means and deviations of the segments of one level."""
        at = sum(2 * (self.values.shape[1] // s) + 1 for s in SEGMENTS[:SEGMENTS.index(size)])
        n = self.values.shape[1] // size
        return self.summaries[:, at:at + n], self.summaries[:, at + n:at + 2 * n + 1]


def summary(values: np.ndarray, size: int) -> np.ndarray:
    """Means and deviations of segments, scaled so that products add up to scores; last, what covers rounding."""
    parts = values.reshape(len(values), -1, size)
    norm = np.sqrt((values ** 2).sum(axis=1, keepdims=True))
    return np.hstack([parts.mean(axis=2) * size ** 0.5, parts.std(axis=2) * size ** 0.5, norm / 256])


def matches(anchors: Vectors, others: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool):
    """Pairs of the wanted kind whose score may lie between an anchor's limits: places in both, and exact scores."""
    alive = (anchors.labels[:, None] == others.labels) == same_label
    alive &= anchors.ids[:, None] != others.ids
    pairs = None

    def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        width = min(x.shape[1], y.shape[1])  # a shorter vector ends in zeros
        x, y = x[:, :width], y[:, :width]
        return x @ y.T if pairs is None else np.einsum("ij,ij->i", x[pairs[0]], y[pairs[1]])

    for size in SEGMENTS:
        (mean, spread), (other_mean, other_spread) = anchors.level(size), others.level(size)
        if spread.shape != other_spread.shape:  # the last column covers rounding and must meet its like
            spread, other_spread = (np.hstack([x[:, :min(spread.shape[1], other_spread.shape[1]) - 1], x[:, -1:]])
                                    for x in (spread, other_spread))
        middle, around = products(mean, other_mean), products(spread, other_spread)
        of = (slice(None), None) if pairs is None else pairs[0]
        within = (middle + around >= low[of]) & (middle - around <= high[of])
        if pairs is None:
            alive &= within
            if alive.mean() < FEW:
                pairs = np.nonzero(alive)
        else:
            pairs = pairs[0][within], pairs[1][within]
    scores = products(anchors.values, others.values)
    if pairs is None:
        pairs = np.nonzero(alive)
        scores = scores[pairs]
    return *pairs, scores.astype(np.int64)


class Best:
    """The ``k`` best matches so far within each range of scores of each anchor."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int) -> None:
        self.low, self.high, self.k = low.copy(), high, k
        self.parts: list[tuple] = []
        self.pending = 0

    def add(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for window in range(self.low.shape[1]):
            take = (scores >= self.low[anchor, window]) & (scores <= self.high[anchor, window])
            if n := int(take.sum()):
                self.parts.append((anchor[take] * self.low.shape[1] + window, scores[take], ids[take]))
                self.pending += n
        if self.pending > 1 << 18:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the best, ties by the smaller id, and raise the limits to what the last of them scores."""
        if not self.parts:
            return (np.empty(0, np.int64),) * 3
        place, scores, ids = map(np.concatenate, zip(*self.parts))
        order = np.lexsort((ids, -scores, place))
        place, scores, ids = place[order], scores[order], ids[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        rank = np.arange(len(place)) - np.repeat(first, np.diff(first, append=len(place)))
        last = rank == self.k - 1
        self.low.reshape(-1)[place[last]] = scores[last]
        kept = rank < self.k
        self.parts, self.pending = [(place[kept], scores[kept], ids[kept])], 0
        return self.parts[0]


def packed(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows ``(id, label, vector)`` as blocks; those with a NULL, non-finite or huge component are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                ids, labels, vectors = (part.column(i) for i in range(3))
                sizes = np.diff(vectors.offsets.to_numpy())
                values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
                sound = np.abs(values) <= LARGEST  # False for NaN, which NULL becomes
                row = np.repeat(np.arange(len(sizes)), sizes)
                usable = np.bincount(row, ~sound, len(sizes)) == 0
                width = -(-max(sizes.max(initial=0), 1) // SEGMENTS[0]) * SEGMENTS[0]
                table = np.zeros((len(sizes), width))
                table[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.where(sound, values, 0)
                block = Vectors.of(ids.to_numpy()[usable], labels.to_numpy()[usable], table[usable])
                if len(block.ids):
                    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
                        block.pack(), [pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.binary()])],
                        [f.split()[0] for f in BLOCK.split(", ")])

    return vectors.mapInArrow(run, BLOCK)


def _grouped(blocks: DataFrame) -> Iterator[Vectors]:
    """The anchors, in groups that every task can hold."""
    rows: list[Vectors] = []
    for row in blocks.toLocalIterator():
        rows.append(Vectors.unpack(*row))
        if sum(len(x.ids) for x in rows) + BLOCK_ROWS > GROUP_ANCHORS:
            yield _joined(rows)
            rows = []
    if rows:
        yield _joined(rows)


def _joined(parts: list[Vectors]) -> Vectors:
    width = max(x.values.shape[1] for x in parts)
    values = np.vstack([np.pad(x.values, ((0, 0), (0, width - x.values.shape[1]))) for x in parts])
    return Vectors.of(np.concatenate([x.ids for x in parts]), np.concatenate([x.labels for x in parts]), values)


def search(blocks: DataFrame, anchors: Vectors, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best matches in each anchor's ranges of scores: ``place`` (anchor times ranges plus range), ``rank``, ``id``, ``score``."""
    spark = blocks.sparkSession

    def run_over(some: DataFrame, least: np.ndarray) -> DataFrame:
        sent = spark.sparkContext.broadcast((anchors, least, high))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            anchors, least, high = sent.value
            best = Best(least, high, k)
            for row in (r for batch in batches for r in batch.to_pylist()):
                others = Vectors.unpack(*row.values())
                for at in range(0, len(anchors.ids), TILE_ANCHORS):
                    tile = slice(at, at + TILE_ANCHORS)
                    i, j, scores = matches(anchors[tile], others, best.low[tile].min(axis=1), high[tile].max(axis=1), same_label)
                    best.add(i + at, others.ids[j], scores)
            place, scores, ids = best.settle()
            for at in range(0, len(place), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(x[part]) for x in (place, scores, ids)], ["place", "score", "id"])

        found = some.mapInArrow(run, "place bigint, score bigint, id bigint")
        rank = F.row_number().over(Window.partitionBy("place").orderBy(F.col("score").desc(), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    # A valid limit whatever the sixteenth holds: the k-th best of some vectors is never above that of all.
    seen = run_over(blocks.where(F.xxhash64("ids") % 16 == 0), low).where(F.col("rank") == k).toPandas()
    least = low.copy()
    least.reshape(-1)[seen["place"].to_numpy(int)] = seen["score"].to_numpy(float)
    return run_over(blocks, least)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), scale: int = 256, id_column: str = "vec_id",
                        label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels.

    A component ``x`` counts as ``floor(scale * x)`` and a score is the inner
    product. A negative must score between ``percent`` of its positive's score; ties go
    to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Ids and labels are whole numbers. Rows with a NULL id, label or vector, or a
    component that is NULL, not finite or over 2**20 after scaling, take no part. A
    shorter vector counts as if it ended in zeros. Repeated rows are rows of their own, but
    none with the anchor's id is its match. Without anchors or matches there are no rows.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna()
    blocks = store(packed(rows.drop("is_anchor"), scale), "vectors")
    chosen = rows.where("is_anchor").drop("is_anchor")
    chosen = store(packed(chosen.repartition(chosen.count() // BLOCK_ROWS + 1), scale), "anchors")
    spark, folder = vectors.sparkSession, fresh_folder(vectors.sparkSession, "hard-negatives")
    columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], columns).write.parquet(f"{folder}/group=-1")
    for number, anchors in enumerate(_grouped(chosen)):
        everything = np.full((len(anchors.ids), 1), np.inf)
        near = search(blocks, anchors, -everything, everything, positives, same_label=True).toPandas()
        anchor, at = near["place"].to_numpy(int), near["rank"].to_numpy(int) - 1
        score = near["score"].to_numpy(np.int64)
        low, high = np.full((len(anchors.ids), positives), np.inf), np.full((len(anchors.ids), positives), -np.inf)
        low[anchor, at], high[anchor, at] = -(-percent[0] * score // 100), percent[1] * score // 100
        pairs = spark.createDataFrame(pd.DataFrame({
            "place": anchor * positives + at, "anchor_id": anchors.ids[anchor], "positive_id": near["id"], "positive_score": score}),
            "place bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
        found = search(blocks, anchors, low, high, negatives, same_label=False)
        found.join(F.broadcast(pairs), "place").select(  # at most ``positives`` rows for each anchor of the group
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{folder}/group={number}")
    return spark.read.schema(columns).parquet(folder).select(*(c.split()[0] for c in columns.split(", ")))
