"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Each document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in few bits are near copies. Close fingerprints are found
without comparing all pairs:

* fingerprints are filed under masked bit patterns: the 64 bits are cut into
  blocks and, as a pair may differ in ``max_distance`` blocks at most, it agrees
  on all the others, so it meets under at least one combination of blocks. The
  pattern is the upper node that its members share;
* below a pattern, members are sorted by Gray rank, so that neighbours differ in
  few bits, and runs of them become nodes that keep only the bits all members
  share. Two nodes whose shared bits already differ too much are dropped with
  everything below them;
* a pattern with very many members (a text copied with countless small edits) is
  not searched in one task: its members are filed under the fingerprints half the
  distance away instead. A close pair has such a point in common, and few
  fingerprints fit around any one point.

Only links that join two so far separate groups leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import as_bytes, partitions_for, store
from pitwall.llm.components import lowest_reachable

HASH_SEED = 42
# Members of one pattern that a single task searches; more are filed under nearby points instead.
PATTERN_MEMBERS = 2048
# Members a pattern should have on average if fingerprints were spread evenly.
TARGET_MEMBERS = 64
NODE_FANOUT = 8
NODE_LEVELS = 3
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text``: a bit is set where over half of the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends[size - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``(id, text_hash, fp)`` per row; a NULL text counts as empty and has fingerprint zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(x, shingle_words) for x in as_bytes(batch.column(2))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(codes.view(np.int64))], ["id", "text_hash", "fp"])

    kind = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                         F.col(text_column).alias("text"))
    return narrow.mapInArrow(run, f"id {kind}, text_hash bigint, fp bigint")


def block_masks(max_distance: int, members: float) -> list[int]:
    """Masks of which any two fingerprints within ``max_distance`` share at least one pattern.

    More blocks give more selective patterns but more copies of each
    fingerprint; the fewest blocks are taken that keep patterns small for
    ``members`` fingerprints.
    """
    blocks = max_distance + 1
    while blocks < 2 * max_distance and members / 2 ** (64 * (blocks - max_distance) / blocks) > TARGET_MEMBERS:
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _gray_rank(fp: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp


class _Groups:
    """Union of rows that turn out to be linked."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (further := root[root]).tobytes() != root.tobytes():
                root = further
        self.root = root


def _nodes(size_of: np.ndarray, shared: np.ndarray, pattern: np.ndarray) -> tuple[np.ndarray, ...]:
    """Put up to ``NODE_FANOUT`` consecutive entries of a group under one parent.

    ``size_of`` has the number of entries of each group. Returns the parents per
    group, their first entry, and the bits on which all below them agree.
    """
    parents = -(-size_of // NODE_FANOUT)
    begin = np.repeat(np.cumsum(size_of) - size_of, parents)
    within = np.arange(parents.sum()) - np.repeat(np.cumsum(parents) - parents, parents)
    first = begin + within * NODE_FANOUT
    everywhere = np.bitwise_and.reduceat(pattern & shared, first)
    anywhere = np.bitwise_or.reduceat(pattern & shared, first)
    agreed = np.bitwise_and.reduceat(shared, first) & ~(everywhere ^ anywhere)
    return parents, first, agreed, everywhere & agreed


def _pairs_within(size_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ``i <= j`` inside each run of ``size_of`` consecutive entries."""
    begin = np.cumsum(size_of) - size_of
    last = np.repeat(begin + size_of, size_of)
    i = np.arange(size_of.sum())
    count = last - i
    return np.repeat(i, count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(i, count)


def link_close(size_of: np.ndarray, fps: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint the first one it is connected to within its group.

    ``size_of`` has the sizes of consecutive groups, each in Gray order.
    """
    levels = [(fps.size, None, np.full(fps.size, ~np.uint64(0)), fps)]
    sizes = size_of
    for _ in range(NODE_LEVELS):
        below = levels[-1]
        sizes, first, shared, pattern = _nodes(sizes, below[2], below[3])
        levels.append((len(first), np.append(first, below[0]), shared, pattern))
    found = _Groups(fps.size)

    def descend(level: int, i: np.ndarray, j: np.ndarray) -> None:
        _, first, shared, pattern = levels[level]
        keep = np.bitwise_count((pattern[i] ^ pattern[j]) & shared[i] & shared[j]) <= max_distance
        i, j = i[keep], j[keep]
        if level == 0:
            found.link(i[i != j], j[i != j])
            return
        step = PAIRS_AT_ONCE // NODE_FANOUT ** 2
        for at in range(0, len(i), step):
            a, b = i[at:at + step], j[at:at + step]
            wide, high = first[a + 1] - first[a], first[b + 1] - first[b]
            count = wide * high
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            across = np.repeat(high, count)
            below_a, below_b = np.repeat(first[a], count) + nth // across, np.repeat(first[b], count) + nth % across
            once = below_a <= below_b
            descend(level - 1, below_a[once], below_b[once])

    descend(NODE_LEVELS, *_pairs_within(sizes))
    return found.root


def _search(filed: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between close fingerprints that are filed under the same ``(mask, pattern)``."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Whole groups: what may continue in the next batch waits for it."""
        rest = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
            starts = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            yield np.diff(starts), rows[:starts[-1], 2]
            rest = rows[starts[-1]:]
        if len(rest):
            yield np.array([len(rest)]), rest[:, 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sizes, fps in groups(b for b in batches if b.num_rows):
            several = sizes > 1
            fps = np.ascontiguousarray(fps)[np.repeat(several, sizes)].view(np.uint64)
            if len(fps):
                root = link_close(sizes[several], fps, max_distance)
                linked = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fps[linked].view(np.int64)), pa.array(fps[root[linked]].view(np.int64))], ["a", "b"])

    dealt = filed.repartition(partitions_for(filed.sparkSession), "mask", "pattern")
    ordered = dealt.sortWithinPartitions("mask", "pattern", _gray_rank(F.col("fp")))
    return ordered.select(F.col("mask").cast("bigint"), "pattern", "fp").mapInArrow(run, "a bigint, b bigint")


def close_fingerprints(fps: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (column ``fp``) within ``max_distance`` bits."""
    masks = block_masks(max_distance, fps.count())
    shelves = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("pattern"))
                        for i, m in enumerate(masks)])
    filed = fps.select("fp", F.inline(shelves))
    crowded = filed.groupBy("mask", "pattern").count().where(F.col("count") > PATTERN_MEMBERS).drop("count")
    crowded = store(crowded, "crowded")
    links = _search(filed.join(crowded, ["mask", "pattern"], "left_anti"), max_distance)
    flips = [0] + [sum(1 << b for b in bits) for n in range(1, (max_distance + 1) // 2 + 1)
                   for bits in combinations(range(64), n)]
    points = F.split(F.lit(",".join(str(_signed(f)) for f in flips)), ",").cast("array<bigint>")
    around = (filed.join(crowded, ["mask", "pattern"], "left_semi").select("fp").distinct()
              .select("fp", F.explode(points).alias("flip"))
              .select(F.lit(0).alias("mask"), F.col("fp").bitwiseXOR(F.col("flip")).alias("pattern"), "fp"))
    return links.union(_search(around, max_distance)) if crowded.take(1) else links


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle_words: int, max_distance: int) -> DataFrame:
    """``(fp, id, text_hash, root)`` per row; rows of one near-duplicate group have the same ``root``."""
    marked = store(with_fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    roots = lowest_reachable(close_fingerprints(marked.select("fp").distinct(), max_distance))
    return marked.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``max_distance`` bits, the document itself included. Texts
    without words (NULL, empty, white space) have fingerprint zero and group
    like any other; texts shorter than a shingle are hashed whole. Repeated rows
    stay as they are; a NULL id never represents a group that has another id.
    An empty table gives an empty result, and other columns are ignored.
    """
    rows = _grouped(docs, id_column, text_column, shingle_words, max_distance)
    least = rows.groupBy("root").agg(F.min("id").alias("component_id"))
    return rows.join(least, "root").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, columns unchanged.

    A NULL id is taken only where its group has no other; of rows that repeat
    both id and text one stays.
    """
    rows = _grouped(docs, id_column, text_column, shingle_words, max_distance)
    first = rows.groupBy("root").agg(F.min(F.struct(F.isnull("id").alias("none"), "id", "text_hash")).alias("first"))
    first = first.select(F.col("first.id").alias("_id"), F.col("first.text_hash").alias("_text_hash"))
    kept = docs.join(first, docs[id_column].eqNullSafe(first["_id"])
                     & (F.xxhash64(docs[text_column]) == first["_text_hash"]), "left_semi")
    return kept.dropDuplicates([id_column, text_column])
