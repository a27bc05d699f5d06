"""Sharding along a Hilbert curve, so that files can be skipped on several columns.

Each metadata column is quantised into cells that hold about equally many rows,
which makes a row a point in a grid; the Hilbert curve visits that grid without
jumps, so rows that follow each other agree closely in every column. The curve is
cut into runs of equal row counts, and every run spans a small range of each
column: a filter on any of them reads few shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pitwall.llm.common import partitions_for, store

BITS = 8


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid point (one row of ``cells``) on the Hilbert curve.

    Works from the highest bit down: at each level the quadrant is read off as a
    Gray code and the lower bits are turned into the orientation of the curve there.
    """
    x = cells.astype(np.int64).T.copy()
    dimensions = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dimensions):
            high = (x[d] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(high, low, swap)
            if d:
                x[d] ^= swap
    for d in range(1, dimensions):
        x[d] ^= x[d - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dimensions):
            index = index << 1 | x[d] >> level & 1
    return index


def with_position(rows: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """Stored ``rows`` with their place (from 0) in the given order.

    Rows are dealt out by ranges and numbered within each; only the number of
    rows per range is gathered. Ties share no place.
    """
    dealt = rows.repartitionByRange(partitions_for(rows.sparkSession), *order).sortWithinPartitions(*order)
    numbered = store(dealt.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33)
    sizes = sorted(numbered.groupBy(part.alias("part")).count().collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in sizes])]).tolist()
    starts = F.broadcast(rows.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(sizes, before)], "_part long, _before long"))
    return numbered.join(starts, part == F.col("_part")).withColumn(
        name, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_at", "_part", "_before")


def cell_starts(rows: DataFrame, column: str, cells: int) -> list:
    """Values at which the cells of a column begin, at most ``cells - 1``.

    Numbers are cut at quantiles of the rows, other values evenly over the
    distinct ones.
    """
    if isinstance(rows.schema[column].dataType, NumericType):
        cuts = rows.agg(F.percentile_approx(column, [i / cells for i in range(1, cells)], 100 * cells)).first()[0]
        return sorted(set(cuts or []))
    values = with_position(rows.select(column).where(F.col(column).isNotNull()).distinct(), [column], "_place")
    step = max(1, -(-values.count() // cells))
    return sorted(r[0] for r in values.where((F.col("_place") % step == 0) & (F.col("_place") > 0)).select(column).collect())


def hilbert_shards(rows: DataFrame, dimensions: Sequence[str], ties: Sequence[str], shards: int = 16) -> DataFrame:
    """``rows`` with ``hilbert``, ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    Shard sizes differ by one row at most, even if many rows are the same point:
    ``ties`` orders those. NULL lies in the first cell of its column. Rows are
    carried through a sort, so pass narrow ones and join wide columns afterwards.
    """
    starts = [cell_starts(rows, d, 1 << BITS) for d in dimensions]

    @F.pandas_udf("long")
    def place(values: pd.DataFrame) -> pd.Series:
        cells = np.zeros((len(values), len(starts)), np.int64)
        for d, cuts in enumerate(starts):
            there = values.iloc[:, d].notna().to_numpy()
            if cuts and there.any():
                known = values.iloc[:, d][there]
                cells[there, d] = np.searchsorted(np.array(cuts, known.to_numpy().dtype), known.to_numpy(), side="right")
        return pd.Series(hilbert_index(cells, BITS))

    placed = rows.withColumn("hilbert", place(F.struct(*[F.col(d).alias(f"d{i}") for i, d in enumerate(dimensions)])))
    ordered = with_position(placed, ["hilbert", *ties], "_place")
    total = max(1, ordered.count())
    numbered = ordered.withColumn("shard", F.expr(f"cast(_place * {shards} div {total} as int)"))
    return numbered.withColumn("slot", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}")).drop("_place")


def sharded_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      dimensions: Sequence[str] = ("lang", "source"), shards: int = 16) -> DataFrame:
    """Shard and slot of every document: id, ``size`` (text bytes plus one), ``text_crc32``, the
    dimensions, ``hilbert``, ``shard`` and ``slot``.

    Text size is a dimension too. A NULL text counts as empty; equal texts with
    equal metadata follow each other; repeated rows each get a slot. An empty
    table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    narrow = docs.select(F.col(id_column), (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), *[F.col(d) for d in dimensions])
    return hilbert_shards(store(narrow, "metadata"), [*dimensions, "size"], ["text_crc32", id_column], shards)
