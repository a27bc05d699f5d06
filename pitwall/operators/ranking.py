"""Competition ranks without funnelling a table, or a large group of it, through one task.

``rank() over (partition by … order by …)`` moves every row of a group to a
single task. Here rows are first counted per distinct value; a running sum of
those counts, itself spread over tasks, gives each value its rank, and the rows
take it over in a join that adaptive execution splits where a value is frequent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root

_SLICE, _KEY, _COUNT, _ROWS, _LOCAL, _OFFSET = "__slice", "__key", "__count", "__rows", "__local", "__offset"


def _materialize(df: DataFrame) -> DataFrame:
    """Store rows in the shared checkpoint folder, so that later steps see the same rows and slices."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sum_before(keys: DataFrame, group: Sequence[str], order: Sequence[Column], amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the rows that come earlier in the same group.

    No two rows of a group may tie in ``order``. The order is cut into slices by
    a range shuffle, so a group of any size is spread over tasks: each slice adds
    up its own rows, and only one sum per slice and group is carried forward.
    """
    dealt = keys.repartitionByRange(_partitions(keys), *group, *order)
    slices = _materialize(dealt.withColumn(_SLICE, F.spark_partition_id()))
    # As one value, so that NULL groups match too.
    place = F.struct(_SLICE, *group).alias(_KEY)
    earlier = Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.groupBy(_SLICE, *group).agg(F.sum(amount).alias(_ROWS)).select(
        place, F.coalesce(F.sum(_ROWS).over(earlier), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(_SLICE, *group).orderBy(*order)
    summed = slices.select("*", place, (F.sum(amount).over(within) - F.col(amount)).alias(_LOCAL))
    return summed.join(offsets, _KEY).withColumn(name, F.col(_OFFSET) + F.col(_LOCAL)).drop(
        _SLICE, _KEY, _LOCAL, _OFFSET)


def _ranked(df: DataFrame, group: list[str], by: list[str], descending: bool, name: str) -> DataFrame:
    """A rank is one more than the rows with better values: counted per distinct value, then joined back."""
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in by]
    key = F.struct(*group, *by).alias(_KEY)
    df = _materialize(df)
    counts = df.groupBy(*group, *by).agg(F.count(F.lit(1)).alias(_COUNT))
    ranks = sum_before(counts, group, order, _COUNT, name).select(key, (F.col(name) + 1).cast("int").alias(name))
    return df.select("*", key).join(ranks, _KEY).drop(_KEY)


def global_rank(df: DataFrame, by: Sequence[str], descending: bool = True, name: str = "rank") -> DataFrame:
    """Add a competition rank (ties share, the next rank skips) over the whole table.

    ``by`` names the sort columns, all in one direction; rows tied on every
    sort column share a rank and NULLs rank last.
    """
    return _ranked(df, [], list(by), descending, name)


def grouped_rank(df: DataFrame, group: Sequence[str], by: Sequence[str], descending: bool = True,
                 name: str = "rank") -> DataFrame:
    """Competition rank within each group (e.g. a season), safe when one group holds most rows.

    ``by`` is as for :func:`global_rank`; a NULL group is a group.
    """
    return _ranked(df, list(group), list(by), descending, name)


def kth_largest(df: DataFrame, column: str, k: int):
    """The k-th largest non-NULL value of ``column`` (duplicates counted), or None if fewer than k.

    Each task keeps only its k largest values before one task merges them
    (Spark's take-ordered plan), so at most k rows per partition move.
    """
    top = df.where(F.col(column).isNotNull()).select(column).orderBy(F.col(column).desc()).limit(k)
    n, low = top.agg(F.count(F.lit(1)), F.min(column)).first()
    return low if n >= k else None


def ranked_at_most(df: DataFrame, column: str, k: int) -> DataFrame:
    """Rows whose competition rank by ``column`` (descending) is k or better, ties at the cut kept.

    rank <= k exactly when fewer than k values are strictly greater, i.e. when
    the value is at least the k-th largest; NULLs rank last and are kept only
    when fewer than k values are known.
    """
    cut = kth_largest(df, column, k)
    if cut is None:
        return df
    return df.where(F.col(column) >= F.lit(cut))
