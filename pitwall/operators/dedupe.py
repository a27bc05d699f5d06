"""One row per key, with a survivor that does not depend on task order.

``row_number() == 1`` over the key lets Spark plan a ``WindowGroupLimit``: each
task keeps only its best row per key before the shuffle, so repeated rows cost
no shuffle volume. Keys here are high-cardinality ids, so no single key can
hold a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

_RN = "__survivor_rank"


def _sortable(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.name not in exclude and not isinstance(f.dataType, (MapType, ArrayType))]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = (),
                  tiebreak: bool = True) -> DataFrame:
    """Keep, per key, the first row by ``order``; remaining columns break ties.

    Ties are broken on every other column ascending with NULL first, so
    identical rows collapse and differing rows give one fixed survivor. When
    the data guarantees that rows tied on ``order`` are identical copies,
    ``tiebreak=False`` skips that: the window then references only the key
    and order columns, so a later projection prunes the rest at the scan.
    """
    keys = list(keys)
    tail = [F.col(c).asc_nulls_first() for c in _sortable(df, keys)] if tiebreak else []
    if not order and not tail:
        tail = [F.col(keys[0])]  # every row of a key ties: any one survives
    w = Window.partitionBy(*keys).orderBy(*order, *tail)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = (),
                   version: str = "file_date", tiebreak: bool = True) -> DataFrame:
    """Per key, the row of the latest version (drop); ``order`` picks within a drop."""
    return first_per_key(df, keys, [F.col(version).desc_nulls_last(), *order], tiebreak)


# Survivor order for repeated result keys in one drop: the best finishing
# order, then the lowest status code, then the longest race time.
def result_survivor() -> tuple[Column, ...]:
    return (
        F.col("positionOrder").asc_nulls_first(),
        F.col("statusId").asc_nulls_first(),
        F.col("milliseconds").desc_nulls_last(),
    )


def dedupe_results(results: DataFrame) -> DataFrame:
    """One raw results row per (file_date, resultId, raceId), deterministic survivor."""
    return first_per_key(results, ["file_date", "resultId", "raceId"], result_survivor())
