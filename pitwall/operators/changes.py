"""Row-level changes as functions from DataFrames to a table's next state.

Plain Parquet tables have no MERGE, UPDATE or DELETE, so each change computes
the next state with joins and conditional projections; a sink then stores it
(see :mod:`pitwall.operators.partitions`). Rules: NULL keys never match,
unmatched target rows stay, and several source rows for one key are an error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IN_T, _IN_S = "__in_target", "__in_source"


class DuplicateSourceKeys(ValueError):
    """The merge source holds differing rows for one key."""


def check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when any key holds two different rows (identical repeats are fine; a key with a NULL matches nothing)."""
    dup = source.dropna(subset=list(keys)).distinct().groupBy(*keys).count().where(F.col("count") > 1)
    if dup.limit(1).count():
        raise DuplicateSourceKeys(f"merge source has several rows for a key on {list(keys)}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """Matched rows take every source column; new keys are inserted; other target rows stay."""
    keys = list(keys)
    if check:
        check_unique_keys(source, keys)
    source = source.distinct()
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key the target lacks; change nothing else."""
    keys = list(keys)
    new = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def merge_columns(target: DataFrame, source: DataFrame, keys: Sequence[str], update: Sequence[str], now,
                  created: str = "created_date", updated: str = "updated_date", check: bool = True) -> DataFrame:
    """Merge that updates only ``update`` columns and an update stamp on match.

    New keys are inserted with a create stamp and no update stamp; target keys
    absent from the source are unchanged. A match updates even when no value
    differs. Presence flags (not ``coalesce``) tell matched from unmatched, so
    an update can set NULL.
    """
    keys = list(keys)
    if check:
        check_unique_keys(source, keys)
    now_col = now if isinstance(now, Column) else F.lit(now)
    stamp_type = dict(target.dtypes)[created]
    data = [c for c in target.columns if c not in keys and c not in (created, updated)]
    t = target.select(*keys, *[F.col(c).alias(f"t__{c}") for c in target.columns if c not in keys],
                      F.lit(True).alias(_IN_T))
    s = source.distinct().select(*keys, *[F.col(c).alias(f"s__{c}") for c in data], F.lit(True).alias(_IN_S))
    j = t.join(s, keys, "full")
    in_t, in_s = F.col(_IN_T).isNotNull(), F.col(_IN_S).isNotNull()
    cols = [F.col(k) for k in keys]
    for c in data:
        if c in update:
            cols.append(F.when(in_s, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}")).alias(c))
        else:
            cols.append(F.when(in_t, F.col(f"t__{c}")).otherwise(F.col(f"s__{c}")).alias(c))
    cols.append(F.when(in_t, F.col(f"t__{created}")).otherwise(now_col.cast(stamp_type)).alias(created))
    cols.append(F.when(in_t & in_s, now_col.cast(stamp_type))
                .when(in_t, F.col(f"t__{updated}")).otherwise(F.lit(None).cast(stamp_type)).alias(updated))
    return j.select(*cols).select(*target.columns)


def update_where(df: DataFrame, condition: Column, changes: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``condition`` is true; every new value reads the old row.

    A NULL condition leaves the row unchanged. Values keep each column's type.
    """
    types = dict(df.dtypes)
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v.cast(types[c])).otherwise(F.col(c)) for c, v in changes.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))
