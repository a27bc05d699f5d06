"""Profiling and data-quality operators: one pass per table, all JVM-side aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pitwall.functions.columns import NULL_MARKER


def _unpivot(row_df: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of ``<field>__<name>`` columns into one row per name."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{f}__{n}").alias(f) for f in fields]) for n in names
    ])).alias("s")
    return row_df.select(stack).select("s.*")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max per numeric column, in one aggregate."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"count__{c}"), F.avg(v).alias(f"mean__{c}"),
                 F.stddev_samp(v).alias(f"stddev__{c}"), F.min(v).alias(f"min__{c}"),
                 F.max(v).alias(f"max__{c}")]
    return _unpivot(df.agg(*aggs), columns, ["count", "mean", "stddev", "min", "max"])


def profile_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null and non-null counts for every column, in one pass."""
    columns = list(columns or df.columns)
    aggs = []
    for c in columns:
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_count__{c}"),
                 F.count(F.col(c)).alias(f"non_null_count__{c}")]
    return _unpivot(df.agg(*aggs), columns, ["null_count", "non_null_count"])


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def _string_leaves(schema: StructType, prefix: str = "") -> list[str]:
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, StringType):
            out.append(path)
        elif isinstance(f.dataType, StructType):
            out += _string_leaves(f.dataType, path + ".")
    return out


def marker_count(df: DataFrame):
    """Column: per row, how many string cells (struct fields included) equal the null marker."""
    leaves = _string_leaves(df.schema)
    if not leaves:
        return F.lit(0)
    total = F.lit(0)
    for p in leaves:
        total = total + F.when(F.col(p) == F.lit(NULL_MARKER), 1).otherwise(0)
    return total


def partition_profile(df: DataFrame, by: str) -> DataFrame:
    """Rows, files and bytes per partition value of a stored file table.

    File names and sizes come from the scan's hidden ``_metadata`` column, so
    no listing happens on the driver.
    """
    files = df.select(by, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    per_file = files.groupBy(by, "path").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    return per_file.groupBy(by).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                    F.sum("size").alias("bytes"))
