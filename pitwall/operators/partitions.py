"""Table sinks: snapshots, keyed upserts and partition reloads on Parquet tables.

Writes go through the session catalog. Partition-scoped writes use dynamic
partition overwrite, set around each write and restored after, because
``insertInto`` ignores the per-write option.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import TASKS_PER_CORE, checkpoint_root


# The overwrite mode is a session setting, so writes that depend on it run one at a time
# even when several tables are loaded from concurrent threads.
_OVERWRITE_MODE = threading.RLock()


@contextmanager
def _settings(spark: SparkSession, **values: str):
    """Session settings, given without ``spark.sql.`` and with ``_`` for dots, for one write at a time."""
    with _OVERWRITE_MODE:
        keys = {f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()}
        old = {key: spark.conf.get(key, None) for key in keys}
        try:
            for key, value in keys.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in old.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def dynamic_overwrite(spark: SparkSession):
    return _settings(spark, sources_partitionOverwriteMode="dynamic")


def create_partitioned(spark: SparkSession, rows: DataFrame, table: str, partition_by: str) -> None:
    """Create a table from a first batch, which may hold a long history and so many partitions.

    Making a folder costs more than the few rows in it. With several small tasks per core, no core waits for the last
    ones. The table keeps ``SMALL_FILES``, so later batches and reads follow them too.
    """
    tasks = str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    with _settings(spark, adaptive_coalescePartitions_minPartitionNum=tasks):
        write_snapshot(rows, table, partition_by, options=SMALL_FILES)


# On local disks Hadoop adds a checksum file to each file and starts a process for every permission it sets, four per
# file. Without checksum files it is one. Parquet needs none of them, and other file systems ignore these options.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


# Long fact tables are mostly digits, which this codec packs tighter than the default one.
LONG_TABLES = {"compression": "zstd"}


def by_partition(df: DataFrame, partition_by: str) -> DataFrame:
    """Rows dealt out by the value of a layout column, so that a write makes few files per folder.

    Spark sizes the tasks by what they are to write: a small folder is one file, a large one is split.
    """
    return df.hint("rebalance", F.col(partition_by))


def write_snapshot(df: DataFrame, table: str, partition_by: str | None = None, in_order: bool = False,
                   options: Mapping[str, str] | None = None) -> None:
    """Replace a managed table with ``df`` (optionally laid out by one column).

    ``in_order`` tells that the rows are already dealt out by ranges of that column, so they are written where they are.
    """
    if partition_by and not in_order:
        df = by_partition(df, partition_by)
    writer = df.write.mode("overwrite").format("parquet").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    # saveAsTable in overwrite mode drops and recreates the table, whatever the partition overwrite mode.
    writer.saveAsTable(table)


def replace_partitions(spark: SparkSession, rows: DataFrame, table: str, partition_by: str) -> None:
    """Replace the partitions of an existing table that ``rows`` holds; ``rows`` must not read them."""
    aligned = rows.select(*spark.table(table).columns)  # inserts go by position
    with dynamic_overwrite(spark):
        by_partition(aligned, partition_by).write.insertInto(table, overwrite=True)


def overwrite_partitions(spark: SparkSession, batch: DataFrame, table: str, partition_by: str) -> None:
    """Replace only the partitions present in ``batch``; create the table on first use."""
    if spark.catalog.tableExists(table):
        replace_partitions(spark, batch, table, partition_by)
    else:
        create_partitioned(spark, batch, table, partition_by)


def upsert(spark: SparkSession, batch: DataFrame, table: str, keys: Sequence[str], partition_by: str) -> None:
    """Merge ``batch`` into ``table`` on ``keys``, rewriting only the partitions it touches.

    The partition column must be part of the key (or fixed by it), so every
    merged row lands in a touched partition. The merged partitions are
    checkpointed to the shared checkpoint folder first: the write replaces
    files the merge reads, so the lineage is cut before overwriting.
    """
    keys = list(keys)
    if not spark.catalog.tableExists(table):
        create_partitioned(spark, batch, table, partition_by)
        return
    columns = spark.table(table).columns
    checkpoint_root(spark)
    for touched in touched_partitions(batch, partition_by):
        incoming = batch.where(touched).select(*columns)
        kept = spark.table(table).where(touched).join(incoming.select(*keys), keys, "left_anti")
        replace_partitions(spark, kept.unionByName(incoming).checkpoint(eager=True), table, partition_by)


# Partitions named in one filter, and in one statement that drops them.
NAMED_AT_ONCE = 500
DROPPED_AT_ONCE = 500


def touched_partitions(batch: DataFrame, partition_by: str) -> Iterator[Column]:
    """Conditions that pick the partitions a batch touches, NULL included, some hundreds at a time.

    Naming the values lets Spark read just those folders, without listing the others.
    """
    values = (row[0] for row in batch.select(partition_by).distinct().toLocalIterator())
    while some := list(islice(values, NAMED_AT_ONCE)):
        named = F.col(partition_by).isin([v for v in some if v is not None])
        yield named | F.col(partition_by).isNull() if None in some else named


def rewrite_partitions(spark: SparkSession, table: str, partition_by: str, touched: DataFrame,
                       rebuilt: Callable[[Column], DataFrame]) -> None:
    """Replace the partitions that ``touched`` names; those left without rows are dropped.

    ``rebuilt`` returns all rows of the partitions that a condition picks, and may read the table.
    """
    checkpoint_root(spark)
    for named in touched_partitions(touched, partition_by):
        rows = rebuilt(named).checkpoint(eager=True)
        replace_partitions(spark, rows, table, partition_by)
        stored = spark.table(table).where(named).select(partition_by).distinct()
        left = {r[0] for r in rows.select(partition_by).distinct().collect()}
        _drop_partitions(spark, table, partition_by, [r[0] for r in stored.collect() if r[0] not in left])


def _drop_partitions(spark: SparkSession, table: str, partition_by: str, values: Sequence[int | None]) -> None:
    if values:
        specs = [f"PARTITION ({partition_by} = {'NULL' if v is None else int(v)})" for v in values]
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)} PURGE")


def drop_partitions_append(spark: SparkSession, batch: DataFrame, table: str, partition_by: str) -> None:
    """Drop every partition the batch holds (files and NULL included), then append the batch.

    The partitions are named in the DDL, some hundreds per statement.
    """
    if not spark.catalog.tableExists(table):
        create_partitioned(spark, batch, table, partition_by)
        return
    values = (row[0] for row in batch.select(partition_by).distinct().toLocalIterator())
    while some := list(islice(values, DROPPED_AT_ONCE)):
        _drop_partitions(spark, table, partition_by, some)
    by_partition(batch.select(*spark.table(table).columns), partition_by).write.insertInto(table, overwrite=False)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def drop_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def table_rows(spark: SparkSession, table: str) -> int:
    return spark.table(table).count() if spark.catalog.tableExists(table) else 0
