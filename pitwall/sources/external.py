"""Raw files exposed to SQL in place: external tables with declared schemas, no copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.raw import drop_path, read_inferred
from pitwall.sources.schemas import DATASETS, DROP_LAYOUT, RAW_DDL


def _options(dataset: str, path: str) -> str:
    _, _, options = DROP_LAYOUT[dataset]
    opts = {"path": path, **options}
    return ", ".join(f"{k} '{v}'" for k, v in opts.items())


def register_external(spark: SparkSession, table: str, dataset: str, path: str) -> None:
    """An external table over raw files of one dataset, with its declared schema and layout."""
    fmt = DROP_LAYOUT[dataset][1]
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({RAW_DDL[dataset]}) USING {fmt} OPTIONS ({_options(dataset, path)})")


def table_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """table_name, rows: the rows readable through each table (0 when its files are absent)."""
    counts = []
    for name, t in tables.items():
        try:
            counts.append((name, spark.table(t).count()))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            counts.append((name, 0))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def _database(spark: SparkSession, name: str, location: str | None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def raw_external_tables(spark: SparkSession, db: str, raw_root: str, file_date: str,
                        datasets: Sequence[str] = DATASETS, location: str | None = None) -> dict[str, str]:
    """Register one drop's raw datasets as external tables in ``db``; returns name -> table."""
    _database(spark, db, location)
    tables = {}
    for d in datasets:
        register_external(spark, f"{db}.{d}", d, drop_path(raw_root, file_date, d))
        tables[d] = f"{db}.{d}"
    return tables


def bronze_tables(spark: SparkSession, prefix: str, raw_root: str, file_date: str,
                  result_drops: Sequence[str], location: str | None = None) -> dict[str, str]:
    """Create bronze, silver and gold schemas; register bronze drivers (one drop) and results (several drops).

    Results of several drops are read in place through one path pattern
    listing the drop folders, so nothing is copied.
    """
    for layer in ("bronze", "silver", "gold"):
        _database(spark, f"{prefix}_{layer}", f"{location}/{layer}" if location else None)
    drivers = f"{prefix}_bronze.drivers"
    results = f"{prefix}_bronze.results"
    register_external(spark, drivers, "drivers", drop_path(raw_root, file_date, "drivers"))
    folders = "{" + ",".join(sorted(result_drops)) + "}"
    register_external(spark, results, "results", f"{raw_root.rstrip('/')}/{folders}/results.json")
    return {"drivers": drivers, "results": results}


def inferred_schemas(spark: SparkSession, raw_root: str, file_date: str,
                     datasets: Sequence[str] = ("circuits", "constructors", "results", "pit_stops")) -> DataFrame:
    """Each dataset of a drop read with inferred types and as text: one row per column and mode, with row counts."""
    rows = []
    counts = []
    for d in datasets:
        _, fmt, options = DROP_LAYOUT[d]
        path = drop_path(raw_root, file_date, d)
        multiline = options.get("multiLine") == "true"
        header = options.get("header", "true") == "true"
        for mode, infer in (("inferred", True), ("text", False)):
            df = read_inferred(spark, path, fmt, infer=infer, multiline=multiline, header=header)
            rows += [(d, mode, i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
            counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(d).alias("dataset"), F.lit(mode).alias("mode"), "rows"))
    schema = spark.createDataFrame(rows, "dataset string, mode string, position int, column_name string, "
                                         "data_type string")
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return schema.join(total, ["dataset", "mode"])
