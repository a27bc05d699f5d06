"""Readers for raw drops.

Two shapes of raw input are supported:

* dated drop folders, ``<raw_root>/<file_date>/<dataset file>``, read with the
  declared schema and the dataset's file layout (CSV with or without header,
  JSON lines, multi-line JSON arrays, folders of split files);
* a raw history table per dataset, one Parquet folder holding the rows of every
  drop with a ``file_date`` column, as a landing zone keeps them.

Both give the same columns: the raw ones plus ``file_date``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.schemas import DATASETS, DROP_LAYOUT, raw_schema


def read_raw_table(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """All drops of one dataset from its raw history table ``<root>/<dataset>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{dataset}.parquet")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data under ``path``, or None where nothing has been written yet.

    Any other read error is raised: taking it for missing data would let a
    later write replace rows that are there.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A partitioned write without rows leaves a folder that holds no data file.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def raw_tables(spark: SparkSession, root: str, names=DATASETS) -> dict[str, DataFrame]:
    """The raw history tables of the given datasets, by name."""
    return {name: read_raw_table(spark, root, name) for name in names}


def drop_path(raw_root: str, file_date: str, dataset: str) -> str:
    """Where a dataset's file (or folder of splits) sits in a drop."""
    return f"{raw_root.rstrip('/')}/{file_date}/{DROP_LAYOUT[dataset][0]}"


def read_drop(spark: SparkSession, raw_root: str, file_date: str, dataset: str) -> DataFrame:
    """One dataset of one drop, read in place with its declared schema.

    CSV columns bind by position; split folders are read as one table; lap
    times have no header line, so no row is lost to one. ``file_date`` is added
    from the folder name.
    """
    _, fmt, options = DROP_LAYOUT[dataset]
    reader = spark.read.schema(raw_schema(dataset)).options(**options)
    path = drop_path(raw_root, file_date, dataset)
    df = reader.csv(path) if fmt == "csv" else reader.json(path)
    return df.withColumn("file_date", F.lit(file_date))


def read_inferred(spark: SparkSession, path: str, fmt: str, infer: bool = True,
                  multiline: bool = False, header: bool = True) -> DataFrame:
    """Read a raw file for exploration, before a schema is declared.

    With ``infer`` the reader samples the data for types; without it CSV
    columns are all text and JSON keeps only strings, so nothing is lost to a
    mistyped value.
    """
    reader = spark.read
    if fmt == "csv":
        return reader.options(header=str(header).lower(), inferSchema=str(infer).lower()).csv(path)
    if not infer:
        reader = reader.option("primitivesAsString", "true")
    return reader.option("multiLine", str(multiline).lower()).json(path)
