"""Loading drops whose files no longer have the declared layout.

Fields go to columns by name. A field sent as another type is converted, and one that
does not fit stops the load instead of being lost. A new field becomes a column; a field that the
files lack keeps its stored values. What differs from the declared schema is on record per drop.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, FractionalType, IntegralType, NumericType, StringType, StructField, StructType

from pitwall.functions.columns import marker_to_null
from pitwall.operators import partitions as W
from pitwall.operators.dedupe import first_per_key
from pitwall.plans.datasets import SPECS, race_block, to_processed
from pitwall.plans.loads import Lakehouse
from pitwall.session import checkpoint_root
from pitwall.sources.raw import drop_path
from pitwall.sources.schemas import DROP_LAYOUT, raw_schema

CHANGES = "file_date string, dataset string, field string, change string, declared string, sent string"


def read_as_sent(spark: SparkSession, raw_root: str, file_date: str, dataset: str) -> DataFrame:
    """One dataset of a drop with the fields and types its files have; CSV fields are text."""
    _, fmt, options = DROP_LAYOUT[dataset]
    if options.get("header") == "false":
        raise ValueError(f"files of {dataset} do not name their fields")
    reader, path = spark.read.options(**options), drop_path(raw_root, file_date, dataset)
    return reader.csv(path) if fmt == "csv" else reader.json(path)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _fields(schema: StructType) -> dict[str, StructField]:
    return {f.name.lower(): f for f in schema.fields}


def _kind(data_type: DataType) -> str:
    for kind, name in ((NumericType, "number"), (BooleanType, "boolean"), (StructType, "struct")):
        if isinstance(data_type, kind):
            return name
    return "text"


def layout_changes(sent: DataFrame, dataset: str) -> list[tuple[str, str, str | None, str | None]]:
    """``(field, change, declared type, sent type)`` for each field that was added, is missing or has another type.

    Numbers of any width are one type, as are text and dates. A field without values has no type. CSV has only text.
    """
    declared, found = _fields(raw_schema(dataset)), _fields(sent.schema)
    changes = [(f.name, "missing", f.dataType.simpleString(), None) for k, f in declared.items() if k not in found]
    changes += [(f.name, "added", None, f.dataType.simpleString()) for k, f in found.items() if k not in declared]
    other = [f for k, f in found.items() if k in declared and _kind(f.dataType) != _kind(declared[k].dataType)]
    if other and DROP_LAYOUT[dataset][1] != "csv":
        values = sent.agg(*[F.count(_quoted(f.name)) for f in other]).first()
        changes += [(f.name, "type", declared[f.name.lower()].dataType.simpleString(), f.dataType.simpleString())
                    for f, n in zip(other, values) if n]
    return sorted(changes)


def _converted(value: Column, sent: DataType, declared: DataType, name: str) -> Column:
    """A value in its declared type; the null marker is NULL, and a value that does not fit is an error."""
    if isinstance(declared, StructType) and isinstance(sent, StructType):
        parts = _fields(sent)
        return F.when(value.isNotNull(), F.struct(*[
            (_converted(value.getField(parts[k].name), parts[k].dataType, f.dataType, f"{name}.{f.name}") if k in parts
             else F.lit(None).cast(f.dataType)).alias(f.name) for k, f in _fields(declared).items()]))
    if isinstance(sent, StringType) and not isinstance(declared, StringType):
        value = marker_to_null(value)
    fitted = value.try_cast(declared)
    lost = value.isNotNull() & fitted.isNull()
    if isinstance(declared, IntegralType) and isinstance(sent, FractionalType):
        lost |= fitted != value
    message = F.concat(F.lit(f"{name} is no {declared.simpleString()}: "), value.cast("string"))
    return F.when(lost, F.raise_error(message)).otherwise(fitted)


def _resolves(df: DataFrame, column: Column) -> bool:
    try:
        df.select(column)
    except AnalysisException:
        return False
    return True


def load_as_sent(lake: Lakehouse, raw_root: str, dataset: str, file_date: str, now: Column) -> None:
    """Load one dataset of a drop whatever fields its files have; loading it again changes nothing.

    Rows are keyed and merged as in an ordinary load. New columns are read with ``spark.table(lake.table(dataset))``.
    """
    spark, spec, table = lake.spark, SPECS[dataset], lake.table(dataset)
    sent = read_as_sent(spark, raw_root, file_date, dataset)
    declared, found = _fields(raw_schema(dataset)), _fields(sent.schema)
    given = sent.select(*[_converted(_quoted(found[k].name), found[k].dataType, f.dataType, f.name).alias(f.name)
                          for k, f in declared.items() if k in found],
                        *[marker_to_null(_quoted(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else _quoted(f.name)
                          for k, f in found.items() if k not in declared]).withColumn("file_date", F.lit(file_date))
    whole = given.withColumns({f.name: F.lit(None).cast(f.dataType) for k, f in declared.items() if k not in found})
    rows = first_per_key(whole, spec.raw_key, spec.survivor())
    batch = to_processed(spec, rows, lake.source, now, added=[f.name for k, f in found.items() if k not in declared])
    absent = [name for name, column in zip(rows.select(*spec.mapping()).columns, spec.mapping()) if not _resolves(given, column)]
    if spec.partition_by == "race_block":
        batch = batch.withColumn("race_block", race_block())
    if lake.exists(dataset):
        batch = _with_stored_values(lake, dataset, batch, absent)
    if spec.mode == "replace":
        W.write_snapshot(batch, table, spec.partition_by)
    else:
        W.upsert(spark, batch, table, spec.key, spec.partition_by)
    changes = [(file_date, dataset, *c) for c in layout_changes(sent, dataset)]
    if changes:
        rows = spark.createDataFrame(changes, CHANGES).withColumn("load", F.concat_ws(" ", "dataset", "file_date"))
        W.overwrite_partitions(spark, rows, f"{lake.processed}.layout_changes", "load")


def _with_stored_values(lake: Lakehouse, dataset: str, batch: DataFrame, absent: list[str]) -> DataFrame:
    """The batch with all columns of the stored table, which gets the batch's new ones; absent fields keep their values."""
    spark, spec, table = lake.spark, SPECS[dataset], lake.table(dataset)
    known = _fields(spark.table(table).schema)
    new = [f for k, f in _fields(batch.schema).items() if k not in known]
    if new:
        columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")
    sent = _fields(batch.schema)
    kept = absent + [f.name for k, f in known.items() if k not in sent]
    if kept:
        on = list(spec.key) + ([spec.partition_by] if spec.mode == "upsert" else [])
        batch = batch.drop(*kept).join(spark.table(table).select(*on, *map(_quoted, kept)), on, "left")
    # The table is about to be rewritten while the batch holds values read from it.
    checkpoint_root(spark)
    return batch.checkpoint(eager=True)


def changes_on_record(lake: Lakehouse) -> DataFrame:
    """How the layout of each loaded drop differed from the declared one."""
    table = f"{lake.processed}.layout_changes"
    if not lake.spark.catalog.tableExists(table):
        return lake.spark.createDataFrame([], CHANGES)
    return lake.spark.table(table).drop("load")
