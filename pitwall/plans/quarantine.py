"""Checking results before they are loaded: sound rows go on, faulty ones are set aside with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import partitions as W
from pitwall.plans.loads import RawHistory
from pitwall.plans.processed import snapshot_drop_map
from pitwall.session import checkpoint_root, fresh_folder, fresh_name, set_up

REFERENCES = {"unknown_race": ("races", "raceId"), "unknown_driver": ("drivers", "driverId"),
              "unknown_constructor": ("constructors", "constructorId")}


def with_reasons(raw: RawHistory) -> DataFrame:
    """The distinct results rows of all drops with ``reasons``, the list of their faults, empty for sound rows.

    An id is unknown if the latest snapshot at or before the row's own drop lacks it. Rows of one drop that
    share result and race, or race and driver, are all faulty; other drops do not matter.
    """
    rows = raw.all("results").distinct()
    columns = rows.columns
    for reason, (dataset, key) in REFERENCES.items():
        known = raw.all(dataset).select(F.col("file_date").alias("snapshot"), key).distinct()
        at = snapshot_drop_map(rows, raw.all(dataset))  # one row per drop
        known = known.join(F.broadcast(at), "snapshot").select("file_date", key, F.lit(True).alias(reason))
        rows = rows.join(known, ["file_date", key], "left").withColumn(reason, F.col(reason).isNull())
    result, entry = Window.partitionBy("file_date", "resultId", "raceId"), Window.partitionBy("file_date", "raceId", "driverId")
    rows = rows.withColumns({"conflicting_rows": F.count("*").over(result) > 1,
                             "driver_twice": F.min("resultId").over(entry) < F.max("resultId").over(entry)})
    reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in (*REFERENCES, "conflicting_rows", "driver_twice")]))
    return rows.select(*columns, reasons.alias("reasons"))


def quarantine(raw: RawHistory, database: str) -> None:
    """Store ``sound_results``, ready for loading, and ``faulty_results`` with their reasons; together the distinct input."""
    checkpoint_root(raw.spark)
    checked = with_reasons(raw).checkpoint()  # read twice
    W.write_snapshot(checked.where(F.size("reasons") == 0).drop("reasons"), f"{database}.sound_results")
    W.write_snapshot(checked.where(F.size("reasons") > 0), f"{database}.faulty_results")


def quarantine_results(spark: SparkSession, root: str) -> DataFrame:
    """Results that must not be loaded as they are, each with its reasons."""
    set_up(spark)
    database = fresh_name("checked")
    W.create_database(spark, database, fresh_folder(spark, database))
    quarantine(RawHistory(spark, root), database)
    return spark.table(f"{database}.faulty_results")


def _unknown_sql(table: str, key: str) -> str:
    return (f"NOT EXISTS (SELECT 1 FROM {table} x WHERE x.{key} = r.{key} AND x.file_date = "
            f"(SELECT max(s.file_date) FROM {table} s WHERE s.file_date <= r.file_date))")


# DuckDB oracle over the raw tables, for tests.
QUARANTINE_RESULTS_SQL = f"""WITH r AS (SELECT DISTINCT * FROM results), c AS (SELECT *, list_filter([
  {", ".join(f"CASE WHEN {_unknown_sql(*ref)} THEN '{reason}' END" for reason, ref in REFERENCES.items())},
  CASE WHEN count(*) OVER (PARTITION BY file_date, resultId, raceId) > 1 THEN 'conflicting_rows' END,
  CASE WHEN min(resultId) OVER e < max(resultId) OVER e THEN 'driver_twice' END], lambda x: x IS NOT NULL) AS reasons
  FROM r WINDOW e AS (PARTITION BY file_date, raceId, driverId))
SELECT * FROM c WHERE len(reasons) > 0"""
