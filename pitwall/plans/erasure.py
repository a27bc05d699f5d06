"""Erasing a driver's personal data on request, while results and points stay whole.

What is left of the person is the id under which results, laps and stops are kept. The
erasure is on record beside the tables, so no later load, reload or recorded version
brings the data back from the raw drops, which the owner of those drops has to clear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import partitions as W
from pitwall.operators.history import HistoryTable
from pitwall.plans.loads import PRESENTATION, Lakehouse, RawHistory, seasons_touched, shown_dimensions
from pitwall.plans.versions import HISTORY_CTES, record_all_versions
from pitwall.plans.withdrawals import rebuild_races, rebuild_seasons
from pitwall.session import checkpoint_root, set_up

# Columns of the stored drivers that say nothing about the person.
_IMPERSONAL = ("driver_id", "data_source", "file_date", "ingestion_date")


def erase_person(lake: Lakehouse, raw: RawHistory, history: HistoryTable, driver_id: int) -> None:
    """Blank a driver in the processed, presentation and history tables.

    ``raw`` holds the drops that were refreshed. The tables end as if the driver had come without a name, number, code,
    nationality, date of birth and links in every drop, so standings no longer add the driver to a namesake. Repeating it,
    or an id that no drop has, changes nothing. A stopped run is completed by running it again.
    """
    spark = lake.spark
    checkpoint_root(spark)
    if not raw.all("drivers").where(F.col("driverId") == driver_id).take(1):
        return
    person = spark.range(1).select(F.lit(driver_id).cast("long").alias("driver_id"))
    person.write.mode("append").parquet(lake.erased_drivers)
    if lake.exists("drivers"):
        stored = spark.table(lake.table("drivers"))
        blank = {c: F.when(F.col("driver_id") != driver_id, F.col(c)) for c in stored.columns if c not in _IMPERSONAL}
        W.write_snapshot(stored.withColumns(blank).checkpoint(eager=True), lake.table("drivers"))
    if all(map(lake.exists, PRESENTATION)):
        known = lake.admitted(raw)
        named = shown_dimensions(known, None, lake.source)
        races = raw.all("results").where(F.col("driverId") == driver_id).select(
            F.col("raceId").alias("race_id")).distinct().checkpoint(eager=True)
        rebuild_races(lake, known, races, named)
        rebuild_seasons(lake, known, seasons_touched(known, None, lake.source, named).join(
            races, "race_id", "left_semi").select("race_year").distinct(), named)
    history.erase(person.select(F.col("driver_id").alias("driverId")))


def erase_driver(spark: SparkSession, root: str, driver_id: int = 1) -> DataFrame:
    """Refresh and record every drop, erase one driver everywhere, and return the drivers history that is left."""
    set_up(spark)
    raw, lake = RawHistory(spark, root), Lakehouse(spark)
    last = raw.drops()[-1]
    lake.seed(raw, last)
    lake.seed_presentation(raw, last)
    history = record_all_versions(spark, raw.all("drivers"))
    erase_person(lake, raw, history, driver_id)
    return history.rows()


# DuckDB: the history of drivers whose first one never had more than an id.
ERASE_DRIVER_SQL = """WITH known AS (SELECT driverId, file_date, """ + ", ".join(
    f"CASE WHEN driverId <> 1 THEN {c} END AS {c}" for c in ("driverRef", "number", "code", "name", "dob", "nationality", "url")
) + " FROM drivers),\n" + HISTORY_CTES.replace("FROM drivers", "FROM known") + "\nSELECT * FROM history"
