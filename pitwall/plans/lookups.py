"""Joins and derived columns over the last drop's dimension snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import drop_midnight
from pitwall.operators.ranking import grouped_rank
from pitwall.plans.datasets import SPECS, to_processed
from pitwall.plans.processed import snapshot_rows
from pitwall.sources.raw import read_raw_table
from pitwall.session import set_up

LAST_DROP = "2021-08-29"


def _snapshot(spark: SparkSession, root: str, name: str, file_date: str = LAST_DROP) -> DataFrame:
    set_up(spark)
    return read_raw_table(spark, root, name).where(F.col("file_date") == file_date).distinct()


def races_circuits_left(spark: SparkSession, root: str, after_year: int = 2019) -> DataFrame:
    """Races after a season with their circuit, keeping races whose circuit is unknown."""
    races = _snapshot(spark, root, "races").where(F.col("year") > after_year)
    circuits = _snapshot(spark, root, "circuits")
    return races.alias("r").join(circuits.alias("c"), F.col("r.circuitId") == F.col("c.circuitId"), "left").select(
        F.col("r.raceId").alias("race_id"), F.col("r.year").alias("race_year"), F.col("r.name").alias("race_name"),
        F.col("r.circuitId").alias("circuit_id"), F.col("c.name").alias("circuit_name"),
        F.col("c.location").alias("location"), F.col("c.country").alias("country"))


def circuits_races_full(spark: SparkSession, root: str) -> DataFrame:
    """Circuits and races matched on circuit, unmatched rows of both sides kept."""
    races, circuits = _snapshot(spark, root, "races"), _snapshot(spark, root, "circuits")
    return circuits.alias("c").join(races.alias("r"), F.col("r.circuitId") == F.col("c.circuitId"), "full").select(
        F.col("c.circuitId").alias("circuit_id"), F.col("c.name").alias("circuit_name"),
        F.col("r.raceId").alias("race_id"), F.col("r.circuitId").alias("race_circuit_id"),
        F.col("r.name").alias("race_name"), F.col("r.year").alias("race_year"))


def drivers_with_results(spark: SparkSession, root: str) -> DataFrame:
    """Drivers with at least one result in any drop, each listed once (a semi join)."""
    drivers = _snapshot(spark, root, "drivers")
    results = read_raw_table(spark, root, "results").select("driverId").distinct()
    return drivers.join(results, "driverId", "left_semi").select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"), "nationality")


def results_without_driver(spark: SparkSession, root: str) -> DataFrame:
    """Result rows whose driver is in no drivers snapshot (an anti join)."""
    set_up(spark)
    results = read_raw_table(spark, root, "results")
    drivers = read_raw_table(spark, root, "drivers").select("driverId").distinct()
    return results.join(drivers, "driverId", "left_anti").select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), "file_date")


def races_without_results(spark: SparkSession, root: str) -> DataFrame:
    """Races on the calendar with no result in any drop."""
    races = _snapshot(spark, root, "races")
    results = read_raw_table(spark, root, "results").select("raceId")
    return races.join(results, "raceId", "left_anti").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("date").alias("race_date"))


def _loaded_drivers(spark: SparkSession, root: str) -> DataFrame:
    set_up(spark)
    raw = snapshot_rows(read_raw_table(spark, root, "drivers"), "drivers", LAST_DROP)
    return to_processed(SPECS["drivers"], raw, "", drop_midnight("file_date"))


def youngest_by_nationality(spark: SparkSession, root: str) -> DataFrame:
    """Drivers ranked within nationality by birth date, youngest first (unknown dates last)."""
    drivers = _loaded_drivers(spark, root).select("driver_id", "nationality", "name", "dob")
    return grouped_rank(drivers, ["nationality"], ["dob"], name="age_rank")


def driver_name_parts(spark: SparkSession, root: str) -> DataFrame:
    """First word of the name, a 'ref-code' label and the birth date as dd-MM-yy."""
    drivers = _loaded_drivers(spark, root)
    return drivers.select(
        "driver_id", "driver_ref", F.get(F.split("name", " "), 0).alias("forename"),
        F.concat("driver_ref", F.lit("-"), "code").alias("new_driver_ref"),
        F.date_format("dob", "dd-MM-yy").alias("dob_text"))


# DuckDB oracles over the raw tables, for tests.
RACES_CIRCUITS_LEFT_SQL = """WITH r AS (SELECT DISTINCT * FROM races WHERE file_date = '2021-08-29' AND year > 2019),
c AS (SELECT DISTINCT * FROM circuits WHERE file_date = '2021-08-29')
SELECT r.raceId AS race_id, r.year AS race_year, r.name AS race_name, r.circuitId AS circuit_id,
  c.name AS circuit_name, c.location, c.country FROM r LEFT JOIN c ON r.circuitId = c.circuitId"""

CIRCUITS_RACES_FULL_SQL = """WITH r AS (SELECT DISTINCT * FROM races WHERE file_date = '2021-08-29'),
c AS (SELECT DISTINCT * FROM circuits WHERE file_date = '2021-08-29')
SELECT c.circuitId AS circuit_id, c.name AS circuit_name, r.raceId AS race_id, r.circuitId AS race_circuit_id,
  r.name AS race_name, r.year AS race_year FROM c FULL JOIN r ON r.circuitId = c.circuitId"""

DRIVERS_WITH_RESULTS_SQL = """SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, nationality
FROM drivers WHERE file_date = '2021-08-29' AND driverId IN (SELECT driverId FROM results)"""

RESULTS_WITHOUT_DRIVER_SQL = """SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, file_date
FROM results r WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = r.driverId)"""

RACES_WITHOUT_RESULTS_SQL = """SELECT DISTINCT raceId AS race_id, year AS race_year, round, date AS race_date
FROM races r WHERE file_date = '2021-08-29' AND NOT EXISTS (SELECT 1 FROM results x WHERE x.raceId = r.raceId)"""

YOUNGEST_BY_NATIONALITY_SQL = """WITH d AS (SELECT * FROM drivers WHERE file_date = '2021-08-29'
  QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY driverRef NULLS FIRST, number NULLS FIRST,
    code NULLS FIRST, name NULLS FIRST, dob NULLS FIRST, nationality NULLS FIRST, url NULLS FIRST) = 1)
SELECT driverId AS driver_id, nationality, name.forename || ' ' || name.surname AS name, dob,
  CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank FROM d"""

DRIVER_NAME_PARTS_SQL = r"""WITH d AS (SELECT * FROM drivers WHERE file_date = '2021-08-29'
  QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY driverRef NULLS FIRST, number NULLS FIRST,
    code NULLS FIRST, name NULLS FIRST, dob NULLS FIRST, nationality NULLS FIRST, url NULLS FIRST) = 1)
SELECT driverId AS driver_id, NULLIF(driverRef, '\N') AS driver_ref,
  split_part(name.forename || ' ' || name.surname, ' ', 1) AS forename,
  NULLIF(driverRef, '\N') || '-' || NULLIF(code, '\N') AS new_driver_ref, strftime(dob, '%d-%m-%y') AS dob_text
FROM d"""
