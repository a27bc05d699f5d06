"""Publishing race results: views of three lifetimes, managed and external tables, medallion layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name
from pitwall.operators import partitions as W
from pitwall.plans.processed import PROCESSED_LAYER_SQL as _LAYER
from pitwall.plans.reports import _layer, all_race_results
from pitwall.sources.raw import read_raw_table
from pitwall.session import fresh_folder, fresh_name, set_up

LAST_DROP = "2021-08-29"


def race_results_views(spark: SparkSession, root: str, season: int = 2018) -> DataFrame:
    """One season of race results through a session view, a global view and a stored view.

    The season is a bound parameter, never spliced into the SQL text. The
    stored view reads a catalog table (a permanent view cannot read a
    temporary one).
    """
    name = fresh_name("published")
    db = fresh_name("presentation")
    W.create_database(spark, db, fresh_folder(spark, db))
    all_race_results(_layer(spark, root)).write.format("parquet").saveAsTable(f"{db}.race_results")
    season_sql = "SELECT * FROM IDENTIFIER(:t) WHERE race_year = :season"
    spark.sql(season_sql, args={"t": f"{db}.race_results", "season": season}).createOrReplaceTempView(
        f"v_{name}")
    spark.sql(season_sql, args={"t": f"{db}.race_results", "season": season}).createOrReplaceGlobalTempView(
        f"gv_{name}")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.pv_{name} AS SELECT * FROM {db}.race_results WHERE race_year = :season",
              args={"season": season})
    return spark.table(f"{db}.pv_{name}")


def season_tables(spark: SparkSession, root: str) -> DataFrame:
    """A managed table from a query (seasons after 2020) and an external table filled by insert (2020)."""
    db = fresh_name("presentation")
    W.create_database(spark, db, fresh_folder(spark, db))
    all_race_results(_layer(spark, root)).createOrReplaceTempView(f"rr_{db}")
    spark.sql(f"CREATE TABLE {db}.race_results_sql USING parquet AS SELECT * FROM rr_{db} WHERE race_year > 2020")
    columns = ", ".join(f"{c} {t}" for c, t in spark.table(f"rr_{db}").dtypes)
    location = fresh_folder(spark, "ext_race_results_sql")
    spark.sql(f"CREATE TABLE {db}.ext_race_results_sql ({columns}) USING parquet LOCATION '{location}'")
    spark.sql(f"INSERT INTO {db}.ext_race_results_sql SELECT * FROM rr_{db} WHERE race_year = 2020")
    return (spark.table(f"{db}.race_results_sql").select(F.lit("race_results_sql").alias("table_name"), "*")
            .unionByName(spark.table(f"{db}.ext_race_results_sql").select(
                F.lit("ext_race_results_sql").alias("table_name"), "*")))


def silver_drivers_of(bronze_drivers: DataFrame, now) -> DataFrame:
    """Silver drivers: one row per bronze row, renamed, name joined, integer number, load time."""
    return bronze_drivers.select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"),
        F.when(F.col("number").rlike(r"^-?\d+$"), F.col("number").try_cast("int")).alias("number"),
        "code", full_name("name").alias("name"), "dob", "nationality",
        F.lit(now).cast("timestamp").alias("ingestion_date"))


def silver_results_of(bronze_results: DataFrame, now) -> DataFrame:
    """Silver results: every bronze row, renamed, status kept, no fastest-lap number or rank."""
    return bronze_results.select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"), "number", "grid",
        "position", F.col("positionText").alias("position_text"), F.col("positionOrder").alias("position_order"),
        "points", "laps", "time", "milliseconds", F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"), F.col("statusId").alias("status_id"),
        F.lit(now).cast("timestamp").alias("ingestion_date"))


def gold_driver_wins_of(silver_drivers: DataFrame, silver_results: DataFrame) -> DataFrame:
    """Wins per driver name: each (driver row, winning result row) pair with equal driver_id counts once.

    Wins are counted per driver id first, so the join meets one row per id on
    the results side whatever the hot driver's share of results.
    """
    wins = silver_results.where(F.col("position") == 1).groupBy("driver_id").agg(F.count(F.lit(1)).alias("w"))
    return (silver_drivers.select("driver_id", "name").join(wins, "driver_id")
            .groupBy("name").agg(F.sum("w").cast("long").alias("number_of_wins")))


def _bronze(spark: SparkSession, root: str, file_date: str):
    set_up(spark)
    drivers = read_raw_table(spark, root, "drivers").where(F.col("file_date") == file_date).drop("file_date")
    results = read_raw_table(spark, root, "results").where(F.col("file_date") <= file_date).drop("file_date")
    return drivers, results


def _stored(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` as a managed table, rebuilt on each run."""
    W.write_snapshot(rows, table)
    return rows.sparkSession.table(table)


def _new_layers(spark: SparkSession, *layers: str) -> list[str]:
    """New databases, one per layer, in a folder of their own."""
    name = fresh_name("medallion")
    base = fresh_folder(spark, name)
    for layer in layers:
        W.create_database(spark, f"{name}_{layer}", f"{base}/{layer}")
    return [f"{name}_{layer}" for layer in layers]


def silver_drivers(spark: SparkSession, root: str, file_date: str = LAST_DROP) -> DataFrame:
    """The stored silver table of one drop's drivers."""
    drivers, _ = _bronze(spark, root, file_date)
    silver, = _new_layers(spark, "silver")
    return _stored(silver_drivers_of(drivers, f"{file_date} 00:00:00"), f"{silver}.drivers")


def silver_results(spark: SparkSession, root: str, file_date: str = LAST_DROP) -> DataFrame:
    """The stored silver table of all results up to a drop."""
    _, results = _bronze(spark, root, file_date)
    silver, = _new_layers(spark, "silver")
    return _stored(silver_results_of(results, f"{file_date} 00:00:00"), f"{silver}.results")


def gold_driver_wins(spark: SparkSession, root: str, file_date: str = LAST_DROP) -> DataFrame:
    """Builds and stores the silver tables, then the gold wins table from them."""
    drivers, results = _bronze(spark, root, file_date)
    silver, gold = _new_layers(spark, "silver", "gold")
    now = f"{file_date} 00:00:00"
    wins = gold_driver_wins_of(_stored(silver_drivers_of(drivers, now), f"{silver}.drivers"),
                               _stored(silver_results_of(results, now), f"{silver}.results"))
    return _stored(wins, f"{gold}.driver_wins")


# DuckDB oracles over the raw tables, for tests.

RACE_RESULTS_VIEWS_SQL = f"WITH {_LAYER} SELECT * FROM race_results WHERE race_year = 2018"

SEASON_TABLES_SQL = f"""WITH {_LAYER}
SELECT 'race_results_sql' AS table_name, * FROM race_results WHERE race_year > 2020
UNION ALL
SELECT 'ext_race_results_sql' AS table_name, * FROM race_results WHERE race_year = 2020"""

GOLD_DRIVER_WINS_SQL = """WITH d AS (SELECT name.forename || ' ' || name.surname AS name, driverId FROM drivers
           WHERE file_date = '2021-08-29'),
r AS (SELECT driverId FROM results WHERE file_date <= '2021-08-29' AND position = 1)
SELECT d.name, count(*) AS number_of_wins FROM d JOIN r ON d.driverId = r.driverId GROUP BY d.name"""

SILVER_DRIVERS_SQL = r"""SELECT driverId AS driver_id, driverRef AS driver_ref,
  CASE WHEN regexp_full_match(number, '-?\d+') THEN TRY_CAST(number AS INTEGER) END AS number, code,
  name.forename || ' ' || name.surname AS name, dob, nationality, TIMESTAMP '2021-08-29 00:00:00' AS ingestion_date
FROM drivers WHERE file_date = '2021-08-29'"""

SILVER_RESULTS_SQL = """SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
  constructorId AS constructor_id, number, grid, position, positionText AS position_text,
  positionOrder AS position_order, points, laps, time, milliseconds, fastestLapTime AS fastest_lap_time,
  fastestLapSpeed AS fastest_lap_speed, statusId AS status_id, TIMESTAMP '2021-08-29 00:00:00' AS ingestion_date
FROM results WHERE file_date <= '2021-08-29'"""
