"""Report jobs over a folder of raw history tables.

Each function takes the Spark session and the folder holding the raw tables
(one Parquet folder per dataset, rows of every drop tagged with
``file_date``) and returns the report as a DataFrame. The processed layer is
derived from the raw history as loading every drop in date order would leave
it (see :mod:`pitwall.plans.processed`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import drop_midnight
from pitwall.plans import dominance as dom
from pitwall.plans import presentation as pres
from pitwall.plans.loads import Lakehouse
from pitwall.plans.processed import ProcessedLayer, dimension_at_drops, drop_batches
from pitwall.session import checkpoint_root, set_up
from pitwall.plans.processed import PROCESSED_LAYER_SQL as _LAYER


def _layer(spark: SparkSession, root: str) -> ProcessedLayer:
    set_up(spark)
    return ProcessedLayer(spark, root)


def all_race_results(layer: ProcessedLayer, now=None, file_date: str | None = None) -> DataFrame:
    """Race results over the processed layer, for one drop or (default) all."""
    if now is None:
        now = F.to_timestamp(F.lit(last_drop(layer)))
    return pres.race_results(layer["results"], layer["races"], layer["circuits"], layer["drivers"],
                             layer["constructors"], now, file_date)


def last_drop(layer: ProcessedLayer) -> str:
    """The latest drop date in the raw results (a one-row aggregate)."""
    return layer.raw("results").agg(F.max("file_date")).first()[0]


def race_results(spark: SparkSession, root: str) -> DataFrame:
    """Wide race results for every drop, stored race by race; ``created_date`` is the last drop's run time."""
    rows, lake = all_race_results(_layer(spark, root)), Lakehouse(spark)
    lake.replace_races(rows)
    return lake.read("race_results")


def _stored_standings(spark: SparkSession, name: str, standings: DataFrame) -> DataFrame:
    lake = Lakehouse(spark)
    lake.replace_seasons(name, standings)
    return lake.read(name).select(*standings.columns)


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season standings per driver and team from every drop's race results, stored by season."""
    return _stored_standings(spark, "driver_standings", pres.driver_standings(all_race_results(_layer(spark, root))))


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season standings per team from every drop's race results, stored by season."""
    return _stored_standings(spark, "constructor_standings",
                             pres.constructor_standings(all_race_results(_layer(spark, root))))


def season_summary(spark: SparkSession, root: str, first_year: int = 2019, last_year: int = 2020) -> DataFrame:
    """Points, distinct races and rank per driver for seasons 2019-2020."""
    return pres.season_summary(all_race_results(_layer(spark, root)), first_year, last_year)


def _finishes_by_drop(layer: ProcessedLayer) -> DataFrame:
    """Each drop's rescored top-ten finishes, named as the dimensions stood at that drop."""
    batches = drop_batches(layer.raw("results"), "results")
    drops = layer.raw("results").select("file_date").distinct()
    drivers = dimension_at_drops(layer.raw("drivers"), "drivers", drops)
    constructors = dimension_at_drops(layer.raw("constructors"), "constructors", drops)
    races = dimension_at_drops(layer.raw("races"), "races", drops)
    return pres.top_ten_finishes(batches, drivers, constructors, races, on=("file_date",))


def calculated_race_results(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten finishes rescored 10 down to 1, merged drop by drop into a stored table."""
    lake, finishes = Lakehouse(spark), _finishes_by_drop(_layer(spark, root))
    checkpoint_root(spark)
    finishes = finishes.checkpoint()
    for (drop,) in sorted(finishes.select("file_date").distinct().collect()):
        lake.merge_finishes(finishes.where(F.col("file_date") == drop), drop_midnight(F.lit(drop)))
    return lake.read("calculated_race_results").select(*pres.CALCULATED_COLUMNS)


def _rescored(spark: SparkSession, root: str) -> DataFrame:
    """The rows of :func:`calculated_race_results`, worked out in one pass for the reports on them."""
    return pres.calculated_from_batches(_finishes_by_drop(_layer(spark, root)))


def dominant_drivers(spark: SparkSession, root: str, min_races: int = 50) -> DataFrame:
    return dom.dominance(_rescored(spark, root), "driver_name", min_races)


def dominant_drivers_period(spark: SparkSession, root: str, first_year: int = 2011, last_year: int = 2020,
                            min_races: int = 50) -> DataFrame:
    return dom.dominance(_rescored(spark, root), "driver_name", min_races, (first_year, last_year))


def dominant_teams(spark: SparkSession, root: str, min_races: int = 100) -> DataFrame:
    return dom.dominance(_rescored(spark, root), "team_name", min_races)


def dominant_teams_period(spark: SparkSession, root: str, first_year: int = 2011, last_year: int = 2020,
                          min_races: int = 100) -> DataFrame:
    return dom.dominance(_rescored(spark, root), "team_name", min_races, (first_year, last_year))


def dominant_drivers_ranked(spark: SparkSession, root: str, min_races: int = 50) -> DataFrame:
    return dom.dominance_ranked(_rescored(spark, root), "driver_name", min_races, "driver_rank")


def dominant_teams_ranked(spark: SparkSession, root: str, min_races: int = 100) -> DataFrame:
    return dom.dominance_ranked(_rescored(spark, root), "team_name", min_races, "team_rank")


def top_drivers_by_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return dom.top_by_year(_rescored(spark, root), "driver_name", 50, k)


def top_teams_by_year(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return dom.top_by_year(_rescored(spark, root), "team_name", 100, k)


# DuckDB oracles over the raw tables, for tests.

RACE_RESULTS_SQL = f"WITH {_LAYER} SELECT * FROM race_results"

DRIVER_STANDINGS_SQL = f"""WITH {_LAYER},
t AS (SELECT race_year, driver_name, driver_nationality, team, CAST(sum(points) AS DOUBLE) AS total_points,
        count(*) FILTER (WHERE position = 1) AS wins
      FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank FROM t"""

CONSTRUCTOR_STANDINGS_SQL = f"""WITH {_LAYER},
t AS (SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
        count(*) FILTER (WHERE position = 1) AS wins
      FROM race_results GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM t"""

SEASON_SUMMARY_SQL = f"""WITH {_LAYER},
t AS (SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
        count(DISTINCT race_name) AS number_of_races
      FROM race_results WHERE race_year BETWEEN 2019 AND 2020 GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank FROM t"""

# The rescored table as merging every drop's batch in order leaves it.
CALCULATED_CTES = r"""
b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, resultId, raceId ORDER BY
      positionOrder ASC NULLS FIRST, statusId ASC NULLS FIRST, milliseconds DESC NULLS LAST,
      driverId NULLS FIRST, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
      position NULLS FIRST, positionText NULLS FIRST, points NULLS FIRST, laps NULLS FIRST,
      time NULLS FIRST, fastestLap NULLS FIRST, rank NULLS FIRST, fastestLapTime NULLS FIRST,
      fastestLapSpeed NULLS FIRST) AS rn
    FROM results) WHERE rn = 1),
drops AS (SELECT DISTINCT file_date FROM b),
snap_d AS (SELECT drops.file_date, max(x.file_date) AS s FROM drops JOIN (SELECT DISTINCT file_date FROM drivers) x
           ON x.file_date <= drops.file_date GROUP BY 1),
snap_c AS (SELECT drops.file_date, max(x.file_date) AS s FROM drops
           JOIN (SELECT DISTINCT file_date FROM constructors) x ON x.file_date <= drops.file_date GROUP BY 1),
snap_r AS (SELECT drops.file_date, max(x.file_date) AS s FROM drops JOIN (SELECT DISTINCT file_date FROM races) x
           ON x.file_date <= drops.file_date GROUP BY 1),
dr AS (SELECT * FROM drivers QUALIFY row_number() OVER (PARTITION BY file_date, driverId ORDER BY
         driverRef NULLS FIRST, number NULLS FIRST, code NULLS FIRST, name NULLS FIRST, dob NULLS FIRST,
         nationality NULLS FIRST, url NULLS FIRST) = 1),
co AS (SELECT * FROM constructors QUALIFY row_number() OVER (PARTITION BY file_date, constructorId ORDER BY
         constructorRef NULLS FIRST, name NULLS FIRST, nationality NULLS FIRST, url NULLS FIRST) = 1),
ra AS (SELECT * FROM races QUALIFY row_number() OVER (PARTITION BY file_date, raceId ORDER BY year NULLS FIRST,
         round NULLS FIRST, circuitId NULLS FIRST, name NULLS FIRST, date NULLS FIRST, time NULLS FIRST,
         url NULLS FIRST) = 1),
t10 AS (
  SELECT b.file_date, b.driverId AS driver_id, b.raceId AS race_id, b.constructorId, b.position, b.points,
    ra.year AS race_year, NULLIF(co.name, '\N') AS team_name,
    dr.name.forename || ' ' || dr.name.surname AS driver_name
  FROM b
  JOIN snap_d ON snap_d.file_date = b.file_date JOIN dr ON dr.file_date = snap_d.s AND dr.driverId = b.driverId
  JOIN snap_c ON snap_c.file_date = b.file_date
  JOIN co ON co.file_date = snap_c.s AND co.constructorId = b.constructorId
  JOIN snap_r ON snap_r.file_date = b.file_date JOIN ra ON ra.file_date = snap_r.s AND ra.raceId = b.raceId
  WHERE b.position <= 10),
best AS (SELECT * FROM t10 QUALIFY row_number() OVER (PARTITION BY file_date, driver_id, race_id
           ORDER BY position, points DESC, constructorId) = 1),
f AS (SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1),
l AS (SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1),
calculated AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points,
    CAST(11 - l.position AS INTEGER) AS calculated_points, CAST(f.file_date AS TIMESTAMP) AS created_date,
    CASE WHEN l.file_date > f.file_date THEN CAST(l.file_date AS TIMESTAMP) END AS updated_date
  FROM f JOIN l USING (driver_id, race_id))
"""

CALCULATED_RACE_RESULTS_SQL = f"WITH {CALCULATED_CTES} SELECT * FROM calculated"


def _dominance_sql(by: str, min_races: int, where: str = "TRUE", rank_name: str | None = None) -> str:
    ranked = (f", CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name}" if rank_name else "")
    return f"""WITH {CALCULATED_CTES},
g AS (SELECT {by}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
        avg(calculated_points) AS avg_points
      FROM calculated WHERE {where} GROUP BY {by} HAVING count(*) >= {min_races})
SELECT *{ranked} FROM g"""


DOMINANT_DRIVERS_SQL = _dominance_sql("driver_name", 50)
DOMINANT_DRIVERS_PERIOD_SQL = _dominance_sql("driver_name", 50, "race_year BETWEEN 2011 AND 2020")
DOMINANT_TEAMS_SQL = _dominance_sql("team_name", 100)
DOMINANT_TEAMS_PERIOD_SQL = _dominance_sql("team_name", 100, "race_year BETWEEN 2011 AND 2020")
DOMINANT_DRIVERS_RANKED_SQL = _dominance_sql("driver_name", 50, rank_name="driver_rank")
DOMINANT_TEAMS_RANKED_SQL = _dominance_sql("team_name", 100, rank_name="team_rank")


def _top_by_year_sql(by: str, min_races: int, k: int) -> str:
    return f"""WITH {CALCULATED_CTES},
g AS (SELECT {by}, avg(calculated_points) AS avg_points FROM calculated GROUP BY {by}
      HAVING count(*) >= {min_races}),
r AS (SELECT {by} FROM (SELECT {by}, rank() OVER (ORDER BY avg_points DESC) AS rk FROM g)
      WHERE rk <= {k} AND {by} IS NOT NULL)
SELECT race_year, {by}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
  avg(calculated_points) AS avg_points
FROM calculated WHERE {by} IN (SELECT {by} FROM r) GROUP BY race_year, {by}"""


TOP_DRIVERS_BY_YEAR_SQL = _top_by_year_sql("driver_name", 50, 10)
TOP_TEAMS_BY_YEAR_SQL = _top_by_year_sql("team_name", 100, 5)
