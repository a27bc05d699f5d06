"""Row-level change jobs on the raw tables: merges, updates, deletes, dedupe, cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import clean_markers, drop_midnight
from pitwall.operators import changes as C
from pitwall.operators.dedupe import dedupe_results, first_per_key
from pitwall.operators.history import HistoryTable
from pitwall.plans.datasets import SPECS, to_processed
from pitwall.sources.raw import read_raw_table
from pitwall.session import fresh_folder, set_up

FIRST_DROP, LAST_DROP = "2021-03-21", "2021-08-29"


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    set_up(spark)
    return read_raw_table(spark, root, name)


def _drop(df: DataFrame, file_date: str) -> DataFrame:
    return df.where(F.col("file_date") == F.lit(file_date))


def merge_upsert(spark: SparkSession, root: str, file_date: str = LAST_DROP) -> DataFrame:
    """Upsert one drop's drivers into the first drop's drivers on driverId."""
    drivers = _raw(spark, root, "drivers")
    target = _drop(drivers, FIRST_DROP).distinct()
    source = _drop(drivers, file_date).distinct()
    return C.merge_upsert(target, source, ["driverId"])


def _loaded_drivers(drivers: DataFrame, file_date: str) -> DataFrame:
    rows = first_per_key(_drop(drivers, file_date), ["driverId"])
    return to_processed(SPECS["drivers"], rows, "", drop_midnight("file_date")).select(
        "driver_id", "driver_ref", "number", "nationality")


def merge_columns(spark: SparkSession, root: str, file_date: str = LAST_DROP) -> DataFrame:
    """Merge that updates number and nationality with an update stamp, inserting new drivers."""
    drivers = _raw(spark, root, "drivers")
    t0 = F.to_timestamp(F.lit(FIRST_DROP))
    target = _loaded_drivers(drivers, FIRST_DROP).select(
        "*", t0.alias("created_date"), F.lit(None).cast("timestamp").alias("updated_date"))
    source = _loaded_drivers(drivers, file_date)
    return C.merge_columns(target, source, ["driver_id"], ["number", "nationality"],
                           F.to_timestamp(F.lit(file_date)))


def merge_insert_only(spark: SparkSession, root: str, file_date: str = LAST_DROP) -> DataFrame:
    """Add circuits new in a later drop to the first drop's circuits, changing nothing else."""
    circuits = _raw(spark, root, "circuits")
    return C.merge_insert_only(_drop(circuits, FIRST_DROP), _drop(circuits, file_date), ["circuitId"])


def _rescore(results: DataFrame) -> DataFrame:
    return results.select("resultId", "raceId", "file_date", "position", "points")


def update_where(spark: SparkSession, root: str) -> DataFrame:
    """points = 11 - position for top-ten rows; every other row unchanged."""
    results = _rescore(_raw(spark, root, "results"))
    return C.update_where(results, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})


def delete_where(spark: SparkSession, root: str) -> DataFrame:
    """Remove results placed below tenth; NULL positions stay."""
    return C.delete_where(_rescore(_raw(spark, root, "results")), F.col("position") > 10)


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One results row per (file_date, resultId, raceId) with a fixed survivor."""
    return dedupe_results(_raw(spark, root, "results"))


def clean_null_markers(spark: SparkSession, root: str) -> DataFrame:
    """Every results row with the null-marker text made NULL in each string column."""
    return clean_markers(_raw(spark, root, "results"))


def drivers_merge_scenario(spark: SparkSession, root: str, file_date: str = LAST_DROP) -> DataFrame:
    """Three daily merges, a delete and a restore on 20 drivers, read back at the last version.

    Each step is recorded as a version of a stored history table, so every
    intermediate state stays readable.
    """
    drivers = first_per_key(_drop(_raw(spark, root, "drivers"), file_date), ["driverId"])
    ids = [r[0] for r in drivers.select("driverId").where(F.col("driverId").isNotNull())
           .orderBy("driverId").limit(20).collect()]
    base = drivers.select("driverId", "dob", F.col("name.forename").alias("forename"),
                          F.col("name.surname").alias("surname"))

    def pick(chosen, upper):
        rows = base.where(F.col("driverId").isin(chosen))
        if upper:
            rows = rows.withColumns({"forename": F.upper("forename"), "surname": F.upper("surname")})
        return rows

    table = HistoryTable(spark, fresh_folder(spark, "drivers_merge"), ["driverId"])
    empty = base.limit(0).select("*", F.lit(None).cast("date").alias("createdDate"),
                                 F.lit(None).cast("date").alias("updatedDate"))
    table.start(empty, F.to_timestamp(F.lit("2021-03-27")))
    steps = [(ids[:10], False, "2021-03-28"), (ids[5:15], True, "2021-03-29"),
             (ids[:5] + ids[15:20], True, "2021-03-30")]
    for chosen, upper, day in steps:
        current = table.as_of_version(table.current_version())
        merged = C.merge_columns(current, pick(chosen, upper), ["driverId"], ["dob", "forename", "surname"],
                                 F.to_date(F.lit(day)), created="createdDate", updated="updatedDate")
        table.record(merged, F.to_timestamp(F.lit(day)), "MERGE")
    before_delete = table.current_version()
    current = table.as_of_version(before_delete)
    table.record(C.delete_where(current, F.col("driverId") == ids[0]), F.to_timestamp(F.lit("2021-03-31")),
                 "DELETE")
    table.restore(before_delete, F.to_timestamp(F.lit("2021-03-31")))
    return table.as_of_version(table.current_version())


# DuckDB oracles over the raw tables, for tests.
UPDATE_WHERE_SQL = """SELECT resultId, raceId, file_date, position,
  CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points FROM results"""

DELETE_WHERE_SQL = """SELECT resultId, raceId, file_date, position, points FROM results
WHERE NOT coalesce(position > 10, false)"""

MERGE_UPSERT_SQL = """WITH t AS (SELECT DISTINCT * FROM drivers WHERE file_date = '2021-03-21'),
s AS (SELECT DISTINCT * FROM drivers WHERE file_date = '2021-08-29')
SELECT * FROM s UNION ALL
SELECT * FROM t WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM s WHERE driverId IS NOT NULL)"""

MERGE_INSERT_ONLY_SQL = """WITH t AS (SELECT * FROM circuits WHERE file_date = '2021-03-21'),
s AS (SELECT * FROM circuits WHERE file_date = '2021-08-29')
SELECT * FROM t UNION ALL
SELECT * FROM s WHERE circuitId IS NULL OR circuitId NOT IN (SELECT circuitId FROM t WHERE circuitId IS NOT NULL)"""

DEDUPE_BY_KEY_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_date, resultId, raceId ORDER BY
    positionOrder ASC NULLS FIRST, statusId ASC NULLS FIRST, milliseconds DESC NULLS LAST,
    driverId NULLS FIRST, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
    position NULLS FIRST, positionText NULLS FIRST, points NULLS FIRST, laps NULLS FIRST,
    time NULLS FIRST, fastestLap NULLS FIRST, rank NULLS FIRST, fastestLapTime NULLS FIRST,
    fastestLapSpeed NULLS FIRST) AS rn
  FROM results) WHERE rn = 1"""

CLEAN_NULL_MARKERS_SQL = r"""SELECT resultId, raceId, driverId, constructorId, number, grid, position,
  NULLIF(positionText, '\N') AS positionText, positionOrder, points, laps, NULLIF(time, '\N') AS time,
  milliseconds, fastestLap, rank, NULLIF(fastestLapTime, '\N') AS fastestLapTime, fastestLapSpeed,
  NULLIF(statusId, '\N') AS statusId, NULLIF(file_date, '\N') AS file_date FROM results"""

MERGE_COLUMNS_SQL = r"""WITH t AS (SELECT DISTINCT driverId AS driver_id, NULLIF(driverRef, '\N') AS driver_ref,
        NULLIF(number, '\N') AS number, nationality FROM drivers WHERE file_date = '2021-03-21'),
s AS (SELECT DISTINCT driverId AS driver_id, NULLIF(driverRef, '\N') AS driver_ref,
        NULLIF(number, '\N') AS number, nationality FROM drivers WHERE file_date = '2021-08-29')
SELECT coalesce(t.driver_id, s.driver_id) AS driver_id,
  CASE WHEN t.driver_id IS NOT NULL THEN t.driver_ref ELSE s.driver_ref END AS driver_ref,
  CASE WHEN s.driver_id IS NOT NULL THEN s.number ELSE t.number END AS number,
  CASE WHEN s.driver_id IS NOT NULL THEN s.nationality ELSE t.nationality END AS nationality,
  CASE WHEN t.driver_id IS NOT NULL THEN TIMESTAMP '2021-03-21 00:00:00' ELSE TIMESTAMP '2021-08-29 00:00:00' END
    AS created_date,
  CASE WHEN t.driver_id IS NOT NULL AND s.driver_id IS NOT NULL THEN TIMESTAMP '2021-08-29 00:00:00' END
    AS updated_date
FROM t FULL JOIN s ON t.driver_id = s.driver_id"""

DRIVERS_MERGE_SCENARIO_SQL = """WITH d AS (SELECT DISTINCT driverId, dob, name.forename AS f, name.surname AS s FROM drivers
           WHERE file_date = '2021-08-29'),
ids AS (SELECT driverId, row_number() OVER (ORDER BY driverId) AS i
        FROM (SELECT DISTINCT driverId FROM d WHERE driverId IS NOT NULL ORDER BY driverId LIMIT 20))
SELECT driverId, dob, upper(f) AS forename, upper(s) AS surname,
  CAST(CASE WHEN i <= 10 THEN '2021-03-28' WHEN i <= 15 THEN '2021-03-29' ELSE '2021-03-30' END AS DATE)
    AS createdDate,
  CAST(CASE WHEN i <= 5 THEN '2021-03-30' WHEN i <= 10 THEN '2021-03-29' END AS DATE) AS updatedDate
FROM d JOIN ids USING (driverId)"""
