"""Presentation tables: race results, season standings and rescored finishes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import drop_midnight
from pitwall.operators.ranking import grouped_rank

RACE_RESULT_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position", "file_date",
    "created_date",
)


def _ts(now: dt.datetime | str | Column) -> Column:
    if isinstance(now, Column):
        return now
    if isinstance(now, str):
        return F.to_timestamp(F.lit(now))
    return F.lit(now).cast("timestamp")


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, now, file_date: str | None = None) -> DataFrame:
    """One wide row per processed result, with race, circuit, driver and team details.

    With ``file_date`` only that drop's results are read (a real filter that
    reaches the scan). Results lacking a race, circuit, driver or team are left
    out. How to join is left to the planner, and AQE splits the hot driver's
    partition if it is skewed.
    """
    if file_date is not None:
        results = results.where(F.col("file_date") == F.lit(file_date))
    race_info = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id",
    ).join(circuits.select("circuit_id", F.col("location").alias("circuit_location")),
           "circuit_id")
    driver_info = drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team_info = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (
        results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date")
        .join(race_info, "race_id")
        .join(driver_info, "driver_id")
        .join(team_info, "constructor_id")
    )
    return joined.select(*[c for c in RACE_RESULT_COLUMNS if c != "created_date"],
                         _ts(now).alias("created_date"))


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Points, wins and rank per season, driver and team; wins do not break ties."""
    totals = race_results_df.groupBy("race_year", "driver_name", "driver_nationality", "team").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
    )
    return grouped_rank(totals, ["race_year"], ["total_points"])


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Points, wins and rank per season and team; ranked on points, then wins."""
    totals = race_results_df.groupBy("race_year", "team").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
    )
    return grouped_rank(totals, ["race_year"], ["total_points", "wins"])


def season_summary(race_results_df: DataFrame, first_year: int = 2019, last_year: int = 2020) -> DataFrame:
    """Points, distinct races (by name) and rank per driver for each season in a range."""
    rows = race_results_df.where(F.col("race_year").between(first_year, last_year))
    totals = rows.groupBy("race_year", "driver_name").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )
    return grouped_rank(totals, ["race_year"], ["total_points"])


CALCULATED_COLUMNS = ("race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
                      "calculated_points", "created_date", "updated_date")


def top_ten_finishes(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                     races: DataFrame, on: tuple[str, ...] = ()) -> DataFrame:
    """Top-ten results with names and season, the best finish per driver and race.

    ``on`` adds join columns shared by all inputs (e.g. the drop a row was
    loaded in, to match each batch with the snapshot stored at that time).
    """
    on = list(on)
    rows = (
        results.where(F.col("position") <= 10)
        .select(*on, "driver_id", "race_id", "constructor_id", "position", "points")
        .join(drivers.select(*on, "driver_id", F.col("name").alias("driver_name")), [*on, "driver_id"])
        .join(constructors.select(*on, "constructor_id", F.col("name").alias("team_name")),
              [*on, "constructor_id"])
        .join(races.select(*on, "race_id", "race_year"), [*on, "race_id"])
    )
    best = F.min_by(F.struct("position", "points", "race_year", "team_name", "driver_name"),
                    F.struct(F.col("position"), (-F.col("points")), F.col("constructor_id")))
    return (rows.groupBy(*on, "driver_id", "race_id").agg(best.alias("b"))
            .select(*on, "driver_id", "race_id", "b.*")
            .withColumn("calculated_points", (F.lit(11) - F.col("position")).cast("int")))


def calculated_from_batches(batches: DataFrame) -> DataFrame:
    """Fold per-drop top-ten batches into the merged table, without replaying the drops.

    Merging drop after drop on (driver_id, race_id) never deletes and never
    renames: a key keeps the season, names and create stamp of the first drop
    that held it, and takes position, points and the update stamp from the
    last one. ``batches`` has one row per drop and key, with ``file_date``.
    """
    first = F.min_by(F.struct("race_year", "team_name", "driver_name"), "file_date")
    last = F.max_by(F.struct("position", "points", "calculated_points"), "file_date")
    merged = batches.groupBy("driver_id", "race_id").agg(
        first.alias("f"), last.alias("l"),
        F.min("file_date").alias("first_drop"), F.max("file_date").alias("last_drop"),
    )
    return merged.select(
        "f.race_year", "f.team_name", "driver_id", "f.driver_name", "race_id", "l.position", "l.points",
        "l.calculated_points",
        drop_midnight("first_drop").alias("created_date"),
        F.when(F.col("last_drop") > F.col("first_drop"), drop_midnight("last_drop"))
        .cast("timestamp").alias("updated_date"),
    )


def calculated_rebuild(results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame,
                       now) -> DataFrame:
    """The rescored table built in one pass from final processed tables (a full reload)."""
    rows = top_ten_finishes(results, drivers, constructors, races)
    return rows.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
        "calculated_points", _ts(now).alias("created_date"), F.lit(None).cast("timestamp").alias("updated_date"),
    )
