"""Taking back a faulty drop, and finding presentation rows that a reload would change.

A withdrawn drop leaves every table as if it had never arrived. Only what the drop
reached is rebuilt: keys it was the last to send fall back to their next older rows, and
the races and seasons it touched are worked out again from the other drops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import drop_midnight
from pitwall.operators import partitions as W
from pitwall.plans import presentation as pres
from pitwall.plans.datasets import SPECS, race_block, to_processed
from pitwall.plans.loads import (PRESENTATION, Lakehouse, RawHistory, refreshed_races, refreshed_standings, seasons_touched,
                                 shown_dimensions)
from pitwall.plans.processed import current_rows, snapshot_drop_map
from pitwall.session import checkpoint_root
from pitwall.sources.schemas import DATASETS

DIMENSIONS = tuple(d for d in DATASETS if SPECS[d].mode == "replace")
# The datasets that presentation tables are made of; laps, pit stops and qualifying are not among them.
PRESENTED = ("results", *DIMENSIONS)


class WithoutDrop(RawHistory):
    """A raw history that lacks one drop."""

    def __init__(self, raw: RawHistory, file_date: str):
        super().__init__(raw.spark, raw.root)
        self.whole, self.file_date = raw, file_date

    def all(self, dataset: str) -> DataFrame:
        return self.whole.all(dataset).where(~F.col("file_date").eqNullSafe(F.lit(self.file_date)))


def withdraw(lake: Lakehouse, raw: RawHistory, file_date: str) -> None:
    """Take a loaded drop out of the eight processed and four presentation tables.

    ``raw`` still holds the drop and all others that were refreshed. A date that was never loaded, or was withdrawn before, changes nothing.
    The drop stays on record as loaded, so that a backfill does not bring it back.
    """
    checkpoint_root(lake.spark)
    raw = lake.admitted(raw)
    if not any(raw.batch(d, file_date).select("file_date").take(1) for d in DATASETS):
        return
    rest = WithoutDrop(raw, file_date)
    for dataset in DATASETS:
        if lake.exists(dataset):
            _fall_back(lake, rest, dataset, file_date)
    races = _races_reached(raw, file_date).checkpoint(eager=True)
    if all(map(lake.exists, PRESENTATION)):
        named = shown_dimensions(rest, None, lake.source)
        rebuild_races(lake, rest, races, named)
        seasons = seasons_touched(raw, None, lake.source).join(races, "race_id", "left_semi").select("race_year")
        moved = seasons_touched(rest, None, lake.source, named).join(races, "race_id", "left_semi").select("race_year")
        rebuild_seasons(lake, rest, seasons.union(moved).distinct(), named)


def _fall_back(lake: Lakehouse, rest: RawHistory, dataset: str, file_date: str) -> None:
    """Bring a processed table back to what the other drops gave it."""
    spec, table = SPECS[dataset], lake.table(dataset)
    stored = lake.spark.table(table)
    gone = stored.where(F.col("file_date") == file_date)
    if not gone.take(1):
        return
    older = rest.all(dataset)
    if spec.mode == "upsert":
        # A drop sends neighbouring races, so files that hold other ones need not be read.
        first, last = gone.agg(F.min("race_id"), F.max("race_id")).first()
        older = older.where(F.col("raceId").between(first, last))
        keys = gone.select(*[F.col(k).alias(r) for k, r in zip(spec.key, spec.raw_key)])
        older = older.join(keys, list(spec.raw_key), "left_semi").select(*older.columns)
    rows = to_processed(spec, current_rows(older, dataset), lake.source, drop_midnight("file_date"))
    if spec.mode == "replace":
        W.write_snapshot(rows, table, spec.partition_by)
        return
    rows = rows.withColumn(spec.partition_by, race_block()).select(*stored.columns)
    W.rewrite_partitions(lake.spark, table, spec.partition_by, gone, lambda named: lake.spark.table(table).where(
        named & (F.col("file_date") != file_date)).unionByName(rows.where(named)))


def _races_reached(raw: RawHistory, file_date: str) -> DataFrame:
    """Races sent by the drop, or by later ones that took names from its snapshots for want of their own."""
    sent = raw.all("results").select("file_date", F.col("raceId").alias("race_id"))
    named = [snapshot_drop_map(sent, raw.all(d)).where(F.col("snapshot") == file_date).select("file_date") for d in DIMENSIONS]
    drops = reduce(DataFrame.union, named).union(raw.spark.createDataFrame([(file_date,)], "file_date string")).distinct()
    return sent.join(F.broadcast(drops), "file_date", "left_semi").select("race_id").distinct()  # one row per drop at most


def rebuild_races(lake: Lakehouse, rest: RawHistory, races: DataFrame, named: dict[str, DataFrame]) -> None:
    """Store race results and rescored finishes of some races as refreshing the drops of ``rest`` leaves them.

    ``races`` is read several times, so it should be stored. ``named`` holds the
    :func:`~pitwall.plans.loads.shown_dimensions` of those drops.
    """
    for name, rows, layout in zip(("race_results", "calculated_race_results"),
                                  refreshed_races(rest, None, lake.source, races, named), ("race_block", "race_year")):
        table = lake.table(name)
        rows = rows.checkpoint(eager=True)
        touched = lake.spark.table(table).join(races, "race_id", "left_semi").select(layout).union(rows.select(layout))
        W.rewrite_partitions(lake.spark, table, layout, touched, lambda named, table=table, rows=rows: lake.spark.table(table).where(
            named).join(races, "race_id", "left_anti").unionByName(rows.where(named)))


def rebuild_seasons(lake: Lakehouse, rest: RawHistory, seasons: DataFrame, named: dict[str, DataFrame]) -> None:
    """Store both standings of some seasons as refreshing the drops of ``rest`` leaves them."""
    seasons = seasons.checkpoint(eager=True)
    rebuilt = refreshed_standings(rest, None, lake.source, seasons, named)
    for name in ("driver_standings", "constructor_standings"):
        rows = rebuilt.get(name, lake.spark.table(lake.table(name)).limit(0))
        W.rewrite_partitions(lake.spark, lake.table(name), "race_year", seasons, rows.where)


# All columns of the presentation tables, with their types; ``team`` also holds ``team_name``.
STORED_ROWS = {
    "race_id": "bigint", "race_year": "int", "race_name": "string", "race_date": "timestamp", "circuit_location": "string",
    "driver_id": "bigint", "driver_name": "string", "driver_number": "string", "driver_nationality": "string", "team": "string",
    "grid": "int", "fastest_lap": "int", "race_time": "string", "position": "int", "points": "float", "calculated_points": "int",
    "total_points": "double", "wins": "bigint", "rank": "int", "file_date": "string", "created_date": "timestamp",
    "updated_date": "timestamp",
}


def presentation_rows(lake: Lakehouse) -> DataFrame:
    """Every stored presentation row with its ``table_name``, in one form; columns a table lacks are NULL."""
    def in_one_form(name: str) -> DataFrame:
        rows = lake.read(name).withColumnRenamed("team_name", "team")
        return rows.select(F.lit(name).alias("table_name"), *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in STORED_ROWS.items()])

    return reduce(DataFrame.unionByName, map(in_one_form, PRESENTATION))


def presentation_drift(lake: Lakehouse) -> DataFrame:
    """Per presentation table and season, stored rows that a full rebuild would not give, and the other way round.

    Load times do not count, repeated rows count as often as they occur. Nothing is written.
    """
    p = {d: lake.read(d) for d in PRESENTED}
    never = F.lit(None).cast("timestamp")
    races = pres.race_results(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"], never)
    rebuilt = {
        "race_results": races, "driver_standings": pres.driver_standings(races), "constructor_standings": pres.constructor_standings(races),
        "calculated_race_results": pres.calculated_rebuild(p["results"], p["drivers"], p["constructors"], p["races"], never)}

    def differences(name: str) -> DataFrame:
        columns = [c for c in lake.read(name).columns if c not in ("created_date", "updated_date")]
        both = lake.read(name).select(*columns, F.lit(1).alias("more")).unionByName(
            rebuilt[name].select(*columns, F.lit(-1).alias("more")))
        more = both.groupBy(*columns).agg(F.sum("more").alias("more")).where("more <> 0")
        return more.groupBy("race_year").agg(F.sum(F.greatest("more", F.lit(0))).alias("stale_rows"),
                                             F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("missing_rows")).select(
            F.lit(name).alias("table_name"), "race_year", "stale_rows", "missing_rows")

    return reduce(DataFrame.unionByName, map(differences, PRESENTATION))
