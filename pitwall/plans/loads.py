"""Stored loads: the processed and presentation layers kept current drop by drop.

A :class:`Lakehouse` owns two databases (processed, presentation) under one
folder. ``load_drop`` loads the eight datasets of one drop: dimensions replace
their table, facts are upserted by key, rewriting only the partitions the
drop touches. ``refresh_drop`` then refreshes race results (the drop's races
replaced), both standings (every season the drop touches recomputed and
replaced) and the rescored top-ten table (merged, never deleting).
``backfill`` loads pending drops in order and records each one only after all
eight datasets are stored, so a stopped run resumes where it stopped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import drop_midnight
from pitwall.operators import partitions as W
from pitwall.operators.changes import merge_columns
from pitwall.operators.dedupe import first_per_key, latest_per_key
from pitwall.plans import presentation as pres
from pitwall.plans.datasets import DEFAULT_SOURCE, SPECS, race_block, to_processed
from pitwall.plans.processed import dimension_at_drops, drop_batches, stored_state
from pitwall.sources.raw import read_drop, read_if_written, read_raw_table
from pitwall.sources.schemas import DATASETS, DROP_LAYOUT, raw_schema
from pitwall.session import checkpoint_root, fresh_folder, fresh_name

PRESENTATION = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")
_HELPERS = ("race_block",)


class RawHistory:
    """Raw input as history tables: one Parquet folder per dataset with ``file_date``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def all(self, dataset: str) -> DataFrame:
        return read_raw_table(self.spark, self.root, dataset)

    def batch(self, dataset: str, file_date: str) -> DataFrame:
        return self.all(dataset).where(F.col("file_date") == F.lit(file_date))

    def drops(self, datasets: Sequence[str] = DATASETS) -> list[str]:
        dates = None
        for d in datasets:
            part = self.all(d).select("file_date").distinct()
            dates = part if dates is None else dates.union(part)
        return sorted(r[0] for r in dates.distinct().collect() if r[0] is not None)


class DropFolders(RawHistory):
    """Raw input as dated drop folders, ``<root>/<yyyy-MM-dd>/<dataset file>``, read in place.

    Each dataset is read with its declared schema and layout; ``file_date``
    comes from the folder name. Reading every drop at once is one distributed
    scan over a path pattern, not a loop over folders.
    """

    _DATE_IN_PATH = r"/(\d{4}-\d{2}-\d{2})/"

    def all(self, dataset: str) -> DataFrame:
        _, fmt, options = DROP_LAYOUT[dataset]
        reader = self.spark.read.schema(raw_schema(dataset)).options(**options)
        pattern = f"{self.root.rstrip('/')}/*/{DROP_LAYOUT[dataset][0]}"
        try:
            df = reader.csv(pattern) if fmt == "csv" else reader.json(pattern)
            df.schema  # resolves the pattern now, so a dataset with no files shows up here
        except Exception as err:
            if _missing(err):
                return self.spark.createDataFrame([], read_raw_table_schema(dataset))
            raise
        return df.withColumn("file_date", F.regexp_extract(F.col("_metadata.file_path"), self._DATE_IN_PATH, 1))

    def batch(self, dataset: str, file_date: str) -> DataFrame:
        try:
            df = read_drop(self.spark, self.root, file_date, dataset)
            df.schema
            return df
        except Exception as err:
            if _missing(err):
                return self.spark.createDataFrame([], read_raw_table_schema(dataset))
            raise

    def drops(self, datasets: Sequence[str] = DATASETS) -> list[str]:
        """Dated folders holding at least one file, from a listing scan that reads no file content."""
        sent = f"{self._DATE_IN_PATH}({'|'.join(re.escape(DROP_LAYOUT[d][0]) for d in datasets)})(/|$)"
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.root)
                 .select(F.regexp_extract("path", sent, 1).alias("file_date")).distinct())
        return sorted(r[0] for r in files.collect() if r[0])


class WithoutPeople(RawHistory):
    """Raw input in which some drivers have an id and nothing else."""

    def __init__(self, raw: RawHistory, erased: DataFrame):
        super().__init__(raw.spark, raw.root)
        self.whole, self.erased = raw, erased.select(F.col("driver_id").alias("__erased")).distinct()

    def _cleared(self, dataset: str, rows: DataFrame) -> DataFrame:
        if dataset != "drivers":
            return rows
        kept = ("driverId", "file_date")
        return rows.join(self.erased, F.col("driverId") == F.col("__erased"), "left").select(*[
            F.col(c) if c in kept else F.when(F.col("__erased").isNull(), F.col(c)).alias(c) for c in rows.columns])

    def all(self, dataset: str) -> DataFrame:
        return self._cleared(dataset, self.whole.all(dataset))

    def batch(self, dataset: str, file_date: str) -> DataFrame:
        return self._cleared(dataset, self.whole.batch(dataset, file_date))

    def drops(self, datasets: Sequence[str] = DATASETS) -> list[str]:
        return self.whole.drops(datasets)


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_raw_table_schema(dataset: str):
    from pitwall.sources.schemas import raw_schema

    return raw_schema(dataset).add("file_date", "string")


def _now(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def _with_helpers(spec, df: DataFrame) -> DataFrame:
    if spec.partition_by == "race_block":
        return df.withColumn("race_block", race_block())
    return df


class Lakehouse:
    """Processed and presentation databases under one folder."""

    def __init__(self, spark: SparkSession, location: str | None = None, name: str | None = None,
                 source: str = DEFAULT_SOURCE):
        self.spark = spark
        self.location = location or fresh_folder(spark, "lakehouse")
        self.name = name or fresh_name("lake")
        self.source = source
        # Beside both databases, so that it outlives a full reload.
        self.erased_drivers = f"{self.location}/erased_drivers"
        self.processed = f"{self.name}_processed"
        self.presentation = f"{self.name}_presentation"
        self.create()

    # -- layers --------------------------------------------------------------
    def create(self) -> None:
        made = getattr(self, "_made_here", set())
        for db, folder in ((self.processed, "processed"), (self.presentation, "presentation")):
            if not self.spark.catalog.databaseExists(db):
                made.add(db)
            W.create_database(self.spark, db, f"{self.location}/{folder}")
        self._made_here = made

    def rebuild(self) -> None:
        """Start both layers empty.

        Layers this object created in this run are dropped with their files and
        made again. Layers that existed before are left untouched: the
        lakehouse switches to a new, empty generation of both databases in a
        new folder, and the old ones remain for their owner to remove.
        """
        if {self.processed, self.presentation} <= self._made_here:
            W.drop_database(self.spark, self.processed)
            W.drop_database(self.spark, self.presentation)
        else:
            generation = fresh_name("gen")
            self.location = f"{self.location}/{generation}"
            self.processed = f"{self.name}_{generation}_processed"
            self.presentation = f"{self.name}_{generation}_presentation"
        self.create()

    def table(self, dataset: str) -> str:
        db = self.presentation if dataset in PRESENTATION else self.processed
        return f"{db}.{dataset}"

    def exists(self, dataset: str) -> bool:
        return self.spark.catalog.tableExists(self.table(dataset))

    def read(self, dataset: str) -> DataFrame:
        """A stored table in its logical column order (the layout column moved back, helpers dropped)."""
        df = self.spark.table(self.table(dataset))
        df = df.drop(*[c for c in _HELPERS if c in df.columns])
        if dataset in SPECS:
            empty = self.spark.createDataFrame([], read_raw_table_schema(dataset))
            df = df.select(*to_processed(SPECS[dataset], empty, self.source, F.current_timestamp()).columns)
        return df

    def rows(self, dataset: str) -> int:
        return W.table_rows(self.spark, self.table(dataset))

    def admitted(self, raw: RawHistory) -> RawHistory:
        """``raw`` without the data of people whose erasure is on record."""
        erased = read_if_written(self.spark, self.erased_drivers)
        return raw if erased is None else WithoutPeople(raw, erased)

    # -- processed layer -------------------------------------------------------
    def load_dataset(self, raw: RawHistory, dataset: str, file_date: str, now) -> tuple[int, int]:
        """Load one dataset of one drop; returns (input rows, stored rows)."""
        spec = SPECS[dataset]
        incoming = self.admitted(raw).batch(dataset, file_date)
        rows_in = incoming.count()
        if rows_in and spec.partition_by == "race_block" and not self.exists(dataset):
            first = stored_state(incoming, dataset, self.source, ingestion_date=_now(now), tiebreak=True)
            W.write_snapshot(first, self.table(dataset), spec.partition_by, in_order=True, options=W.LONG_TABLES)
        elif rows_in:
            one_per_key = first_per_key(incoming, ["file_date", *spec.raw_key], spec.survivor())
            batch = _with_helpers(spec, to_processed(spec, one_per_key, self.source, _now(now)))
            if spec.mode == "replace":
                W.write_snapshot(batch, self.table(dataset), spec.partition_by)
            else:
                W.upsert(self.spark, batch, self.table(dataset), spec.key, spec.partition_by)
        return rows_in, self.rows(dataset)

    def load_drop(self, raw: RawHistory, file_date: str, now) -> DataFrame:
        """Load the eight datasets of one drop: (dataset, rows_in, rows_stored) per dataset.

        The eight loads are independent, so they are submitted from a few
        threads and their Spark jobs share the cluster; the call returns once
        all eight are stored.
        """
        loaded = _in_parallel(lambda d: self.load_dataset(raw, d, file_date, now), DATASETS)
        out = [(d, *loaded[d]) for d in DATASETS]
        return self.spark.createDataFrame(out, "dataset string, rows_in bigint, rows_stored bigint")

    def seed(self, raw: RawHistory, upto: str, datasets=DATASETS) -> None:
        """Store the processed layer as loading every drop up to ``upto`` in order leaves it.

        One pass over the raw history instead of replaying the drops; the
        stored rows equal the replay's (each row's load time is its drop date).
        """
        raw = self.admitted(raw)

        def seed_one(d: str) -> None:
            spec = SPECS[d]
            fact = spec.partition_by == "race_block"
            W.write_snapshot(stored_state(raw.all(d), d, self.source, upto), self.table(d), spec.partition_by,
                             in_order=fact, options=W.LONG_TABLES if fact else None)

        _in_parallel(seed_one, datasets)

    # -- presentation layer ------------------------------------------------------
    def _processed(self) -> dict[str, DataFrame]:
        return {d: self.read(d) for d in DATASETS}

    def replace_races(self, rows: DataFrame) -> None:
        """Store race results by replacing every race the rows contain."""
        table = self.table("race_results")
        rows = rows.withColumn("race_block", race_block())
        if not self.exists("race_results"):
            W.write_snapshot(rows, table, "race_block")
            return
        for touched in W.touched_partitions(rows, "race_block"):
            stored, incoming = self.spark.table(table).where(touched), rows.where(touched)
            kept = stored.join(incoming.select("race_id").distinct(), "race_id", "left_anti")
            merged = kept.unionByName(incoming.select(*stored.columns)).checkpoint(eager=True)
            W.replace_partitions(self.spark, merged, table, "race_block")

    def refresh_standings(self, seasons: DataFrame | None, now) -> None:
        """Recompute the given seasons (all when None) from every drop's race results and replace them."""
        p = self._processed()
        races = p["races"]
        if seasons is not None:
            # Restrict the races first, so only the touched seasons' results are joined and aggregated.
            races = races.join(F.broadcast(seasons), "race_year", "left_semi")
        everything = pres.race_results(p["results"], races, p["circuits"], p["drivers"], p["constructors"],
                                       _now(now))
        for name, build in (("driver_standings", pres.driver_standings),
                            ("constructor_standings", pres.constructor_standings)):
            self.replace_seasons(name, build(everything))

    def replace_seasons(self, name: str, standings: DataFrame) -> None:
        """Store standings by replacing every season they contain."""
        cols = [c for c in standings.columns if c != "race_year"] + ["race_year"]
        W.overwrite_partitions(self.spark, standings.select(*cols), self.table(name), "race_year")

    def merge_calculated(self, file_date: str, now) -> None:
        """Merge one drop's rescored top-ten finishes."""
        p = self._processed()
        self.merge_finishes(pres.top_ten_finishes(p["results"].where(F.col("file_date") == F.lit(file_date)),
                                                  p["drivers"], p["constructors"], p["races"]), now)

    def merge_finishes(self, finishes: DataFrame, now) -> None:
        """Merge rescored top-ten finishes into their table: update values on match, insert new keys."""
        batch = finishes.select(*[c for c in pres.CALCULATED_COLUMNS if c not in ("created_date", "updated_date")])
        table = self.table("calculated_race_results")
        if not self.exists("calculated_race_results"):
            first = batch.select("*", _now(now).alias("created_date"),
                                 F.lit(None).cast("timestamp").alias("updated_date"))
            W.write_snapshot(first.select(*[c for c in pres.CALCULATED_COLUMNS if c != "race_year"], "race_year"),
                             table, "race_year")
            return
        for touched in W.touched_partitions(batch, "race_year"):
            stored = self.spark.table(table).where(touched).select(*pres.CALCULATED_COLUMNS)
            merged = merge_columns(stored, batch.where(touched), ["driver_id", "race_id"],
                                   ["position", "points", "calculated_points"], _now(now), check=False)
            W.replace_partitions(self.spark, merged.checkpoint(eager=True), table, "race_year")

    def refresh_drop(self, raw: RawHistory, file_date: str) -> DataFrame:
        """Load a drop and refresh every presentation table for it; rows stored per table."""
        now = drop_midnight(F.lit(file_date))
        loaded = self.load_drop(raw, file_date, now)
        if loaded.agg(F.sum("rows_in")).first()[0]:
            self._replace_races_for(file_date, now)
            seasons = self.read("results").where(F.col("file_date") == F.lit(file_date)).join(
                self.read("races").select("race_id", "race_year"), "race_id").select("race_year").distinct()
            self.refresh_standings(seasons, now)
            self.merge_calculated(file_date, now)
        return self.presentation_counts()

    def _replace_races_for(self, file_date: str, now) -> None:
        p = self._processed()
        self.replace_races(pres.race_results(p["results"], p["races"], p["circuits"], p["drivers"],
                                              p["constructors"], _now(now), file_date))

    def presentation_counts(self) -> DataFrame:
        out = [(t, self.rows(t)) for t in PRESENTATION]
        return self.spark.createDataFrame(out, "table_name string, rows bigint")

    def seed_presentation(self, raw: RawHistory, upto: str) -> None:
        """Store the presentation layer as refreshing every drop up to ``upto`` in order leaves it."""
        raw = self.admitted(raw)
        named = shown_dimensions(raw, upto, self.source)
        races, calculated = refreshed_races(raw, upto, self.source, named=named)
        W.write_snapshot(races, self.table("race_results"), "race_block")
        W.write_snapshot(calculated, self.table("calculated_race_results"), "race_year")
        for name, rows in refreshed_standings(raw, upto, self.source, named=named).items():
            W.write_snapshot(rows, self.table(name), "race_year")

    # -- whole runs --------------------------------------------------------------
    def loaded_drops(self) -> set[str]:
        name = f"{self.processed}.loaded_drops"
        if not self.spark.catalog.tableExists(name):
            return set()
        return {r[0] for r in self.spark.table(name).select("file_date").collect()}

    def backfill(self, raw: RawHistory, stop_after: int | None = None) -> DataFrame:
        """Load every drop not yet recorded, oldest first, recording each once all eight are stored."""
        done = self.loaded_drops()
        loaded = []
        for d in raw.drops():
            if d in done:
                continue
            if stop_after is not None and len(loaded) >= stop_after:
                break
            counts = self.load_drop(raw, d, drop_midnight(F.lit(d)))
            rows_in = counts.agg(F.sum("rows_in")).first()[0] or 0
            self.spark.createDataFrame([(d, rows_in)], "file_date string, rows_in bigint").write.mode(
                "append").format("parquet").saveAsTable(f"{self.processed}.loaded_drops")
            loaded.append((d, rows_in))
        return self.spark.createDataFrame(loaded, "file_date string, rows_in bigint")

    def full_reload(self, raw: RawHistory, now) -> DataFrame:
        """Empty both layers and rebuild them from every drop; rows per stored table."""
        self.rebuild()
        drops = raw.drops()
        self.seed(raw, drops[-1])
        dates = reduce(DataFrame.unionAll, [raw.all(d).select("file_date") for d in DATASETS])
        dates.where("file_date IS NOT NULL").groupBy("file_date").agg(F.count("*").alias("rows_in")).write.mode(
            "append").format("parquet").saveAsTable(f"{self.processed}.loaded_drops")
        self._replace_races_all(now)
        self.refresh_standings(None, now)
        p = self._processed()
        calc = pres.calculated_rebuild(p["results"], p["drivers"], p["constructors"], p["races"], _now(now))
        W.write_snapshot(calc.select(*[c for c in pres.CALCULATED_COLUMNS if c != "race_year"], "race_year"),
                         self.table("calculated_race_results"), "race_year")
        out = [(t, self.rows(t)) for t in (*DATASETS, *PRESENTATION)]
        return self.spark.createDataFrame(out, "table_name string, rows bigint")

    def _replace_races_all(self, now) -> None:
        p = self._processed()
        rows = pres.race_results(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"],
                                 _now(now))
        W.write_snapshot(rows.withColumn("race_block", race_block()), self.table("race_results"), "race_block")


def _in_parallel(work, items, threads: int = 4) -> dict:
    """Run ``work`` for each item from a small thread pool; Spark schedules the jobs concurrently."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {item: pool.submit(work, item) for item in items}
        return {item: f.result() for item, f in futures.items()}


def _sent_until(rows: DataFrame, upto: str | None) -> DataFrame:
    """Rows of the drops up to ``upto``, or of every drop if it is None."""
    return rows.where(F.col("file_date").isNotNull() if upto is None else F.col("file_date") <= F.lit(upto))


# The columns of the dimensions that presentation tables are made of.
SHOWN = {
    "drivers": ("driver_id", "name", "number", "nationality"), "constructors": ("constructor_id", "name"),
    "races": ("race_id", "race_year", "name", "race_timestamp", "circuit_id"), "circuits": ("circuit_id", "location"),
}


def shown_dimensions(raw: RawHistory, upto: str | None, source: str, drops: DataFrame | None = None) -> dict[str, DataFrame]:
    """What presentation tables show of each dimension, as stored after each of some drops (default: all with results).

    Race results, rescored finishes and standings all look names up here, so the rows are worked out once and stored in
    the checkpoint folder.
    """
    checkpoint_root(raw.spark)
    if drops is None:
        drops = _sent_until(raw.all("results"), upto).select("file_date").distinct().checkpoint(eager=True)
    return _in_parallel(lambda d: dimension_at_drops(_sent_until(raw.all(d), upto), d, drops, source).select(
        "file_date", *SHOWN[d]).checkpoint(eager=True), SHOWN)


def refreshed_races(raw: RawHistory, upto: str | None, source: str, races: DataFrame | None = None,
                    named: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Race results and rescored finishes as refreshing every drop up to ``upto`` leaves them, for all or some races.

    ``races`` holds the wanted ids as ``race_id``, ``named`` the :func:`shown_dimensions` if they are at hand. Columns are
    as stored, layout column last.
    """
    dims = named or shown_dimensions(raw, upto, source)
    results = _sent_until(raw.all("results"), upto)
    results = results.repartition("raceId")  # serves the choice of rows per key and of each race's last drop
    if races is not None:
        results = results.join(races.select(F.col("race_id").alias("raceId")), "raceId", "left_semi")
    batches = drop_batches(results, "results", source)
    # Each race holds the rows of the last drop that sent it, named as stored at that drop.
    latest = batches.withColumn("__last", F.max("file_date").over(Window.partitionBy("race_id"))).where(
        F.col("file_date") == F.col("__last")).drop("__last")
    calculated = pres.calculated_from_batches(pres.top_ten_finishes(
        batches, dims["drivers"], dims["constructors"], dims["races"], on=("file_date",)))
    return (_race_results_by_drop(latest, dims).withColumn("race_block", race_block()),
            calculated.select(*[c for c in pres.CALCULATED_COLUMNS if c != "race_year"], "race_year"))


def seasons_touched(raw: RawHistory, upto: str | None, source: str, named: dict[str, DataFrame] | None = None) -> DataFrame:
    """``(file_date, race_id, race_year)`` of the races each drop sent, in the season stored at that drop."""
    sent = _sent_until(raw.all("results"), upto).select("file_date", F.col("raceId").alias("race_id")).distinct()
    races = named["races"] if named else dimension_at_drops(_sent_until(raw.all("races"), upto), "races", sent, source)
    return sent.join(races.select("file_date", "race_id", "race_year"), ["file_date", "race_id"])


def refreshed_standings(raw: RawHistory, upto: str | None, source: str, seasons: DataFrame | None = None,
                        named: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Both standings as the last refresh that touched each season left them, for all or some seasons.

    A refresh recomputes the seasons its drop touches from the tables as they stood then, so a season keeps the
    names of its last touching drop. The list of (season, last drop) is small: at most one row per season. Results
    are read once for all seasons, each race's as its season's drop left them. ``named`` holds the
    :func:`shown_dimensions` if they are at hand.
    """
    touched = seasons_touched(raw, upto, source, named)
    if seasons is not None:
        touched = touched.join(seasons, "race_year", "left_semi")
    last = touched.groupBy("race_year").agg(F.max("file_date").alias("file_date"))
    last = raw.spark.createDataFrame(last.collect(), last.schema)
    if last.isEmpty():
        return {}
    dims = {d: rows.join(F.broadcast(last), ["race_year", "file_date"] if d == "races" else "file_date", "left_semi")
            for d, rows in (named or shown_dimensions(raw, upto, source, last)).items()}
    rows = _race_results_by_drop(_results_at_drops(raw.all("results"), dims["races"], source), dims).select(
        "race_year", "driver_name", "driver_nationality", "team", "points", "position").checkpoint(eager=True)
    tables = {"driver_standings": pres.driver_standings(rows), "constructor_standings": pres.constructor_standings(rows)}
    return {name: df.select(*[c for c in df.columns if c != "race_year"], "race_year") for name, df in tables.items()}


def _results_at_drops(results: DataFrame, races: DataFrame, source: str) -> DataFrame:
    """Processed results of some races, each as stored after the drop that ``races`` names as ``file_date``."""
    spec = SPECS["results"]
    wanted = races.select(F.col("race_id").alias("raceId"), F.col("file_date").alias("as_of"))
    sent = results.join(wanted, "raceId").where(F.col("file_date") <= F.col("as_of")).select(*results.columns, "as_of")
    rows = latest_per_key(sent, ["as_of", *spec.raw_key], spec.survivor(), tiebreak=not spec.copies_identical)
    return to_processed(spec, rows, source, drop_midnight("as_of"), added=["as_of"]).drop("file_date").withColumnRenamed(
        "as_of", "file_date")


def _race_results_by_drop(batches: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Race results of each drop's batch, joined with the dimensions stored at that drop."""
    races = dims["races"].select("file_date", "race_id", "race_year", F.col("name").alias("race_name"),
                                 F.col("race_timestamp").alias("race_date"), "circuit_id")
    circuits = dims["circuits"].select("file_date", "circuit_id", F.col("location").alias("circuit_location"))
    drivers = dims["drivers"].select("file_date", "driver_id", F.col("name").alias("driver_name"),
                                     F.col("number").alias("driver_number"),
                                     F.col("nationality").alias("driver_nationality"))
    teams = dims["constructors"].select("file_date", "constructor_id", F.col("name").alias("team"))
    rows = (batches.select("file_date", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                           F.col("time").alias("race_time"), "points", "position")
            .join(races, ["file_date", "race_id"]).join(circuits, ["file_date", "circuit_id"])
            .join(drivers, ["file_date", "driver_id"]).join(teams, ["file_date", "constructor_id"]))
    return rows.select(*[c for c in pres.RACE_RESULT_COLUMNS if c != "created_date"],
                       drop_midnight("file_date").alias("created_date"))


def previous_drop(drops: list[str], file_date: str) -> str | None:
    earlier = [d for d in drops if d < file_date]
    return earlier[-1] if earlier else None
