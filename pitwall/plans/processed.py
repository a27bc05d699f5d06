"""The processed layer as it stands after loading drops in date order, in one pass.

Loading drop after drop replaces each dimension with its latest snapshot and
upserts facts by key, so after drop D:

* a dimension holds the rows of the latest drop (at or before D) that has any;
* a fact holds, per key, the row of the latest drop holding that key.

Both follow from the raw history directly: a tiny aggregate picks the
snapshot drop, and a per-key ``row_number`` (planned as a partial group limit
before the shuffle) picks each key's latest row. Reports over the whole
history read this instead of replaying the drops; the stored, incremental
load in :mod:`pitwall.plans.loads` produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import drop_midnight
from pitwall.operators.dedupe import first_per_key, latest_per_key
from pitwall.plans.datasets import DEFAULT_SOURCE, SPECS, race_block, to_processed
from pitwall.sources.raw import read_raw_table
from pitwall.sources.schemas import DATASETS


def snapshot_rows(raw: DataFrame, dataset: str, upto: str | None = None) -> DataFrame:
    """Raw rows of the dimension snapshot in force after drop ``upto`` (default: the last)."""
    spec = SPECS[dataset]
    if upto is not None:
        raw = raw.where(F.col("file_date") <= F.lit(upto))
    # One row: the latest drop holding this dataset.
    last = raw.agg(F.max("file_date").alias("file_date"))
    rows = raw.join(F.broadcast(last), "file_date")
    return first_per_key(rows, spec.raw_key, tiebreak=not spec.copies_identical)


def current_rows(raw: DataFrame, dataset: str, upto: str | None = None) -> DataFrame:
    """Raw rows current after drop ``upto``: the snapshot for dimensions, latest per key for facts."""
    spec = SPECS[dataset]
    if spec.mode == "replace":
        return snapshot_rows(raw, dataset, upto)
    if upto is not None:
        raw = raw.where(F.col("file_date") <= F.lit(upto))
    return latest_per_key(raw, spec.raw_key, spec.survivor(), tiebreak=not spec.copies_identical)


def stored_state(raw: DataFrame, dataset: str, source: str = DEFAULT_SOURCE, upto: str | None = None,
                 ingestion_date: Column | None = None, tiebreak: bool = False) -> DataFrame:
    """The processed rows after drop ``upto`` with their layout column, ready to be stored.

    Facts are dealt out once, by ranges of races: each task then holds whole
    races in the order of their blocks, which serves both the choice of a row
    per key and the write. Rows get their drop's date as load time unless
    ``ingestion_date`` is given. ``tiebreak`` picks a fixed row even where a
    key's rows should be copies but differ.
    """
    spec = SPECS[dataset]
    if spec.partition_by != "race_block":
        return processed_state(raw, dataset, source, upto)
    if upto is not None:
        raw = raw.where(F.col("file_date") <= F.lit(upto))
    by_race = raw.withColumn("race_block", race_block("raceId")).repartitionByRange("raceId")
    rows = latest_per_key(by_race, ["race_block", *spec.raw_key], spec.survivor(),
                          tiebreak=tiebreak or not spec.copies_identical)
    loaded = drop_midnight("file_date") if ingestion_date is None else ingestion_date
    return to_processed(spec, rows, source, loaded, added=["race_block"])


def processed_state(raw: DataFrame, dataset: str, source: str = DEFAULT_SOURCE,
                    upto: str | None = None) -> DataFrame:
    """The processed table of ``dataset`` after loading every drop up to ``upto``.

    ``ingestion_date`` is each row's drop date at 00:00 UTC, the run time of
    that drop's scheduled load.
    """
    rows = current_rows(raw, dataset, upto)
    return to_processed(SPECS[dataset], rows, source, drop_midnight("file_date"))


def drop_batches(raw: DataFrame, dataset: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Every drop's batch as its load sees it: one row per key within each drop."""
    spec = SPECS[dataset]
    rows = first_per_key(raw, ["file_date", *spec.raw_key], spec.survivor(), tiebreak=not spec.copies_identical)
    return to_processed(spec, rows, source, drop_midnight("file_date"))


class ProcessedLayer:
    """Lazily derived processed tables over a folder of raw history tables."""

    def __init__(self, spark: SparkSession, raw_root: str, source: str = DEFAULT_SOURCE,
                 upto: str | None = None):
        self.spark, self.raw_root, self.source, self.upto = spark, raw_root, source, upto
        self._cache: dict[str, DataFrame] = {}

    def raw(self, dataset: str) -> DataFrame:
        return read_raw_table(self.spark, self.raw_root, dataset)

    def __getitem__(self, dataset: str) -> DataFrame:
        if dataset not in DATASETS:
            raise KeyError(dataset)
        if dataset not in self._cache:
            self._cache[dataset] = processed_state(self.raw(dataset), dataset, self.source, self.upto)
        return self._cache[dataset]

    def race_by_race(self, dataset: str) -> DataFrame:
        """A fact table dealt out by races, so that work on whole races, cars or laps needs no further shuffle."""
        return processed_state(self.raw(dataset).repartition("raceId"), dataset, self.source, self.upto)


def snapshot_drop_map(fact_drops: DataFrame, raw_dim: DataFrame) -> DataFrame:
    """For each fact drop, the dimension snapshot stored right after loading it.

    A drop without the dimension keeps the latest earlier snapshot, and on a
    shared date the dimension loads first. Inputs are lists of drop dates (a
    few per season), so the ordered window over them is tiny.
    """
    from pyspark.sql import Window

    dim_drops = raw_dim.select("file_date").distinct().select("file_date", F.col("file_date").alias("snapshot"))
    facts = fact_drops.select("file_date").distinct().select("file_date", F.lit(None).cast("string").alias("snapshot"))
    timeline = Window.orderBy(F.col("file_date"), F.col("snapshot").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0)
    carried = dim_drops.unionByName(facts).withColumn("carried", F.last("snapshot", ignorenulls=True).over(timeline))
    return carried.where(F.col("snapshot").isNull() & F.col("carried").isNotNull()).select(
        "file_date", F.col("carried").alias("snapshot"))


def dimension_at_drops(raw_dim: DataFrame, dataset: str, fact_drops: DataFrame,
                       source: str = DEFAULT_SOURCE) -> DataFrame:
    """Processed dimension rows as stored after each fact drop, keyed by that drop's ``file_date``."""
    spec = SPECS[dataset]
    per_snapshot = to_processed(spec, first_per_key(raw_dim, ["file_date", *spec.raw_key],
                                                    tiebreak=not spec.copies_identical), source,
                                drop_midnight("file_date"))
    mapping = snapshot_drop_map(fact_drops, raw_dim)
    return (per_snapshot.withColumnRenamed("file_date", "snapshot")
            .join(F.broadcast(mapping), "snapshot").drop("snapshot"))


# DuckDB SQL over the raw tables (one view per dataset) for the processed
# layer after every drop: the oracle the reports are tested against.
PROCESSED_LAYER_SQL = r"""
res AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC,
      positionOrder ASC NULLS FIRST, statusId ASC NULLS FIRST, milliseconds DESC NULLS LAST,
      driverId NULLS FIRST, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
      position NULLS FIRST, positionText NULLS FIRST, points NULLS FIRST, laps NULLS FIRST,
      time NULLS FIRST, fastestLap NULLS FIRST, rank NULLS FIRST, fastestLapTime NULLS FIRST,
      fastestLapSpeed NULLS FIRST) AS rn
    FROM results) WHERE rn = 1),
laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC,
      position NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST) AS rn
    FROM lap_times) WHERE rn = 1),
rac AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY year NULLS FIRST, round NULLS FIRST,
      circuitId NULLS FIRST, name NULLS FIRST, date NULLS FIRST, time NULLS FIRST, url NULLS FIRST) AS rn
    FROM races WHERE file_date = (SELECT max(file_date) FROM races)) WHERE rn = 1),
cir AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY circuitRef NULLS FIRST, name NULLS FIRST,
      location NULLS FIRST, country NULLS FIRST, lat NULLS FIRST, lng NULLS FIRST, alt NULLS FIRST,
      url NULLS FIRST) AS rn
    FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)) WHERE rn = 1),
drv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY driverRef NULLS FIRST, number NULLS FIRST,
      code NULLS FIRST, name NULLS FIRST, dob NULLS FIRST, nationality NULLS FIRST, url NULLS FIRST) AS rn
    FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)) WHERE rn = 1),
con AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY constructorId ORDER BY constructorRef NULLS FIRST,
      name NULLS FIRST, nationality NULLS FIRST, url NULLS FIRST) AS rn
    FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)) WHERE rn = 1),
race_results AS (
  SELECT res.raceId AS race_id, rac.year AS race_year, rac.name AS race_name,
    try_strptime(strftime(rac.date, '%Y-%m-%d') || ' ' || NULLIF(rac.time, '\N'), '%Y-%m-%d %H:%M:%S')
      AS race_date,
    NULLIF(cir.location, '\N') AS circuit_location,
    drv.name.forename || ' ' || drv.name.surname AS driver_name,
    NULLIF(drv.number, '\N') AS driver_number, drv.nationality AS driver_nationality,
    NULLIF(con.name, '\N') AS team, res.grid, res.fastestLap AS fastest_lap,
    NULLIF(res.time, '\N') AS race_time, res.points, res.position, res.file_date,
    CAST((SELECT max(file_date) FROM results) AS TIMESTAMP) AS created_date
  FROM res JOIN rac ON res.raceId = rac.raceId JOIN cir ON rac.circuitId = cir.circuitId
  JOIN drv ON res.driverId = drv.driverId JOIN con ON res.constructorId = con.constructorId)
"""
