"""Load jobs over a folder of raw history tables, each in a fresh lakehouse folder.

Every job here stores tables: it creates its own databases under a new folder
inside the shared checkpoint folder (``spark.checkpoint.dir``), so runs never
collide and nothing is written to a machine-local path on a cluster. Jobs that
need the layers "as after the earlier drops" store that state in one pass
(equal to replaying the drops; see :meth:`Lakehouse.seed`) and then run the
real incremental step for the latest drop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import drop_midnight
from pitwall.operators import partitions as W
from pitwall.operators.profile import partition_profile
from pitwall.plans import withdrawals
from pitwall.plans.loads import Lakehouse, RawHistory, previous_drop
from pitwall.plans.processed import PROCESSED_LAYER_SQL as _LAYER
from pitwall.session import fresh_name, set_up
from pitwall.sources.schemas import DATASETS


def _start(spark: SparkSession, root: str) -> tuple[Lakehouse, RawHistory, list[str]]:
    set_up(spark)
    raw = RawHistory(spark, root)
    return Lakehouse(spark), raw, raw.drops()


def ingest_dataset(earlier: RawHistory, landed: RawHistory, dataset: str, file_date: str) -> DataFrame:
    """Load one dataset of the drop ``file_date`` from where it landed, after the earlier drops; the stored table."""
    set_up(earlier.spark)
    lake = Lakehouse(earlier.spark)
    prev = previous_drop(earlier.drops(), file_date)
    if prev is not None:
        lake.seed(earlier, prev, [dataset])
    lake.load_dataset(landed, dataset, file_date, drop_midnight(F.lit(file_date)))
    return lake.read(dataset)


def load_drop(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Load all eight datasets of a drop (default: the last) after the earlier ones; counts per dataset."""
    lake, raw, drops = _start(spark, root)
    file_date = file_date or drops[-1]
    prev = previous_drop(drops, file_date)
    if prev is not None:
        lake.seed(raw, prev)
    return lake.load_drop(raw, file_date, drop_midnight(F.lit(file_date)))


def refresh_drop(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Load a drop and refresh the presentation tables; rows stored per presentation table."""
    lake, raw, drops = _start(spark, root)
    file_date = file_date or drops[-1]
    prev = previous_drop(drops, file_date)
    if prev is not None:
        lake.seed(raw, prev)
        lake.seed_presentation(raw, prev)
    return lake.refresh_drop(raw, file_date)


def _refreshed(spark: SparkSession, root: str, datasets: Sequence[str] = DATASETS) -> tuple[Lakehouse, RawHistory]:
    """A lakehouse in which every drop was refreshed in date order; its processed layer holds the given datasets."""
    set_up(spark)
    lake, raw = Lakehouse(spark), RawHistory(spark, root)
    last = raw.drops(datasets)[-1]
    lake.seed(raw, last, datasets)
    lake.seed_presentation(raw, last)
    return lake, raw


def refresh_drop_tables(spark: SparkSession, root: str) -> DataFrame:
    """The stored presentation rows after refreshing every drop, to check them season by season."""
    lake, raw, drops = _start(spark, root)
    if len(drops) > 1:
        lake.seed(raw, drops[-2])
        lake.seed_presentation(raw, drops[-2])
    lake.refresh_drop(raw, drops[-1])
    return withdrawals.presentation_rows(lake)


def withdraw_drop(spark: SparkSession, root: str, file_date: str = "2021-07-04") -> DataFrame:
    """Take back a drop that turned out faulty after later ones were loaded; the presentation rows without it."""
    lake, raw = _refreshed(spark, root)
    withdrawals.withdraw(lake, raw, file_date)
    return withdrawals.presentation_rows(lake)


def presentation_drift(spark: SparkSession, root: str) -> DataFrame:
    """Seasons whose presentation rows a full reload would change, to decide when one is due."""
    lake, _ = _refreshed(spark, root, withdrawals.PRESENTED)
    return withdrawals.presentation_drift(lake)


def backfill_drops(spark: SparkSession, root: str) -> DataFrame:
    """Load every pending drop in date order into a new lakehouse; one row per drop loaded."""
    lake, raw, _ = _start(spark, root)
    return lake.backfill(raw)


def full_reload(spark: SparkSession, root: str) -> DataFrame:
    """Empty and rebuild both layers from every drop; rows per stored table."""
    lake, raw, drops = _start(spark, root)
    return lake.full_reload(raw, drop_midnight(F.lit(drops[-1])))


def _raw_batches(spark: SparkSession, root: str, dataset: str):
    raw = RawHistory(spark, root)
    return raw, sorted(r[0] for r in raw.all(dataset).select("file_date").distinct().collect())


def upsert_table(spark: SparkSession, root: str) -> DataFrame:
    """Upsert each drop's qualifying rows into a table laid out by raceId; the table after the last drop."""
    set_up(spark)
    raw, drops = _raw_batches(spark, root, "qualifying")
    table = f"{_scratch_db(spark)}.qualifying_upserts"
    for d in drops:
        batch = raw.batch("qualifying", d).distinct()
        W.upsert(spark, batch, table, ["qualifyId", "raceId"], "raceId")
    return spark.table(table).select(*raw.all("qualifying").columns)


def overwrite_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Replace, drop by drop, the raceId partitions each results batch holds; the final table."""
    set_up(spark)
    raw, drops = _raw_batches(spark, root, "results")
    table = f"{_scratch_db(spark)}.results_by_race"
    for d in drops:
        W.overwrite_partitions(spark, raw.batch("results", d), table, "raceId")
    return spark.table(table).select(*raw.all("results").columns)


def drop_partitions_append(spark: SparkSession, root: str) -> DataFrame:
    """Drop each lap-times batch's raceId partitions, then append the batch; the final table."""
    set_up(spark)
    raw, drops = _raw_batches(spark, root, "lap_times")
    table = f"{_scratch_db(spark)}.lap_times_by_race"
    for d in drops:
        W.drop_partitions_append(spark, raw.batch("lap_times", d), table, "raceId")
    return spark.table(table).select(*raw.all("lap_times").columns)


def profile_partitions(spark: SparkSession, root: str, file_date: str = "2021-08-29") -> DataFrame:
    """Rows, files and bytes per season partition of the stored races table."""
    set_up(spark)
    lake, raw = Lakehouse(spark), RawHistory(spark, root)
    lake.load_dataset(raw, "races", file_date, drop_midnight(F.lit(file_date)))
    return partition_profile(spark.table(lake.table("races")), "race_year")


def _scratch_db(spark: SparkSession) -> str:
    from pitwall.session import fresh_folder

    name = fresh_name("scratch")
    W.create_database(spark, name, fresh_folder(spark, name))
    return name


# DuckDB oracles over the raw tables, for tests: per key or race, the rows of the latest drop holding it.
UPSERT_TABLE_SQL = """SELECT DISTINCT q.* FROM qualifying q WHERE q.file_date = (
  SELECT max(q2.file_date) FROM qualifying q2 WHERE q2.qualifyId = q.qualifyId AND q2.raceId = q.raceId)"""

OVERWRITE_PARTITIONS_SQL = """SELECT r.* FROM results r WHERE r.file_date = (
  SELECT max(r2.file_date) FROM results r2 WHERE r2.raceId = r.raceId)"""

DROP_PARTITIONS_APPEND_SQL = """SELECT l.* FROM lap_times l WHERE l.file_date = (
  SELECT max(l2.file_date) FROM lap_times l2 WHERE l2.raceId = l.raceId)"""

LOAD_DROP_SQL = f"""WITH {_LAYER},
ps AS (SELECT DISTINCT raceId, driverId, stop FROM pit_stops),
q AS (SELECT DISTINCT qualifyId, raceId FROM qualifying)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, (SELECT count(*) FROM {name} WHERE file_date = '2021-08-29') AS rows_in, "
    f"(SELECT count(*) FROM {stored}) AS rows_stored"
    for name, stored in (("circuits", "cir"), ("races", "rac"), ("constructors", "con"), ("drivers", "drv"),
                         ("results", "res"), ("pit_stops", "ps"), ("lap_times", "laps"), ("qualifying", "q")))

BACKFILL_DROPS_SQL = "SELECT file_date, CAST(sum(n) AS BIGINT) AS rows_in FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT file_date, count(*) AS n FROM {t} GROUP BY file_date"
    for t in ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
) + "\n) GROUP BY file_date"

FULL_RELOAD_SQL = f"""WITH {_LAYER},
ps AS (SELECT DISTINCT raceId, driverId, stop FROM pit_stops),
q AS (SELECT DISTINCT qualifyId, raceId FROM qualifying),
top10 AS (SELECT DISTINCT res.driverId, res.raceId FROM res
  JOIN drv ON res.driverId = drv.driverId JOIN con ON res.constructorId = con.constructorId
  JOIN rac ON res.raceId = rac.raceId WHERE res.position <= 10)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {source}) AS rows"
    for name, source in (
        ("circuits", "cir"), ("races", "rac"), ("constructors", "con"), ("drivers", "drv"), ("results", "res"),
        ("pit_stops", "ps"), ("lap_times", "laps"), ("qualifying", "q"), ("race_results", "race_results"),
        ("driver_standings", "(SELECT DISTINCT race_year, driver_name, driver_nationality, team FROM race_results)"),
        ("constructor_standings", "(SELECT DISTINCT race_year, team FROM race_results)"),
        ("calculated_race_results", "top10")))
