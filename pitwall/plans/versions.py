"""Versioned driver table: history, point-in-time reads, expiry and restore.

Each drop's drivers snapshot (repeats removed, ``file_date`` dropped) is the
next version of one table keyed by ``driverId``: version 0 is the first drop,
version v the v-th later one, loaded at the drop date 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import drop_midnight
from pitwall.operators import history as H
from pitwall.operators.dedupe import first_per_key
from pitwall.sources.raw import read_raw_table
from pitwall.session import fresh_folder, set_up

KEYS = ["driverId"]


def drop_versions(raw: DataFrame) -> DataFrame:
    """version, file_date, loaded_at for each drop holding rows, oldest first.

    The list of drops is short (a few per season), so numbering it in one
    ordered window is cheap.
    """
    from pyspark.sql import Window

    drops = raw.select("file_date").distinct()
    return drops.select(
        (F.row_number().over(Window.orderBy("file_date")) - 1).cast("int").alias("version"),
        "file_date", drop_midnight("file_date").alias("loaded_at"),
    )


def versioned_states(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per version and key with the data columns, the loads record)."""
    versions = drop_versions(raw)
    rows = first_per_key(raw, ["file_date", *KEYS])
    states = rows.join(F.broadcast(versions.select("file_date", "version")), "file_date").drop("file_date")
    loads = versions.select("version", "loaded_at",
                            F.when(F.col("version") == 0, "CREATE").otherwise("WRITE").alias("operation"))
    return states, loads


def _drivers(spark: SparkSession, root: str) -> DataFrame:
    set_up(spark)
    return read_raw_table(spark, root, "drivers")


def _version_rows(raw: DataFrame, version: int) -> DataFrame:
    states, _ = versioned_states(raw)
    return states.where(F.col("version") == version).drop("version")


def history_start(spark: SparkSession, root: str) -> DataFrame:
    """Version 0 of the driver history, stored with its loads record."""
    raw = _drivers(spark, root)
    first = raw.agg(F.min("file_date")).first()[0]
    table = H.HistoryTable(spark, fresh_folder(spark, "history"), KEYS)
    base = first_per_key(raw.where(F.col("file_date") == first), KEYS).drop("file_date")
    table.start(base, F.to_timestamp(F.lit(first)))
    return table.rows()


def record_all_versions(spark: SparkSession, raw: DataFrame) -> H.HistoryTable:
    """Record every drop as a version of a stored history table, oldest first."""
    drops = [r[0] for r in raw.select("file_date").distinct().orderBy("file_date").collect()]
    table = H.HistoryTable(spark, fresh_folder(spark, "history"), KEYS)
    for i, d in enumerate(drops):
        state = first_per_key(raw.where(F.col("file_date") == d), KEYS).drop("file_date")
        when = F.to_timestamp(F.lit(d))
        if i == 0:
            table.start(state, when)
        else:
            table.record(state, when)
    return table


def history_record(spark: SparkSession, root: str) -> DataFrame:
    """The driver history after recording every drop as a version."""
    return record_all_versions(spark, _drivers(spark, root)).rows()


def history_of(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history, loads) for all drops in one pass, equal to recording them one by one."""
    states, loads = versioned_states(raw)
    return H.history_from_versions(states, KEYS), loads


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows opened and closed per version, with load time and operation."""
    history, loads = history_of(_drivers(spark, root))
    return H.history_summary(history, loads)


def as_of_version(spark: SparkSession, root: str, version: int = 2) -> DataFrame:
    """The driver table as it was at ``version``."""
    history, loads = history_of(_drivers(spark, root))
    last = loads.agg(F.max("version")).first()[0]
    if version > last or version < 0:
        raise ValueError(f"version {version} does not exist (last is {last})")
    return H.rows_as_of(history, version)


def as_of_timestamp(spark: SparkSession, root: str, ts: str = "2021-05-01 12:00:00") -> DataFrame:
    """The driver table at the last version loaded at or before ``ts``."""
    history, loads = history_of(_drivers(spark, root))
    picked = H.version_at(loads, ts)
    live = ((F.col(H.VALID_FROM) <= F.col("__at"))
            & (F.col(H.VALID_TO).isNull() | (F.col(H.VALID_TO) > F.col("__at"))))
    # ``picked`` has at most one row, so the join is a broadcast filter.
    return (history.join(F.broadcast(picked.select(F.col("version").alias("__at"))), live, "left_semi")
            .drop(H.VALID_FROM, H.VALID_TO))


def history_expire(spark: SparkSession, root: str, now: str | None = None, hours: int = 168,
                   force: bool = False) -> DataFrame:
    """Record every drop as a version, expire rows superseded before the window, return what remains.

    Versions that lost rows are marked unreadable in the stored loads record.
    """
    table = record_all_versions(spark, _drivers(spark, root))
    if now is None:
        now = table.loads().agg(F.max("loaded_at")).first()[0]
    return table.expire(now, hours, force)


def restore_rows(spark: SparkSession, root: str, nationality: str = "British") -> DataFrame:
    """Delete one nationality after the last version, then restore the deleted keys from it."""
    raw = _drivers(spark, root)
    table = record_all_versions(spark, raw)
    last = table.current_version()
    now = table.as_of_version(last)
    after_delete = now.where(~F.coalesce(F.col("nationality") == nationality, F.lit(False)))
    last_load = table.loads().agg(F.max("loaded_at")).first()[0]
    table.record(after_delete, last_load, "DELETE")
    table.restore(last, last_load)
    return table.as_of_version(table.current_version())


# DuckDB oracles over the raw tables, for tests: a version read equals that drop's rows, repeats removed.
AS_OF_VERSION_SQL = """SELECT DISTINCT * EXCLUDE (file_date) FROM drivers
WHERE file_date = (SELECT file_date FROM (SELECT DISTINCT file_date FROM drivers) ORDER BY file_date LIMIT 1 OFFSET 2)"""

AS_OF_TIMESTAMP_SQL = """SELECT DISTINCT * EXCLUDE (file_date) FROM drivers
WHERE file_date = (SELECT max(file_date) FROM drivers WHERE file_date <= '2021-05-01')"""

HISTORY_START_SQL = """SELECT DISTINCT * EXCLUDE (file_date), 0 AS valid_from, CAST(NULL AS INTEGER) AS valid_to
FROM drivers WHERE file_date = (SELECT min(file_date) FROM drivers)"""

RESTORE_ROWS_SQL = """SELECT DISTINCT * EXCLUDE (file_date) FROM drivers
WHERE file_date = (SELECT max(file_date) FROM drivers)"""

# The history as recording every drop in order leaves it: runs of unchanged values per key.
HISTORY_CTES = """v AS (SELECT CAST(row_number() OVER (ORDER BY file_date) - 1 AS INTEGER) AS version, file_date,
        CAST(file_date AS TIMESTAMP) AS loaded_at FROM (SELECT DISTINCT file_date FROM drivers)),
s AS (SELECT DISTINCT d.* EXCLUDE (file_date), v.version FROM drivers d JOIN v USING (file_date)),
m AS (SELECT *, CASE WHEN lag(version) OVER w IS NULL OR lag(version) OVER w <> version - 1
        OR (driverRef, number, code, name, dob, nationality, url) IS DISTINCT FROM
           lag((driverRef, number, code, name, dob, nationality, url)) OVER w THEN 1 ELSE 0 END AS brk
      FROM s WINDOW w AS (PARTITION BY driverId ORDER BY version)),
i AS (SELECT *, sum(brk) OVER (PARTITION BY driverId ORDER BY version) AS isl FROM m),
history AS (
  SELECT driverId, driverRef, number, code, name, dob, nationality, url, CAST(min(version) AS INTEGER) AS valid_from,
    CASE WHEN max(version) >= (SELECT max(version) FROM v) THEN NULL ELSE CAST(max(version) + 1 AS INTEGER) END
      AS valid_to
  FROM i GROUP BY driverId, isl, driverRef, number, code, name, dob, nationality, url)"""

HISTORY_RECORD_SQL = f"WITH {HISTORY_CTES} SELECT * FROM history"

HISTORY_SUMMARY_SQL = f"""WITH {HISTORY_CTES}
SELECT v.version, v.loaded_at, CASE WHEN v.version = 0 THEN 'CREATE' ELSE 'WRITE' END AS operation,
  (SELECT count(*) FROM history h WHERE h.valid_from = v.version) AS rows_opened,
  (SELECT count(*) FROM history h WHERE h.valid_to = v.version) AS rows_closed
FROM v"""

HISTORY_EXPIRE_SQL = f"""WITH {HISTORY_CTES}
SELECT h.* FROM history h LEFT JOIN v ON v.version = h.valid_to
WHERE h.valid_to IS NULL
   OR v.loaded_at >= (SELECT max(loaded_at) FROM v) - INTERVAL 168 HOURS"""
