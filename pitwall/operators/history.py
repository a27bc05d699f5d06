"""Row history for keyed tables: versions, point-in-time reads, retention, restore.

A history table holds the data columns plus ``valid_from`` and ``valid_to``
(version numbers; ``valid_to`` is exclusive and NULL while the row is
current). A loads table records each version's load time and operation.

Storage keeps the write cost of a version proportional to the table, not to
its whole past: closed rows never change again, so they are appended under
``closed/`` (partitioned by ``valid_to``, which also prunes point-in-time
reads); the rows open after each version are written once under
``open/version=<v>``. Versions are recorded by one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType, StringType

from pitwall.sources.raw import read_if_written

VALID_FROM, VALID_TO = "valid_from", "valid_to"
MIN_RETENTION_HOURS = 168

LOADS_SCHEMA = StructType([
    StructField("version", IntegerType()), StructField("loaded_at", TimestampType()),
    StructField("operation", StringType()),
])


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def history_start(df: DataFrame, version: int = 0) -> DataFrame:
    """Rows of a plain table as the open rows of version ``version``."""
    return df.withColumns({VALID_FROM: F.lit(version).cast("int"), VALID_TO: F.lit(None).cast("int")})


def history_step(open_rows: DataFrame, state: DataFrame, keys: Sequence[str], version: int):
    """Compare the open rows with a new state: (rows closed at ``version``, rows open after it).

    Values compare with NULL equal to NULL (struct fields included) and text exactly.
    """
    keys = list(keys)
    data = [c for c in state.columns if c not in keys]
    o = open_rows.select(*keys, F.struct(*data).alias("__old"), VALID_FROM)
    s = state.select(*keys, F.struct(*data).alias("__new"))
    j = o.join(s, keys, "full")
    same = F.col("__old").eqNullSafe(F.col("__new"))
    had, has = F.col("__old").isNotNull(), F.col("__new").isNotNull()
    closed = j.where(had & ~(has & same)).select(*keys, "__old.*", VALID_FROM,
                                                 F.lit(version).cast("int").alias(VALID_TO))
    kept = had & same
    open_after = j.where(has).select(
        *keys, F.when(kept, F.col("__old")).otherwise(F.col("__new")).alias("__now"),
        F.when(kept, F.col(VALID_FROM)).otherwise(F.lit(version)).cast("int").alias(VALID_FROM),
    ).select(*keys, "__now.*", VALID_FROM, F.lit(None).cast("int").alias(VALID_TO))
    return closed, open_after


def history_from_versions(states: DataFrame, keys: Sequence[str], version: str = "version",
                          last_version: int | None = None) -> DataFrame:
    """The history that recording every version in order would build, in one pass.

    ``states`` holds one row per key and version. Per key, consecutive
    versions with identical values form one row (gaps and islands): a row
    closes at the first later version where the values differ or the key is
    absent, and stays open if it reaches the last version. A key whose values
    return to an earlier state gets a new row. The windows are per key, so
    the work spreads across the cluster.
    """
    keys = list(keys)
    data = [c for c in states.columns if c not in keys and c != version]
    if last_version is None:
        last_version = states.agg(F.max(version)).first()[0]
    w = Window.partitionBy(*keys).orderBy(version)
    vals = F.struct(*data)
    marked = states.select(*keys, version, vals.alias("__v")).withColumn(
        "__new_island",
        F.when(F.lag(version).over(w).isNull(), 1)
        .when(F.lag(version).over(w) != F.col(version) - 1, 1)
        .when(~F.lag("__v").over(w).eqNullSafe(F.col("__v")), 1)
        .otherwise(0),
    ).withColumn("__island", F.sum("__new_island").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = marked.groupBy(*keys, "__island").agg(
        F.min(version).alias(VALID_FROM), F.max(version).alias("__last"),
        F.min_by("__v", version).alias("__v"),
    )
    return islands.select(
        *keys, "__v.*", F.col(VALID_FROM).cast("int").alias(VALID_FROM),
        F.when(F.col("__last") >= last_version, F.lit(None)).otherwise(F.col("__last") + 1)
        .cast("int").alias(VALID_TO),
    )


def rows_as_of(history: DataFrame, version: int) -> DataFrame:
    """History rows valid at ``version``, data columns only."""
    live = (F.col(VALID_FROM) <= version) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > version))
    return history.where(live).drop(VALID_FROM, VALID_TO)


def version_at(loads: DataFrame, ts) -> DataFrame:
    """One row holding the last version loaded at or before ``ts`` (no row before version 0)."""
    return loads.where(F.col("loaded_at") <= _ts(ts)).agg(F.max("version").alias("version")).where(
        F.col("version").isNotNull())


def history_summary(history: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per version: load time, operation, rows opened and rows closed there."""
    opened = history.groupBy(F.col(VALID_FROM).alias("version")).agg(F.count(F.lit(1)).alias("rows_opened"))
    closed = history.where(F.col(VALID_TO).isNotNull()).groupBy(F.col(VALID_TO).alias("version")).agg(
        F.count(F.lit(1)).alias("rows_closed"))
    return (loads.select("version", "loaded_at", "operation")
            .join(opened, "version", "left").join(closed, "version", "left")
            .select("version", "loaded_at", "operation",
                    F.coalesce("rows_opened", F.lit(0)).cast("long").alias("rows_opened"),
                    F.coalesce("rows_closed", F.lit(0)).cast("long").alias("rows_closed")))


def _cutoff(now, hours: int, force: bool) -> Column:
    if hours < MIN_RETENTION_HOURS and not force:
        raise ValueError(f"retention of {hours} hours is under {MIN_RETENTION_HOURS}; pass force=True")
    return _ts(now) - F.make_interval(hours=F.lit(hours))


def history_expire(history: DataFrame, loads: DataFrame, now, hours: int = MIN_RETENTION_HOURS,
                   force: bool = False) -> tuple[DataFrame, DataFrame]:
    """Drop rows superseded before the retention window: (remaining rows, versions no longer readable).

    Current rows always stay. A window under 168 hours is refused unless forced.
    """
    cutoff = _cutoff(now, hours, force)
    closed_at = loads.select(F.col("version").alias(VALID_TO), F.col("loaded_at").alias("__closed_at"))
    tagged = history.join(F.broadcast(closed_at), VALID_TO, "left")
    gone = F.col(VALID_TO).isNotNull() & (F.col("__closed_at") < cutoff)
    remaining = tagged.where(~F.coalesce(gone, F.lit(False))).select(*history.columns)
    # Versions that lost a row: every version inside a removed row's validity.
    lost = (tagged.where(gone).select(VALID_FROM, VALID_TO).distinct()
            .select(F.explode(F.sequence(F.col(VALID_FROM), F.col(VALID_TO) - 1)).alias("version")).distinct())
    return remaining, lost


def _unbroken_spans(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each validity of a key, where its unbroken span starts (``__from``) and whether it ends it (``__ends``)."""
    in_order = Window.partitionBy(*keys).orderBy(VALID_FROM)
    starts = ~F.lag(VALID_TO).over(in_order).eqNullSafe(F.col(VALID_FROM))
    marked = rows.withColumns({"__start": F.when(starts, F.col(VALID_FROM)),
                               "__ends": ~F.lead(VALID_FROM).over(in_order).eqNullSafe(F.col(VALID_TO)) | F.col(VALID_TO).isNull()})
    return marked.withColumn("__from", F.last("__start", ignorenulls=True).over(in_order)).drop("__start")


class HistoryTable:
    """A stored history table with its loads record, under one folder."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)

    # -- storage -----------------------------------------------------------
    def _append_loads(self, version: int, loaded_at, operation: str) -> None:
        row = self.spark.range(1).select(F.lit(version).cast("int").alias("version"),
                                         _ts(loaded_at).alias("loaded_at"), F.lit(operation).alias("operation"))
        row.write.mode("append").parquet(f"{self.path}/loads")

    def _write_version(self, closed: DataFrame | None, open_after: DataFrame, version: int) -> None:
        if closed is not None:
            # Replaces what a stopped attempt at the same version has left.
            closed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(VALID_TO).parquet(
                f"{self.path}/closed")
        open_after.drop(VALID_TO).write.mode("overwrite").parquet(f"{self.path}/open/version={version}")

    def loads(self) -> DataFrame:
        """version, loaded_at, operation, retained (False once expiry removed rows of it)."""
        loads = self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.path}/loads")
        expired = read_if_written(self.spark, f"{self.path}/expired")
        if expired is None:
            return loads.withColumn("retained", F.lit(True))
        return (loads.join(expired.distinct().withColumn("__gone", F.lit(True)), "version", "left")
                .withColumn("retained", F.col("__gone").isNull()).drop("__gone"))

    def current_version(self) -> int:
        return self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.path}/loads").agg(F.max("version")).first()[0]

    def _open(self, version: int) -> DataFrame:
        return (self.spark.read.parquet(f"{self.path}/open/version={version}")
                .withColumn(VALID_TO, F.lit(None).cast("int")))

    def _closed(self) -> DataFrame | None:
        """Closed rows, without those that expiry removed."""
        closed = read_if_written(self.spark, f"{self.path}/closed")
        if closed is None:
            return None
        closed = closed.withColumn(VALID_TO, F.col(VALID_TO).cast("int"))
        dropped = read_if_written(self.spark, f"{self.path}/dropped")
        if dropped is None:
            return closed
        # One row per load at most.
        dropped = F.broadcast(dropped.select(F.col("version").alias(VALID_TO)).distinct())
        return closed.join(dropped, VALID_TO, "left_anti").select(*closed.columns)

    # -- writes ------------------------------------------------------------
    def start(self, df: DataFrame, loaded_at, version: int = 0, operation: str = "CREATE") -> None:
        """Make a plain table version ``version`` and record its load."""
        self._write_version(None, history_start(df, version), version)
        self._append_loads(version, loaded_at, operation)

    def record(self, state: DataFrame, loaded_at, operation: str = "WRITE") -> int:
        """Record ``state`` as the next version: close changed and deleted rows, open new ones."""
        version = self.current_version() + 1
        state = self._without_erased(state)
        previous = self._open(version - 1).select(*self.keys, *[c for c in state.columns if c not in self.keys],
                                                  VALID_FROM)
        closed, open_after = history_step(previous, state, self.keys, version)
        self._write_version(closed, open_after, version)
        self._append_loads(version, loaded_at, operation)
        return version

    def restore(self, version: int, loaded_at) -> int:
        """Bring back keys present at ``version`` but absent now, keeping later edits to the rest."""
        now_rows = self.as_of_version(self.current_version())
        then = self.as_of_version(version)
        back = then.join(now_rows.select(*self.keys), self.keys, "left_anti")
        return self.record(now_rows.unionByName(back), loaded_at, "RESTORE")

    def expire(self, now, hours: int = MIN_RETENTION_HOURS, force: bool = False) -> DataFrame:
        """Remove rows superseded before the window from all later reads; return those that remain.

        Versions that lose rows are marked unreadable first, so a stopped run
        never leaves a version readable with rows missing.
        """
        loads = self.loads()
        _, lost = history_expire(self.rows(), loads, now, hours, force)
        lost.write.mode("append").parquet(f"{self.path}/expired")
        closings = loads.where(F.col("loaded_at") < _cutoff(now, hours, force)).select("version")
        closings.write.mode("append").parquet(f"{self.path}/dropped")
        return self.rows()

    def erase(self, people: DataFrame) -> None:
        """Blank all but the key of the given keys in every version, expired ones included, and in all to come.

        Rows of a key that differed only in what is erased become one. The files that held the data are
        replaced, after the rows to keep have been stored in the checkpoint folder.
        """
        people = people.select(*self.keys).distinct()
        people.write.mode("append").parquet(f"{self.path}/erased")
        stored, opened = read_if_written(self.spark, f"{self.path}/closed"), self.spark.read.parquet(f"{self.path}/open")
        each = [*self.keys, VALID_FROM, VALID_TO]
        rows = self._open(self.current_version()).select(*each)
        if stored is not None:
            rows = rows.unionByName(stored.select(*each))
        spans = _unbroken_spans(rows.join(people, self.keys, "left_semi"), self.keys).checkpoint(eager=True)
        versions = [r[0] for r in opened.join(people, self.keys, "left_semi").select("version").distinct().collect()]
        if versions:
            self._replace(self._blanked(opened.where(F.col("version").isin(versions)), spans), "open", "version")
        ends = [r[0] for r in spans.where(F.col(VALID_TO).isNotNull()).select(VALID_TO).distinct().collect()]
        if ends:
            left = self._replace(self._blanked(stored.where(F.col(VALID_TO).isin(ends)), spans, "__ends"),
                                 "closed", VALID_TO)
            for end in set(ends) - left:  # a partitioned write leaves folders alone for which it has no rows
                stored.drop(VALID_TO).limit(0).write.mode("overwrite").parquet(f"{self.path}/closed/{VALID_TO}={end}")

    def _blanked(self, rows: DataFrame, spans: DataFrame, kept: str | None = None) -> DataFrame:
        """Stored rows with the erased ones blank and dated from the start of their span."""
        marked = rows.join(spans.drop(VALID_TO), [*self.keys, VALID_FROM], "left")
        if kept:
            marked = marked.where(F.coalesce(F.col(kept), F.lit(True)))
        fixed = {*self.keys, VALID_FROM, VALID_TO, "version"}
        values = {c: F.when(F.col("__from").isNull(), F.col(c)) for c in rows.columns if c not in fixed}
        return marked.withColumns(values | {VALID_FROM: F.coalesce("__from", VALID_FROM)}).select(*rows.columns)

    def _replace(self, rows: DataFrame, folder: str, layout: str) -> set[int]:
        """Replace the folders of a layout column that ``rows`` holds; returns its values."""
        rows = rows.checkpoint(eager=True)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(layout).parquet(
            f"{self.path}/{folder}")
        return {r[0] for r in rows.select(layout).distinct().collect()}

    def _without_erased(self, state: DataFrame) -> DataFrame:
        erased = read_if_written(self.spark, f"{self.path}/erased")
        if erased is None:
            return state
        marked = state.join(erased.distinct().withColumn("__erased", F.lit(True)), self.keys, "left")
        return marked.select(*[F.col(c) if c in self.keys else F.when(F.col("__erased").isNull(), F.col(c)).alias(c)
                               for c in state.columns])

    # -- reads -------------------------------------------------------------
    def rows(self) -> DataFrame:
        """Every history row that is still retained."""
        open_rows = self._open(self.current_version())
        closed = self._closed()
        return open_rows if closed is None else closed.unionByName(open_rows)

    def as_of_version(self, version: int) -> DataFrame:
        """The table as it was at ``version``; an unknown or expired version is an error."""
        loads = self.loads()
        known = loads.where(F.col("version") == version).select("retained").collect()
        if not known:
            raise ValueError(f"version {version} does not exist")
        if not known[0][0]:
            raise ValueError(f"version {version} was expired and can no longer be read")
        closed = self._closed()
        if version == self.current_version():
            return self._open(version).drop(VALID_FROM, VALID_TO)
        pruned = None if closed is None else closed.where(F.col(VALID_TO) > version)
        opened = self.spark.read.parquet(f"{self.path}/open/version={self.current_version()}").withColumn(
            VALID_TO, F.lit(None).cast("int"))
        rows = opened if pruned is None else pruned.unionByName(opened)
        return rows_as_of(rows, version)

    def as_of_timestamp(self, ts) -> DataFrame:
        """The table at the last version loaded at or before ``ts``."""
        found = version_at(self.loads(), ts).collect()
        if not found:
            return self.as_of_version(0).limit(0)
        return self.as_of_version(found[0][0])

    def summary(self) -> DataFrame:
        return history_summary(self.rows(), self.loads())
