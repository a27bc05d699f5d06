"""Data-quality and profiling reports over the raw and processed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import profile as P
from pitwall.operators.dedupe import first_per_key
from pitwall.plans.processed import ProcessedLayer
from pitwall.sources.raw import raw_tables, read_raw_table
from pitwall.sources.schemas import DATASETS
from pitwall.session import set_up
from pitwall.plans.processed import PROCESSED_LAYER_SQL as _LAYER

# Foreign keys of the raw tables: (table, column, referenced table, referenced column).
RELATIONS = (
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("races", "circuitId", "circuits", "circuitId"),
)

# Row keys used to count repeated keys, per raw table.
QUALITY_KEYS = {
    "circuits": ("file_date", "circuitId"),
    "races": ("file_date", "raceId"),
    "constructors": ("file_date", "constructorId"),
    "drivers": ("file_date", "driverId"),
    "results": ("file_date", "resultId", "raceId"),
    "lap_times": ("file_date", "raceId", "driverId", "lap"),
    "pit_stops": ("file_date", "raceId", "driverId", "stop"),
    "qualifying": ("file_date", "qualifyId", "raceId"),
}


def _known_ids(tables: dict[str, DataFrame], table: str, column: str) -> DataFrame:
    return tables[table].select(F.col(column).alias("__id")).where(F.col("__id").isNotNull()).distinct()


def missing_references(tables: dict[str, DataFrame]) -> DataFrame:
    """relation, missing_id, rows: ids used by facts that no snapshot of the referenced table holds."""
    parts = []
    for table, column, ref_table, ref_column in RELATIONS:
        # Counted first: the join then has one row per id, however often facts use it.
        used = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__id")).agg(
            F.count(F.lit(1)).alias("rows"))
        # An anti join would be moved below the counting, back to every single row.
        known = _known_ids(tables, ref_table, ref_column).withColumn("__known", F.lit(True))
        missing = used.join(known, "__id", "left").where(F.col("__known").isNull())
        parts.append(missing.select(F.lit(f"{table}.{column}").alias("relation"), F.col("__id").alias("missing_id"), "rows"))
    return reduce(DataFrame.unionByName, parts)


def _orphan_rows(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """One row: how many rows of the table have a reference that is missing."""
    relations = [r for r in RELATIONS if r[0] == table]
    # Rows with the same references are counted together before their ids are looked up.
    df = tables[table].groupBy(*[column for _, column, _, _ in relations]).agg(F.count(F.lit(1)).alias("__n"))
    orphan = F.lit(False)
    for i, (_, column, ref_table, ref_column) in enumerate(relations):
        known = _known_ids(tables, ref_table, ref_column).select(
            F.col("__id").alias(f"__k{i}"), F.lit(True).alias(f"__hit{i}"))
        df = df.join(known, F.col(column) == F.col(f"__k{i}"), "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"__hit{i}").isNull())
    return df.agg(F.sum(F.when(orphan, F.col("__n"))).alias("orphan_rows"))


def quality_row(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """rows, repeated rows, repeated keys, null markers and orphans of one raw table, as one row."""
    df, keys = tables[table], QUALITY_KEYS[table]
    # One shuffle and one sort serve all counts: a row has the rank of the first one equal to it.
    w = Window.partitionBy(*keys).orderBy(*[c for c in df.columns if c not in keys])
    numbered = df.repartition(keys[1]).select(
        P.marker_count(df).alias("markers"), F.row_number().over(w).alias("number"), F.rank().over(w).alias("rank"))
    whole = numbered.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("number") == F.col("rank"), 1)).alias("distinct_rows"),
        F.count(F.when(F.col("number") == 1, 1)).alias("distinct_keys"), F.sum("markers").alias("marker_values"))
    # Two one-row aggregates side by side.
    joined = whole.withColumn("__j", F.lit(1)).join(_orphan_rows(tables, table).withColumn("__j", F.lit(1)), "__j")
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return joined.select(
        F.lit(table).alias("table_name"),
        count("rows").cast("long").alias("rows"),
        (count("rows") - count("distinct_rows")).cast("long").alias("repeated_rows"),
        (count("rows") - count("distinct_keys")).cast("long").alias("key_repeats"),
        count("marker_values").cast("long").alias("marker_values"),
        count("orphan_rows").cast("long").alias("orphan_rows"),
    )


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    set_up(spark)
    return raw_tables(spark, root)


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Ids used by facts that no drop of the referenced table holds, with their row counts."""
    return missing_references(_raw(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, repeated rows, repeated keys, null markers and orphan rows."""
    tables = _raw(spark, root)
    return reduce(DataFrame.unionByName, [quality_row(tables, t) for t in DATASETS])


def drop_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows per drop and dataset (0 when the drop lacks it), and whether the dataset is present."""
    tables = _raw(spark, root)
    counts = reduce(DataFrame.unionByName, [
        df.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(name))
        for name, df in tables.items()
    ])
    drops = counts.select("file_date").distinct()
    grid = drops.select("file_date", F.explode(F.array(*[F.lit(d) for d in DATASETS])).alias("dataset"))
    return (grid.join(counts, ["file_date", "dataset"], "left")
            .select("file_date", "dataset", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
            .withColumn("present", F.col("rows") > 0))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of lap, position and milliseconds over every lap-time row."""
    return P.profile_columns(_raw(spark, root)["lap_times"], ["lap", "position", "milliseconds"])


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null and non-null counts of every raw results column."""
    return P.profile_nulls(_raw(spark, root)["results"])


def find_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """(race_id, driver_id) pairs held by more than one processed result."""
    set_up(spark)
    return P.find_duplicate_keys(ProcessedLayer(spark, root)["results"], ["race_id", "driver_id"])


def _consecutive_drops(drop_list: DataFrame, key: str = "file_date") -> DataFrame:
    """(file_date, previous_file_date) for each drop after the first; the list of drops is short."""
    w = Window.orderBy(key)
    return drop_list.select(key, F.lag(key).over(w).alias("previous_file_date")).where(
        F.col("previous_file_date").isNotNull())


def dimension_changes(spark: SparkSession, root: str) -> DataFrame:
    """Teams added, removed or changed between consecutive constructor snapshots."""
    set_up(spark)
    raw = read_raw_table(spark, root, "constructors")
    rows = first_per_key(raw, ["file_date", "constructorId"])
    data = [c for c in raw.columns if c not in ("file_date", "constructorId")]
    snap = rows.select("file_date", "constructorId", F.struct(*data).alias("v"))
    pairs = F.broadcast(_consecutive_drops(raw.select("file_date").distinct()))
    new = snap.join(pairs, "file_date").select("file_date", "previous_file_date", "constructorId",
                                                F.col("v").alias("new"))
    old = snap.withColumnRenamed("file_date", "previous_file_date").join(pairs, "previous_file_date").select(
        "file_date", "previous_file_date", "constructorId", F.col("v").alias("old"))
    j = new.join(old, ["file_date", "previous_file_date", "constructorId"], "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return j.select("file_date", F.col("constructorId").alias("constructor_id"), change.alias("change"),
                    F.col("old.name").alias("old_name"), F.col("new.name").alias("new_name")).where(
        F.col("change").isNotNull())


def late_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Races whose results came again in a later drop, with changed, new and missing result counts."""
    set_up(spark)
    raw = read_raw_table(spark, root, "results")
    vals = ["position", "positionText", "positionOrder", "points"]
    rows = raw.select("raceId", "file_date", "resultId", *vals).distinct()
    per_id = rows.groupBy("raceId", "file_date", "resultId").agg(
        F.array_sort(F.collect_set(F.struct(*vals))).alias("v"))
    race_drops = rows.select("raceId", "file_date").distinct()
    pairs = race_drops.select(
        "raceId", "file_date",
        F.lag("file_date").over(Window.partitionBy("raceId").orderBy("file_date")).alias("previous_file_date"),
    ).where(F.col("previous_file_date").isNotNull())
    cur = per_id.join(pairs, ["raceId", "file_date"]).select(
        "raceId", "file_date", "previous_file_date", "resultId", F.col("v").alias("new"))
    prev = per_id.withColumnRenamed("file_date", "previous_file_date").join(
        pairs, ["raceId", "previous_file_date"]).select(
        "raceId", "file_date", "previous_file_date", "resultId", F.col("v").alias("old"))
    j = cur.join(prev, ["raceId", "file_date", "previous_file_date", "resultId"], "full")
    counted = j.groupBy("raceId", "file_date", "previous_file_date").agg(
        F.count(F.when(F.col("new").isNotNull() & F.col("old").isNotNull()
                       & ~F.col("new").eqNullSafe(F.col("old")), 1)).alias("changed_rows"),
        F.count(F.when(F.col("old").isNull(), 1)).alias("new_rows"),
        F.count(F.when(F.col("new").isNull(), 1)).alias("missing_rows"),
    )
    full = pairs.join(counted, ["raceId", "file_date", "previous_file_date"], "left")
    return full.select(F.col("raceId").alias("race_id"), "file_date", "previous_file_date",
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                         for c in ("changed_rows", "new_rows", "missing_rows")])


# DuckDB oracles over the raw tables, for tests.

FIND_DUPLICATE_KEYS_SQL = f"""WITH {_LAYER}
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS count FROM res GROUP BY ALL HAVING count(*) > 1"""

DROP_INVENTORY_SQL = """WITH c AS (
  SELECT file_date, 'circuits' AS dataset, count(*) AS n FROM circuits GROUP BY ALL
  UNION ALL SELECT file_date, 'races', count(*) FROM races GROUP BY ALL
  UNION ALL SELECT file_date, 'constructors', count(*) FROM constructors GROUP BY ALL
  UNION ALL SELECT file_date, 'drivers', count(*) FROM drivers GROUP BY ALL
  UNION ALL SELECT file_date, 'results', count(*) FROM results GROUP BY ALL
  UNION ALL SELECT file_date, 'pit_stops', count(*) FROM pit_stops GROUP BY ALL
  UNION ALL SELECT file_date, 'lap_times', count(*) FROM lap_times GROUP BY ALL
  UNION ALL SELECT file_date, 'qualifying', count(*) FROM qualifying GROUP BY ALL),
d AS (SELECT DISTINCT file_date FROM c),
g AS (SELECT file_date, unnest(['circuits', 'races', 'constructors', 'drivers', 'results', 'pit_stops',
  'lap_times', 'qualifying']) AS dataset FROM d)
SELECT g.file_date, g.dataset, coalesce(c.n, 0) AS rows, coalesce(c.n, 0) > 0 AS present
FROM g LEFT JOIN c USING (file_date, dataset)"""

REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}.{c}' AS relation, {c} AS missing_id, count(*) AS rows FROM {t}
WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL) GROUP BY {c}"""
    for t, c, rt, rc in RELATIONS)

LATE_CORRECTIONS_SQL = """WITH r AS (SELECT DISTINCT raceId, file_date, resultId, position, positionText, positionOrder, points
           FROM results),
v AS (SELECT raceId, file_date, resultId,
        list_sort(list((position, positionText, positionOrder, points))) AS v FROM r GROUP BY ALL),
rd AS (SELECT DISTINCT raceId, file_date FROM r),
pairs AS (SELECT * FROM (SELECT raceId, file_date,
            lag(file_date) OVER (PARTITION BY raceId ORDER BY file_date) AS previous_file_date FROM rd)
          WHERE previous_file_date IS NOT NULL)
SELECT p.raceId AS race_id, p.file_date, p.previous_file_date,
  (SELECT count(*) FROM v n JOIN v o ON o.raceId = n.raceId AND o.resultId = n.resultId
     WHERE n.raceId = p.raceId AND n.file_date = p.file_date AND o.file_date = p.previous_file_date
       AND n.v IS DISTINCT FROM o.v) AS changed_rows,
  (SELECT count(*) FROM v n WHERE n.raceId = p.raceId AND n.file_date = p.file_date
     AND NOT EXISTS (SELECT 1 FROM v o WHERE o.raceId = n.raceId AND o.resultId = n.resultId
                     AND o.file_date = p.previous_file_date)) AS new_rows,
  (SELECT count(*) FROM v o WHERE o.raceId = p.raceId AND o.file_date = p.previous_file_date
     AND NOT EXISTS (SELECT 1 FROM v n WHERE n.raceId = o.raceId AND n.resultId = o.resultId
                     AND n.file_date = p.file_date)) AS missing_rows
FROM pairs p"""

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
  CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM lap_times"""
    for c in ("lap", "position", "milliseconds"))

DIMENSION_CHANGES_SQL = """WITH c AS (SELECT * FROM constructors QUALIFY row_number() OVER (
        PARTITION BY file_date, constructorId ORDER BY constructorRef NULLS FIRST, name NULLS FIRST,
        nationality NULLS FIRST, url NULLS FIRST) = 1),
d AS (SELECT DISTINCT file_date FROM constructors),
p AS (SELECT * FROM (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev FROM d)
      WHERE prev IS NOT NULL),
n AS (SELECT p.file_date, p.prev, c.* EXCLUDE (file_date) FROM p JOIN c ON c.file_date = p.file_date),
o AS (SELECT p.file_date, p.prev, c.* EXCLUDE (file_date) FROM p JOIN c ON c.file_date = p.prev),
j AS (SELECT coalesce(n.file_date, o.file_date) AS file_date, coalesce(n.constructorId, o.constructorId) AS cid,
        n.constructorId IS NULL AS removed, o.constructorId IS NULL AS added,
        (n.constructorRef, n.name, n.nationality, n.url) IS DISTINCT FROM
        (o.constructorRef, o.name, o.nationality, o.url) AS differs, o.name AS old_name, n.name AS new_name
      FROM n FULL JOIN o ON n.file_date = o.file_date AND n.constructorId = o.constructorId)
SELECT file_date, cid AS constructor_id,
  CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change, old_name, new_name
FROM j WHERE added OR removed OR differs"""

PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count({c}) AS non_null_count FROM results"
    for c in ("resultId", "raceId", "driverId", "constructorId", "number", "grid", "position", "positionText",
              "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap", "rank", "fastestLapTime",
              "fastestLapSpeed", "statusId", "file_date"))

# String cells per raw table (struct fields included), for counting null markers.
_STRING_CELLS = {
    "circuits": ("circuitRef", "name", "location", "country", "lat", "url", "file_date"),
    "races": ("name", "time", "url", "file_date"),
    "constructors": ("constructorRef", "name", "nationality", "url", "file_date"),
    "drivers": ("driverRef", "number", "code", "name.forename", "name.surname", "nationality", "url", "file_date"),
    "results": ("positionText", "time", "fastestLapTime", "statusId", "file_date"),
    "lap_times": ("time", "file_date"),
    "pit_stops": ("stop", "time", "duration", "file_date"),
    "qualifying": ("q1", "q2", "q3", "file_date"),
}


def _quality_sql(table: str) -> str:
    markers = " + ".join(f"CASE WHEN {c} = '\\N' THEN 1 ELSE 0 END" for c in _STRING_CELLS[table])
    refs = [(c, rt, rc) for t, c, rt, rc in RELATIONS if t == table]
    orphan = " OR ".join(
        f"({c} IS NOT NULL AND {c} NOT IN (SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL))" for c, rt, rc in refs
    ) or "FALSE"
    keys = ", ".join(QUALITY_KEYS[table])
    return f"""SELECT '{table}' AS table_name, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) AS key_repeats,
  CAST(coalesce(sum({markers}), 0) AS BIGINT) AS marker_values,
  count(*) FILTER (WHERE {orphan}) AS orphan_rows
FROM {table}"""


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_sql(t) for t in DATASETS)
