"""Race traces, the driver's share in results, title chances, ages and pit-stop patterns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.processed import PROCESSED_LAYER_SQL as _LAYER
from pitwall.plans.processed import ProcessedLayer
from pitwall.session import checkpoint_root, set_up


def _layer(spark: SparkSession, root: str) -> ProcessedLayer:
    set_up(spark)
    checkpoint_root(spark)
    return ProcessedLayer(spark, root)


# -- race trace ------------------------------------------------------------------


def trace(laps: DataFrame) -> DataFrame:
    """Elapsed time after each lap, and the gaps to the leader and to the next car ahead on the same lap.

    ``laps`` has one row per race, driver and lap. A car's time is unknown from its first missing or untimed lap
    on, and such a car counts for no gap. Cars level on time have equal gaps. The windows hold one car or one lap of a race.
    """
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    timed = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    elapsed = F.when(F.count(timed).over(so_far) == F.col("lap"), F.sum(timed).over(so_far))
    cars = Window.partitionBy("race_id", "lap")
    ahead = cars.orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1)  # strictly smaller times
    own = F.col("elapsed_ms")
    return laps.select("race_id", "driver_id", "lap", elapsed.alias("elapsed_ms")).select(
        "race_id", "driver_id", "lap", "elapsed_ms", (own - F.min(own).over(cars)).alias("gap_leader_ms"),
        F.when(own.isNotNull(), own - F.max(own).over(ahead)).alias("gap_ahead_ms"))


def race_trace(spark: SparkSession, root: str) -> DataFrame:
    """Where every car stood on every lap, to follow a race afterwards."""
    return trace(_layer(spark, root).race_by_race("lap_times"))


# -- driver and car --------------------------------------------------------------


def split_levels(finishes: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Split finishing positions into what the driver and what the car brings.

    ``finishes`` has ``driver_id``, ``car`` and ``position``. Each driver and each car gets a value; together they
    minimise the squared errors plus the squares of all values, so the solution is unique and rarely seen ones
    stay near the mean. The drivers' values are eliminated and the equations of the cars solved
    by conjugate gradients, where every step is two joins and two grouped sums. As penalties make every
    eigenvalue at least one, the error is never above the remaining ``tolerance``.
    """
    spark = finishes.sparkSession
    mean = finishes.agg(F.avg("position")).first()[0]
    cells = finishes.groupBy("driver_id", "car").agg(
        F.count("*").alias("n"), F.sum(F.col("position") - F.lit(mean)).alias("over")).checkpoint()
    drivers = cells.groupBy("driver_id").agg(F.sum("n").alias("results"), F.sum("over").alias("driver_over")).checkpoint()

    def per_driver(cars: DataFrame, value: str) -> DataFrame:
        """Sum of the cars' values over each driver's results."""
        return cells.join(cars.select("car", value), "car").groupBy("driver_id").agg(F.sum(F.col("n") * F.col(value)).alias("from_cars"))

    def per_car(values: DataFrame, value: str) -> DataFrame:
        return cells.join(values.select("driver_id", value), "driver_id").groupBy("car").agg(F.sum(F.col("n") * F.col(value)).alias("from_drivers"))

    weight = F.col("results") + 1
    alone = drivers.select("driver_id", (F.col("driver_over") / weight).alias("value"))
    cars = cells.groupBy("car").agg((F.sum("n") + 1).alias("weight"), F.sum("over").alias("over")).join(per_car(alone, "value"), "car")
    rest = F.col("over") - F.col("from_drivers")
    state = cars.select("car", "weight", F.lit(0.0).alias("b"), rest.alias("rest"), (rest / F.col("weight")).alias("step")).checkpoint()
    size, left = state.agg(F.sum(F.col("rest") ** 2 / F.col("weight")), F.sum(F.col("rest") ** 2)).first()
    while left and left > tolerance ** 2:
        shared = per_driver(state, "step").join(drivers, "driver_id").select("driver_id", (F.col("from_cars") / weight).alias("value"))
        moved = state.join(per_car(shared, "value"), "car").withColumn(
            "change", F.col("weight") * F.col("step") - F.col("from_drivers")).drop("from_drivers").checkpoint()
        length = size / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        moved = moved.withColumns({"b": F.col("b") + length * F.col("step"), "rest": F.col("rest") - length * F.col("change")})
        new_size, left = moved.agg(F.sum(F.col("rest") ** 2 / F.col("weight")), F.sum(F.col("rest") ** 2)).first()
        state = moved.withColumn("step", F.col("rest") / F.col("weight") + new_size / size * F.col("step")).drop("change").checkpoint()
        size = new_size
    return drivers.join(per_driver(state, "b"), "driver_id").select(
        "driver_id", "results", (mean + F.col("driver_over") / F.col("results")).alias("mean_position"),
        (mean + (F.col("driver_over") - F.col("from_cars")) / weight).alias("driver_level"),
        (mean + F.col("from_cars") / F.col("results")).alias("car_level"))


def driver_car_split(spark: SparkSession, root: str) -> DataFrame:
    """The position each driver would reach in an average car, and the level of the cars they had."""
    layer = _layer(spark, root)
    seasons = layer["races"].select("race_id", "race_year")
    finishes = layer["results"].where("position IS NOT NULL").join(seasons, "race_id").select(
        "driver_id", F.struct("constructor_id", "race_year").alias("car"), "position")
    return split_levels(finishes)


# -- title chances ---------------------------------------------------------------


# Results times simulated seasons that a task holds at once, 8 bytes each.
VALUES_AT_ONCE = 1 << 21


def chances(points: DataFrame, races_left: int, seasons: int = 40_000, seed: int = 1) -> DataFrame:
    """Each driver's chance of the title and of the top three if every race left repeats one that was run.

    ``points`` has ``race_id``, ``driver_id`` and ``points`` of one season's finished races; that season's results are
    sent to every task. Simulated seasons are dealt out in blocks with seeds of their own, so reruns agree. A chance is off by 0.0025 typically.
    """
    spark = points.sparkSession
    table = points.groupBy("driver_id", "race_id").agg(F.sum("points").cast("double").alias("points")).toPandas()
    table = table.fillna({"points": 0.0}).sort_values(["driver_id", "race_id"])
    if table.empty:
        return spark.createDataFrame([], "driver_id bigint, points_so_far double, races_left bigint, expected_points double, "
                                         "title_chance double, top_three_chance double")
    drivers, first_rows = np.unique(table["driver_id"].to_numpy(np.int64), return_index=True)
    finished, race_of_row = np.unique(table["race_id"].to_numpy(), return_inverse=True)
    scored = table["points"].to_numpy()
    sent = spark.sparkContext.broadcast((drivers, first_rows, race_of_row, scored))
    races = len(finished)
    per_block = 1000 if races_left else 1
    blocks = seasons // 1000 if races_left else 1

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drivers, first_rows, race_of_row, scored = sent.value
        third = max(len(drivers) - 3, 0)
        at_once = max(1, VALUES_AT_ONCE // len(scored))
        for block in (b for batch in batches for b in batch["id"]):
            draws = np.random.default_rng([seed, block])
            first, top_three = np.zeros(len(drivers), np.int64), np.zeros(len(drivers), np.int64)
            for done in range(0, per_block, at_once):
                repeated = draws.multinomial(races_left, [1 / races] * races, min(at_once, per_block - done))
                totals = np.add.reduceat((repeated + 1)[:, race_of_row] * scored, first_rows, axis=1)
                first += (totals == totals.max(axis=1, keepdims=True)).sum(axis=0)
                top_three += (totals >= np.partition(totals, third, axis=1)[:, third, None]).sum(axis=0)
            yield pd.DataFrame({"driver_id": drivers, "first": first, "top_three": top_three})

    counted = spark.range(0, blocks, 1, min(blocks, 40)).mapInPandas(simulate, "driver_id bigint, first bigint, top_three bigint")
    so_far = spark.createDataFrame(pd.DataFrame({"driver_id": drivers, "points_so_far": np.add.reduceat(scored, first_rows)}))
    return counted.groupBy("driver_id").agg(F.sum("first").alias("first"), F.sum("top_three").alias("top_three")).join(so_far, "driver_id").select(
        "driver_id", "points_so_far", F.lit(races_left).cast("long").alias("races_left"),
        (F.col("points_so_far") * (1 + races_left / races)).alias("expected_points"),
        (F.col("first") / (blocks * per_block)).alias("title_chance"), (F.col("top_three") / (blocks * per_block)).alias("top_three_chance"))


def title_chances(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Who can still win the running season, and how likely it is."""
    layer = _layer(spark, root)
    races = layer["races"].where(F.col("race_year") == year).select("race_id")
    points = layer["results"].join(races, "race_id").select("race_id", "driver_id", "points").checkpoint()
    return chances(points, races.count() - points.select("race_id").distinct().count())


# -- ages and pit stops ------------------------------------------------------------


def driver_age_curve(spark: SparkSession, root: str) -> DataFrame:
    """At what age drivers qualify best, compared with their own career average."""
    layer = _layer(spark, root)
    rows = (layer["qualifying"].select("race_id", "driver_id", "position").join(layer["races"].select("race_id", "date"), "race_id")
            .join(layer["drivers"].where("dob IS NOT NULL").select("driver_id", "dob"), "driver_id"))
    # A career is bounded, so its rows are first added up by age: the window then holds one row per driver and age.
    ages = rows.groupBy("driver_id", (F.year("date") - F.year("dob")).alias("age")).agg(
        F.count("position").alias("placed"), F.count("*").alias("entries"), F.sum("position").alias("positions"))
    career = Window.partitionBy("driver_id")
    ages = ages.withColumn("own", F.sum("positions").over(career) / F.sum("placed").over(career)).checkpoint()
    mean = ages.agg(F.sum("positions") / F.sum("placed")).first()[0]
    return ages.groupBy("age").agg(
        F.count("*").alias("drivers"), F.sum("entries").alias("entries"), (F.sum("positions") / F.sum("placed")).alias("mean_position"),
        (F.lit(mean) + F.sum(F.col("positions") - F.col("placed") * F.col("own")) / F.sum("placed")).alias("adjusted_position"))


def stop_patterns(stops: DataFrame, distances: DataFrame, share: float = 0.01) -> DataFrame:
    """Sequences of race tenths in which at least ``share`` of all cars stop, others between them or not."""
    tenth = F.ceil(10 * F.col("lap") / F.col("distance")).cast("int")
    cars = stops.join(distances.where("distance > 0"), "race_id").groupBy("race_id", "driver_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("lap", tenth.alias("tenth")))), lambda s: F.array(s["tenth"])).alias("sequence"),
        F.count("*").alias("n")).checkpoint()
    total, longest = cars.agg(F.count("*"), F.max("n")).first()
    if not total:
        return stops.sparkSession.createDataFrame([], "pattern string, stops int, cars bigint, share double")
    found = PrefixSpan(minSupport=share, maxPatternLength=longest).findFrequentSequentialPatterns(cars)
    return found.select(F.array_join(F.flatten("sequence").cast("array<string>"), "-").alias("pattern"), F.size("sequence").alias("stops"),
                        F.col("freq").alias("cars"), (F.col("freq") / total).alias("share"))


def pit_stop_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The pit-stop strategies that many cars share."""
    layer = _layer(spark, root)
    distances = layer.raw("results").groupBy(F.col("raceId").alias("race_id")).agg(F.max("laps").alias("distance"))
    return stop_patterns(layer["pit_stops"].select("race_id", "driver_id", "lap"), distances)


# DuckDB oracles over the raw tables, for tests.
RACE_TRACE_SQL = f"""WITH {_LAYER},
e AS (SELECT raceId, driverId, lap, CASE WHEN count(milliseconds) OVER w = lap THEN CAST(sum(milliseconds) OVER w AS BIGINT) END AS elapsed
      FROM laps WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap))
SELECT raceId AS race_id, driverId AS driver_id, lap, elapsed AS elapsed_ms,
  elapsed - (SELECT min(o.elapsed) FROM e o WHERE o.raceId = e.raceId AND o.lap = e.lap) AS gap_leader_ms,
  elapsed - (SELECT max(o.elapsed) FROM e o WHERE o.raceId = e.raceId AND o.lap = e.lap AND o.elapsed < e.elapsed) AS gap_ahead_ms
FROM e"""

DRIVER_AGE_CURVE_SQL = f"""WITH {_LAYER},
q AS (SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1),
r AS (SELECT q.driverId, q.position, year(rac.date) - year(drv.dob) AS age, avg(q.position) OVER (PARTITION BY q.driverId) AS own,
        avg(q.position) OVER () AS m
      FROM q JOIN rac ON q.raceId = rac.raceId JOIN drv ON q.driverId = drv.driverId WHERE drv.dob IS NOT NULL)
SELECT CAST(age AS INTEGER) AS age, count(DISTINCT driverId) AS drivers, count(*) AS entries, avg(position) AS mean_position,
  any_value(m) + avg(position - own) AS adjusted_position FROM r GROUP BY age"""
