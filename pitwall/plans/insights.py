"""Race analytics over the processed layer: laps, stops, qualifying, careers and teams.

All reports read the processed tables as loading every drop in date order
leaves them, so late laps and corrected results count once with their latest
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import duration_ms, lap_time_ms
from pitwall.operators.ranking import global_rank, ranked_at_most, sum_before
from pitwall.plans.processed import ProcessedLayer
from pitwall.session import checkpoint_root, set_up
from pitwall.plans.processed import PROCESSED_LAYER_SQL as _LAYER


def _layer(spark: SparkSession, root: str) -> ProcessedLayer:
    set_up(spark)
    return ProcessedLayer(spark, root)


def _race_info(layer: ProcessedLayer, *cols: str) -> DataFrame:
    return layer["races"].select("race_id", *cols)


def fastest_laps(laps: DataFrame, group: str) -> DataFrame:
    """Laps equal to the smallest timed lap of their ``group`` (ties kept).

    A grouped minimum joined back on (group, time) instead of a window over the
    group, so a group with many laps is reduced map-side before any shuffle.
    """
    best = laps.where(F.col("milliseconds").isNotNull()).groupBy(group).agg(
        F.min("milliseconds").alias("milliseconds"))
    return laps.join(best, [group, "milliseconds"])


def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    """Every (race, driver, lap) that set its race's fastest lap."""
    laps = _layer(spark, root)["lap_times"].select("race_id", "driver_id", "lap", "milliseconds")
    return fastest_laps(laps, "race_id").select("race_id", "driver_id", "lap", "milliseconds")


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    """The fastest lap ever at each circuit, with race, season and driver."""
    layer = _layer(spark, root)
    laps = layer["lap_times"].select("race_id", "driver_id", "lap", "milliseconds").join(
        _race_info(layer, "circuit_id", "race_year"), "race_id")
    return fastest_laps(laps, "circuit_id").select("circuit_id", "race_id", "race_year", "driver_id", "lap",
                                                    "milliseconds")


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stops per driver and race: count, total, longest, parsed-text total and last stop lap."""
    stops = _layer(spark, root)["pit_stops"]
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("long").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.sum(duration_ms("duration")).cast("long").alias("parsed_total_ms"),
        F.max("lap").alias("last_stop_lap"),
    )


def laps_led(spark: SparkSession, root: str) -> DataFrame:
    """Laps and races led per driver and season, from the running order after each lap."""
    layer = _layer(spark, root)
    led = layer["lap_times"].where(F.col("position") == 1).select("race_id", "driver_id")
    return led.join(_race_info(layer, "race_year"), "race_id").groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_led"), F.count_distinct("race_id").alias("races_led"))


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Places gained and passes made per driver and race, from lap-by-lap positions."""
    laps = _layer(spark, root)["lap_times"].select("race_id", "driver_id", "lap", "position")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    passed = laps.withColumn("__pass", F.col("position") < F.lag("position").over(w))
    per_car = passed.groupBy("race_id", "driver_id").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
        F.min_by("position", "lap").alias("start_position"), F.max_by("position", "lap").alias("final_position"),
        F.count(F.when(F.col("__pass"), 1)).alias("passes"),
    )
    return per_car.select("race_id", "driver_id", "first_lap", "last_lap", "start_position", "final_position",
                          (F.col("start_position") - F.col("final_position")).alias("gained"), "passes")


def championship_progression(spark: SparkSession, root: str) -> DataFrame:
    """Running season points and standing after every race each driver took part in.

    A standing is one more than the drivers with a higher total at that race.
    Whenever a driver's total changes, one driver leaves the old total and one
    arrives at the new. These changes are filed under blocks of 1, 2, 4, … races
    of the season; the races up to any one are a few such blocks, and a running
    sum along the totals of a block tells how many drivers are ahead. Work thus
    grows with the number of results times the logarithm of a season's races.
    """
    layer = _layer(spark, root)
    races = layer["races"].select("race_id", "race_year", F.col("date").alias("race_date"))
    per_race = layer["results"].groupBy("race_id", "driver_id").agg(
        F.sum("points").cast("double").alias("points_in_race")).join(races, "race_id")
    season = Window.partitionBy("race_year")
    calendar = per_race.select("race_year", "race_id", "race_date").distinct().select(
        "race_id", F.row_number().over(season.orderBy("race_date", "race_id")).alias("race_no"),
        F.count(F.lit(1)).over(season).alias("season_races"))
    mine = Window.partitionBy("race_year", "driver_id").orderBy("race_no")
    running = per_race.join(calendar, "race_id").withColumn(
        "cumulative_points", F.sum("points_in_race").over(mine.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumns({"before": F.lag("cumulative_points").over(mine), "first": F.row_number().over(mine) == 1})
    checkpoint_root(spark)
    running = running.checkpoint()  # read by the changes and, twice, by the lookups

    block = ["race_year", "size", "block"]
    arrives = F.struct(F.col("cumulative_points").alias("points"), F.lit(1).alias("drivers"))
    leaves = F.struct(F.col("before").alias("points"), F.lit(-1).alias("drivers"))
    changes = running.where(F.col("first") | ~F.col("before").eqNullSafe(F.col("cumulative_points"))).select(
        "race_year", "race_no", "season_races", F.inline(F.when(F.col("first"), F.array(arrives)).otherwise(F.array(arrives, leaves))))
    filed = changes.select("*", F.expr("explode(sequence(0, length(bin(season_races)) - 1)) AS size")).selectExpr(
        "race_year", "size", "shiftright(race_no - 1, size) AS block", "points", "drivers")
    # The races up to number n are one block for each binary digit 1 of n.
    lookups = running.select("*", F.expr(
        "explode(filter(sequence(0, length(bin(race_no)) - 1), s -> shiftright(race_no, s) % 2 = 1)) AS size"
    )).withColumn("block", F.expr("shiftright(race_no, size) - 1")).withColumnRenamed("cumulative_points", "points")
    totals = filed.unionByName(lookups.select(*block, "points", F.lit(0).alias("drivers"))).groupBy(*block, "points").agg(
        F.sum("drivers").alias("drivers"))
    ahead = sum_before(totals, block, [F.col("points").desc_nulls_last()], "drivers", "ahead")
    key = F.struct(*block, "points").alias("key")
    return lookups.select("*", key).join(ahead.select(key, "ahead"), "key").groupBy(
        "race_id", "driver_id", "race_year", "race_date", "points_in_race", F.col("points").alias("cumulative_points")).agg(
        (F.sum("ahead") + 1).cast("int").alias("standing"))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """How often each driver finished ahead of each teammate, per season and team."""
    layer = _layer(spark, root)
    best = layer["results"].groupBy("race_id", "constructor_id", "driver_id").agg(
        F.min("position_order").alias("po")).join(_race_info(layer, "race_year"), "race_id")
    a = best.select("race_id", "constructor_id", "race_year", F.col("driver_id").alias("driver_a"),
                    F.col("po").alias("po_a"))
    b = best.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"), F.col("po").alias("po_b"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(F.col("po_a") < F.col("po_b"), 1)).alias("a_ahead"),
        F.count(F.when(F.col("po_b") < F.col("po_a"), 1)).alias("b_ahead"),
    )


def qualifying_best_times(spark: SparkSession, root: str) -> DataFrame:
    """Each car's best qualifying lap across sessions, the session holding it and sessions timed."""
    q = _layer(spark, root)["qualifying"]
    times = F.array(*[F.struct(lap_time_ms(s).alias("ms"), F.lit(i).alias("i"), F.lit(s).alias("s"))
                      for i, s in enumerate(("q1", "q2", "q3"))])
    timed = F.filter(times, lambda x: x["ms"].isNotNull())
    best = F.array_min(timed)
    return q.select(
        "qualify_id", "race_id", "driver_id",
        best["ms"].cast("int").alias("best_ms"), best["s"].alias("best_session"),
        F.size(timed).cast("int").alias("sessions_timed"),
    )


def grid_vs_finish(spark: SparkSession, root: str) -> DataFrame:
    """Average and best places gained from grid to finish per driver and season."""
    layer = _layer(spark, root)
    counted = layer["results"].where((F.col("grid") > 0) & F.col("position").isNotNull()).join(
        _race_info(layer, "race_year"), "race_id")
    gain = F.col("grid") - F.col("position")
    return counted.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("counted"), F.avg(gain).alias("avg_gain"), F.max(gain).alias("best_gain"))


def driver_career_stats(spark: SparkSession, root: str) -> DataFrame:
    """Career totals per driver: seasons, starts, wins, podiums, poles and points."""
    layer = _layer(spark, root)
    rows = layer["results"].join(_race_info(layer, "race_year"), "race_id")
    stats = rows.groupBy("driver_id").agg(
        F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year"),
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
        F.count(F.when(F.col("grid") == 1, 1)).alias("poles"),
        F.sum("points").cast("double").alias("points"),
    )
    names = layer["drivers"].select("driver_id", "name")
    return stats.join(names, "driver_id", "left").select(
        "driver_id", "name", "first_year", "last_year", "starts", "wins", "podiums", "poles", "points")


def retirement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of entries that retired ('R'), per team and season."""
    layer = _layer(spark, root)
    rows = layer["results"].join(_race_info(layer, "race_year"), "race_id")
    return rows.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("position_text") == "R", 1)).alias("retirements"),
    ).withColumn("rate", F.col("retirements") / F.col("entries"))


def distinct_drivers_per_team(spark: SparkSession, root: str) -> DataFrame:
    """Different drivers and result rows per team and season."""
    layer = _layer(spark, root)
    rows = layer["results"].join(_race_info(layer, "race_year"), "race_id")
    return rows.groupBy("race_year", "constructor_id").agg(
        F.count_distinct("driver_id").alias("drivers"), F.count(F.lit(1)).alias("results"))


def top_scorers_with_ties(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Drivers ranked k or better by career points, everyone tied at the cut included."""
    totals = _layer(spark, root)["results"].groupBy("driver_id").agg(
        F.sum("points").cast("double").alias("total_points"))
    return global_rank(ranked_at_most(totals, "total_points", k), ["total_points"]).where(F.col("rank") <= k).select(
        "driver_id", "total_points", "rank")


def approx_lap_time_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th-percentile lap time per circuit (rank error about 1/accuracy)."""
    layer = _layer(spark, root)
    laps = layer["lap_times"].where(F.col("milliseconds").isNotNull()).select("race_id", "milliseconds").join(
        _race_info(layer, "circuit_id"), "race_id")
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return laps.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("q")).select(
        "circuit_id", "laps", F.col("q")[0].cast("int").alias("p50_ms"), F.col("q")[1].cast("int").alias("p90_ms"))


def approx_distinct_drivers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers with laps per season."""
    layer = _layer(spark, root)
    laps = layer["lap_times"].select("race_id", "driver_id").join(_race_info(layer, "race_year"), "race_id")
    return laps.groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("drivers_estimate"))


# DuckDB oracles over the raw tables, for tests.

FASTEST_LAP_PER_RACE_SQL = f"""WITH {_LAYER}
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM laps
WHERE milliseconds = (SELECT min(milliseconds) FROM laps l2 WHERE l2.raceId = laps.raceId)"""

LAPS_LED_SQL = f"""WITH {_LAYER}
SELECT rac.year AS race_year, laps.driverId AS driver_id, count(*) AS laps_led,
  count(DISTINCT laps.raceId) AS races_led
FROM laps JOIN rac ON laps.raceId = rac.raceId WHERE laps.position = 1 GROUP BY ALL"""

GRID_VS_FINISH_SQL = f"""WITH {_LAYER}
SELECT rac.year AS race_year, res.driverId AS driver_id, count(*) AS counted,
  avg(res.grid - res.position) AS avg_gain, max(res.grid - res.position) AS best_gain
FROM res JOIN rac ON res.raceId = rac.raceId WHERE res.grid > 0 AND res.position IS NOT NULL GROUP BY ALL"""

RETIREMENT_RATES_SQL = f"""WITH {_LAYER}
SELECT rac.year AS race_year, res.constructorId AS constructor_id, count(*) AS entries,
  count(*) FILTER (WHERE res.positionText = 'R') AS retirements,
  (count(*) FILTER (WHERE res.positionText = 'R')) / count(*) AS rate
FROM res JOIN rac ON res.raceId = rac.raceId GROUP BY ALL"""

DISTINCT_DRIVERS_PER_TEAM_SQL = f"""WITH {_LAYER}
SELECT rac.year AS race_year, res.constructorId AS constructor_id, count(DISTINCT res.driverId) AS drivers,
  count(*) AS results
FROM res JOIN rac ON res.raceId = rac.raceId GROUP BY ALL"""

TOP_SCORERS_WITH_TIES_SQL = f"""WITH {_LAYER},
t AS (SELECT driverId AS driver_id, CAST(sum(points) AS DOUBLE) AS total_points FROM res GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_points DESC) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 10"""

DRIVER_CAREER_STATS_SQL = f"""WITH {_LAYER}
SELECT res.driverId AS driver_id, any_value(drv.name.forename || ' ' || drv.name.surname) AS name,
  min(rac.year) AS first_year, max(rac.year) AS last_year, count(*) AS starts,
  count(*) FILTER (WHERE res.position = 1) AS wins,
  count(*) FILTER (WHERE res.position BETWEEN 1 AND 3) AS podiums,
  count(*) FILTER (WHERE res.grid = 1) AS poles, CAST(sum(res.points) AS DOUBLE) AS points
FROM res JOIN rac ON res.raceId = rac.raceId LEFT JOIN drv ON res.driverId = drv.driverId
GROUP BY res.driverId"""

CIRCUIT_LAP_RECORDS_SQL = f"""WITH {_LAYER},
l AS (SELECT laps.raceId AS race_id, rac.circuitId AS circuit_id, rac.year AS race_year, laps.driverId AS driver_id,
        laps.lap, laps.milliseconds FROM laps JOIN rac ON laps.raceId = rac.raceId)
SELECT circuit_id, race_id, race_year, driver_id, lap, milliseconds FROM l
WHERE milliseconds = (SELECT min(milliseconds) FROM l l2 WHERE l2.circuit_id = l.circuit_id)"""

POSITION_CHANGES_SQL = f"""WITH {_LAYER},
p AS (SELECT raceId, driverId, lap, position,
        position < lag(position) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS passed FROM laps)
SELECT raceId AS race_id, driverId AS driver_id, min(lap) AS first_lap, max(lap) AS last_lap,
  arg_min(position, lap) AS start_position, arg_max(position, lap) AS final_position,
  arg_min(position, lap) - arg_max(position, lap) AS gained, count(*) FILTER (WHERE passed) AS passes
FROM p GROUP BY ALL"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""WITH {_LAYER},
b AS (SELECT res.raceId, res.constructorId, res.driverId, min(res.positionOrder) AS po, any_value(rac.year) AS yr
      FROM res JOIN rac ON res.raceId = rac.raceId GROUP BY ALL)
SELECT a.yr AS race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, c.driverId AS driver_b,
  count(*) AS races, count(*) FILTER (WHERE a.po < c.po) AS a_ahead, count(*) FILTER (WHERE c.po < a.po) AS b_ahead
FROM b a JOIN b c ON a.raceId = c.raceId AND a.constructorId = c.constructorId AND a.driverId < c.driverId
GROUP BY ALL"""

QUALIFYING_BEST_TIMES_SQL = f"""WITH {_LAYER},
q AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY
        file_date DESC, driverId NULLS FIRST, constructorId NULLS FIRST, number NULLS FIRST,
        position NULLS FIRST, q1 NULLS FIRST, q2 NULLS FIRST, q3 NULLS FIRST) AS rn FROM qualifying) WHERE rn = 1),
t AS (SELECT qualifyId, raceId, driverId, s, i,
        CASE WHEN regexp_full_match(v, '\\d+:[0-5]\\d\\.\\d{{3}}')
             THEN CAST(split_part(v, ':', 1) AS INTEGER) * 60000
                + CAST(split_part(split_part(v, ':', 2), '.', 1) AS INTEGER) * 1000
                + CAST(split_part(v, '.', 2) AS INTEGER) END AS ms
      FROM (SELECT qualifyId, raceId, driverId, unnest(['q1', 'q2', 'q3']) AS s, unnest([0, 1, 2]) AS i,
              unnest([q1, q2, q3]) AS v FROM q))
SELECT qualifyId AS qualify_id, raceId AS race_id, any_value(driverId) AS driver_id,
  CAST(min(ms) AS INTEGER) AS best_ms, arg_min(s, (ms, i)) FILTER (WHERE ms IS NOT NULL) AS best_session,
  CAST(count(ms) AS INTEGER) AS sessions_timed
FROM t GROUP BY qualifyId, raceId"""

CHAMPIONSHIP_PROGRESSION_SQL = f"""WITH {_LAYER},
pr AS (SELECT res.raceId, res.driverId, CAST(sum(res.points) AS DOUBLE) AS pts, any_value(rac.year) AS yr,
         any_value(rac.date) AS dt FROM res JOIN rac ON res.raceId = rac.raceId GROUP BY ALL),
cal AS (SELECT DISTINCT yr, raceId, dt FROM pr),
cal2 AS (SELECT *, row_number() OVER (PARTITION BY yr ORDER BY dt, raceId) AS no FROM cal),
run AS (SELECT pr.*, cal2.no, sum(pts) OVER (PARTITION BY pr.yr, driverId ORDER BY cal2.no) AS cum
        FROM pr JOIN cal2 USING (raceId)),
st AS (SELECT c.raceId AS at_race, r.driverId,
         (SELECT r2.cum FROM run r2 WHERE r2.driverId = r.driverId AND r2.yr = c.yr AND r2.no <= c.no
          ORDER BY r2.no DESC LIMIT 1) AS cum_at
       FROM cal2 c JOIN (SELECT DISTINCT yr, driverId, min(no) OVER (PARTITION BY yr, driverId) AS first_no
                         FROM run) r ON r.yr = c.yr AND r.first_no <= c.no),
rk AS (SELECT at_race, driverId, rank() OVER (PARTITION BY at_race ORDER BY cum_at DESC) AS standing FROM st)
SELECT run.raceId AS race_id, run.driverId AS driver_id, run.yr AS race_year, run.dt AS race_date,
  run.pts AS points_in_race, run.cum AS cumulative_points, CAST(rk.standing AS INTEGER) AS standing
FROM run JOIN rk ON rk.at_race = run.raceId AND rk.driverId = run.driverId"""


def pit_stop_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Stints and the time lost in the pits per car and race.

    Stints are the lap spans between the start, each stop and the car's last
    lap. The time lost is, per stop, the in-lap plus the out-lap minus twice
    the car's median lap in that race. Everything is per (race, car), so the
    work spreads by race.
    """
    layer = _layer(spark, root)
    stops = layer["pit_stops"].select("race_id", "driver_id", "lap")
    laps = layer["lap_times"].select("race_id", "driver_id", "lap", "milliseconds")
    per_car = laps.groupBy("race_id", "driver_id").agg(
        F.max("lap").alias("last_lap"),
        F.percentile_approx("milliseconds", 0.5, 1000).alias("median_ms"))
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    marks = stops.select("race_id", "driver_id", "lap").distinct()
    stints = marks.withColumn("prev", F.coalesce(F.lag("lap").over(w), F.lit(0))).withColumn(
        "stint", F.col("lap") - F.col("prev"))
    in_out = (marks.select("race_id", "driver_id", F.explode(F.array(F.col("lap"), F.col("lap") + 1)).alias("lap"))
              .join(laps, ["race_id", "driver_id", "lap"]))
    lost = in_out.groupBy("race_id", "driver_id").agg(F.sum("milliseconds").alias("pit_laps_ms"),
                                                       F.count("milliseconds").alias("pit_laps"))
    summary = stints.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"), F.min("lap").alias("first_stop_lap"),
        F.max("lap").alias("last_stop_lap"), F.max("stint").alias("longest_stint"))
    out = summary.join(per_car, ["race_id", "driver_id"], "left").join(lost, ["race_id", "driver_id"], "left")
    final_stint = F.col("last_lap") - F.col("last_stop_lap")
    return out.select(
        "race_id", "driver_id", "stops", "first_stop_lap",
        F.greatest(F.col("longest_stint"), final_stint).alias("longest_stint"),
        (F.col("pit_laps_ms") - F.col("pit_laps") * F.col("median_ms")).cast("long").alias("pit_time_lost_ms"))


def constructor_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season, the share of starts ending in each status code."""
    set_up(spark)
    from pitwall.sources.raw import read_raw_table
    from pitwall.plans.processed import current_rows

    layer = _layer(spark, root)
    # The status code is not kept in the processed results, so it is read from the current raw rows.
    raw = current_rows(read_raw_table(spark, root, "results"), "results").select(
        F.col("raceId").alias("race_id"), F.col("constructorId").alias("constructor_id"),
        F.col("statusId").alias("status_id"))
    rows = raw.join(_race_info(layer, "race_year"), "race_id")
    counts = rows.groupBy("race_year", "constructor_id", "status_id").agg(F.count(F.lit(1)).alias("entries"))
    per_team = counts.groupBy("race_year", "constructor_id").agg(F.sum("entries").alias("starts"))
    return counts.join(per_team, ["race_year", "constructor_id"]).select(
        "race_year", "constructor_id", "status_id", "entries", "starts",
        (F.col("entries") / F.col("starts")).alias("share"))

CONSTRUCTOR_RELIABILITY_SQL = f"""WITH {_LAYER},
c AS (SELECT rac.year AS race_year, res.constructorId AS constructor_id, res.statusId AS status_id,
        count(*) AS entries FROM res JOIN rac ON res.raceId = rac.raceId GROUP BY ALL)
SELECT *, sum(entries) OVER (PARTITION BY race_year, constructor_id) AS starts,
  entries / sum(entries) OVER (PARTITION BY race_year, constructor_id) AS share FROM c"""

PIT_STOP_SUMMARY_SQL = f"""WITH {_LAYER},
ps AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY
         file_date DESC, lap NULLS FIRST, time NULLS FIRST, duration NULLS FIRST, milliseconds NULLS FIRST) AS rn
       FROM pit_stops) WHERE rn = 1),
d AS (SELECT *, CASE
        WHEN regexp_full_match(duration, '\\d+\\.\\d{{1,3}}') THEN
          CAST(split_part(duration, '.', 1) AS BIGINT) * 1000 + CAST(rpad(split_part(duration, '.', 2), 3, '0') AS INTEGER)
        WHEN regexp_full_match(duration, '\\d+:[0-5]\\d\\.\\d{{1,3}}') THEN
          CAST(split_part(duration, ':', 1) AS BIGINT) * 60000
          + CAST(split_part(split_part(duration, ':', 2), '.', 1) AS INTEGER) * 1000
          + CAST(rpad(split_part(duration, '.', 2), 3, '0') AS INTEGER) END AS parsed FROM ps)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
  max(milliseconds) AS longest_ms, CAST(sum(parsed) AS BIGINT) AS parsed_total_ms, max(lap) AS last_stop_lap
FROM d GROUP BY ALL"""


def overtakes_per_circuit(spark: SparkSession, root: str) -> DataFrame:
    """How much position changing each circuit sees: passes per race, from lap-by-lap running order.

    A pass is a lap row whose position is better than the car's previous lap
    row (as in position_changes); passes are summed per race and averaged per
    circuit over its races with laps.
    """
    layer = _layer(spark, root)
    laps = layer["lap_times"].select("race_id", "driver_id", "lap", "position")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    per_race = (laps.withColumn("__pass", F.col("position") < F.lag("position").over(w))
                .groupBy("race_id").agg(F.count(F.when(F.col("__pass"), 1)).alias("passes")))
    return per_race.join(_race_info(layer, "circuit_id"), "race_id").groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("races"), F.sum("passes").alias("passes"),
        F.avg("passes").alias("passes_per_race"))


OVERTAKES_PER_CIRCUIT_SQL = f"""WITH {_LAYER},
p AS (SELECT raceId, position < lag(position) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS passed FROM laps),
r AS (SELECT raceId, count(*) FILTER (WHERE passed) AS passes FROM p GROUP BY raceId)
SELECT rac.circuitId AS circuit_id, count(*) AS races, CAST(sum(r.passes) AS BIGINT) AS passes,
  avg(r.passes) AS passes_per_race
FROM r JOIN rac ON r.raceId = rac.raceId GROUP BY rac.circuitId"""

PIT_STOP_STRATEGY_SQL = f"""WITH {_LAYER},
ps AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops QUALIFY row_number() OVER (
         PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
car AS (SELECT raceId, driverId, max(lap) AS last_lap, quantile_disc(milliseconds, 0.5) AS median_ms
        FROM laps GROUP BY ALL),
st AS (SELECT raceId, driverId, lap, lap - coalesce(lag(lap) OVER (PARTITION BY raceId, driverId ORDER BY lap), 0)
         AS stint FROM ps),
pl AS (SELECT m.raceId, m.driverId, sum(l.milliseconds) AS pit_laps_ms, count(l.milliseconds) AS pit_laps
       FROM (SELECT raceId, driverId, lap AS x FROM ps UNION ALL SELECT raceId, driverId, lap + 1 FROM ps) m
       JOIN laps l ON l.raceId = m.raceId AND l.driverId = m.driverId AND l.lap = m.x GROUP BY ALL),
sm AS (SELECT raceId, driverId, count(*) AS stops, min(lap) AS first_stop_lap, max(lap) AS last_stop_lap,
         max(stint) AS longest FROM st GROUP BY ALL)
SELECT sm.raceId AS race_id, sm.driverId AS driver_id, sm.stops, sm.first_stop_lap,
  CASE WHEN car.last_lap IS NULL THEN sm.longest ELSE greatest(sm.longest, car.last_lap - sm.last_stop_lap) END
    AS longest_stint,
  CAST(pl.pit_laps_ms - pl.pit_laps * car.median_ms AS BIGINT) AS pit_time_lost_ms
FROM sm LEFT JOIN car USING (raceId, driverId) LEFT JOIN pl USING (raceId, driverId)"""


def stint_pace(spark: SparkSession, root: str) -> DataFrame:
    """Laps and mean lap time per stint (the laps between pit stops) for every car and race.

    A lap belongs to stint 1 + the number of the car's stops made on earlier
    laps (the in-lap closes its stint). Stops and laps are merged into one
    lap-ordered sequence per car, so the stint number is a running count, not
    a join of every lap with every stop.
    """
    layer = _layer(spark, root)
    laps = layer["lap_times"].select("race_id", "driver_id", "lap", "milliseconds", F.lit(0).alias("is_stop"))
    stops = layer["pit_stops"].select("race_id", "driver_id", "lap").distinct().select(
        "race_id", "driver_id", "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("is_stop"))
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap", "is_stop").rowsBetween(
        Window.unboundedPreceding, -1)
    seq = laps.unionByName(stops).withColumn("stint", F.coalesce(F.sum("is_stop").over(w), F.lit(0)) + 1)
    return seq.where(F.col("is_stop") == 0).groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("avg_lap_ms"))


STINT_PACE_SQL = f"""WITH {_LAYER},
ps AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops QUALIFY row_number() OVER (
         PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
s AS (SELECT l.raceId, l.driverId, l.lap, l.milliseconds,
        CAST(1 + (SELECT count(*) FROM ps WHERE ps.raceId = l.raceId AND ps.driverId = l.driverId AND ps.lap < l.lap)
             AS BIGINT) AS stint
      FROM laps l)
SELECT raceId AS race_id, driverId AS driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap,
  count(*) AS laps, avg(milliseconds) AS avg_lap_ms
FROM s GROUP BY ALL"""
