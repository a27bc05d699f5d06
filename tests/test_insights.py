"""Checks for reports without an exact oracle: approximations within their error, stint invariants."""

from pyspark.sql import functions as F

from pitwall.plans import insights
from pitwall.plans.processed import ProcessedLayer


def test_approx_distinct_drivers_within_five_percent(spark, sf001):
    layer = ProcessedLayer(spark, sf001)
    exact = (layer["lap_times"].join(layer["races"].select("race_id", "race_year"), "race_id")
             .groupBy("race_year").agg(F.count_distinct("driver_id").alias("n")))
    got = insights.approx_distinct_drivers(spark, sf001).join(exact, "race_year").collect()
    assert got
    for r in got:
        assert abs(r.drivers_estimate - r.n) <= 0.05 * r.n


def test_approx_quantiles_are_laps_within_rank_error(spark, sf001):
    layer = ProcessedLayer(spark, sf001)
    laps = (layer["lap_times"].where(F.col("milliseconds").isNotNull())
            .join(layer["races"].select("race_id", "circuit_id"), "race_id")
            .groupBy("circuit_id").agg(F.sort_array(F.collect_list("milliseconds")).alias("ms")))
    times = {r.circuit_id: r.ms for r in laps.collect()}
    for r in insights.approx_lap_time_quantiles(spark, sf001).collect():
        ms = times[r.circuit_id]
        n = len(ms)
        assert r.laps == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            assert v in ms
            lo, hi = ms.index(v), n - 1 - ms[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_pit_stop_strategy_counts_stops(spark, sf001):
    got = insights.pit_stop_strategy(spark, sf001).collect()
    stops = ProcessedLayer(spark, sf001)["pit_stops"].groupBy("race_id", "driver_id").agg(
        F.count_distinct("lap").alias("n"), F.min("lap").alias("first"))
    expect = {(r.race_id, r.driver_id): (r.n, r.first) for r in stops.collect()}
    assert {(r.race_id, r.driver_id): (r.stops, r.first_stop_lap) for r in got} == expect
    for r in got:
        assert r.longest_stint is None or r.longest_stint >= 1


def test_pit_stop_parsed_total_equals_milliseconds(spark, sf001):
    rows = insights.pit_stop_summary(spark, sf001).collect()
    assert rows
    assert all(r.parsed_total_ms == r.total_ms for r in rows)
