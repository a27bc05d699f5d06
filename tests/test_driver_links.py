"""Typed names find their drivers, links are shortest paths, and summaries follow the laps."""

import os
from collections import defaultdict

import duckdb
import pytest

from pitwall.plans import driver_links as d
from pitwall.plans import lap_figures as lf


def test_names_with_typing_errors(spark):
    known = [(1, "Ana Ruiz"), (2, "Ana  Ruiz"), (3, "Bo Li"), (4, "Élodie Çelik"), (5, None), (6, "Q"), (7, "Bob Li")]
    typed = ["ANA RUIZ", "Ana Ruz", "Aan Ruiz", "Ana Ruizz", " bo   li ", "Elodie Çelik", "nobody", None, "", "q", "Ana Ruix"]
    got = d.match_names(spark.createDataFrame(list(enumerate(typed)), "entry_id long, entry_name string"),
                        spark.createDataFrame(known, "driver_id long, name string")).collect()
    found = {r.entry_id: (r.driver_id, r.matched_name) for r in got}
    ana, none = (1, "Ana Ruiz"), (None, None)
    assert [found[i] for i in range(len(typed))] == [ana, ana, ana, ana, (3, "Bo Li"), (4, "Élodie Çelik"), none, none, none, (6, "Q"), ana]


def test_links_are_shortest_paths(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    teams, mates = defaultdict(set), defaultdict(set)
    for race, team, driver in duckdb.sql(f"SELECT raceId, constructorId, driverId FROM read_parquet('{folder}/results.parquet')").fetchall():
        teams[race, team].add(driver)
    for cars in teams.values():
        for driver in cars:
            mates[driver] |= cars - {driver}
    steps, edge = {1: 0}, [1]
    while edge:
        edge = [m for driver in edge for m in mates[driver] if m not in steps and steps.setdefault(m, steps[driver] + 1)]
    expected = sorted((driver, len(own), steps.get(driver)) for driver, own in mates.items())
    assert sorted(map(tuple, d.teammate_links(spark, folder).collect())) == expected
    assert {r.links for r in d.teammate_links(spark, folder, driver=-5).collect()} == {None}


def test_figures_come_close_to_all_laps(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = duckdb.sql(f"""WITH l AS (SELECT DISTINCT l.*, r.circuitId FROM read_parquet('{folder}/lap_times.parquet') l
        JOIN read_parquet('{folder}/races.parquet') r ON l.raceId = r.raceId AND l.file_date = r.file_date WHERE milliseconds IS NOT NULL)
        SELECT d.file_date, circuitId, list_sort(list(milliseconds)), count(DISTINCT driverId)
        FROM l JOIN (SELECT DISTINCT file_date FROM read_parquet('{folder}/lap_times.parquet')) d ON l.file_date <= d.file_date GROUP BY ALL""").fetchall()
    got = {(r.file_date, r.circuit_id): r for r in lf.lap_figures_by_drop(spark, folder).collect()}
    assert set(got) == {r[:2] for r in rows}
    for day, circuit, times, drivers in rows:
        row = got[day, circuit]
        assert row.laps == len(times) and row.drivers_estimate == pytest.approx(drivers, rel=0.05)
        for q, value in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            ranks = [i for i, t in enumerate(times, 1) if t == value]
            assert ranks and min(abs(i - q * len(times)) for i in ranks) <= 0.01 * len(times) + 1
