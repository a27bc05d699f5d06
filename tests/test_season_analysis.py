"""Traces, splits, chances and patterns equal brute-force versions on small made-up seasons."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest

from pitwall.plans import quarantine as q
from pitwall.plans import season_analysis as s
from pitwall.plans.loads import RawHistory
from tests.oracle import assert_same

CASES = [(s.race_trace, s.RACE_TRACE_SQL), (s.driver_age_curve, s.DRIVER_AGE_CURVE_SQL), (q.quarantine_results, q.QUARANTINE_RESULTS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_dir, query, sql, folder):
    folder = os.path.join(data_dir, folder)
    assert_same(query(spark, folder), folder, sql)


def test_trace_with_gaps_and_ties(spark):
    rows = [(1, 1, 1, 100), (1, 1, 2, 100), (1, 2, 1, 100), (1, 2, 2, 150), (1, 3, 1, None), (1, 3, 2, 90), (1, 4, 2, 50), (1, 5, 1, 130), (1, 5, 3, 9)]
    got = sorted(map(tuple, s.trace(spark.createDataFrame(rows, "race_id long, driver_id long, lap int, milliseconds int")).collect()))
    assert got == [(1, 1, 1, 100, 0, None), (1, 1, 2, 200, 0, None), (1, 2, 1, 100, 0, None), (1, 2, 2, 250, 50, 50), (1, 3, 1, None, None, None),
                   (1, 3, 2, None, None, None), (1, 4, 2, None, None, None), (1, 5, 1, 130, 30, 30), (1, 5, 3, None, None, None)]


def test_split_equals_a_direct_solution(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 12), rng.randint(1, 9), rng.randint(1, 20)) for _ in range(300)] + [(99, 99, 7), (1, 1, 3), (1, 1, 3)]
    drivers, cars = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    wide, m = np.zeros((len(rows), len(drivers) + len(cars))), np.mean([r[2] for r in rows])
    for i, (d, c, _) in enumerate(rows):
        wide[i, drivers.index(d)] = wide[i, len(drivers) + cars.index(c)] = 1
    value = np.linalg.solve(wide.T @ wide + np.eye(wide.shape[1]), wide.T @ (np.array([r[2] for r in rows]) - m))
    got = {r.driver_id: r for r in s.split_levels(spark.createDataFrame(rows, "driver_id long, car int, position int")).collect()}
    for i, d in enumerate(drivers):
        own = [r for r in rows if r[0] == d]
        expected = (len(own), np.mean([r[2] for r in own]), m + value[i], m + np.mean([value[len(drivers) + cars.index(r[1])] for r in own]))
        assert tuple(got[d])[1:] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("left", [0, 3])
def test_chances_equal_a_count_of_all_outcomes(spark, left):
    points = {1: {10: 25.0, 11: 18.0, 12: 15.0}, 2: {11: 25.0, 10: 18.0, 13: 12.5}, 3: {12: 25.0, 13: 18.0}, 4: {14: 0.0}}
    rows = [(r, d, p) for r, by in points.items() for d, p in by.items()]
    first, three, outcomes = Counter(), Counter(), list(itertools.product(points, repeat=left))
    for repeated in outcomes:
        total = {d: sum(points[r].get(d, 0) for r in (*points, *repeated)) for d in range(10, 15)}
        for d in total:
            rank = 1 + sum(x > total[d] for x in total.values())
            first[d] += rank == 1
            three[d] += rank <= 3
    frame = spark.createDataFrame(rows, "race_id long, driver_id long, points float")
    got = sorted(map(tuple, s.chances(frame, left).collect()))
    for d, so_far, races_left, expected, title, top in got:
        known = sum(by.get(d, 0) for by in points.values())
        assert (so_far, races_left, expected) == (known, left, known * (1 + left / 4))
        assert (title, top) == pytest.approx((first[d] / len(outcomes), three[d] / len(outcomes)), abs=0.01 if left else 0)
    assert len(got) == 5 and got == sorted(map(tuple, s.chances(frame, left).collect()))


def test_patterns_equal_a_plain_count(spark):
    rng = random.Random(6)
    stops = [(race, car, rng.randint(1, 50)) for race in range(3) for car in range(20) for _ in range(rng.randint(0, 4))] + [(9, 1, 5)]
    tenths = {}
    for race, car, lap in sorted(stops, key=lambda x: x[2]):
        if race < 3:
            tenths.setdefault((race, car), []).append(-(-10 * lap // 50))
    counts = Counter(p for seq in tenths.values() for p in {c for n in range(1, 5) for c in itertools.combinations(seq, n)})
    expected = {"-".join(map(str, p)): (len(p), n) for p, n in counts.items() if n >= 0.1 * len(tenths)}
    got = s.stop_patterns(spark.createDataFrame(stops, "race_id long, driver_id long, lap int"),
                          spark.createDataFrame([(0, 50), (1, 50), (2, 50), (9, 0)], "race_id long, distance int"), 0.1)
    assert {r.pattern: (r.stops, r.cars) for r in got.collect()} == expected


def test_sound_and_faulty_results_are_the_distinct_input(spark, data_dir):
    raw = RawHistory(spark, os.path.join(data_dir, "odd"))
    checked = q.with_reasons(raw)
    assert checked.drop("reasons").exceptAll(raw.all("results").distinct().select(*checked.drop("reasons").columns)).count() == 0
    assert checked.count() == raw.all("results").distinct().count()
