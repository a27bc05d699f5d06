"""The driver ranking equals a brute-force power iteration over explicit edges."""

import numpy as np

from pitwall.plans.graph import driver_rank_scores


def _brute_force(rows):
    drivers = sorted({d for _, d, p in rows if p is not None})
    idx = {d: i for i, d in enumerate(drivers)}
    n = len(drivers)
    w = np.zeros((n, n))
    classified = [(r, d, p) for r, d, p in rows if p is not None]
    for r1, d1, p1 in classified:
        for r2, d2, p2 in classified:
            if r1 == r2 and d1 != d2 and p1 > p2:  # d1 placed behind d2: edge d1 -> d2
                w[idx[d1], idx[d2]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = s[out == 0].sum()
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += s[u] * w[u] / out[u]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - s).max() < 1e-14:
            s = new
            break
        s = new
    return {d: s[idx[d]] for d in drivers}


def test_rank_matches_brute_force(spark):
    # Made-up finishing orders: a tie, an unclassified car, a driver twice in one race, a driver never ahead.
    rows = [(1, 10, 1), (1, 20, 2), (1, 30, 3), (1, 40, None),
            (2, 20, 1), (2, 10, 2), (2, 30, 2), (2, 20, 4),
            (3, 30, 1), (3, 50, 2), (3, 10, 3),
            (4, 60, 1)]
    df = spark.createDataFrame(rows, "race_id long, driver_id long, position int")
    got = {r.driver_id: r.score for r in driver_rank_scores(df, tolerance=1e-13).collect()}
    expected = _brute_force(rows)
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for d, s in expected.items():
        assert abs(got[d] - s) < 1e-9
