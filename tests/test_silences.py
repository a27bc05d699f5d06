"""Silences found part by part equal those of a whole race seen at once."""

import random

import pandas as pd

from pitwall.session import fresh_folder
from pitwall.streaming.silences import CARS, MESSAGES, new_silences, report_silent_cars


def expected(sent, limit):
    end = max(t for _, t, _ in sent)
    return {(d, t, max(lap for e, u, lap in sent if (e, u) == (d, t))) for d, t, _ in sent
            if end > t + limit and not any(e == d and t < u <= t + limit for e, u, _ in sent)}


def test_parts_of_a_race_give_the_silences_of_the_whole():
    rng = random.Random(5)
    for _ in range(40):
        sent = sorted(((d, rng.randint(0, 60), lap) for d in range(4) for lap in range(rng.randint(1, 6))), key=lambda m: m[1])
        cuts = sorted(rng.sample(range(1, len(sent)), min(2, len(sent) - 1)))
        cars, found = pd.DataFrame(columns=list(CARS)), []
        for start, end in zip([0, *cuts], [*cuts, len(sent)]):
            part = pd.DataFrame(sent[start:end], columns=["driver_id", "elapsed_ms", "lap"])
            new, cars = new_silences(cars, part, 10)
            found += new[["driver_id", "elapsed_ms", "lap"]].itertuples(index=False, name=None)
        assert len(found) == len(set(found))
        assert set(found) == expected(sent, 10)


def test_races_are_watched_without_grouping_frames(monkeypatch):
    """Grouping a frame takes milliseconds, and there is a call per race and batch."""
    def slow(*_, **__):
        raise AssertionError("a frame was grouped")

    monkeypatch.setattr(pd.DataFrame, "groupby", slow)
    sent = pd.DataFrame([(1, 5, 1), (2, 6, 1), (2, 30, 2)], columns=["driver_id", "elapsed_ms", "lap"])
    found, cars = new_silences(pd.DataFrame(columns=list(CARS)), sent, 10)
    assert found["driver_id"].tolist() == [1, 2] and cars["reported"].tolist() == [True, False]


def test_races_watched_in_one_call_do_not_affect_each_other():
    """A call costs far more than the work on one race, so races share it."""
    sent = pd.DataFrame([(7, 1, 5, 1), (7, 2, 6, 1), (7, 2, 30, 2), (8, 2, 50, 1), (8, 1, 55, 1), (9, 1, 90, 1)],
                        columns=["race_id", "driver_id", "elapsed_ms", "lap"])
    found, cars = new_silences(pd.DataFrame(columns=list(CARS)), sent, 10)
    assert list(found[["race_id", "driver_id", "elapsed_ms"]].itertuples(index=False, name=None)) == [(7, 1, 5), (7, 2, 6)]
    later = pd.DataFrame([(8, 2, 80, 2)], columns=sent.columns)
    found, _ = new_silences(cars, later, 10)
    assert list(found[["race_id", "driver_id", "elapsed_ms"]].itertuples(index=False, name=None)) == [(8, 1, 55), (8, 2, 50)]


def test_stream_resumes_with_many_races_and_leaves_out_incomplete_messages(spark):
    landing, base = fresh_folder(spark, "landing"), fresh_folder(spark, "silences")
    races = [-3, 0, *range(40, 60), 10**12]
    parts = [[(r, d, 1, 10 * d) for r in races for d in (1, 2)] + [(None, 1, 1, 5), (0, None, 1, 5), (0, 1, None, 900), (0, 1, 9, None)],
             [(r, 2, 2, 20 + r % 7) for r in races for _ in range(2)], [(r, 2, 3, 100) for r in races]]
    for part in parts:
        spark.createDataFrame(part, MESSAGES).write.mode("append").parquet(landing)
        found = report_silent_cars(spark, landing, f"{base}/reports", f"{base}/ckpt", silent_after_ms=12)
    assert sorted(map(tuple, found.collect())) == sorted(
        silence for r in races for silence in ((r, 1, 1, 10), (r, 2, 2, 20 + r % 7)))
