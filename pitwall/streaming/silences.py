"""Cars that stop sending laps while their race goes on.

Retirements and timing failures show first as silence. Each race is watched by
itself: its clock is the latest message of any car, and a car is reported as soon as
that clock is more than a set time past its last message. What is kept per race is one
row per car, so a stopped stream goes on from its checkpoint where it was. Some races
share one call to Python, as a call costs far more than the work on one race.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MESSAGES = "race_id bigint, driver_id bigint, lap int, elapsed_ms bigint"
SILENCES = "race_id bigint, driver_id bigint, last_lap int, silent_since_ms bigint"
# What is known of each car of a race: its last message and whether the silence after it was reported.
CARS = {"race_id": "int64", "driver_id": "int64", "elapsed_ms": "int64", "lap": "int64", "reported": "bool"}
CARS_DDL = ("race_id array<bigint>, driver_id array<bigint>, elapsed_ms array<bigint>, lap array<bigint>, "
            "reported array<boolean>")
# Races with consecutive ids that are watched in one call. A group's size does not depend on how many races there are.
RACES_PER_CALL = 50


def new_silences(cars: pd.DataFrame, messages: pd.DataFrame, silent_after_ms: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Silences that new messages show, and what is known of the cars after them; both have the columns ``CARS``.

    Messages without a column ``race_id`` are all of one race.
    """
    if "race_id" not in messages:
        messages = messages.assign(race_id=0)
    # Arrays, as frame operations would take longer than the work.
    race, car, sent, lap = (np.concatenate([known[c].to_numpy("int64") for known in (cars, messages)])
                            for c in ("race_id", "driver_id", "elapsed_ms", "lap"))
    reported = np.concatenate([cars["reported"].to_numpy(bool), np.zeros(len(messages), bool)])
    order = np.lexsort((lap, sent, car, race))
    race, car, sent, lap, reported = (a[order] for a in (race, car, sent, lap, reported))
    first_of_race = np.append(True, race[1:] != race[:-1])
    end = np.maximum.reduceat(sent, np.flatnonzero(first_of_race))[np.cumsum(first_of_race) - 1]
    last_of_car = np.append(first_of_race[1:] | (car[1:] != car[:-1]), True)
    last_at_time = last_of_car | np.append(sent[1:] != sent[:-1], True)  # with the largest lap
    first_at_time = np.flatnonzero(np.append(True, last_at_time[:-1]))
    reported = np.logical_or.reduceat(reported, first_at_time)
    race, car, sent, lap, end, last_of_car = (a[last_at_time] for a in (race, car, sent, lap, end, last_of_car))
    silent = np.where(last_of_car, end, np.append(sent[1:], 0)) - sent > silent_after_ms

    def rows(wanted: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(CARS, (a[wanted] for a in (race, car, sent, lap, silent | reported)))))

    return rows(silent & ~reported), rows(last_of_car)


def silent_cars(messages: DataFrame, silent_after_ms: int = 300_000) -> DataFrame:
    """A stream of silences from a stream of ``MESSAGES``, which each race sends in order of ``elapsed_ms``.

    A car is silent from its message at ``silent_since_ms`` if it sends nothing in the ``silent_after_ms`` after it
    while the race goes on for longer. One that returns and falls silent again is reported again. Messages without a
    race, driver, lap or time are left out. Ended races stay known, so that one may go on after any pause.
    """
    def watch(_races: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = state.get if state.exists else [[] for _ in CARS]
        found, cars = new_silences(pd.DataFrame(dict(zip(CARS, known))), pd.concat(batches), silent_after_ms)
        state.update(tuple(cars[c].tolist() for c in CARS))
        yield pd.DataFrame({"race_id": found["race_id"], "driver_id": found["driver_id"], "last_lap": found["lap"],
                            "silent_since_ms": found["elapsed_ms"]})

    together = messages.dropna().withColumn("races", F.floor(F.col("race_id") / RACES_PER_CALL))
    return together.groupBy("races").applyInPandasWithState(
        watch, SILENCES, CARS_DDL, "append", GroupStateTimeout.NoTimeout)


def report_silent_cars(spark: SparkSession, landing: str, reports: str, checkpoint: str,
                       silent_after_ms: int = 300_000) -> DataFrame:
    """Read the message files that have landed and return all silences reported so far.

    Reports are added to the Parquet folder ``reports``. Its log and the ``checkpoint`` are matched on a restart, so none
    is repeated or lost.
    """
    messages = spark.readStream.schema(MESSAGES).parquet(landing)
    query = (silent_cars(messages, silent_after_ms).writeStream.format("parquet").outputMode("append")
             .option("path", reports).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SILENCES).parquet(reports)
