"""How each raw dataset becomes its processed table.

One spec per dataset: key, layout and the column mapping from the raw drop
to the processed row. The same mapping serves a single drop's load and the
one-pass rebuild of the processed state from every drop, so both give the
same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, marker_to_null, race_timestamp
from pitwall.operators.dedupe import result_survivor

# Label written to data_source when the caller gives none.
DEFAULT_SOURCE = "Ergast API"


def _m(name: str, alias: str | None = None) -> Column:
    """A string column with the null marker made NULL."""
    return marker_to_null(name).alias(alias or name)


def _c(name: str, alias: str | None = None) -> Column:
    return F.col(name).alias(alias or name)


def _circuits() -> list[Column]:
    return [
        _c("circuitId", "circuit_id"), _m("circuitRef", "circuit_ref"), _m("name"), _m("location"),
        _m("country"), marker_to_null("lat").try_cast("double").alias("latitude"),
        _c("lng", "longitude"), _c("alt", "altitude"),
    ]


def _races() -> list[Column]:
    time = marker_to_null("time")
    return [
        _c("raceId", "race_id"), _c("year", "race_year"), _c("round"), _c("circuitId", "circuit_id"),
        _c("name"), _c("date"), time.alias("time"),
        race_timestamp(F.col("date"), time).alias("race_timestamp"),
    ]


def _constructors() -> list[Column]:
    return [
        _c("constructorId", "constructor_id"), _m("constructorRef", "constructor_ref"), _m("name"),
        _m("nationality"),
    ]


def _drivers() -> list[Column]:
    return [
        _c("driverId", "driver_id"), _m("driverRef", "driver_ref"), _m("number"), _m("code"),
        full_name("name").alias("name"), _c("dob"), _c("nationality"),
    ]


def _results() -> list[Column]:
    return [
        _c("resultId", "result_id"), _c("raceId", "race_id"), _c("driverId", "driver_id"),
        _c("constructorId", "constructor_id"), _c("number"), _c("grid"), _c("position"),
        _m("positionText", "position_text"), _c("positionOrder", "position_order"), _c("points"),
        _c("laps"), _m("time"), _c("milliseconds"), _c("fastestLap", "fastest_lap"), _c("rank"),
        _m("fastestLapTime", "fastest_lap_time"), _c("fastestLapSpeed", "fastest_lap_speed"),
    ]


def _pit_stops() -> list[Column]:
    return [
        _c("raceId", "race_id"), _c("driverId", "driver_id"), _c("stop"), _c("lap"), _c("time"),
        _c("duration"), _c("milliseconds"),
    ]


def _lap_times() -> list[Column]:
    return [
        _c("raceId", "race_id"), _c("driverId", "driver_id"), _c("lap"), _c("position"), _m("time"),
        _c("milliseconds"),
    ]


def _qualifying() -> list[Column]:
    return [
        _c("qualifyId", "qualify_id"), _c("raceId", "race_id"), _c("driverId", "driver_id"),
        _c("constructorId", "constructor_id"), _c("number"), _c("position"), _m("q1"), _m("q2"), _m("q3"),
    ]


@dataclass(frozen=True)
class DatasetSpec:
    """How one dataset is keyed, laid out and mapped from raw to processed."""

    name: str
    raw_key: tuple[str, ...]
    key: tuple[str, ...]
    mode: str                      # "replace": full snapshot per drop; "upsert": keyed merge
    partition_by: str | None       # processed layout column
    mapping: Callable[[], list[Column]]
    survivor_order: Callable[[], tuple[Column, ...]] | None = None  # picks among differing rows of a key
    # The source sends repeats of a key within one drop only as identical copies.
    copies_identical: bool = True

    def survivor(self) -> tuple[Column, ...]:
        """Order that picks one row among differing rows of one key in one drop."""
        return self.survivor_order() if self.survivor_order else ()


SPECS = {
    "circuits": DatasetSpec("circuits", ("circuitId",), ("circuit_id",), "replace", None, _circuits),
    "races": DatasetSpec("races", ("raceId",), ("race_id",), "replace", "race_year", _races),
    "constructors": DatasetSpec("constructors", ("constructorId",), ("constructor_id",), "replace",
                                None, _constructors),
    "drivers": DatasetSpec("drivers", ("driverId",), ("driver_id",), "replace", None, _drivers),
    "results": DatasetSpec("results", ("resultId", "raceId"), ("result_id", "race_id"), "upsert",
                           "race_block", _results, result_survivor, copies_identical=False),
    "pit_stops": DatasetSpec("pit_stops", ("raceId", "driverId", "stop"), ("race_id", "driver_id", "stop"),
                             "upsert", "race_block", _pit_stops),
    "lap_times": DatasetSpec("lap_times", ("raceId", "driverId", "lap"), ("race_id", "driver_id", "lap"),
                             "upsert", "race_block", _lap_times),
    "qualifying": DatasetSpec("qualifying", ("qualifyId", "raceId"), ("qualify_id", "race_id"), "upsert",
                              "race_block", _qualifying),
}


# Stored fact tables are laid out by blocks of consecutive race ids: one
# folder per block keeps the file count independent of the number of races,
# and a drop (recent races) rewrites only the last block or two.
RACES_PER_BLOCK = 1000


def race_block(col: str = "race_id") -> Column:
    return F.floor(F.col(col) / RACES_PER_BLOCK).cast("long")


def to_processed(spec: DatasetSpec, raw: DataFrame, source: str, ingestion_date: Column,
                 added: Sequence[str] = ()) -> DataFrame:
    """Map raw rows (one per key already) to processed rows with lineage columns, then the ``added`` ones as they are."""
    return raw.select(
        *spec.mapping(),
        F.lit(source).alias("data_source"),
        F.col("file_date"),
        ingestion_date.alias("ingestion_date"),
        *[raw[f"`{c}`"] for c in added],
    )
