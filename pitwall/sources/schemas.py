"""Declared schemas of the eight raw datasets, as the source files carry them.

Column names and types are the raw ones, before any rename. ``file_date`` is
not in the files: it names the drop folder and is added on read.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw column lists, in file order (CSV binds by position).
RAW_DDL = {
    "circuits": "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
                "lat STRING, lng DOUBLE, alt DOUBLE, url STRING",
    "races": "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
             "time STRING, url STRING",
    "constructors": "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    "drivers": "driverId BIGINT, driverRef STRING, number STRING, code STRING, "
               "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
    "results": "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
               "position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
               "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed FLOAT, "
               "statusId STRING",
    "pit_stops": "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
                 "milliseconds INT",
    "lap_times": "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    "qualifying": "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
                  "position INT, q1 STRING, q2 STRING, q3 STRING",
}

DATASETS = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")

# How each dataset sits in a drop folder: relative path, format and reader options.
DROP_LAYOUT = {
    "circuits": ("circuits.csv", "csv", {"header": "true"}),
    "races": ("races.csv", "csv", {"header": "true"}),
    "constructors": ("constructors.json", "json", {}),
    "drivers": ("drivers.json", "json", {}),
    "results": ("results.json", "json", {}),
    "pit_stops": ("pit_stops.json", "json", {"multiLine": "true"}),
    "lap_times": ("lap_times", "csv", {"header": "false"}),
    "qualifying": ("qualifying", "json", {"multiLine": "true"}),
}

# Keys that identify a raw row within one drop.
RAW_KEYS = {
    "circuits": ("circuitId",),
    "races": ("raceId",),
    "constructors": ("constructorId",),
    "drivers": ("driverId",),
    "results": ("resultId", "raceId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
    "qualifying": ("qualifyId", "raceId"),
}


def raw_schema(dataset: str) -> StructType:
    """The declared schema of one raw dataset (without ``file_date``)."""
    return StructType.fromDDL(RAW_DDL[dataset])
