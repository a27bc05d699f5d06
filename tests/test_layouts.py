"""Files made up for the test, whose fields change from drop to drop."""

import json

import pytest
from pyspark.sql import functions as F

from pitwall.functions.columns import drop_midnight
from pitwall.plans.layouts import changes_on_record, load_as_sent
from pitwall.plans.loads import Lakehouse


def test_fields_are_added_missing_reordered_and_retyped(spark, tmp_path):
    def send(date, *rows):
        folder = tmp_path / date / "qualifying"
        folder.mkdir(parents=True)
        (folder / "part.json").write_text(json.dumps(rows))

    def load(date):
        load_as_sent(lake, str(tmp_path), "qualifying", date, drop_midnight(F.lit(date)))

    def stored(*columns):
        return sorted(map(tuple, spark.table(lake.table("qualifying")).select("qualify_id", *columns).collect()))

    lake = Lakehouse(spark)
    first = {"qualifyId": 1, "raceId": 5, "driverId": 7, "constructorId": 9, "number": 44, "position": 2, "q1": "1:20.000", "q2": "\\N", "q3": ""}
    send("2021-01-01", first, first | {"qualifyId": 2, "number": None})
    load("2021-01-01")
    assert changes_on_record(lake).count() == 0
    later = {"tyre": "soft", "q3": "", "q2": "1:19.000", "q1": "\\N", "position": "3", "constructorId": 9, "driverId": 7, "raceId": 5}
    send("2021-01-02", later | {"qualifyId": 1}, later | {"qualifyId": 3, "position": "\\N", "tyre": None})
    for _ in range(2):
        load("2021-01-02")
        assert stored("number", "position", "q1", "q2", "tyre") == [
            (1, 44, 3, None, "1:19.000", "soft"), (2, None, 2, "1:20.000", None, None), (3, None, None, None, "1:19.000", None)]
    assert sorted((r.field, r.change, r.declared, r.sent) for r in changes_on_record(lake).collect()) == [
        ("number", "missing", "int", None), ("position", "type", "int", "string"), ("tyre", "added", None, "string")]
    send("2021-01-03", first | {"qualifyId": 1, "number": 45})  # the old layout again: the tyre stays
    load("2021-01-03")
    assert stored("number", "tyre", "file_date")[0] == (1, 45, "soft", "2021-01-03")
    send("2021-01-04", first | {"position": "third"})
    with pytest.raises(Exception, match="position is no int: third"):
        load("2021-01-04")
    assert stored("number")[0] == (1, 45)
