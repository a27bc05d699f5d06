"""After an erasure every table is what it would be had the driver come without personal data."""

from pyspark.sql import functions as F

from pitwall.functions.columns import drop_midnight
from pitwall.plans.erasure import erase_person
from pitwall.plans.loads import PRESENTATION, Lakehouse, RawHistory, WithoutPeople
from pitwall.plans.versions import history_of, record_all_versions


class SomeDrops(RawHistory):
    """The first drop, which holds all earlier seasons, and the last two."""

    def all(self, dataset):
        return super().all(dataset).where(F.col("file_date").isin("2021-03-21", "2021-07-18", "2021-08-29"))


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_nothing_of_the_person_is_left_or_comes_back(spark, sf0001, monkeypatch):
    raw = SomeDrops(spark, sf0001)
    last, driver = raw.drops()[-1], 1
    clean = WithoutPeople(raw, spark.createDataFrame([(driver,)], "driver_id long"))
    lake, expected = Lakehouse(spark), Lakehouse(spark)
    for house, source in ((lake, raw), (expected, clean)):
        house.seed(source, last)
        house.seed_presentation(source, last)
    history = record_all_versions(spark, raw.all("drivers"))
    wanted = rows(history_of(clean.all("drivers"))[0])
    assert rows(history.rows()) != wanted
    reads = []
    with monkeypatch.context() as patched:
        patched.setattr(raw, "all", lambda dataset, read=raw.all: (reads.append(dataset), read(dataset))[1])
        erase_person(lake, raw, history, driver)
    assert "lap_times" not in reads and reads.count("races") == 1  # laps name nobody, and a season is looked up once
    for table in ("drivers", *PRESENTATION):
        assert rows(lake.read(table)) == rows(expected.read(table)), table
    assert rows(history.rows()) == wanted
    for folder in ("open", "closed"):  # the stored files themselves
        stored = spark.read.parquet(f"{history.path}/{folder}")
        assert stored.where((F.col("driverId") == driver) & F.coalesce("driverRef", "code", "nationality", "url").isNotNull()).count() == 0

    lake.load_dataset(raw, "drivers", last, drop_midnight(F.lit(last)))
    assert rows(lake.read("drivers")) == rows(expected.read("drivers"))
    again = raw.all("drivers").where(F.col("file_date") == last).drop("file_date").dropDuplicates(["driverId"])
    history.record(again, F.to_timestamp(F.lit("2022-01-01")))
    assert rows(history.rows()) == wanted
    history.erase(spark.createDataFrame([(driver,), (987654,)], "driverId long"))
    assert rows(history.rows()) == wanted
