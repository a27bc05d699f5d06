"""A withdrawn drop leaves what the other drops alone would have given; drift ends with a full reload."""

import os

import pytest
from pyspark.sql import functions as F

from pitwall.plans import jobs
from pitwall.plans import withdrawals as wd
from pitwall.plans.loads import PRESENTATION, Lakehouse, RawHistory
from pitwall.sources.schemas import DATASETS


def refreshed(spark, raw):
    lake = Lakehouse(spark)
    lake.seed(raw, raw.drops()[-1])
    lake.seed_presentation(raw, raw.drops()[-1])
    return lake


def rows(lake, table):
    return sorted(map(str, lake.read(table).collect()))


@pytest.mark.parametrize("folder,file_date", [("sf0.001", "2021-07-04"), ("odd", "2021-08-29"), ("sf0.001", "2021-03-21")])
def test_equals_a_history_without_the_drop(spark, data_dir, folder, file_date, monkeypatch):
    raw = RawHistory(spark, os.path.join(data_dir, folder))
    lake, expected = refreshed(spark, raw), refreshed(spark, wd.WithoutDrop(raw, file_date))
    before, reads = rows(lake, "results"), []
    with monkeypatch.context() as patched:
        patched.setattr(raw, "all", lambda dataset, read=raw.all: (reads.append(dataset), read(dataset))[1])
        wd.withdraw(lake, raw, file_date)
    assert reads.count("lap_times") == 1  # for the rows to fall back to
    assert rows(lake, "results") != before
    for _ in range(2 if file_date == "2021-07-04" else 1):  # withdrawing twice changes nothing
        for table in (*DATASETS, *PRESENTATION):
            assert rows(lake, table) == rows(expected, table), table
        wd.withdraw(lake, raw, file_date)
    wd.withdraw(lake, raw, "1999-01-01")
    assert rows(lake, "results") == rows(expected, "results")


def test_drift_of_a_renamed_team(spark, sf0001):
    raw = RawHistory(spark, sf0001)
    lake = Lakehouse(spark)
    lake.full_reload(raw, F.to_timestamp(F.lit("2021-08-29")))
    assert wd.presentation_drift(lake).count() == 0
    team, year = lake.read("constructor_standings").orderBy("race_year", "team").select("team", "race_year").first()
    table = lake.table("constructor_standings")
    renamed = lake.spark.table(table).withColumn("team", F.when((F.col("team") == team) & (F.col("race_year") == year), "Old name").otherwise(F.col("team")))
    lake.replace_seasons("constructor_standings", renamed.where(F.col("race_year") == year).checkpoint())
    assert [tuple(r) for r in wd.presentation_drift(lake).collect()] == [("constructor_standings", year, 1, 1)]


def test_drift_needs_only_the_datasets_it_compares(spark, sf0001, tmp_path):
    for dataset in ("results", "races", "circuits", "drivers", "constructors"):
        os.symlink(f"{sf0001}/{dataset}.parquet", tmp_path / f"{dataset}.parquet")
    expected = wd.presentation_drift(refreshed(spark, RawHistory(spark, sf0001)))
    assert sorted(jobs.presentation_drift(spark, str(tmp_path)).collect()) == sorted(expected.collect())
