"""Long histories are shuffled once, counted before they are joined, and simulated in pieces."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.operators import partitions as W
from pitwall.operators.history import history_step
from pitwall.plans import quality, season_analysis
from pitwall.plans.loads import Lakehouse, RawHistory, refreshed_standings
from pitwall.plans.processed import stored_state
from pitwall.session import fresh_folder, fresh_name
from pitwall.sources.raw import raw_tables


def plan(df, kind="executedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_ids_are_counted_before_they_are_looked_up(spark, sf0001):
    joins = plan(quality.missing_references(raw_tables(spark, sf0001)), "optimizedPlan").split("Join LeftOuter")[1:]
    assert len(joins) == len(quality.RELATIONS)
    assert all("Aggregate" in join.splitlines()[1] for join in joins)


def test_race_trace_shuffles_laps_once(spark, sf0001):
    assert plan(season_analysis.race_trace(spark, sf0001)).count("Exchange") == 1


def test_quality_report_shuffles_whole_rows_once(spark, sf0001):
    rows = [line for line in plan(quality.quality_row(raw_tables(spark, sf0001), "lap_times")).splitlines()
            if "Exchange hashpartitioning" in line and "lap#" in line]
    assert rows == []


@pytest.mark.parametrize("dataset", ["lap_times", "results", "pit_stops", "qualifying"])
def test_facts_are_shuffled_once_to_be_stored(spark, sf0001, dataset):
    stored = stored_state(RawHistory(spark, sf0001).all(dataset), dataset)
    assert plan(stored.sortWithinPartitions("race_block")).count("Exchange") == 1


def test_chances_do_not_depend_on_how_many_seasons_are_held_at_once(spark, monkeypatch):
    rows = [(r, d, float((r * d) % 7)) for r in range(1, 6) for d in range(1, 9) if (r + d) % 3]
    points = spark.createDataFrame(rows, "race_id long, driver_id long, points float")
    whole = sorted(map(tuple, season_analysis.chances(points, 4, seasons=2000).collect()))
    monkeypatch.setattr(season_analysis, "VALUES_AT_ONCE", 1000)
    assert sorted(map(tuple, season_analysis.chances(points, 4, seasons=2000).collect())) == whole


def test_many_partitions_are_written_by_several_tasks_per_core(spark):
    db = fresh_name("many")
    W.create_database(spark, db, fresh_folder(spark, "many"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionNum", None)
    rows = spark.range(40_000).select("id", F.rand(1).alias("x"), (F.col("id") % 40).alias("p"))
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        W.overwrite_partitions(spark, rows, f"{db}.t", "p")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
    tasks = spark.table(f"{db}.t").select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct().count()
    assert tasks > 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionNum", None) == before


def test_tables_of_many_partitions_hold_one_file_per_folder(spark):
    """No checksum files beside the data, neither from the first batch nor from later ones."""
    db, folder = fresh_name("small"), fresh_folder(spark, "small")
    W.create_database(spark, db, folder)
    for first in (0, 3):
        W.overwrite_partitions(spark, spark.range(first, 12).select("id", (F.col("id") % 4).alias("p")), f"{db}.t", "p")
        files = [f.name for f in Path(folder.removeprefix("file:"), "t").glob("p=*/*")]
        assert len(files) == 4 and all(f.endswith(".parquet") for f in files)
    assert sorted(r.id for r in spark.table(f"{db}.t").collect()) == list(range(3, 12))


def test_first_drop_of_a_fact_is_stored_with_one_shuffle(spark, monkeypatch):
    """The rows written are dealt out once, and the fixed one of differing repeats is kept."""
    written = []
    monkeypatch.setattr(W, "write_snapshot", lambda df, *args, write=W.write_snapshot, **options: (
        written.append((df, options)), write(df, *args, **options)))
    laps = spark.createDataFrame([(r, 1, lap, p, "1:30.000", 90_000, "2021-03-21") for r in (7, 1007) for lap in (1, 2) for p in (4, 3)],
                                 "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string")
    raw = RawHistory(spark, "unused")
    monkeypatch.setattr(raw, "all", lambda dataset: laps)
    lake = Lakehouse(spark)
    assert lake.load_dataset(raw, "lap_times", "2021-03-21", "2021-03-22") == (8, 4)
    [(rows, options)] = written
    assert options["in_order"] and plan(rows.sortWithinPartitions("race_block")).count("Exchange") == 1
    assert {(r.position, str(r.ingestion_date)) for r in lake.read("lap_times").collect()} == {(3, "2021-03-22 00:00:00")}


def test_standings_of_all_drops_are_read_in_one_pass(spark, sf0001, monkeypatch):
    """However many drops seasons were last touched by, results are read twice: for those drops, and for the rows."""
    raw, reads = RawHistory(spark, sf0001), []
    monkeypatch.setattr(raw, "all", lambda dataset, read=raw.all: (reads.append(dataset), read(dataset))[1])
    rebuilt = refreshed_standings(raw, raw.drops()[-1], "source")
    assert set(rebuilt) == {"driver_standings", "constructor_standings"}
    assert reads.count("results") == 3  # one of them for the list of drops


def test_names_are_looked_up_once_for_all_presentation_tables(spark, sf0001, monkeypatch):
    raw, reads = RawHistory(spark, sf0001), []
    monkeypatch.setattr(raw, "all", lambda dataset, read=raw.all: (reads.append(dataset), read(dataset))[1])
    Lakehouse(spark).seed_presentation(raw, "2021-08-29")
    assert [reads.count(d) for d in ("circuits", "races", "constructors", "drivers")] == [1, 1, 1, 1]


def test_a_version_opens_its_rows_with_one_join(spark):
    """Missing values are equal, a key that comes back is new, and unchanged rows keep the version they came with."""
    old = spark.createDataFrame([(1, None, 0), (2, "b", 1), (3, "c", 0), (4, None, 1)], "id int, name string, valid_from int")
    new = spark.createDataFrame([(1, None), (2, None), (4, "d"), (5, None), (None, "e")], "id int, name string")
    closed, opened = history_step(old, new, ["id"], 2)
    assert sorted(map(str, closed.collect())) == sorted(map(str, spark.createDataFrame(
        [(2, "b", 1, 2), (3, "c", 0, 2), (4, None, 1, 2)], "id int, name string, valid_from int, valid_to int").collect()))
    assert {tuple(r) for r in opened.collect()} == {
        (1, None, 0, None), (2, None, 2, None), (4, "d", 2, None), (5, None, 2, None), (None, "e", 2, None)}
    assert plan(opened, "optimizedPlan").count("Join") == 1


def test_long_facts_are_packed_tightly(spark, sf0001):
    lake = Lakehouse(spark)
    lake.seed(RawHistory(spark, sf0001), "2021-08-29", ["lap_times"])
    files = spark.table(lake.table("lap_times")).select(F.input_file_name()).distinct().collect()
    assert files and all(".zstd." in file for file, in files)
