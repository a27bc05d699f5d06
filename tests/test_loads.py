"""Stored loads: drop by drop equals the one-pass state, and repeating a drop changes nothing."""

from pyspark.sql import functions as F

from pitwall.functions.columns import drop_midnight
from pitwall.plans.loads import Lakehouse, RawHistory
from pitwall.plans.processed import processed_state


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _rows(df):
    return sorted((tuple(r) for r in df.drop("ingestion_date").collect()), key=_key)


def test_backfill_equals_one_pass_and_repeat_is_noop(spark, sf0001):
    raw = RawHistory(spark, sf0001)
    lake = Lakehouse(spark)
    loaded = lake.backfill(raw, stop_after=4)
    assert loaded.count() == 4
    rest = lake.backfill(raw)  # resumes after the stop
    drops = raw.drops()
    assert rest.count() == len(drops) - 4
    assert lake.backfill(raw).count() == 0
    for dataset in ("results", "drivers", "lap_times", "qualifying"):
        expected = processed_state(raw.all(dataset), dataset)
        assert _rows(lake.read(dataset)) == _rows(expected), dataset
    before = _rows(lake.read("results"))
    lake.load_drop(raw, drops[-1], drop_midnight(F.lit(drops[-1])))
    assert _rows(lake.read("results")) == before


def test_refresh_every_drop_equals_seeded_refresh(spark, sf0001):
    from pitwall.plans.loads import PRESENTATION, previous_drop

    raw = RawHistory(spark, sf0001)
    drops = raw.drops()
    replayed = Lakehouse(spark)
    for d in drops:
        replayed.refresh_drop(raw, d)
    seeded = Lakehouse(spark)
    prev = previous_drop(drops, drops[-1])
    seeded.seed(raw, prev)
    seeded.seed_presentation(raw, prev)
    seeded.refresh_drop(raw, drops[-1])
    for table in PRESENTATION:
        a = sorted((tuple(r) for r in replayed.read(table).collect()), key=_key)
        b = sorted((tuple(r) for r in seeded.read(table).collect()), key=_key)
        assert a == b, table
    again = sorted(tuple(r) for r in seeded.refresh_drop(raw, drops[-1]).collect())
    assert again == sorted(tuple(r) for r in seeded.presentation_counts().collect())


def test_full_reload_twice_and_existing_layers_survive(spark, sf0001):
    raw = RawHistory(spark, sf0001)
    lake = Lakehouse(spark)
    now = F.to_timestamp(F.lit("2021-08-29"))
    first = sorted(tuple(r) for r in lake.full_reload(raw, now).collect())
    second = sorted(tuple(r) for r in lake.full_reload(raw, now).collect())
    assert first == second
    assert lake.backfill(raw).count() == 0  # the reload recorded its drops
    assert dict(first)["results"] == processed_state(raw.all("results"), "results").count()
    # Opening the same layers again: a rebuild must not delete what this object did not create.
    reopened = Lakehouse(spark, location=lake.location, name=lake.name)
    reopened.rebuild()
    assert reopened.processed != lake.processed
    assert spark.table(f"{lake.processed}.results").count() == dict(first)["results"]
