"""Driver versions: stored recording equals the one-pass history, and reads equal the drops."""

from pyspark.sql import functions as F

from pitwall.operators.dedupe import first_per_key
from pitwall.plans import versions
from pitwall.sources.raw import read_raw_table


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_recorded_history_equals_one_pass(spark, sf0001):
    stored = sorted((tuple(r) for r in versions.history_record(spark, sf0001).collect()), key=_key)
    history, loads = versions.history_of(read_raw_table(spark, sf0001, "drivers"))
    assert stored == sorted((tuple(r) for r in history.collect()), key=_key)
    assert loads.count() == 12


def test_restore_equals_last_version(spark, sf0001):
    raw = read_raw_table(spark, sf0001, "drivers")
    last = raw.agg(F.max("file_date")).first()[0]
    expected = first_per_key(raw.where(F.col("file_date") == last), ["driverId"]).drop("file_date")
    got = versions.restore_rows(spark, sf0001)
    assert sorted((tuple(r) for r in got.collect()), key=_key) == sorted(
        (tuple(r) for r in expected.collect()), key=_key)


def test_drivers_merge_scenario_final_version(spark, sf0001):
    from pitwall.plans import row_changes

    rows = row_changes.drivers_merge_scenario(spark, sf0001).orderBy("driverId").collect()
    assert len(rows) == 20
    for i, r in enumerate(rows):
        for name in (r.forename, r.surname):
            assert name is None or name == name.upper()
        assert (r.updatedDate is not None) == (i < 10)
    assert rows[0].createdDate.isoformat() == "2021-03-28"


def test_history_summary_balances(spark, sf0001):
    summary = versions.history_summary(spark, sf0001).orderBy("version").collect()
    assert [r.version for r in summary] == list(range(12))
    assert summary[0].operation == "CREATE" and all(r.operation == "WRITE" for r in summary[1:])
    open_rows = 0
    for r in summary:
        open_rows += r.rows_opened - r.rows_closed
    last = versions.as_of_version(spark, sf0001, 11).count()
    assert open_rows == last
