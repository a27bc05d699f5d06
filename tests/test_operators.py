"""Small hand-built cases for the operators, with odd rows (NULLs, repeats, ties)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.functions.columns import duration_ms, lap_time_ms, race_timestamp
from pitwall.operators import changes as C
from pitwall.operators import history as H
from pitwall.operators.ranking import global_rank, grouped_rank


def test_merge_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c"), (None, "m")], "k long, v string")
    got = sorted(C.merge_upsert(target, source, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.v))
    assert [tuple(r) for r in got] == [(1, "a"), (2, "B"), (3, "c"), (None, "m"), (None, "n")]


def test_merge_upsert_rejects_conflicting_source_rows(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k long, v string")
    with pytest.raises(C.DuplicateSourceKeys):
        C.merge_upsert(target, source, ["k"])


def test_merge_columns_sets_null_and_stamps(spark):
    t0, t1 = dt.datetime(2021, 3, 21), dt.datetime(2021, 8, 29)
    target = spark.createDataFrame([(1, "r1", "5", t0, None), (2, "r2", "6", t0, None)],
                                   "id long, ref string, num string, created timestamp, updated timestamp")
    source = spark.createDataFrame([(1, "x", None), (3, "r3", "9")], "id long, ref string, num string")
    got = {r.id: r for r in C.merge_columns(target, source, ["id"], ["num"], t1, "created", "updated").collect()}
    assert (got[1].ref, got[1].num, got[1].created, got[1].updated) == ("r1", None, t0, t1)
    assert (got[2].num, got[2].updated) == ("6", None)
    assert (got[3].ref, got[3].created, got[3].updated) == ("r3", t1, None)


def test_update_and_delete_keep_null_predicate_rows(spark):
    df = spark.createDataFrame([(1, 3, 15.0), (2, None, 0.0), (3, 12, 0.0)], "id int, position int, points float")
    upd = {r.id: r.points for r in C.update_where(df, F.col("position") <= 10,
                                                  {"points": F.lit(11) - F.col("position")}).collect()}
    assert upd == {1: 8.0, 2: 0.0, 3: 0.0}
    kept = sorted(r.id for r in C.delete_where(df, F.col("position") > 10).collect())
    assert kept == [1, 2]


def test_global_rank_matches_brute_force(spark):
    values = [5.0, 3.0, 5.0, None, 1.0, 3.0, 9.0] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r.rank for r in global_rank(df, ["v"]).collect()}
    known = [v for v in values if v is not None]
    for i, v in enumerate(values):
        expect = 1 + (sum(1 for w in known if w > v) if v is not None else len(known))
        assert got[i] == expect


def test_grouped_rank_matches_brute_force(spark):
    rows = [(i, ["a", "b", None][i % 3], float((i * 7) % 5)) for i in range(60)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = {r.id: r.rank for r in grouped_rank(df, ["g"], ["v"]).collect()}
    for i, g, v in rows:
        assert got[i] == 1 + sum(1 for _, g2, v2 in rows if g2 == g and v2 > v)


def test_text_time_parsers(spark):
    df = spark.createDataFrame([("1:23.456", "22.5", "2021-05-02", "13:00:00"),
                                ("", "1:02.003", "2021-05-02", "\\N"),
                                (None, "junk", "2021-05-02", "25:61:00")],
                               "q string, d string, day string, t string")
    got = df.select(lap_time_ms("q").alias("q"), duration_ms("d").alias("d"),
                    race_timestamp(F.to_date("day"), F.col("t")).alias("ts")).collect()
    assert [tuple(r) for r in got] == [(83456, 22500, dt.datetime(2021, 5, 2, 13, 0)), (None, 62003, None),
                                       (None, None, None)]


def test_history_one_pass_equals_recording(spark, tmp_path):
    # Made-up versions of a tiny keyed table, including a key that returns to an old value.
    states = [[(1, "a"), (2, "b")], [(1, "a"), (2, "c")], [(1, "a")], [(1, "a"), (2, "b")]]
    table = H.HistoryTable(spark, str(tmp_path / "h"), ["k"])
    rows = []
    for v, state in enumerate(states):
        df = spark.createDataFrame(state, "k long, x string")
        if v == 0:
            table.start(df, dt.datetime(2021, 1, 1 + v))
        else:
            table.record(df, dt.datetime(2021, 1, 1 + v))
        rows += [(v, k, x) for k, x in state]
    stored = sorted(tuple(r) for r in table.rows().collect())
    versions = spark.createDataFrame(rows, "version int, k long, x string")
    one_pass = sorted(tuple(r) for r in H.history_from_versions(versions, ["k"]).collect())
    assert stored == one_pass == [(1, "a", 0, None), (2, "b", 0, 1), (2, "b", 3, None), (2, "c", 1, 2)]
    for v, state in enumerate(states):
        assert sorted(tuple(r) for r in table.as_of_version(v).collect()) == sorted(state)


def test_partition_sinks_touch_only_batch_partitions(spark, tmp_path):
    from pitwall.operators import partitions as W

    db = "sink_test"
    W.create_database(spark, db, str(tmp_path / db))
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d")], "k long, p long, v string")
    W.upsert(spark, first, f"{db}.up", ["k", "p"], "p")
    W.upsert(spark, spark.createDataFrame([(2, 1, "B"), (5, 2, "e")], "k long, p long, v string"),
             f"{db}.up", ["k", "p"], "p")
    got = sorted(tuple(r) for r in spark.table(f"{db}.up").select("k", "p", "v").collect())
    assert got == [(1, 1, "a"), (2, 1, "B"), (3, 2, "c"), (4, 3, "d"), (5, 2, "e")]
    W.overwrite_partitions(spark, first, f"{db}.ow", "p")
    W.overwrite_partitions(spark, spark.createDataFrame([(9, 2, "z")], "k long, p long, v string"), f"{db}.ow", "p")
    got = sorted(tuple(r) for r in spark.table(f"{db}.ow").select("k", "p", "v").collect())
    assert got == [(1, 1, "a"), (2, 1, "b"), (4, 3, "d"), (9, 2, "z")]
    W.drop_partitions_append(spark, first, f"{db}.dp", "p")
    W.drop_partitions_append(spark, spark.createDataFrame([(8, 3, "y")], "k long, p long, v string"),
                             f"{db}.dp", "p")
    got = sorted(tuple(r) for r in spark.table(f"{db}.dp").select("k", "p", "v").collect())
    assert got == [(1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (8, 3, "y")]


def test_large_folders_are_split_and_small_ones_are_not(spark, tmp_path):
    from pitwall.operators import partitions as W
    from pitwall.operators.profile import partition_profile

    W.create_database(spark, "files_test", str(tmp_path / "files_test"))
    rows = spark.range(60_000).select(F.col("id").alias("k"), F.when(F.col("id") < 100, F.col("id") % 3).otherwise(9).alias("p"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.shuffle.partitions": "61"}
    old = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        W.write_snapshot(rows, "files_test.t", "p")
        W.upsert(spark, rows.where("k < 60 OR k > 100").limit(50_000), "files_test.t", ["k", "p"], "p")
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    files = {r.p: (r.rows, r.files) for r in partition_profile(spark.table("files_test.t"), "p").collect()}
    assert {p: n for p, (n, _) in files.items()} == {0: 34, 1: 33, 2: 33, 9: 59_900}
    assert [files[p][1] for p in range(3)] == [1, 1, 1] and files[9][1] > 1


@pytest.mark.parametrize("k", [1, 2, 3, 5, 20])
def test_ranked_at_most_keeps_ties_at_the_cut(spark, k):
    from pitwall.operators.ranking import ranked_at_most

    values = [9.0, 7.0, 7.0, 7.0, 3.0, None, 1.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = sorted(r.id for r in ranked_at_most(df, "v", k).collect())
    known = [v for v in values if v is not None]

    def rank(v):
        return 1 + (sum(1 for w in known if w > v) if v is not None else len(known))

    assert got == sorted(i for i, v in enumerate(values) if rank(v) <= k)


def test_stored_expiry_matches_one_pass_and_marks_versions(spark, tmp_path):
    states = [[(1, "a"), (2, "b")], [(1, "a"), (2, "c")], [(1, "x")], [(1, "x"), (3, "d")]]
    table = H.HistoryTable(spark, str(tmp_path / "h"), ["k"])
    rows = []
    for v, state in enumerate(states):
        df = spark.createDataFrame(state, "k long, x string")
        when = dt.datetime(2021, 1, 1 + 7 * v)
        table.start(df, when) if v == 0 else table.record(df, when)
        rows += [(v, k, x) for k, x in state]
    with pytest.raises(ValueError):
        table.expire(dt.datetime(2021, 2, 1), hours=24)
    now = dt.datetime(2021, 1, 23)  # 168 h before is Jan 16: rows closed at versions 1 and 2 go
    remaining = sorted(tuple(r) for r in table.expire(now).collect())
    assert sorted(tuple(r) for r in table.rows().collect()) == remaining
    versions = spark.createDataFrame(rows, "version int, k long, x string")
    history = H.history_from_versions(versions, ["k"])
    loads = table.loads().select("version", "loaded_at")
    expected, lost = H.history_expire(history, loads, now)
    assert remaining == sorted(tuple(r) for r in expected.collect())
    assert sorted(r.version for r in lost.collect()) == [0, 1]
    retained = {r.version: r.retained for r in table.loads().collect()}
    assert retained == {0: False, 1: False, 2: True, 3: True}
    with pytest.raises(ValueError):
        table.as_of_version(0)
    assert sorted(tuple(r) for r in table.as_of_version(3).collect()) == [(1, "x"), (3, "d")]


def test_upsert_keeps_rows_of_a_null_partition(spark, tmp_path):
    from pitwall.operators import partitions as W

    db = "sink_null_test"
    W.create_database(spark, db, str(tmp_path / db))
    schema = "k long, p long, v string"
    W.upsert(spark, spark.createDataFrame([(1, None, "a"), (2, None, "b"), (3, 1, "c")], schema),
             f"{db}.t", ["k", "p"], "p")
    W.upsert(spark, spark.createDataFrame([(4, None, "d")], schema), f"{db}.t", ["k", "p"], "p")
    got = sorted(tuple(r) for r in spark.table(f"{db}.t").select("k", "v").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_grouped_rank_with_a_hot_group_split_over_partitions(spark):
    # One group holds most rows, so the range shuffle splits it over several partitions.
    rows = [(i, "hot" if i % 10 else ["a", None][i % 20 // 10], float((i * 37) % 23)) for i in range(800)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = {r.id: r.rank for r in grouped_rank(df, ["g"], ["v"]).collect()}
    for i, g, v in rows:
        assert got[i] == 1 + sum(1 for _, g2, v2 in rows if g2 == g and v2 > v)


def test_repeated_reload_does_not_double_partitions(spark, monkeypatch):
    """Partitions, the NULL one included, are dropped in several statements and then appended once."""
    from pitwall.operators import partitions as W
    from pitwall.session import fresh_folder, fresh_name

    monkeypatch.setattr(W, "DROPPED_AT_ONCE", 2)
    db = fresh_name("reload")
    W.create_database(spark, db, fresh_folder(spark, "reload"))
    rows = [(i, i % 5 or None) for i in range(20)]
    batch = spark.createDataFrame(rows, "k long, p long")
    for _ in range(3):
        W.drop_partitions_append(spark, batch, f"{db}.t", "p")
    assert sorted(tuple(r) for r in spark.table(f"{db}.t").select("k", "p").collect()) == sorted(rows)
    W.upsert(spark, spark.createDataFrame([(0, None), (1, 1), (30, 2)], "k long, p long"), f"{db}.t", ["k"], "p")
    assert spark.table(f"{db}.t").count() == 21


def test_repeated_record_after_a_stop_keeps_rows_single(spark, tmp_path, monkeypatch):
    from pitwall.operators.history import HistoryTable

    table = HistoryTable(spark, str(tmp_path / "history"), ["k"])
    rows = lambda v: spark.createDataFrame([(1, v), (2, "same")], "k long, v string")
    table.start(rows("a"), "2021-01-01 00:00:00")
    with monkeypatch.context() as stopped:
        stopped.setattr(HistoryTable, "_append_loads", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.record(rows("b"), "2021-01-02 00:00:00")
    table.record(rows("b"), "2021-01-02 00:00:00")
    assert sorted(r.v for r in table.rows().collect()) == ["a", "b", "same"]


def test_stored_rows_after_expiry_keep_what_closed_later(spark, tmp_path):
    table = H.HistoryTable(spark, str(tmp_path / "h"), ["k"])
    table.start(spark.createDataFrame([(1, "a"), (2, "b")], "k long, x string"), dt.datetime(2021, 1, 1))
    table.record(spark.createDataFrame([(1, "a"), (2, "b")], "k long, x string"), dt.datetime(2021, 1, 2))
    assert table.rows().count() == 2  # nothing has closed yet
    table.record(spark.createDataFrame([(1, "a"), (2, "c")], "k long, x string"), dt.datetime(2021, 1, 3))
    table.record(spark.createDataFrame([(1, "z"), (2, "c")], "k long, x string"), dt.datetime(2021, 2, 1))
    expected = [(1, "a", 0, 3), (1, "z", 3, None), (2, "c", 2, None)]
    key = lambda r: r[:2]
    assert sorted((tuple(r) for r in table.expire(dt.datetime(2021, 2, 1)).collect()), key=key) == expected
    assert sorted((tuple(r) for r in table.rows().collect()), key=key) == expected
    assert table.rows().columns == ["k", "x", "valid_from", "valid_to"]
    assert sorted(tuple(r) for r in table.as_of_version(2).collect()) == [(1, "a"), (2, "c")]


def test_only_a_missing_path_counts_as_nothing_written(spark, tmp_path):
    from pitwall.sources.raw import read_if_written

    assert read_if_written(spark, str(tmp_path / "none")) is None
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"made up for this test: not a Parquet file")
    with pytest.raises(Exception):
        read_if_written(spark, str(broken))


def test_merge_accepts_several_source_rows_without_a_key(spark):
    from pitwall.operators.changes import merge_upsert

    rows = lambda *r: spark.createDataFrame(list(r), "k long, x string")
    merged = merge_upsert(rows((1, "a"), (None, "old")), rows((1, "b"), (None, "c"), (None, "d")), ["k"])
    assert sorted(r.x for r in merged.collect()) == ["b", "c", "d", "old"]
