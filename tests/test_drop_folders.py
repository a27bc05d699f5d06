"""Dated drop folders in the source layouts read back as the raw history they were written from."""

import os

from pyspark.sql import functions as F

from pitwall.plans.loads import DropFolders, Lakehouse, RawHistory
from pitwall.plans.processed import processed_state
from pitwall.sources.schemas import raw_schema


# The CSV writer trims spaces by default; source files keep them.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_arrays(df, splits, path):
    """Each split as its own file holding one JSON array (a multi-line reader reads one array per file)."""
    keyed = df.withColumn("__s", F.pmod(F.xxhash64(*df.columns), F.lit(splits)))
    for i in range(splits):
        part = keyed.where(F.col("__s") == i).drop("__s")
        part.agg(F.to_json(F.collect_list(F.struct(*part.columns)), {"pretty": "true"}).alias("value")).where(
            F.col("value") != "[]").coalesce(1).write.mode("append").text(path)


def _write_drops(raw: RawHistory, root: str, dates):
    # circuits.csv with a header, results.json one object per line, lap_times/ as headerless CSV splits.
    for d in dates:
        def rows(name):
            return raw.batch(name, d).select(*[f.name for f in raw_schema(name).fields])
        rows("circuits").coalesce(1).write.options(**KEEP_SPACES).option("header", "true").csv(
            os.path.join(root, d, "circuits.csv"))
        rows("results").coalesce(1).write.json(os.path.join(root, d, "results.json"))
        # pit_stops.json: one pretty-printed array; qualifying/: several array files.
        write_arrays(rows("pit_stops"), 1, os.path.join(root, d, "pit_stops.json"))
        write_arrays(rows("qualifying"), 2, os.path.join(root, d, "qualifying"))
        rows("lap_times").repartition(3).write.options(**KEEP_SPACES).option("header", "false").csv(
            os.path.join(root, d, "lap_times"))


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_drop_folders_match_raw_history(spark, sf0001, tmp_path):
    raw = RawHistory(spark, sf0001)
    dates = raw.drops()[:3]
    root = str(tmp_path / "landing")
    _write_drops(raw, root, dates)
    folders = DropFolders(spark, root)
    assert folders.drops() == dates
    for name in ("circuits", "results", "lap_times", "pit_stops", "qualifying"):
        got = sorted((tuple(r) for r in folders.all(name).collect()), key=_key)
        want = sorted((tuple(r) for r in raw.all(name).where(F.col("file_date").isin(dates)).collect()), key=_key)
        assert got == want, name
    assert folders.batch("races", dates[0]).count() == 0  # a dataset the drops lack reads as empty
    lake = Lakehouse(spark)
    lake.load_drop(folders, dates[0], F.to_timestamp(F.lit(dates[0])))
    expected = processed_state(raw.all("lap_times"), "lap_times", upto=dates[0])
    assert lake.read("lap_times").count() == expected.count()
