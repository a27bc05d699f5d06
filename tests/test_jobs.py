"""Load jobs end in the state the drops define."""

from pyspark.sql import functions as F

from pitwall.plans import jobs
from pitwall.plans.loads import RawHistory
from pitwall.plans.processed import ProcessedLayer
from pitwall.sources.schemas import DATASETS


def _rows(df):
    return sorted(tuple(r) for r in df.drop("ingestion_date").collect())


def test_ingest_results_and_lap_times_equal_processed_state(spark, sf001):
    layer = ProcessedLayer(spark, sf001)
    raw = RawHistory(spark, sf001)
    for name in ("results", "lap_times"):
        assert _rows(jobs.ingest_dataset(raw, raw, name, raw.drops()[-1])) == _rows(layer[name])


def test_load_drop_counts(spark, sf001):
    layer = ProcessedLayer(spark, sf001)
    got = {r.dataset: (r.rows_in, r.rows_stored) for r in jobs.load_drop(spark, sf001).collect()}
    assert set(got) == set(DATASETS)
    for d in DATASETS:
        raw = layer.raw(d)
        last = raw.agg(F.max("file_date")).first()[0]
        rows_in = raw.where(F.col("file_date") == "2021-08-29").count() if last >= "2021-08-29" else 0
        assert got[d] == (rows_in, layer[d].count()), d
