"""Lap-time figures per circuit kept current from small stored summaries.

A summary holds the number of laps, a sketch of the drivers and one of the lap times,
over all drops so far. A new drop is summarised from its own laps, merged with the
summaries the last one left and stored beside them, so earlier laps are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.loads import RawHistory
from pitwall.session import fresh_folder, set_up
from pitwall.sources.raw import read_if_written

# Sizes of the sketches: distinct drivers are off by 0.7 % typically, quantile ranks by 0.3 %.
DRIVERS_LG_K, TIMES_K = 14, 2000


class LapFigures:
    """Summaries per drop and circuit, under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add_drop(self, raw: RawHistory, file_date: str) -> None:
        """Add one drop, the latest so far; adding it again replaces its summaries by equal ones.

        Repeated laps count once. Left out are untimed laps and those of races that the drop's calendar lacks.
        """
        calendar = raw.batch("races", file_date).select("raceId", F.col("circuitId").alias("circuit_id")).distinct()
        laps = raw.batch("lap_times", file_date).where("milliseconds IS NOT NULL").distinct().join(calendar, "raceId")
        new = laps.groupBy("circuit_id").agg(
            F.count("*").alias("laps"), F.hll_sketch_agg("driverId", F.lit(DRIVERS_LG_K)).alias("drivers"),
            F.kll_sketch_agg_bigint(F.col("milliseconds").cast("bigint"), F.lit(TIMES_K)).alias("times"))
        stored = self._summaries()
        if stored is not None:
            last = stored.where(F.col("file_date") < file_date).agg(F.max("file_date")).first()[0]
            new = new.unionByName(stored.where(F.col("file_date") == last).select(*new.columns)).groupBy("circuit_id").agg(
                F.sum("laps").alias("laps"), F.hll_union_agg("drivers").alias("drivers"),
                F.kll_merge_agg_bigint("times", F.lit(TIMES_K)).alias("times"))
        new.write.mode("overwrite").parquet(f"{self.path}/file_date={file_date}")

    def _summaries(self) -> DataFrame | None:
        stored = read_if_written(self.spark, self.path)
        return None if stored is None else stored.withColumn("file_date", F.col("file_date").cast("string"))

    def figures(self) -> DataFrame:
        """Per drop and circuit, over all laps up to that drop: their number, drivers, median and 90th percentile."""
        quantile = lambda q: F.kll_sketch_get_quantile_bigint("times", F.lit(q)).cast("int")
        return self._summaries().select(
            "file_date", "circuit_id", "laps", F.hll_sketch_estimate("drivers").cast("double").alias("drivers_estimate"),
            quantile(0.5).alias("p50_ms"), quantile(0.9).alias("p90_ms"))


def lap_figures_by_drop(spark: SparkSession, root: str) -> DataFrame:
    """How lap times at each circuit developed from drop to drop."""
    set_up(spark)
    raw, figures = RawHistory(spark, root), LapFigures(spark, fresh_folder(spark, "lap-figures"))
    for (file_date,) in sorted(raw.all("lap_times").select("file_date").distinct().collect()):
        figures.add_drop(raw, file_date)
    return figures.figures()
