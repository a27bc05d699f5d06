"""Keyed state from a stream of drops, kept in a stored table.

Files are read as a stream, in arrival order.
Each micro-batch is folded into a stored table with ``foreachBatch``: per key
the row of the latest drop wins, so a drop delivered twice or a batch
replayed after a restart changes nothing, and late rows of earlier races
simply join their race. Progress lives in the checkpoint location; the state
table is laid out by race blocks and only the blocks a batch touches are
rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators.dedupe import latest_per_key
from pitwall.operators.partitions import by_partition, touched_partitions
from pitwall.plans.datasets import race_block
from pitwall.session import checkpoint_root
from pitwall.sources.raw import read_if_written


def fold_into_state(spark: SparkSession, batch: DataFrame, state_path: str, keys: Sequence[str],
                    survivor: Sequence[Column], race_col: str) -> None:
    """Merge one micro-batch into the state table: latest drop per key wins."""
    stored = read_if_written(spark, state_path)
    batch = batch.withColumn("race_block", race_block(race_col))
    if stored is None:
        # The first batch may hold a long history. Dealt out by ranges of races, it is stored as it is grouped.
        first = latest_per_key(batch.repartitionByRange(race_col), ["race_block", *keys], survivor)
        _write_blocks(first, state_path)
        return
    checkpoint_root(spark)
    incoming = latest_per_key(batch, keys, survivor).checkpoint(eager=True)
    for touched in touched_partitions(incoming, "race_block"):
        merged = stored.where(touched).unionByName(incoming.where(touched))
        rows = latest_per_key(merged, keys, survivor).checkpoint(eager=True)
        _write_blocks(by_partition(rows, "race_block"), state_path)


def _write_blocks(rows: DataFrame, state_path: str) -> None:
    """Replace the race blocks that ``rows`` holds."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("race_block").parquet(state_path))


def run_drop_stream(spark: SparkSession, landing: str, schema: StructType, keys: Sequence[str],
                    state_path: str, checkpoint: str, race_col: str = "raceId",
                    survivor: Sequence[Column] = (), files_per_batch: int = 1000) -> DataFrame:
    """Process every file that has landed (available-now trigger) and return the state table.

    The state does not depend on ``files_per_batch``: more files per micro-batch
    mean fewer rewrites of the touched blocks.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        fold_into_state(spark, batch, state_path, keys, survivor, race_col)

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(state_path).drop("race_block")


def season_points(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points and wins per season and driver over current results joined to their race."""
    return (results.join(races.select("race_id", "race_year"),
                         results["raceId"] == races["race_id"])
            .groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
                F.sum("points").cast("double").alias("total_points"),
                F.count(F.when(F.col("position") == 1, 1)).alias("wins")))


def lap_leaderboard(laps: DataFrame) -> DataFrame:
    """Per race and car: last lap, position there, laps run and elapsed time (NULL if any lap is untimed).

    ``laps`` has one row per race, driver and lap, as the state keeps them.
    """
    return laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.max("lap").alias("last_lap"), F.max_by("position", "lap").alias("position"),
        F.count("lap").alias("laps"),
        F.when(F.count(F.when(F.col("milliseconds").isNull(), 1)) == 0, F.sum("milliseconds"))
        .cast("long").alias("elapsed_ms"))
