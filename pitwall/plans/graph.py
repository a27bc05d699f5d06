"""Link-analysis ranking of drivers over the 'finished behind' graph.

An edge goes from each classified result to every classified result of
another driver placed ahead of it in the same race; weights add up over
races. The graph is never materialised as pairs: within a race, the mass a
driver receives from everyone behind is a suffix sum over the finishing
order, so each power iteration is a per-race window plus a per-driver
aggregate, spread over the cluster by race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.processed import ProcessedLayer
from pitwall.session import checkpoint_root, set_up

DAMPING = 0.85


def _behind_sum(rows: DataFrame, value: str) -> DataFrame:
    """Per result row, the sum of ``value`` over rows of other drivers placed strictly behind it."""
    behind = Window.partitionBy("race_id").orderBy("position").rangeBetween(1, Window.unboundedFollowing)
    own = Window.partitionBy("race_id", "driver_id").orderBy("position").rangeBetween(1, Window.unboundedFollowing)
    return rows.withColumn(
        "__in", F.coalesce(F.sum(value).over(behind), F.lit(0.0)) - F.coalesce(F.sum(value).over(own), F.lit(0.0)))


def _ahead_count(rows: DataFrame) -> DataFrame:
    """Per result row, how many rows of other drivers are placed strictly ahead of it."""
    ahead = Window.partitionBy("race_id").orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("race_id", "driver_id").orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("__out", F.count(F.lit(1)).over(ahead) - F.count(F.lit(1)).over(own))


def driver_rank_scores(results: DataFrame, tolerance: float = 1e-12, max_iterations: int = 200) -> DataFrame:
    """driver_id, score: the damped link-analysis fixed point; scores sum to 1."""
    spark = results.sparkSession
    checkpoint_root(spark)
    rows = results.where(F.col("position").isNotNull() & F.col("driver_id").isNotNull()).select(
        "race_id", "driver_id", "position")
    out_weight = _ahead_count(rows).groupBy("driver_id").agg(F.sum("__out").cast("double").alias("w"))
    nodes = out_weight.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("driver_id", F.lit(0.0).alias("score"))
    scores = nodes.select("driver_id", "w", F.lit(1.0 / n).alias("s"))
    dangling = nodes.where(F.col("w") == 0).count() / n
    rows = rows.checkpoint(eager=True)
    for _ in range(max_iterations):
        share = rows.join(scores.select("driver_id", F.try_divide(F.col("s"), F.col("w")).alias("share")).where(
            F.col("share").isNotNull()), "driver_id", "left").fillna(0.0, ["share"])
        received = _behind_sum(share, "share").groupBy("driver_id").agg(F.sum("__in").alias("inflow"))
        new = scores.join(received, "driver_id", "left").select(
            "driver_id", "w", F.col("s").alias("old"),
            ((1 - DAMPING) / n + DAMPING * (F.coalesce("inflow", F.lit(0.0)) + dangling / n)).alias("s"))
        new = new.checkpoint(eager=True)
        # One small job per iteration: the change, and the dangling mass the next step spreads.
        delta, dangling = new.agg(F.max(F.abs(F.col("s") - F.col("old"))),
                                  F.coalesce(F.sum(F.when(F.col("w") == 0, F.col("s"))), F.lit(0.0))).first()
        scores = new.drop("old")
        if delta < tolerance:
            return scores.select("driver_id", F.col("s").alias("score"))
    raise RuntimeError(f"scores still change by {delta} after {max_iterations} iterations")


def driver_rank_graph(spark: SparkSession, root: str) -> DataFrame:
    """Link-analysis score per driver from every race's finishing order."""
    set_up(spark)
    return driver_rank_scores(ProcessedLayer(spark, root)["results"])
