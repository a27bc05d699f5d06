"""All-time and period dominance over the rescored top-ten table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import global_rank, ranked_at_most
from pitwall.session import checkpoint_root


def dominance(calculated: DataFrame, by: str, min_races: int, years: tuple[int, int] | None = None) -> DataFrame:
    """Count, sum and mean of rescored points per name, for names with enough finishes.

    The season filter applies before the threshold; namesakes merge and a NULL
    name is one group.
    """
    rows = calculated
    if years is not None:
        rows = rows.where(F.col("race_year").between(years[0], years[1]))
    return (rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    ).where(F.col("total_races") >= min_races))


def dominance_ranked(calculated: DataFrame, by: str, min_races: int, rank_name: str) -> DataFrame:
    """``dominance`` with a competition rank by mean points (threshold first, then rank)."""
    return global_rank(dominance(calculated, by, min_races), ["avg_points"], name=rank_name)


def top_by_year(calculated: DataFrame, by: str, min_races: int, k: int) -> DataFrame:
    """Season-by-season figures for the names ranked k or better all-time (ties at the cut kept)."""
    # The rescored rows feed both the cut and the per-season figures: store them once.
    checkpoint_root(calculated.sparkSession)
    calculated = calculated.checkpoint(eager=True)
    # Only the names ranked k or better are needed: a cut at the k-th largest mean, no full ranking.
    top = ranked_at_most(dominance(calculated, by, min_races), "avg_points", k).where(
        F.col(by).isNotNull()).select(by)
    return (calculated.join(top, by, "left_semi")
            .groupBy("race_year", by).agg(
                F.count(F.lit(1)).alias("total_races"),
                F.sum("calculated_points").cast("long").alias("total_points"),
                F.avg("calculated_points").alias("avg_points"),
            ))
