"""Finding drivers by mistyped names, and linking them through shared teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root, set_up
from pitwall.sources.raw import read_raw_table


def _plain(name: str) -> Column:
    """A name in lower case with single spaces."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def _one_letter_less(name: str) -> Column:
    """A name and all forms of it that lack one character."""
    at = F.sequence(F.lit(1), F.length(name))
    shorter = F.transform(at, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 1, shorter).otherwise(F.array().cast("array<string>"))))


def match_names(entries: DataFrame, known: DataFrame) -> DataFrame:
    """The known driver that each typed name most likely means, by the names alone.

    ``entries`` has ``entry_id`` and ``entry_name``, ``known`` has ``driver_id`` and ``name``. Two names are
    compared only if both give the same form with one character less at most: that finds a
    missing, doubled, wrong or swapped character without comparing all pairs. The closest wins, ties go to the first by
    name, and of namesakes to the smallest id. Without a close name both ``driver_id`` and ``matched_name`` are NULL.
    """
    drivers = known.where("name IS NOT NULL").groupBy(_plain("name").alias("plain")).agg(F.min(F.struct("driver_id", "name")).alias("driver"))
    typed = entries.select("entry_id", "entry_name", _plain("entry_name").alias("typed"))
    forms = typed.where("typed <> ''").select("typed").distinct().select("typed", F.explode(_one_letter_less("typed")).alias("form"))
    pairs = forms.join(drivers.select("plain", "driver", F.explode(_one_letter_less("plain")).alias("form")), "form")
    closest = pairs.groupBy("typed").agg(F.min_by("driver", F.struct(F.levenshtein("typed", "plain"), "plain")).alias("driver"))
    return typed.join(closest, "typed", "left").select(
        "entry_id", "entry_name", "driver.driver_id", F.col("driver.name").alias("matched_name"))


def links_from(results: DataFrame, driver: int) -> DataFrame:
    """Number of teammates of every driver, and the smallest number of steps from ``driver`` through teammates.

    Teammates drove for the same team in the same race. A team enters a few cars, so pairs are few. ``links`` is NULL where no chain leads.
    """
    entries = results.select("raceId", "constructorId", F.col("driverId").alias("driver_id")).distinct()
    mates = entries.join(entries.withColumnRenamed("driver_id", "mate"), ["raceId", "constructorId"]).where(
        "driver_id <> mate").select("driver_id", "mate").distinct().checkpoint()
    reached = entries.where(F.col("driver_id") == driver).select("driver_id", F.lit(0).alias("links")).distinct().checkpoint()
    steps = 0
    while reached.where(F.col("links") == steps).take(1):
        found = mates.join(reached.where(F.col("links") == steps), "driver_id").select(F.col("mate").alias("driver_id")).distinct()
        steps += 1
        new = found.join(reached, "driver_id", "left_anti").withColumn("links", F.lit(steps))
        reached = reached.unionByName(new).checkpoint()
    counts = mates.groupBy("driver_id").agg(F.count("*").alias("teammates"))
    return entries.select("driver_id").distinct().join(counts, "driver_id", "left").join(reached, "driver_id", "left").select(
        "driver_id", F.coalesce("teammates", F.lit(0)).cast("long").alias("teammates"), "links")


def teammate_links(spark: SparkSession, root: str, driver: int = 1) -> DataFrame:
    """Who can be compared with a driver across eras by way of common teammates."""
    set_up(spark)
    checkpoint_root(spark)
    return links_from(read_raw_table(spark, root, "results"), driver)
