"""Links between names that differ by spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.tables import saved

#: Shortest names that may differ by one and by two characters; below, other airlines' names are as close.
ONE_EDIT, TWO_EDITS = 5, 9


def _without_one(name: Column) -> Column:
    """The texts that dropping one character of a name gives."""
    places = F.sequence(F.lit(1), F.length(name))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def _edits_allowed(length: Column) -> Column:
    return F.when(length >= TWO_EDITS, 2).when(length >= ONE_EDIT, 1).otherwise(0)


def misspelt_airlines(raw: DataFrame) -> DataFrame:
    """Airline names that are one or two characters away from a name with more flights, with the most used such name.

    Case and surrounding spaces are ignored. Names within two edits become equal when each drops at most two characters, so names
    meet only in what is left of them: no two names are compared unless they are close, and none that are close are missed.
    The shorter name decides how many edits are allowed. `same_code` tells whether both names occur with one IATA code,
    which parts misspellings from other airlines' names. Of names with equally many flights the first in the alphabet counts as more used.
    """
    key = F.lower(F.trim("airline_name"))
    names = saved(
        raw.where(F.length(key) >= ONE_EDIT).groupBy(key.alias("name")).agg(F.count(F.lit(1)).alias("flights"), F.collect_set("airline_iata").alias("codes")),
        "names",
    )
    once = _without_one(F.col("name"))
    twice = F.when(F.length("name") >= TWO_EDITS, F.flatten(F.transform(once, _without_one))).otherwise(F.array().cast("array<string>"))
    left_over = F.array_distinct(F.concat(F.array("name"), once, twice))
    entry = F.struct("name", "flights", "codes")
    blocks = names.select(entry.alias("own"), F.explode(F.transform(left_over, lambda x: F.xxhash64(x))).alias("block"))
    pairs = blocks.join(blocks.select(F.col("own").alias("usual"), "block"), "block").where(
        (F.col("usual.flights") > F.col("own.flights")) | (F.col("usual.flights") == F.col("own.flights")) & (F.col("usual.name") < F.col("own.name"))
    )
    edits = F.levenshtein("own.name", "usual.name")
    close = pairs.withColumn("edits", edits.cast("long")).where(F.col("edits") <= _edits_allowed(F.least(F.length("own.name"), F.length("usual.name"))))
    best = Window.partitionBy("own.name").orderBy(F.desc("usual.flights"), "usual.name", "block")
    return close.withColumn("place", F.row_number().over(best)).where("place = 1").select(
        F.col("own.name").alias("airline_name"), F.col("own.flights").alias("flights"), F.col("usual.name").alias("usual_name"), F.col("usual.flights").alias("usual_flights"),
        "edits", F.arrays_overlap("own.codes", "usual.codes").alias("same_code"),
    )
