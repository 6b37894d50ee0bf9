"""Exact medians of groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import write_table
from .keys import surrogate_key


def with_group(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Add the columns of each row's group; NULL keys equal each other."""
    other = {k: f"group_{k}" for k in keys}
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(o)) for k, o in other.items()])
    return rows.join(groups.withColumnsRenamed(other), same, how).drop(*other.values())


def by_group_size(rows: DataFrame, keys: list[str], most_rows: int, staging: str) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups with at most ``most_rows`` rows, and those of larger groups, if there are any.

    A window over a group of the first kind fits one task.  The list of larger groups is short,
    as each takes up over ``most_rows`` rows; it is stored in ``staging``, a new folder.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    write_table(sizes.filter(F.col("n") > most_rows).select(*keys), staging)
    large = rows.sparkSession.read.schema(rows.select(*keys).schema).parquet(staging)
    if large.isEmpty():
        return rows, None
    return with_group(rows, F.broadcast(large), keys, "left_anti"), with_group(rows, F.broadcast(large), keys, "left_semi")


def group_medians(rows: DataFrame, keys: list[str], value: str, tie: str, staging: str) -> DataFrame:
    """(keys, n, median) per group; of an even number of values, the mean of the middle two.

    All rows are sorted by group and value over all tasks and numbered, and the middle ones
    picked by their numbers.  No task holds a group, however large it is.  ``tie`` is a unique
    column, which spreads equal values; ``value`` has no NULL.
    """
    place = F.struct(*keys, value, tie)
    numbered = surrogate_key(rows.select(*keys, value, place.alias("place")), "place", "number", staging).drop("place")
    groups = numbered.groupBy(*keys).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    placed = with_group(numbered, groups, keys).withColumn("at", F.col("number") - F.col("first"))
    middle = placed.filter("at = (n - 1) DIV 2 OR at = n DIV 2")
    return middle.groupBy(*keys).agg(F.max("n").alias("n"), F.avg(value).alias("median"))
