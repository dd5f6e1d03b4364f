"""The difference of two tables in which rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(expected: DataFrame, stored: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each distinct row of ``columns`` that the two tables hold in different numbers, with both numbers.

    Nulls are equal to each other. Repeats are counted on every task before
    the shuffle, so a row that makes up a third of a table moves as one per task.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = expected.select(*columns, one.alias("expected"), none.alias("stored")).unionByName(
        stored.select(*columns, none.alias("expected"), one.alias("stored"))
    )
    counted = sides.groupBy(*columns).agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
    return counted.where("expected <> stored")
