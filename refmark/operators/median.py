"""Exact medians of very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, by: str, value: str, width: int, name: str = "median") -> DataFrame:
    """The exact median of the long ``value`` per ``by``, as ``(by, name)``.

    An even count gives the mean of the middle two; null values are left out.
    Spark's own median holds every distinct value of a group in one task. Here
    rows are first counted per interval of ``width``; only the one or two
    intervals that hold a group's middle are then looked at value by value, so
    a task orders no more than one interval's distinct values.
    """
    rows = df.where(F.col(value).isNotNull()).select(
        F.struct(by).alias("_group"), F.col(value).alias("_value"), F.floor(F.col(value) / width).alias("_interval"))
    group = Window.partitionBy("_group")
    to_here = group.orderBy("_interval")
    intervals = (
        rows.groupBy("_group", "_interval").agg(F.count(F.lit(1)).alias("_n"))
        .withColumns({"_before": F.sum("_n").over(to_here) - F.col("_n"), "_total": F.sum("_n").over(group)})
        .withColumns({"_low": F.floor((F.col("_total") - 1) / 2), "_high": F.floor(F.col("_total") / 2)})
        .where("_before <= _high and _before + _n > _low")
        .select("_group", "_interval", "_before", "_low", "_high")
    )
    within = Window.partitionBy("_group", "_interval").orderBy("_value")
    places = (
        rows.join(intervals, ["_group", "_interval"])
        .groupBy("_group", "_interval", "_before", "_low", "_high", "_value").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_end", F.col("_before") + F.sum("_n").over(within))
    )

    def holds(rank: str):
        return F.col(rank).between(F.col("_end") - F.col("_n"), F.col("_end") - 1).cast("long")

    return (places.groupBy("_group").agg((F.sum(F.col("_value") * (holds("_low") + holds("_high"))) / 2).alias(name))
            .select(f"_group.{by}", name))
