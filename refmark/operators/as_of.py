"""Attach to each row the version of something that was current at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows and versions of one key are compared by day; days pass on only their greatest version.
DAY = 86_400_000_000


def as_of(rows: DataFrame, versions: DataFrame, key: str, time: str, payload: Sequence[str]) -> DataFrame:
    """``rows`` with ``payload`` from the greatest version that isn't later than the row.

    ``versions`` has the columns ``key`` and ``time`` (named as in ``rows``) and
    ``payload``, which decides what is greatest from left to right. A row without
    key, time or version gets nulls; every row stays once, repeats included.

    Rows and versions are sorted together instead of joined, so many versions
    and many rows with one key don't multiply. They meet by key and day; from
    one day to the next goes a single version.
    """
    timed = f"`{key}` is not null and `{time}` is not null"
    names = rows.columns
    version = F.struct(*payload)
    asked = rows.where(timed).select(F.struct(*names).alias("_row"), F.col(key).alias("_key"), F.unix_micros(time).alias("_time"))
    known = versions.where(timed).select(version.alias("_version"), F.col(key).alias("_key"), F.unix_micros(time).alias("_time"))
    events = asked.unionByName(known, allowMissingColumns=True).withColumn("_day", F.floor(F.col("_time") / DAY))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("_key", "_day").agg(F.max("_version").alias("_last")).select("_key", "_day", F.max("_last").over(earlier).alias("_before"))
    so_far = F.max("_version").over(Window.partitionBy("_key", "_day").orderBy("_time").rangeBetween(Window.unboundedPreceding, 0))
    found = (events.withColumn("_now", so_far).where("_row is not null").join(days, ["_key", "_day"])
             .select("_row.*", F.greatest("_now", "_before").alias("_version")))
    rest = rows.where(f"not ({timed})").withColumn("_version", F.lit(None).cast(found.schema["_version"].dataType))
    return found.unionByName(rest).select(*names, *[F.col(f"_version.{p}").alias(p) for p in payload])
