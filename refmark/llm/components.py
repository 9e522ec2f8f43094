"""Connected components of links between ids, on Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refmark.llm.staging import stored


def join_least(rows: DataFrame, least: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` to ``least``, which has one row per value of the long ``key``.

    The join uses the key's complement on both sides. Spark then shuffles both
    and can split a key that very many rows hold, which it can't where one side
    still lies as its aggregation left it.
    """
    return (rows.withColumn("_join", F.bitwise_not(F.col(key)))
            .join(least.withColumn("_join", F.bitwise_not(F.col(key))).drop(key), "_join").drop("_join"))


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (long columns ``a`` and ``b``).

    The component is the smallest id reachable over links. Each round ties
    every id's larger neighbours to its smallest one, then its smaller ones,
    until only stars around the smallest ids are left; the number of rounds
    grows with the logarithm of the longest path. Links with a null end and
    links of an id to itself are ignored.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, before = stored(pairs.distinct()), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = join_least(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = join_least(large, low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = stored(small.union(low.select("a", F.col("m").alias("b"))).distinct())
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
