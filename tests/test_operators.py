"""Generic operators against brute-force versions on small made-up tables."""

from __future__ import annotations

import os
import random

import pandas as pd
from pyspark.sql import Row
from pyspark.sql import functions as F

from refmark.operators import (
    column_stats,
    latest_per_key,
    left_lookup,
    left_lookups,
)
from refmark.operators.lookup import NULL_SPREAD
from refmark.operators.median import exact_median
from refmark.plans import cleaned, profiling


def test_latest_per_key_prefers_time_then_id_and_loses_nulls(spark):
    rows = [
        ("a", 1, "2025-01-01", "x"), ("a", 2, "2025-01-03", "y"), ("a", 3, "2025-01-02", "z"),
        ("b", 5, "2025-01-01", "p"), ("b", 4, "2025-01-01", "q"),
        ("c", 9, None, "n1"), ("c", 8, None, "n2"), ("c", 1, "2024-01-01", "t"),
        ("d", 7, None, "only"),
    ]
    df = spark.createDataFrame(rows, "k string, id long, ts string, v string")
    got = {r.k: (r.id, r.v) for r in latest_per_key(df, "k", [F.col("ts"), F.col("id")], ["id", "v"]).collect()}
    assert got == {"a": (2, "y"), "b": (5, "p"), "c": (1, "t"), "d": (7, "only")}


def test_latest_per_key_takes_the_latest_version_even_when_empty(spark):
    df = spark.createDataFrame([("u", 9, "old"), ("u", 10, None)], "k string, id long, v string")
    got = latest_per_key(df, "k", [F.col("id")], ["id", "v"]).collect()
    assert [(r.id, r.v) for r in got] == [(10, None)]


def _facts(spark, n=200):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, None, "k1", "k2", "k3", "nomatch"])) for i in range(n)]
    return spark.createDataFrame(rows, "fid long, key string")


def _brute_left_join(facts, lookup, null_safe=False):
    out = []
    for fid, key in facts:
        hits = [v for k, v in lookup if (k == key and key is not None) or (null_safe and k is None and key is None)]
        out.extend((fid, key, v) for v in hits) if hits else out.append((fid, key, None))
    return sorted(out, key=lambda r: (r[0], str(r[2])))


def test_left_lookup_matches_sql_left_join_semantics(spark):
    facts = _facts(spark)
    lookup_rows = [("k1", "one"), ("k2", "two-a"), ("k2", "two-b"), (None, "null-key")]
    lookup = spark.createDataFrame(lookup_rows, "lk string, v string")
    expect = _brute_left_join([tuple(r) for r in facts.collect()], lookup_rows)
    for kwargs in ({"spread_by": ["fid"]}, {"broadcast_max_rows": 10}, {}):
        got = left_lookup(facts, lookup, "key", "lk", **kwargs).select("fid", "key", "v").collect()
        assert sorted(map(tuple, got), key=lambda r: (r[0], str(r[2]))) == expect, kwargs


def test_left_lookup_null_safe_matches_null_keys(spark):
    facts = _facts(spark, 50)
    lookup_rows = [("k1", "one"), (None, "null-key")]
    lookup = spark.createDataFrame(lookup_rows, "lk string, v string")
    expect = _brute_left_join([tuple(r) for r in facts.collect()], lookup_rows, null_safe=True)
    got = left_lookup(facts, lookup, "key", "lk", null_safe=True).select("fid", "key", "v").collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], str(r[2]))) == expect


def test_left_lookup_spreads_null_keys_over_many_join_keys(spark):
    facts = spark.createDataFrame([(i, None) for i in range(5000)], "fid long, key string")
    lookup = spark.createDataFrame([("k1", "one")], "lk string, v string")
    joined = left_lookup(facts, lookup, "key", "lk", spread_by=["fid"])
    plan = joined._jdf.queryExecution().analyzed().toString()
    assert "_jk_key" in plan
    salted = facts.withColumn("s", F.pmod(F.xxhash64("fid"), F.lit(NULL_SPREAD)))
    assert salted.select(F.count_distinct("s")).first()[0] > 1000
    assert joined.where(F.col("v").isNotNull()).count() == 0


def test_left_lookups_match_left_joins_one_after_the_other(spark):
    rnd = random.Random(11)
    keys = [None, "", "=", "k1", "k2", "nomatch"]
    rows = [(i, rnd.choice(keys), rnd.choice(keys), "copy") for i in range(200)]
    facts = spark.createDataFrame(rows, "fid long, a string, b string, text string")
    ones = spark.createDataFrame([("k1", 1), ("k2", 2), ("k2", 3), ("", 4), (None, 5)], "ka string, one long")
    twos = spark.createDataFrame([("k1", None), ("k1", 6), ("=", 7), (None, 8)], "kb string, two long")
    got = left_lookups(facts, facts, "fid", [("a", ones, "ka"), ("b", twos, "kb")])
    want = left_lookup(left_lookup(facts, ones, "a", "ka"), twos, "b", "kb")
    assert got.columns == want.columns == ["fid", "a", "b", "text", "one", "two"]
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def _positions(spark, files):
    rows = [Row(f=f, r=r, v=v) for f, n in files for r, v in zip(range(n), range(n))]
    df = spark.createDataFrame(rows)
    return df.withColumn("_pos", F.struct(F.col("f").alias("file"), F.col("r").alias("row")))


def test_column_stats_rounds_halves_to_even_and_keeps_empty_tables(spark):
    values = [("x",)] * 31 + [("null",)]
    df = spark.createDataFrame(values, "c string").withColumn(
        "_pos", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    empty = spark.createDataFrame([], "a string, b long").withColumn(
        "_pos", F.struct(F.lit("f").alias("file"), F.lit(0).cast("long").alias("row")))
    got = {(r.table_name, r.column_name): r for r in column_stats(spark, [("t", df), ("e", empty)]).collect()}
    t = got[("t", "c")]
    assert (t.total_rows, t.null_count, t.null_percentage, t.populated_pct, t.distinct_count) == (32, 1, 3.12, 96.88, 1)
    for col in ("a", "b"):
        e = got[("e", col)]
        assert (e.total_rows, e.null_count, e.null_percentage, e.populated_pct, e.distinct_count) == (0, 0, 0.0, 0.0, 0)
        assert (e.min_value, e.max_value, e.sample_value) == (None, None, None)


def test_column_stats_bounds_are_code_point_order_and_sample_skips_missing(spark):
    rows = [(0, None), (1, "NULL"), (2, "9"), (3, "10"), (4, "b"), (5, "B"), (6, "")]
    df = spark.createDataFrame(rows, "r long, c string").withColumn(
        "_pos", F.struct(F.lit("f").alias("file"), F.col("r").alias("row"))).drop("r")
    s = column_stats(spark, [("t", df)]).collect()[0]
    assert (s.min_value, s.max_value, s.sample_value, s.distinct_count, s.null_count) == ("10", "b", "9", 4, 3)


def test_left_lookup_splits_a_hot_key_and_keeps_every_row(spark):
    # A third of the fact rows share one key; adaptive execution must split it.
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 3 == 1 else f"k{i % 50}")) for i in range(30000)]
    facts = spark.createDataFrame(rows, "fid long, key string").repartition(8)
    lookup = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(50)], "lk string, v string")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        reduced = lookup.groupBy("lk").agg(F.max("v").alias("v"))  # already lies by its key
        joined = left_lookup(facts, reduced, "key", "lk", spread_by=["fid"])
        rows_out = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    values = [r["v"] for r in rows_out]
    assert len(values) == 30000
    assert values.count("H") == 10000
    assert values.count(None) == 10000
    assert "SortMergeJoin(skew=true)" in plan


def test_only_distinct_counts_shuffle_values(spark, small):
    def shuffled_by_value(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return any("hashpartitioning" in line and "value#" in line for line in plan.splitlines())

    for query in (profiling.profile_nulls, profiling.profile_min_max, profiling.profile_sample, profiling.profile_summary):
        assert not shuffled_by_value(query(spark, small)), query.__name__
    assert shuffled_by_value(profiling.profile_distinct(spark, small))


def test_numbering_never_shuffles_the_table(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = cleaned.referral_details_ids(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_exact_median_equals_pandas(spark):
    rows = [(g, (i * i * 7919) % 1000 - 300) for g, n in (("a", 1), ("b", 2), ("c", 501), ("d", 800)) for i in range(n)]
    rows += [("e", None), ("a", None)]
    got = {r.g: r.median for r in exact_median(spark.createDataFrame(rows, "g string, v long"), "g", "v", 50).collect()}
    assert got == pd.DataFrame(rows, columns=["g", "v"]).dropna().groupby("g").v.median().to_dict()


def test_profile_of_one_table_is_in_header_order_and_estimates_are_close(spark, small):
    table = profiling.profile_table(spark, small).collect()
    assert [r.column_name for r in table] == spark.read.parquet(f"{small}/user_referrals.parquet").columns
    exact = {(r.table_name, r.column_name): r.distinct_count for r in profiling.profile_distinct(spark, small).collect()}
    for r in profiling.profile_distinct_approx(spark, small).collect():
        n = exact[r.table_name, r.column_name]
        assert abs(r.approx_distinct - n) <= 0.05 * n
