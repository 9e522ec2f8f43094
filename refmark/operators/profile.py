"""Column profiles of raw tables, computed for all columns in one pass.

Missing counts, bounds and the first present value of every column come from
one aggregate per table, which shuffles a single row per task. Only the exact
distinct counts and the census of missing-value spellings need the values
themselves: for those a table is unpivoted to ``(column_name, value)`` rows and
grouped by distinct value, frequent values collapsing before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.functions.cleaning import is_missing, sql_ident
from refmark.sources.tables import POSITION

PROFILE_TYPE = "string (raw CSV)"


def profiled_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != POSITION]


def column_list(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``(table_name, ordinal, column_name)`` for every column, from the schemas alone."""
    rows = [(name, i + 1, c) for name, df in tables for i, c in enumerate(profiled_columns(df))]
    return spark.createDataFrame(rows, "table_name string, ordinal long, column_name string")


def _text_rows(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``(column_name, value, table_name)`` for every cell, as text."""
    longs = []
    for name, df in tables:
        cols = profiled_columns(df)
        text = df.select(*[F.col(sql_ident(c)).cast("string").alias(c) for c in cols])
        longs.append(text.unpivot([], [F.col(sql_ident(c)) for c in cols], "column_name", "value").withColumn("table_name", F.lit(name)))
    return reduce(DataFrame.unionByName, longs)


def value_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table, column and distinct raw text (null included), with its number of rows ``n``.

    Integers and other typed columns are profiled as their text.
    """
    return _text_rows(tables).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Exact number of distinct present values, for every column that has any."""
    return (value_counts(tables).where(~is_missing("value"))
            .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("distinct_count")))


def _summaries(name: str, df: DataFrame, with_sample: bool, with_bounds: bool) -> DataFrame:
    """One row per column of ``df``: its place, row and missing counts, and if wanted bounds and first present value."""
    columns = profiled_columns(df)
    position = [POSITION] if with_sample else []
    text = df.select(*position, *[F.col(sql_ident(c)).cast("string").alias(f"_{i}") for i, c in enumerate(columns)])

    def summary(i: int, column: str) -> Column:
        missing = is_missing(f"_{i}")
        known = F.when(~missing, F.col(f"_{i}"))
        low, high = (F.min(known), F.max(known)) if with_bounds else (F.lit(None).cast("string"),) * 2
        first = F.min_by(f"_{i}", F.when(~missing, F.col(POSITION))) if with_sample else F.lit(None).cast("string")
        return F.struct(
            F.lit(i + 1).cast("long").alias("ordinal"),
            F.lit(column).alias("column_name"),
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(missing).alias("null_count"),
            low.alias("min_value"),
            high.alias("max_value"),
            first.alias("sample_value"),
        )

    one_row = text.agg(F.array(*[summary(i, c) for i, c in enumerate(columns)]).alias("columns"))
    return one_row.select(F.lit(name).alias("table_name"), F.inline("columns"))


def _percent(part: Column, total: Column) -> Column:
    """part / total x 100 as a double, rounded to 2 places with halves to even; 0 when empty.

    Rounding multiplies by 100, rounds to the nearest integer (ties to even)
    and divides back, the same steps NumPy's ``round`` takes.
    """
    pct = part / total * F.lit(100.0)
    return F.when(total > 0, F.rint(pct * F.lit(100.0)) / F.lit(100.0)).otherwise(F.lit(0.0))


def column_stats(
    spark: SparkSession,
    tables: Sequence[tuple[str, DataFrame]],
    with_sample: bool = True,
    with_distinct: bool = True,
    with_bounds: bool = True,
) -> DataFrame:
    """The profile of every column of ``tables``.

    Columns: table_name, ordinal, column_name, data_type, total_rows,
    null_count, null_percentage, populated_pct, distinct_count, min_value,
    max_value, sample_value. Tables with no rows still give one row per column.
    ``with_sample`` needs tables that carry their storage position; without
    ``with_distinct`` no value is shuffled, and without ``with_bounds`` none is
    compared. What is left out is null.
    """
    stats = reduce(DataFrame.unionByName, [_summaries(name, df, with_sample, with_bounds) for name, df in tables])
    distinct = F.lit(None).cast("long")
    if with_distinct:
        # one row per column, so it can always be broadcast
        stats = stats.join(F.broadcast(distinct_counts(tables)), ["table_name", "column_name"], "left")
        distinct = F.coalesce("distinct_count", F.lit(0).cast("long"))
    total, nulls = F.col("total_rows"), F.col("null_count")
    return stats.select(
        "table_name",
        "ordinal",
        "column_name",
        F.lit(PROFILE_TYPE).alias("data_type"),
        "total_rows",
        "null_count",
        _percent(nulls, total).alias("null_percentage"),
        _percent(total - nulls, total).alias("populated_pct"),
        distinct.alias("distinct_count"),
        "min_value",
        "max_value",
        "sample_value",
    )


def missing_spellings(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table, column and spelling of a missing value that occurs."""
    counts = value_counts(tables)
    return counts.where(is_missing("value")).select(
        "table_name", "column_name", F.col("value").alias("token"), F.col("n").alias("row_count")
    )


def approx_distinct(tables: Sequence[tuple[str, DataFrame]], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct present values per column, from HyperLogLog++ sketches.

    Each table is scanned once and unpivoted; every task keeps one sketch per
    column and only those fixed-size sketches are shuffled, so the cost does
    not grow with the number of distinct values.
    """
    rows = _text_rows(tables)
    present = F.when(~is_missing("value"), F.col("value"))
    names = column_list_of(tables)
    est = rows.groupBy("table_name", "column_name").agg(
        F.approx_count_distinct(present, rsd).cast("double").alias("approx_distinct")
    )
    return names.join(est, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct")
    )


def column_list_of(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    spark = tables[0][1].sparkSession
    return F.broadcast(column_list(spark, tables))
