"""Column profiles of the raw input tables.

Every column of every present table is profiled as raw text (integers as
their decimal text): row and missing counts with percentages, exact distinct
present values, lexicographic bounds and the first present value in storage
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from refmark.operators.profile import approx_distinct, column_list_of, column_stats, distinct_counts, missing_spellings
from refmark.plans import sql_common as sql
from refmark.plans.cleaned import _catalog
from refmark.sources.tables import TABLE_NAMES, Catalog, write_csv

PROFILE_COLUMNS = (
    "table_name", "column_name", "data_type", "total_rows", "null_count", "null_percentage",
    "populated_pct", "distinct_count", "min_value", "max_value", "sample_value",
)


def present_tables(cat: Catalog, names=TABLE_NAMES, with_position: bool = False) -> list[tuple[str, DataFrame]]:
    """The tables of ``names`` whose input exists, in list order; absent ones are skipped."""
    tables = [(n, cat.raw(n, with_position)) for n in names if cat.exists(n)]
    if not tables:
        raise FileNotFoundError(f"none of the tables {list(names)} is present in {cat.folder}")
    return tables


def profile_stats(cat: Catalog, names=TABLE_NAMES, with_sample: bool = True, with_distinct: bool = True,
                  with_bounds: bool = True) -> DataFrame:
    tables = present_tables(cat, names, with_position=with_sample)
    return column_stats(cat.spark, tables, with_sample, with_distinct, with_bounds)


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The combined 11-column profile of every present table, in table and header order."""
    cat = _catalog(spark, folder)
    order = {n: i for i, n in enumerate(TABLE_NAMES)}
    table_rank = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    stats = profile_stats(cat)
    return stats.orderBy(table_rank[F.col("table_name")], "ordinal").select(*PROFILE_COLUMNS)


def write_profile(spark: SparkSession, folder: str, out_path: str) -> dict[str, int]:
    """Write the profile as one CSV file with a header; return how many columns it covers.

    The profile has one row per input column, so a single ordered part is small.
    """
    seen = Observation("profile")
    profile = profile_report(spark, folder).observe(seen, F.count(F.lit(1)).alias("profiled_columns"))
    write_csv(profile, out_path, single_file=True)
    return {k: int(v) for k, v in seen.get.items()}


def profile_table(spark: SparkSession, folder: str, table: str = "user_referrals") -> DataFrame:
    """One table's profile in header order, with each column's 1-based ordinal."""
    cat = _catalog(spark, folder)
    stats = profile_stats(cat, (table,))
    return stats.orderBy("ordinal").select(
        "ordinal", "column_name", "total_rows", "null_count", "null_percentage", "populated_pct",
        "distinct_count", "min_value", "max_value", "sample_value",
    )


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and missing values per column of every table, with percentages."""
    stats = profile_stats(_catalog(spark, folder), with_sample=False, with_distinct=False, with_bounds=False)
    return stats.select("table_name", "column_name", "total_rows", "null_count", "null_percentage", "populated_pct")


def profile_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct present values per column of every table."""
    tables = present_tables(_catalog(spark, folder))
    return column_list_of(tables).join(distinct_counts(tables), ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("distinct_count", F.lit(0).cast("long")).alias("distinct_count"))


def profile_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest present text per column, in code-point order."""
    stats = profile_stats(_catalog(spark, folder), with_sample=False, with_distinct=False)
    return stats.select("table_name", "column_name", "min_value", "max_value")


def profile_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The first present value of every column in storage order."""
    stats = profile_stats(_catalog(spark, folder), with_distinct=False)
    return stats.select("table_name", "column_name", "sample_value")


def profile_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct present values per column, for inputs too large to count exactly."""
    cat = _catalog(spark, folder)
    return approx_distinct(present_tables(cat))


def null_token_census(spark: SparkSession, folder: str) -> DataFrame:
    """How missing values are spelled, per column of every table."""
    cat = _catalog(spark, folder)
    return missing_spellings(present_tables(cat))


def profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, columns, and how many columns are complete or empty."""
    stats = profile_stats(_catalog(spark, folder), with_sample=False, with_distinct=False, with_bounds=False)
    return stats.groupBy("table_name").agg(
        F.max("total_rows").alias("total_rows"),
        F.count(F.lit(1)).alias("column_count"),
        F.count_if(F.col("null_count") == 0).cast("long").alias("complete_columns"),
        F.count_if(F.col("null_count") == F.col("total_rows")).cast("long").alias("empty_columns"),
    )


# --- Reference SQL -----------------------------------------------------------


def _text_cte(table: str) -> str:
    return f"text_{table} AS (SELECT COLUMNS(*)::VARCHAR FROM {table})"


def _long_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, column_name, value FROM text_{table} "
            f"UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))")


PROFILE_VALUES_CTE = (", ".join(_text_cte(t) for t in TABLE_NAMES)
                      + ", long AS (" + "\nUNION ALL\n".join(_long_sql(t) for t in TABLE_NAMES) + ")")

_STATS = f"""stats AS (
  SELECT table_name, column_name, CAST(count(*) AS BIGINT) AS total_rows,
         CAST(count(*) FILTER (WHERE {sql.missing('value')}) AS BIGINT) AS null_count,
         CAST(count(DISTINCT value) FILTER (WHERE NOT {sql.missing('value')}) AS BIGINT) AS distinct_count,
         min(value) FILTER (WHERE NOT {sql.missing('value')}) AS min_value,
         max(value) FILTER (WHERE NOT {sql.missing('value')}) AS max_value
  FROM long GROUP BY table_name, column_name)"""


def _pct(part: str) -> str:
    return f"CASE WHEN total_rows > 0 THEN round_even(CAST({part} AS DOUBLE) / total_rows * 100 * 100, 0) / 100 ELSE 0.0 END"


PROFILE_NULLS_SQL = f"""WITH {PROFILE_VALUES_CTE}, {_STATS}
SELECT table_name, column_name, total_rows, null_count, {_pct('null_count')} AS null_percentage,
       {_pct('total_rows - null_count')} AS populated_pct
FROM stats"""

PROFILE_DISTINCT_SQL = f"""WITH {PROFILE_VALUES_CTE}, {_STATS}
SELECT table_name, column_name, distinct_count FROM stats"""

PROFILE_MIN_MAX_SQL = f"""WITH {PROFILE_VALUES_CTE}, {_STATS}
SELECT table_name, column_name, min_value, max_value FROM stats"""

PROFILE_SUMMARY_SQL = f"""WITH {PROFILE_VALUES_CTE}, {_STATS}
SELECT table_name, max(total_rows) AS total_rows, CAST(count(*) AS BIGINT) AS column_count,
       CAST(count(*) FILTER (WHERE null_count = 0) AS BIGINT) AS complete_columns,
       CAST(count(*) FILTER (WHERE null_count = total_rows) AS BIGINT) AS empty_columns
FROM stats GROUP BY table_name"""

NULL_TOKEN_CENSUS_SQL = f"""WITH {PROFILE_VALUES_CTE}
SELECT table_name, column_name, value AS token, CAST(count(*) AS BIGINT) AS row_count
FROM long WHERE {sql.missing('value')} GROUP BY table_name, column_name, value"""
