"""Which columns' values occur in which other columns, over all input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.functions.cleaning import is_missing
from refmark.operators.profile import value_counts
from refmark.plans import sql_common as sql
from refmark.plans.cleaned import _catalog
from refmark.plans.profiling import present_tables
from refmark.sources.tables import TABLE_NAMES


def inclusion_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """For each ordered pair of columns that share values, how many of the first's lie in the second.

    Where all of them do, the first column may be an undocumented key into the
    second. Each distinct value is reduced to the set of columns that hold it,
    and equal sets to one row with their number, before columns are paired: the
    pairs grow with the number of columns, not with the data.
    """
    cat = _catalog(spark, folder)
    values = value_counts(present_tables(cat, TABLE_NAMES)).where(~is_missing("value"))
    holders = values.groupBy("value").agg(F.sort_array(F.collect_set(F.struct("table_name", "column_name"))).alias("held"))
    sets = holders.groupBy("held").agg(F.count(F.lit(1)).alias("n"))
    pairs = (sets.select("n", "held", F.explode("held").alias("one")).select("n", "one", F.explode("held").alias("other"))
             .groupBy("one", "other").agg(F.sum("n").alias("n")))
    totals = pairs.where("one = other").select("one", F.col("n").alias("distinct_values"))
    return pairs.where("one != other").join(totals, "one").select(
        "one.table_name", "one.column_name", F.col("other.table_name").alias("in_table"), F.col("other.column_name").alias("in_column"),
        "distinct_values", F.col("n").alias("shared_values"))


# --- Reference SQL -----------------------------------------------------------

INCLUSION_DEPENDENCIES_SQL = "WITH cells AS (" + " UNION ".join(
    f"SELECT '{table}' AS t, name AS c, value AS v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table}) ON COLUMNS(*))"
    for table in TABLE_NAMES) + f"""),
present AS (SELECT * FROM cells WHERE NOT {sql.missing('v')}),
totals AS (SELECT t, c, count(*) AS n FROM present GROUP BY 1, 2)
SELECT a.t AS table_name, a.c AS column_name, b.t AS in_table, b.c AS in_column, any_value(totals.n) AS distinct_values, count(*) AS shared_values
FROM present a JOIN present b ON a.v = b.v AND (a.t, a.c) != (b.t, b.c) JOIN totals ON totals.t = a.t AND totals.c = a.c
GROUP BY 1, 2, 3, 4"""
