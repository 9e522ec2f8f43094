"""Left lookup joins that stay balanced when many fact keys are null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Null fact keys are spread over this many join keys so that they do not all
# land in the single partition null hashes to.
NULL_SPREAD = 4096
_NULL_PREFIX = "\u0000null:"


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def left_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    spread_by: Sequence[str] = (),
    broadcast_max_rows: int | None = None,
    null_safe: bool = False,
    broadcast: bool = False,
) -> DataFrame:
    """``fact`` left-joined to ``lookup`` on ``fact_key = lookup_key``.

    Every fact row yields one row per matching lookup row, or one row with
    null lookup columns. The lookup's key column is dropped from the result.

    - With ``broadcast_max_rows``, the lookup is broadcast only after checking
      that it has no more rows than that; otherwise the join is planned by
      Spark, which may still broadcast it at run time from measured sizes.
    - Null fact keys never match (SQL semantics). For a shuffled join they are
      replaced by one of ``NULL_SPREAD`` placeholder keys derived from
      ``spread_by``, so a table whose key is often null is not funnelled into
      one task; an extra ``IS NOT NULL`` condition keeps the placeholders from
      matching anything.
    - The keys are joined with a prefix on both sides. A lookup that was grouped
      by its key is then shuffled anew, without which Spark can't split the rows
      of a very frequent key.
    - ``null_safe=True`` matches null to null instead.
    - ``broadcast=True`` broadcasts the lookup without a check; callers use it
      only after proving the lookup's size themselves.
    """
    if null_safe:
        joined = fact.join(lookup, fact[fact_key].eqNullSafe(lookup[lookup_key]), "left")
        return joined.drop(lookup[lookup_key])

    if broadcast or (broadcast_max_rows is not None and fits_broadcast(lookup, broadcast_max_rows)):
        joined = fact.join(F.broadcast(lookup), fact[fact_key] == lookup[lookup_key], "left")
        return joined.drop(lookup[lookup_key])

    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]) if spread_by else F.lit(0), F.lit(NULL_SPREAD))
    join_key = "_jk_" + fact_key
    salted = fact.withColumn(
        join_key,
        F.coalesce(F.concat(F.lit("="), F.col(fact_key).cast("string")), F.concat(F.lit(_NULL_PREFIX), spread.cast("string"))),
    )
    cond = (salted[join_key] == F.concat(F.lit("="), lookup[lookup_key].cast("string"))) & salted[fact_key].isNotNull()
    return salted.join(lookup, cond, "left").drop(lookup[lookup_key]).drop(join_key)


def left_lookups(fact: DataFrame, keys: DataFrame, row: str, lookups: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """``fact`` left-joined to several large lookups, its columns shuffled once for all of them.

    ``lookups`` lists ``(fact_key, lookup, lookup_key)``; each is joined as by
    ``left_lookup``. ``keys`` holds the fact keys and ``row``, which tells its
    rows apart. Only a row's identity and key go to a lookup, and what is found
    there comes back to the row. That reads the keys once more for each lookup,
    which pays for wide facts.

    Rows with a null key are not sent at all, so they can't fill a task. The
    keys are joined with a prefix for the same reason as in ``left_lookup``.
    """
    for fact_key, lookup, lookup_key in lookups:
        join_key = "_jk_" + fact_key
        asked = keys.where(F.col(fact_key).isNotNull()).select(
            F.col(row).alias("_row"), F.concat(F.lit("="), F.col(fact_key).cast("string")).alias(join_key))
        same_key = F.col(join_key) == F.concat(F.lit("="), F.col(lookup_key).cast("string"))
        found = asked.join(lookup, same_key).drop(join_key, lookup_key)
        fact = fact.join(found, F.col(row) == F.col("_row"), "left").drop("_row")
    return fact
