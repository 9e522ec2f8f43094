"""Keep one row per key: the greatest by a list of ordering columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    payload: Sequence[str],
    earliest: bool = False,
) -> DataFrame:
    """One row per distinct ``key``: the row whose ``order`` values are greatest.

    ``order`` compares left to right; null loses to any value, so rows without
    a time sort last. The reduction is a ``max`` over a struct, an aggregate
    with a partial phase: every task keeps only its best row per key before the
    shuffle, so a key holding a large share of the rows costs one row per task
    on the wire rather than all of its rows in one task.

    Returns ``key`` followed by ``payload``, taken from the winning row. With
    ``earliest`` the row whose ``order`` values are smallest wins instead (and
    there null sorts first).
    """
    order_fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    pick = F.min if earliest else F.max
    best = pick(F.struct(*order_fields, *[F.col(p) for p in payload])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{p}").alias(p) for p in payload])
