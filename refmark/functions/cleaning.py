"""Lenient casts from raw export text, as ``Column -> Column`` expressions.

Every function turns text that does not fit into null instead of raising, so a
single bad cell never stops a job. All of them are built-in Spark expressions
and stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell spellings of a missing value (exact case, no trimming): the
# empty string and the 18 tokens a pandas CSV reader treats as missing by default.
NULL_TOKENS = (
    "", "null", "NULL", "None", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A",
    "#N/A N/A", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# ISO-8601 date-time: date, 'T', hours and minutes, optional seconds and
# fraction, optional 'Z' or +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# A decimal numeral whose fraction, if any, is all zeros.
INTEGRAL_NUMERAL = r"^([+-]?\d+)(\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _all_of(c: Column, pattern: str) -> Column:
    """Whether ``pattern`` covers the whole text; ``$`` alone would let a final line break pass."""
    return F.regexp_extract(c, pattern, 0) == c


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@lru_cache(maxsize=None)
def sql_in_list(values: tuple[str, ...]) -> str:
    """A SQL ``IN`` list; Spark plans long lists as a hash-set lookup."""
    return ", ".join(sql_string(v) for v in values)


def is_missing(c: Column | str) -> Column:
    """True for null or a whole-cell null token; never null itself.

    Given a column name the test is built as one SQL expression, which is much
    cheaper to construct than one literal per token.
    """
    if isinstance(c, str):
        text = f"CAST({sql_ident(c)} AS STRING)"
        return F.expr(f"({text} IS NULL OR {text} IN ({sql_in_list(NULL_TOKENS)}))")
    return c.isNull() | c.isin(*NULL_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    """Null for a missing value, the text unchanged otherwise."""
    if isinstance(c, str):
        ident = sql_ident(c)
        text = f"CAST({ident} AS STRING)"
        return F.expr(f"CASE WHEN {text} IN ({sql_in_list(NULL_TOKENS)}) THEN NULL ELSE {ident} END")
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_flag(c: Column | str) -> Column:
    """``TRUE``/``FALSE`` in any letter case; anything else, padded text included, is null."""
    u = F.upper(_col(c))
    return F.when(u == "TRUE", F.lit(True)).when(u == "FALSE", F.lit(False))


def parse_id(c: Column | str) -> Column:
    """A numeral with integral value (``2``, ``2.0``) as a long; anything else null."""
    c = _col(c).cast("string")
    digits = F.regexp_extract(c, INTEGRAL_NUMERAL, 1)
    return F.when(_all_of(c, INTEGRAL_NUMERAL), digits.try_cast("long"))


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text to a UTC instant; text without an offset is read as UTC.

    Impossible dates such as ``2025-02-30`` and any other text give null. The
    fraction is kept to the microsecond.
    """
    c = _col(c)
    with_zone = F.when(c.rlike(HAS_OFFSET), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(_all_of(c, ISO_INSTANT), with_zone.try_cast("timestamp"))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; impossible dates and other text give null."""
    c = _col(c)
    return F.when(_all_of(c, ISO_DATE), c.try_cast("date"))


def reward_days(c: Column | str) -> Column:
    """The first run of digits 0-9 as a number: ``-5 days`` gives 5, ``1.5 days`` gives 1."""
    return F.regexp_extract(_col(c), r"([0-9]+)", 1).try_cast("long")
