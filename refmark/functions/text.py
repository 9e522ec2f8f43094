"""Text normalisation for report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, NEL, and every Unicode space separator.
_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space, tabs and Unicode spaces included."""
    return F.regexp_replace(_col(c), rf"^{_SPACE}+|{_SPACE}+$", "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Other characters stay, so ``walk-in`` gives ``Walk-In``, ``NEW_USER`` gives
    ``New_User`` and ``2nd`` gives ``2Nd``. Null stays null. Spark's ``initcap``
    only starts words after spaces, so the text is cut into letter and non-letter
    runs and ``initcap`` is applied to each run.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def equals_ignoring_case(c: Column | str, word: str) -> Column:
    """Case-insensitive comparison after removing outer white space."""
    return F.lower(strip(c)) == word.lower()
