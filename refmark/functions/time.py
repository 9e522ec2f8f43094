"""Time-zone checks and local wall clocks.

Instants are ``TimestampType`` values. A local wall clock is represented as a
timestamp whose UTC rendering is the local time; the jobs run with a UTC
session zone (``refmark.session.prepare_session``), so ``date_format`` and
``to_date`` of such a value read the local clock.
"""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from refmark.functions.cleaning import sql_ident, sql_in_list, sql_string

WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"

# IANA names Spark's JVM cannot resolve, mapped to the zone they denote:
# ROC is a link to Asia/Taipei and Factory is the zero-offset placeholder zone.
_JVM_ALIASES = {"ROC": "Asia/Taipei", "Factory": "UTC"}
# Names a system zone folder carries that are not part of the IANA database.
_NOT_IANA = {"localtime"}


@lru_cache(maxsize=1)
def iana_zone_names() -> tuple[str, ...]:
    """Every name of the IANA time zone database known to this Python runtime."""
    return tuple(sorted(zoneinfo.available_timezones() - _NOT_IANA))


def _zone_test(name: str) -> str:
    ident = sql_ident(name)
    return f"{ident} IN ({sql_in_list(iana_zone_names())})"


def usable_zone(name: str) -> Column:
    """The zone in column ``name`` when it is exactly an IANA name (case and spaces count), else null."""
    return F.expr(f"CASE WHEN {_zone_test(name)} THEN {sql_ident(name)} END")


def is_usable_zone(name: str) -> Column:
    """True when column ``name`` holds exactly an IANA zone name; false for anything else or null."""
    return F.expr(f"COALESCE({_zone_test(name)}, FALSE)")


def local_clock(instant: Column | str, zone: str) -> Column:
    """The instant on the wall clock of the zone in column ``zone``.

    Null without an instant or a usable zone.
    """
    instant = F.col(instant) if isinstance(instant, str) else instant
    ident = sql_ident(zone)
    aliases = " ".join(f"WHEN {sql_string(k)} THEN {sql_string(v)}" for k, v in _JVM_ALIASES.items())
    jvm_zone = F.expr(f"CASE WHEN {_zone_test(zone)} THEN (CASE {ident} {aliases} ELSE {ident} END) END")
    return F.from_utc_timestamp(instant, jvm_zone)


def format_clock(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text, fraction truncated; null stays null."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, WALL_CLOCK_FORMAT)


def month_index(c: Column | str) -> Column:
    """Year * 12 + month of a wall clock, for same-month tests without formatting."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)
