"""Column expressions on hand-written values, including awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from refmark.functions import (
    is_missing,
    is_usable_zone,
    local_clock,
    missing_to_null,
    parse_date,
    parse_flag,
    parse_id,
    parse_instant,
    reward_days,
    strip,
    title_case,
    usable_zone,
)
from refmark.functions.time import format_clock


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_missing_tokens_are_exact_whole_cells(spark):
    values = ["null", "NULL", "NA", "", "Null", " null", "#N/A N/A", "-1.#QNAN", None, "x"]
    assert _one_column(spark, values, missing_to_null("v")) == [
        None, None, None, None, "Null", " null", None, None, None, "x"]
    assert _one_column(spark, values, is_missing("v")) == [
        True, True, True, True, False, False, True, True, True, False]
    assert _one_column(spark, values, is_missing(F.col("v"))) == [
        True, True, True, True, False, False, True, True, True, False]


def test_flags_accept_only_true_and_false_in_any_case(spark):
    values = ["TRUE", "false", "yes", "1", " true", "True", "FALSE ", None]
    assert _one_column(spark, values, parse_flag("v")) == [True, False, None, None, None, True, None, None]


def test_ids_accept_integral_numerals(spark):
    values = ["7", "7.0", "7d", "x", "-3", "2.50", "2.", "+4", "99999999999999999999", None]
    assert _one_column(spark, values, parse_id("v")) == [7, 7, None, None, -3, None, 2, 4, None, None]


def test_instants_parse_offsets_and_reject_impossible_dates(spark):
    values = [
        "2025-01-01T00:00:00Z",
        "2025-01-07T05:04:13+07:00",
        "2025-01-01T03:34:08.54Z",
        "2025-01-01T00:00:00",
        "2020-02-30T00:00:00Z",
        "junk",
        " 2025-01-01T00:00:00Z",
        "2025-01-01",
    ]
    got = _one_column(spark, values, parse_instant("v"))
    assert got == [
        dt.datetime(2025, 1, 1),
        dt.datetime(2025, 1, 6, 22, 4, 13),
        dt.datetime(2025, 1, 1, 3, 34, 8, 540000),
        dt.datetime(2025, 1, 1),
        None,
        None,
        None,
        None,
    ]


def test_dates(spark):
    values = ["2025-02-28", "2025-02-30", "2025-2-3", "junk", None]
    assert _one_column(spark, values, parse_date("v")) == [dt.date(2025, 2, 28), None, None, None, None]


def test_reward_days_take_the_first_digit_run(spark):
    values = ["10 days", "-5 days", "1.5 days", "none", "7 Days", "0 days", None]
    assert _one_column(spark, values, reward_days("v")) == [10, 5, 1, None, 7, 0, None]


def test_title_case_starts_words_after_any_non_letter(spark):
    values = ["walk-in", "NEW_USER", "2nd try", "tidak berhasil", None, "ÉLAN"]
    assert _one_column(spark, values, title_case("v")) == ["Walk-In", "New_User", "2Nd Try", "Tidak Berhasil", None, "Élan"]


def test_strip_removes_tabs_and_unicode_spaces(spark):
    values = ["\tBerhasil ", " Lead ", "a b", None]
    assert _one_column(spark, values, strip("v")) == ["Berhasil", "Lead", "a b", None]


def test_zone_names_must_be_exact(spark):
    values = ["Asia/Jakarta", "asia/jakarta", " Asia/Jakarta", "WIB", "UTC+7", "Mars/Base", None, "Asia/Jayapura"]
    assert _one_column(spark, values, is_usable_zone("v")) == [True, False, False, False, False, False, False, True]
    assert _one_column(spark, values, usable_zone("v")) == [
        "Asia/Jakarta", None, None, None, None, None, None, "Asia/Jayapura"]


def test_local_clock(spark):
    df = spark.createDataFrame(
        [("2020-07-01T00:00:00Z", "America/New_York"), ("2025-01-01T20:00:00.971Z", "Asia/Jakarta"),
         ("2025-01-01T20:00:00Z", "Mars/Base"), ("2025-01-01T20:00:00Z", None), (None, "Asia/Jakarta"),
         ("2025-01-01T00:00:00Z", "ROC")],
        "ts string, zone string",
    )
    got = [r[0] for r in df.select(format_clock(local_clock(parse_instant("ts"), "zone"))).collect()]
    assert got == ["2020-06-30 20:00:00", "2025-01-02 03:00:00", None, None, None, "2025-01-01 08:00:00"]
