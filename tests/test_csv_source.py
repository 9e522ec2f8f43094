"""The jobs read a folder of CSV exports the same way as Parquet tables."""

from __future__ import annotations

import pyarrow.csv as pacsv
import pyarrow.parquet as pq

from refmark.functions.cleaning import parse_date, parse_id, parse_instant
from refmark.operators.profile import column_stats
from refmark.plans import cleaned, profiling, verdicts
from refmark.sources.tables import CSV_LINE_BREAKS_KEY, TABLE_NAMES, Catalog, read_raw, write_csv

from comparing import rows_of


def _as_csv(src: str, dst: str) -> None:
    for name in TABLE_NAMES:
        pacsv.write_csv(pq.read_table(f"{src}/{name}.parquet"), f"{dst}/{name}.csv")


def test_csv_folder_gives_the_same_verdicts(spark, odd, scratch):
    _as_csv(odd, scratch)
    assert Catalog(spark, scratch).format_of("user_referrals") == "csv"
    assert rows_of(verdicts.referral_verdict(spark, scratch)) == rows_of(verdicts.referral_verdict(spark, odd))
    assert rows_of(cleaned.latest_user_logs(spark, scratch)) == rows_of(cleaned.latest_user_logs(spark, odd))


def test_csv_folder_profiles_and_numbers_in_file_order(spark, odd, scratch):
    _as_csv(odd, scratch)
    from_csv = {(r.table_name, r.column_name): r for r in profiling.profile_report(spark, scratch).collect()}
    from_parquet = {(r.table_name, r.column_name): r for r in profiling.profile_report(spark, odd).collect()}
    assert from_csv.keys() == from_parquet.keys()
    for key, a in from_csv.items():
        b = from_parquet[key]
        assert (a.total_rows, a.null_count, a.min_value, a.max_value, a.sample_value) == (
            b.total_rows, b.null_count, b.min_value, b.max_value, b.sample_value), key
    ids = cleaned.referral_details_ids(spark, scratch).orderBy("referral_details_id").collect()
    stored = pq.read_table(f"{odd}/user_referrals.parquet").column("referral_id").to_pylist()
    assert [r.referral_id for r in ids] == stored
    assert ids[0].referral_details_id == 101 and ids[-1].referral_details_id == 100 + len(stored)


def test_first_value_does_not_depend_on_how_files_are_split(spark, scratch):
    for part, first in (("a", "A"), ("b", "B")):
        rows = [""] * 30_000 + [first] + [f"{part}{i}" for i in range(5_000)]
        with open(f"{scratch}/{part}.csv", "w") as file:
            file.write("id,value\n" + "".join(f"{i},{v}\n" for i, v in enumerate(rows)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "100k", "20k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            table = read_raw(spark, scratch, "csv", with_position=True)
            sample = {r.column_name: r.sample_value for r in column_stats(spark, [("t", table)]).collect()}
            assert sample == {"id": "0", "value": "A"}, size
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_final_line_break_is_no_part_of_a_value(spark):
    row = spark.createDataFrame([("2025-01-02T03:04:05Z\n", "2025-01-02\n", "7\n")], "t string, d string, i string")
    assert tuple(row.select(parse_instant("t"), parse_date("d"), parse_id("i")).first()) == (None, None, None)


# Made-up text with everything CSV readers stumble over.
AWKWARD = ["two\nlines", "two\r\nlines", "old\rbreak", 'a "quoted", value', "back\\slash\\", "  padded ", "\tTab", "é ø 漢字", '"', "#1", "2.0", "\n"]


def test_csv_tables_may_hold_line_breaks(spark, scratch):
    frame = spark.createDataFrame([("1", "two\nlines"), ("2", None)], "id string, description string")
    write_csv(frame, f"{scratch}/user_referral_statuses.csv")
    spark.conf.set(CSV_LINE_BREAKS_KEY, "true")
    try:
        assert rows_of(Catalog(spark, scratch).raw("user_referral_statuses")) == rows_of(frame)
    finally:
        spark.conf.unset(CSV_LINE_BREAKS_KEY)
