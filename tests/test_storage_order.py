"""Results that depend on storage order, checked against a direct file read."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq

from refmark.functions.cleaning import HAS_OFFSET, ISO_INSTANT, NULL_TOKENS
from refmark.plans import cleaned, profiling

ISO = re.compile(ISO_INSTANT)
ISO_ZONE = re.compile(HAS_OFFSET)


def _split(table_path: str, out_dir: str, name: str, parts: int) -> list:
    """Write a table as ``parts`` files whose name order is the original row order."""
    table = pq.read_table(table_path)
    os.makedirs(f"{out_dir}/{name}.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out_dir}/{name}.parquet/part-{i:03d}.parquet")
    return table.to_pylist()


def test_referral_details_ids_follow_file_then_row_order(spark, small, scratch):
    rows = _split(f"{small}/user_referrals.parquet", scratch, "user_referrals", 4)
    got = sorted(cleaned.referral_details_ids(spark, scratch).collect())
    assert [r.referral_details_id for r in got] == list(range(101, 101 + len(rows)))
    assert [r.referral_id for r in got] == [r["referral_id"] for r in rows]


def _first_present(values):
    for v in values:
        if v is not None and str(v) not in NULL_TOKENS:
            return str(v)
    return None


def test_profile_sample_is_the_first_present_value(spark, odd, scratch):
    for name in ("user_referrals", "user_logs"):
        _split(f"{odd}/{name}.parquet", scratch, name, 3)
    got = {(r.table_name, r.column_name): r.sample_value for r in profiling.profile_sample(spark, scratch).collect()}
    for name in ("user_referrals", "user_logs"):
        table = pq.read_table(f"{odd}/{name}.parquet")
        for col in table.column_names:
            assert got[(name, col)] == _first_present(table.column(col).to_pylist()), (name, col)


def _instant(text):
    """ISO-8601 text as a naive UTC datetime, or None."""
    if text is None or not ISO.match(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text if ISO_ZONE.search(text) else text + "Z")
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
