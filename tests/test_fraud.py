"""Bursts of referrals at the edge of their gap. All referrals are made up for the test."""

from __future__ import annotations

from refmark.plans.fraud import referral_bursts


def test_a_burst_goes_on_for_exactly_a_day(spark, scratch):
    times = {
        "edge": ["2025-01-01T10:00:00Z", "2025-01-02T10:00:00Z", "2025-01-03T10:00:01Z", "2025-01-04T00:00:00Z", "2025-01-04T23:59:59Z"],
        "alone": ["2025-01-01T10:00:00Z", "2025-02-01T10:00:00Z"],
        "null": ["2025-01-01T10:00:00Z", "2025-01-01T10:00:00Z"],
    }
    rows = [(f"{who}{i}", who, at) for who, all_at in times.items() for i, at in enumerate(all_at)]
    table = spark.createDataFrame(rows + rows[:1], "referral_id string, referrer_id string, referral_at string")
    table.write.parquet(f"{scratch}/user_referrals.parquet")
    found = sorted((r.referrer_id, f"{r.first_referral_at:%d %H}", f"{r.last_referral_at:%d %H}", r.referral_count) for r in referral_bursts(spark, scratch).collect())
    assert found == [("edge", "01 10", "02 10", 2), ("edge", "03 10", "04 23", 3)]
