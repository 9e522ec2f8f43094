"""Business rules on a small made-up programme, one referral per case."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from refmark.plans import verdicts

# Everything below is invented test data: tokens, members and payments.
GOOD = dict(
    referral_at="2025-05-10T03:00:00Z", referee_id="L1", referee_name="n", referee_phone="p",
    referral_reward_id="1", referral_source="User Sign Up", referrer_id="U1", transaction_id="T1",
    updated_at="2025-05-11T03:00:00Z", user_referral_status_id="2",
)
CASES = {
    "ok": {},
    "pending_no_reward": dict(user_referral_status_id="1", referral_reward_id=None),
    "failed_zero_reward": dict(user_referral_status_id="3.0", referral_reward_id="4"),
    "pending_with_reward": dict(user_referral_status_id="1"),
    "unknown_status": dict(user_referral_status_id="7", referral_reward_id=None),
    "cancelled_no_reward": dict(user_referral_status_id="4", referral_reward_id=None),
    "no_reward": dict(referral_reward_id=None),
    "no_transaction": dict(transaction_id="null"),
    "unpaid": dict(transaction_id="T2"),
    "rejoin": dict(transaction_id="T3"),
    "other_month": dict(transaction_id="T4"),
    "expired": dict(referrer_id="U2"),
    "deleted": dict(referrer_id="U3"),
    "not_granted": {},
    "unknown_referrer": dict(referrer_id="U9"),
    "month_edge": dict(referral_at="2020-05-31T18:00:00Z", transaction_id="T5", referrer_id="U4"),
    "shared_payment": dict(transaction_id="T6"),
    "paid_before": dict(referral_at="2025-05-20T03:00:00Z"),
}


def _table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows)


def write_programme(folder: str) -> None:
    referrals = [{**GOOD, **change, "referral_id": name} for name, change in CASES.items()]
    logs = [
        {"id": i + 1, "user_referral_id": name, "source_transaction_id": None,
         "created_at": "2025-05-12T00:00:00Z", "is_reward_granted": "FALSE" if name == "not_granted" else "TRUE"}
        for i, name in enumerate(CASES)
    ]
    # Rows that must lose to each referral's newest row: an older grant, and an untimed denial.
    logs += [
        {"id": 100, "user_referral_id": "not_granted", "source_transaction_id": None,
         "created_at": "2025-05-01T00:00:00Z", "is_reward_granted": "TRUE"},
        {"id": 101, "user_referral_id": "ok", "source_transaction_id": None,
         "created_at": "not a date", "is_reward_granted": "FALSE"},
    ]
    txs = [
        ("T1", "PAID", "2025-05-15T01:00:00.250Z", "Asia/Jakarta", " New "),
        ("T2", "PENDING", "2025-05-15T01:00:00Z", "Asia/Jakarta", "NEW"),
        ("T3", "paid", "2025-05-15T01:00:00Z", "Asia/Jakarta", "REJOIN"),
        ("T4", "PAID", "2025-06-15T01:00:00Z", "Asia/Jakarta", "NEW"),
        ("T5", "PAID", "2020-06-02T00:00:00Z", None, "NEW"),
        ("T6", "PAID", "2025-05-15T01:00:00Z", "Asia/Jakarta", "NEW"),
        ("T6", "REFUNDED", "2025-05-16T01:00:00Z", "Asia/Jakarta", "NEW"),
    ]
    # U1 has two versions; the one with the highest id (9) is current.
    users = [
        (9, "U1", "2030-01-01", "false", "Asia/Jakarta"),
        (2, "U1", "1999-01-01", "true", "Asia/Jakarta"),
        (3, "U2", "2025-05-09", "false", "Asia/Jakarta"),
        (4, "U3", "2030-01-01", "TRUE", "Asia/Jakarta"),
        (5, "U4", "2030-01-01", "False", "Asia/Jakarta"),
    ]
    tables = {
        "user_referrals": _table(referrals),
        "user_referral_logs": _table(logs),
        "paid_transactions": _table([
            dict(transaction_id=t, transaction_status=s, transaction_at=a, transaction_location="CLUB",
                 timezone_transaction=z, transaction_type=y) for t, s, a, z, y in txs]),
        "user_logs": _table([
            dict(id=i, user_id=u, name="n", phone_number="p", homeclub="CLUB", timezone_homeclub=z,
                 membership_expired_date=e, is_deleted=d) for i, u, e, d, z in users]),
        "lead_log": _table([dict(id=1, lead_id="L1", source_category="Online", created_at="x",
                                 preferred_location="CLUB", timezone_location="Asia/Jakarta", current_status="Baru")]),
        "referral_rewards": _table([dict(id=1, reward_value="10 days", created_at="x", reward_type="1"),
                                    dict(id=4, reward_value="0 days", created_at="x", reward_type="1")]),
        "user_referral_statuses": _table([dict(id=i, description=d, created_at="x") for i, d in
                                          [(1, "Menunggu"), (2, "Berhasil"), (3, "Tidak Berhasil"), (4, "Dibatalkan")]]),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def programme(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("programme"))
    write_programme(folder)
    return folder


def test_each_case_gets_its_verdict(spark, programme):
    rows = verdicts.referral_verdict(spark, programme).collect()
    valid = {"ok", "pending_no_reward", "failed_zero_reward", "month_edge", "paid_before"}
    for r in rows:
        if r.referral_id != "shared_payment":
            assert r.is_business_logic_valid is (r.referral_id in valid), r.referral_id


def test_repeated_transaction_ids_multiply_rows(spark, programme):
    rows = [r for r in verdicts.referral_verdict(spark, programme).collect() if r.referral_id == "shared_payment"]
    # One paid and one refunded row share the payment id: only the paid one passes.
    assert sorted(r.is_business_logic_valid for r in rows) == [False, True]


def test_failed_checks_name_the_single_failure(spark, programme):
    got = {r.referral_id: r.failed_checks for r in verdicts.verdict_failure_reasons(spark, programme).collect()}
    assert got["no_reward"] == ["reward"]
    assert got["no_transaction"] == ["transaction", "paid", "new", "same_month"]
    assert got["unpaid"] == ["paid"]
    assert got["rejoin"] == ["new"]
    assert got["other_month"] == ["same_month"]
    assert got["expired"] == ["membership"]
    assert got["deleted"] == ["referrer_active"]
    assert got["not_granted"] == ["granted"]
    assert got["unknown_status"] == ["successful", "reward"]
    assert "ok" not in got


def test_strict_rule_needs_payment_after_referral(spark, programme):
    got = {r.referral_id: r.is_business_logic_valid for r in verdicts.referral_verdict_strict(spark, programme).collect()}
    assert got["ok"] is True
    assert got["paid_before"] is False
    assert got["pending_no_reward"] is True


def test_scenarios(spark, programme):
    got = {r.referral_id: r.scenarios for r in verdicts.invalid_scenarios(spark, programme).collect()}
    assert got["pending_with_reward"] == ["reward_without_success"]
    assert got["no_transaction"] == ["reward_without_transaction"]
    assert got["no_reward"] == ["paid_without_reward", "success_without_reward"]
    assert got["paid_before"] == ["transaction_before_referral"]
    assert got["ok"] == []
