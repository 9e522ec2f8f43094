"""Streaming jobs: same answer as the batch jobs, across stops and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from refmark.plans import cleaned, verdicts
from refmark.streaming import jobs

from comparing import rows_of

LOOKUPS = ("lead_log", "paid_transactions", "referral_rewards", "user_logs", "user_referral_logs",
           "user_referral_statuses")


def _arrive(source: str, target_dir: str, parts: list[int], total: int) -> None:
    """Copy slices ``parts`` of a table (cut into ``total`` files) into ``target_dir``."""
    table = pq.read_table(source)
    step = -(-table.num_rows // total)
    os.makedirs(target_dir, exist_ok=True)
    for i in parts:
        pq.write_table(table.slice(i * step, step), f"{target_dir}/part-{i:03d}.parquet")


def test_log_state_survives_a_restart_and_late_files(spark, odd, scratch):
    logs_dir = f"{scratch}/in/user_referral_logs.parquet"
    state, check = f"{scratch}/state", f"{scratch}/check"
    _arrive(f"{odd}/user_referral_logs.parquet", logs_dir, [0, 1], 4)
    jobs.run_log_state_stream(spark, logs_dir, state, check, max_files_per_trigger=1)
    # Two more files arrive while the job is stopped; one of them is a repeat.
    _arrive(f"{odd}/user_referral_logs.parquet", logs_dir, [2, 3], 4)
    shutil.copy(f"{logs_dir}/part-001.parquet", f"{logs_dir}/part-004.parquet")
    jobs.run_log_state_stream(spark, logs_dir, state, check, max_files_per_trigger=1)
    jobs.run_log_state_stream(spark, logs_dir, state, check)
    got = rows_of(jobs.read_log_state(spark, state))
    expected = rows_of(cleaned.latest_referral_logs(spark, odd))
    assert got == expected
    assert len(os.listdir(state)) >= 5


def test_verdict_stream_appends_each_referral_once(spark, odd, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    for name in LOOKUPS:
        shutil.copy(f"{odd}/{name}.parquet", f"{folder}/{name}.parquet")
    refs_dir = f"{folder}/user_referrals.parquet"
    out, check = f"{scratch}/out", f"{scratch}/check"
    _arrive(f"{odd}/user_referrals.parquet", refs_dir, [0], 3)
    jobs.run_verdict_stream(spark, folder, out, check)
    first = jobs.read_verdicts(spark, out).count()
    _arrive(f"{odd}/user_referrals.parquet", refs_dir, [1, 2], 3)
    jobs.run_verdict_stream(spark, folder, out, check, max_files_per_trigger=1)
    jobs.run_verdict_stream(spark, folder, out, check)
    got = rows_of(jobs.read_verdicts(spark, out))
    expected = rows_of(verdicts.referral_verdict(spark, odd))
    assert 0 < first < sum(expected.values())
    assert got == expected
