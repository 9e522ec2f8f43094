"""The batch job end to end, input checks and the plans Spark picks."""

from __future__ import annotations

import csv
import glob
import os
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from refmark.plans import enrich, profiling, verdicts
from refmark.plans.cleaned import _catalog


def test_profile_skips_absent_tables_and_fails_without_any(spark, small, scratch):
    for name in ("lead_log", "referral_rewards"):
        shutil.copy(f"{small}/{name}.parquet", f"{scratch}/{name}.parquet")
    names = {r.table_name for r in profiling.profile_report(spark, scratch).collect()}
    assert names == {"lead_log", "referral_rewards"}
    empty = os.path.join(scratch, "nothing")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        profiling.profile_report(spark, empty)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fixed_lookups_are_broadcast(spark, small):
    cat = _catalog(spark, small)
    plan = _plan(enrich.join_reward(enrich.join_status(enrich.cleaned(cat, "user_referrals"), cat), cat))
    assert plan.count("BroadcastHashJoin") == 2


@pytest.mark.parametrize("query,scans", [(verdicts.verdict_counts, 6), (profiling.profile_distinct, 7)])
def test_queries_read_only_the_tables_they_need(spark, small, query, scans):
    plan = query(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == scans
    assert ("lead_log.parquet" in plan) == (scans == 7)


def _shuffles(df, column, capsys):
    """How many exchanges of the plan carry ``column``."""
    df.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    return sum(bool(re.match(rf"\s*\(\d+\) Exchange\nInput.*\b{column}#", node)) for node in nodes)


@pytest.mark.parametrize("query", [
    verdicts.verdict_by_source_category,
    verdicts.invalid_scenarios,
    verdicts.homeclub_verdicts,
    verdicts.verdict_by_month,
])
def test_lookups_shuffle_the_referrals_once(spark, small, query, capsys):
    assert _shuffles(query(spark, small), "referral_at", capsys) == 1
