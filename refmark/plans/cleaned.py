"""Typed, cleaned tables and the current rows of the three history tables.

Cleaning turns every missing spelling into null, keeps other text unchanged
and casts the columns the rules read. Nothing is filtered: repeats and
unparseable values stay, as nulls where a cast fails.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from refmark.functions.cleaning import (
    missing_to_null,
    parse_date,
    parse_flag,
    parse_id,
    parse_instant,
    reward_days,
)
from refmark.operators.latest import latest_per_key
from refmark.operators.prefix import number_rows, position_block
from refmark.plans.sql_common import days, nn, with_clean
from refmark.session import prepare_session
from refmark.sources.tables import POSITION, Catalog


@dataclass(frozen=True)
class CastSpec:
    """Which columns of a table are cast, and to what."""

    instants: tuple[str, ...] = ()
    ids: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()


# Columns each table's consumers read as typed values; the rest stay text.
CAST_SPECS = {
    "user_referrals": CastSpec(
        instants=("referral_at", "updated_at"), ids=("referral_reward_id", "user_referral_status_id")
    ),
    "paid_transactions": CastSpec(instants=("transaction_at",)),
    "user_logs": CastSpec(ids=("id",), flags=("is_deleted",), dates=("membership_expired_date",)),
    "user_referral_logs": CastSpec(ids=("id",), instants=("created_at",), flags=("is_reward_granted",)),
    "lead_log": CastSpec(ids=("id",)),
    "referral_rewards": CastSpec(ids=("id",)),
    "user_referral_statuses": CastSpec(ids=("id",)),
}


def _kind(name: str, spec: CastSpec) -> str:
    for kind, names in (("id", spec.ids), ("instant", spec.instants), ("flag", spec.flags), ("date", spec.dates)):
        if name in names:
            return kind
    return "text"


@lru_cache(maxsize=4096)
def _cleaned_expr(name: str, kind: str, dtype: str, session_key: int) -> Column:
    """The cleaned expression for a column; built once per session and reused.

    Column expressions are immutable, so jobs that clean the same tables
    repeatedly share them instead of rebuilding them for every query.
    """
    raw = F.col(name)
    if kind == "id":
        c = raw.cast("long") if dtype == "integral" else parse_id(missing_to_null(name))
    elif dtype == "string":
        text = missing_to_null(name)
        c = {"instant": parse_instant, "flag": parse_flag, "date": parse_date}.get(kind, lambda t: t)(text)
    else:
        c = raw
    return c.alias(name)


def cast_column(df: DataFrame, name: str, spec: CastSpec) -> Column:
    """The cleaned expression for one column under ``spec``."""
    dtype = df.schema[name].dataType
    dtype_name = "integral" if isinstance(dtype, IntegralType) else "string" if isinstance(dtype, StringType) else "other"
    return _cleaned_expr(name, _kind(name, spec), dtype_name, id(df.sparkSession))


def clean(df: DataFrame, table: str) -> DataFrame:
    """All columns of ``table`` cleaned under its cast spec, in stored order."""
    spec = CAST_SPECS[table]
    cols = []
    for name in df.columns:
        if name == POSITION:
            cols.append(F.col(POSITION))
        else:
            cols.append(cast_column(df, name, spec))
    return df.select(*cols)


def cleaned(cat: Catalog, table: str, with_position: bool = False) -> DataFrame:
    return clean(cat.raw(table, with_position), table)


def rewards_with_days(cat: Catalog, with_position: bool = False) -> DataFrame:
    """The reward lookup with ``num_reward_days`` read from its text, after ``reward_value``."""
    df = cleaned(cat, "referral_rewards", with_position)
    cols = []
    for name in df.columns:
        cols.append(F.col(name))
        if name == "reward_value":
            cols.append(reward_days("reward_value").alias("num_reward_days"))
    return df.select(*cols)


def current_users(cat: Catalog) -> DataFrame:
    """Each member's row with the highest id; later versions win even with gaps."""
    users = cleaned(cat, "user_logs")
    payload = [c for c in users.columns if c != "user_id"]
    return latest_per_key(users, "user_id", [F.col("id")], payload)


def current_leads(cat: Catalog) -> DataFrame:
    """Each lead's row with the highest id."""
    leads = cleaned(cat, "lead_log")
    payload = [c for c in leads.columns if c != "lead_id"]
    return latest_per_key(leads, "lead_id", [F.col("id")], payload)


def newest_logs(cat: Catalog) -> DataFrame:
    """Each referral's newest grant-log row: latest time, untimed rows last, ties to the higher id."""
    logs = cleaned(cat, "user_referral_logs")
    return latest_per_key(
        logs, "user_referral_id", [F.col("created_at"), F.col("id")], ["id", "created_at", "is_reward_granted"]
    )


# --- Queries -----------------------------------------------------------------


def _catalog(spark: SparkSession, folder: str) -> Catalog:
    prepare_session(spark)
    return Catalog(spark, folder)


def clean_user_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """The referral fact table typed: instants, ids, and missing text as null."""
    return cleaned(_catalog(spark, folder), "user_referrals")


def clean_paid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Paid transactions typed, repeats and repeated ids kept."""
    return cleaned(_catalog(spark, folder), "paid_transactions")


def clean_user_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every member version, with expiry dates and deletion flags typed."""
    return cleaned(_catalog(spark, folder), "user_logs")


def clean_user_referral_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every grant-log row, with times and grant flags typed."""
    return cleaned(_catalog(spark, folder), "user_referral_logs")


def clean_lead_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every lead version with missing text as null; other text unchanged."""
    return cleaned(_catalog(spark, folder), "lead_log")


def clean_referral_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """The reward lookup with its number of reward days."""
    return rewards_with_days(_catalog(spark, folder))


def latest_user_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every member."""
    return current_users(_catalog(spark, folder))


def latest_lead_log(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every lead."""
    return current_leads(_catalog(spark, folder))


def latest_referral_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The newest grant-log row of every referral, known or not."""
    return newest_logs(_catalog(spark, folder))


# A path and a number for each file: about 200 MB at most.
MOST_FILES_BROADCAST = 1_000_000


def storage_numbers(cat: Catalog, table: str, id_col: str, start: int) -> DataFrame:
    """Every stored row numbered from ``start`` in storage order, gap-free.

    Row indexes inside a Parquet file are already contiguous, so a row's
    number is ``start`` plus the rows of earlier files plus its index; only
    per-file row counts, one row per file, are combined in one task. They are
    broadcast, so the table itself isn't shuffled, unless it has more than
    ``MOST_FILES_BROADCAST`` files.
    """
    df = cat.raw(table, with_position=True)
    if cat.format_of(table) != "parquet":
        return number_rows(df, [F.col(POSITION)], position_block(), id_col, start)
    files = df.groupBy(F.col(f"{POSITION}.file").alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if len(df.inputFiles()) <= MOST_FILES_BROADCAST:
        offsets = F.broadcast(offsets)
    return (
        df.join(offsets, df[f"{POSITION}.file"] == offsets["_file"])
        .withColumn(id_col, F.lit(start) + F.col("_off") + F.col(f"{POSITION}.row"))
        .drop("_file", "_off")
    )


def referral_details_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free number from 101 for every stored referral row, in storage order."""
    cat = _catalog(spark, folder)
    numbered = storage_numbers(cat, "user_referrals", "referral_details_id", 101)
    return numbered.select(F.col("referral_details_id").cast("long"), "referral_id")


# --- Reference SQL -----------------------------------------------------------

CLEAN_USER_REFERRALS_SQL = with_clean("""
SELECT timezone('UTC', referral_at) AS referral_at, referral_id, referee_id, referee_name, referee_phone,
       referral_reward_id, referral_source, referrer_id, transaction_id,
       timezone('UTC', updated_at) AS updated_at, user_referral_status_id
FROM refs""")

CLEAN_PAID_TRANSACTIONS_SQL = with_clean("""
SELECT transaction_id, transaction_status, timezone('UTC', transaction_at) AS transaction_at,
       transaction_location, timezone_transaction, transaction_type
FROM txs""")

CLEAN_USER_LOGS_SQL = with_clean("""
SELECT id, user_id, name, phone_number, homeclub, timezone_homeclub, membership_expired_date, is_deleted
FROM users_all""")

CLEAN_USER_REFERRAL_LOGS_SQL = with_clean("""
SELECT id, user_referral_id, source_transaction_id, timezone('UTC', created_at) AS created_at, is_reward_granted
FROM logs_all""")

CLEAN_LEAD_LOG_SQL = with_clean("""
SELECT id, lead_id, source_category, created_at, preferred_location, timezone_location, current_status
FROM leads_all""")

CLEAN_REFERRAL_REWARDS_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, {nn('reward_value')} AS reward_value, {days(nn('reward_value'))} AS num_reward_days,
       {nn('created_at')} AS created_at, {nn('reward_type')} AS reward_type
FROM referral_rewards"""

LATEST_USER_LOGS_SQL = with_clean("""
SELECT user_id, id, name, phone_number, homeclub, timezone_homeclub, membership_expired_date, is_deleted
FROM users""")

LATEST_LEAD_LOG_SQL = with_clean("""
SELECT lead_id, id, source_category, created_at, preferred_location, timezone_location, current_status
FROM leads""")

LATEST_REFERRAL_LOGS_SQL = with_clean("""
SELECT user_referral_id, id, timezone('UTC', created_at) AS created_at, is_reward_granted
FROM logs""")
