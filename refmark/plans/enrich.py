"""The wide referral table: every referral with its six lookups attached.

Join order and semantics follow the referral report: statuses and rewards by
id value, the newest grant-log row, paid transactions (repeated ids multiply
rows), the referrer's current member row and the referee's current lead row.
All joins are left joins, so no referral is ever dropped.

Scale notes: the two fixed lookups are broadcast after a row-count check.
The other four sides grow with the data and are shuffled joins that Spark may
turn into broadcasts at run time from measured sizes; adaptive execution splits
partitions skewed by one very active member. Null keys (often a quarter of the
referrals) are spread over many placeholder keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refmark.functions.text import title_case
from refmark.functions.time import local_clock
from refmark.operators.lookup import NULL_SPREAD, left_lookup, left_lookups
from refmark.plans.cleaned import cleaned, current_leads, current_users, newest_logs, rewards_with_days
from refmark.sources.tables import POSITION, Catalog

# Fixed lookups (statuses, rewards) are broadcast only up to this many rows.
LOOKUP_BROADCAST_ROWS = 100_000
# Fact columns hashed to spread null join keys.
SPREAD_BY = ("referral_id", "referee_phone", "referral_at")
# Their hash, which takes their place where several joins would carry them along.
SPREAD = "_spread"


def statuses(cat: Catalog, with_position: bool = False) -> DataFrame:
    df = cleaned(cat, "user_referral_statuses", with_position)
    cols = [F.col("id").alias("_status_key"), F.col("description").alias("referral_status")]
    if with_position:
        cols.append(F.col(POSITION).alias("_pos_status"))
    return df.select(*cols)


def rewards(cat: Catalog, with_position: bool = False) -> DataFrame:
    df = rewards_with_days(cat, with_position)
    cols = [F.col("id").alias("_reward_key"), "reward_value", "num_reward_days"]
    if with_position:
        cols.append(F.col(POSITION).alias("_pos_reward"))
    return df.select(*cols)


def transactions(cat: Catalog, with_position: bool = False) -> DataFrame:
    df = cleaned(cat, "paid_transactions", with_position)
    cols = [
        F.col("transaction_id").alias("_tx_key"),
        "transaction_status",
        "transaction_at",
        "transaction_location",
        "timezone_transaction",
        "transaction_type",
    ]
    if with_position:
        cols.append(F.col(POSITION).alias("_pos_tx"))
    return df.select(*cols)


def grant_logs(cat: Catalog) -> DataFrame:
    return newest_logs(cat).select(
        F.col("user_referral_id").alias("_log_key"),
        F.col("created_at").alias("reward_granted_at"),
        "is_reward_granted",
    )


def referrers(cat: Catalog) -> DataFrame:
    return current_users(cat).select(
        F.col("user_id").alias("_user_key"),
        F.col("name").alias("referrer_name"),
        F.col("phone_number").alias("referrer_phone_number"),
        F.col("homeclub").alias("referrer_homeclub"),
        F.col("timezone_homeclub").alias("timezone_referrer"),
        F.col("membership_expired_date").alias("referrer_membership_expired"),
        F.col("is_deleted").alias("referrer_is_deleted"),
    )


def leads(cat: Catalog) -> DataFrame:
    return current_leads(cat).select(
        F.col("lead_id").alias("_lead_key"),
        F.col("source_category").alias("lead_source_category"),
        F.col("timezone_location").alias("timezone_lead"),
    )


FIXED_LOOKUPS = ("user_referral_statuses", "referral_rewards")


def small_lookup(cat: Catalog, table: str) -> bool:
    """True when a fixed lookup has at most ``LOOKUP_BROADCAST_ROWS`` rows.

    Both fixed lookups are counted in one job, at most that many rows each.
    Cleaning never adds rows, so the bound holds for the cleaned lookup too.
    """
    present = [t for t in FIXED_LOOKUPS if t == table or cat.exists(t)]
    return cat.within_rows(present, LOOKUP_BROADCAST_ROWS)[table]


def join_status(df: DataFrame, cat: Catalog, with_position: bool = False) -> DataFrame:
    return left_lookup(df, statuses(cat, with_position), "user_referral_status_id", "_status_key",
                       spread_by=SPREAD_BY, broadcast=small_lookup(cat, "user_referral_statuses"))


def join_reward(df: DataFrame, cat: Catalog, with_position: bool = False) -> DataFrame:
    return left_lookup(df, rewards(cat, with_position), "referral_reward_id", "_reward_key",
                       spread_by=SPREAD_BY, broadcast=small_lookup(cat, "referral_rewards"))


def join_grant_log(df: DataFrame, cat: Catalog, spread_by: Sequence[str] = SPREAD_BY) -> DataFrame:
    return left_lookup(df, grant_logs(cat), "referral_id", "_log_key", spread_by=spread_by)


def join_transaction(df: DataFrame, cat: Catalog, spread_by: Sequence[str] = SPREAD_BY) -> DataFrame:
    return left_lookup(df, transactions(cat), "transaction_id", "_tx_key", spread_by=spread_by)


def join_referrer(df: DataFrame, cat: Catalog, spread_by: Sequence[str] = SPREAD_BY) -> DataFrame:
    return left_lookup(df, referrers(cat), "referrer_id", "_user_key", spread_by=spread_by)


def join_lead(df: DataFrame, cat: Catalog) -> DataFrame:
    return left_lookup(df, leads(cat), "referee_id", "_lead_key", spread_by=SPREAD_BY)


def source_category(source: str = "referral_source", lead_category: str = "lead_source_category"):
    """Online for ``User Sign Up``, Offline for ``Draft Transaction``, the lead's category for ``Lead``.

    Decided on the untouched source text, so ``lead`` or a padded ``Lead`` gets none.
    """
    s = F.col(source)
    return (
        F.when(s == "User Sign Up", F.lit("Online"))
        .when(s == "Draft Transaction", F.lit("Offline"))
        .when(s == "Lead", F.col(lead_category))
    )


def with_local_times(df: DataFrame) -> DataFrame:
    """Add the four local wall clocks the report shows and the rules compare.

    The transaction uses its own zone when one is present, else the
    referrer's; the fallback happens before the zone is checked, so an
    unusable transaction zone gives null. The other three use the referrer's.
    """
    df = df.withColumn("_zone_transaction", F.coalesce(F.col("timezone_transaction"), F.col("timezone_referrer")))
    return df.withColumns({
        "referral_local": local_clock("referral_at", "timezone_referrer"),
        "updated_local": local_clock("updated_at", "timezone_referrer"),
        "reward_granted_local": local_clock("reward_granted_at", "timezone_referrer"),
        "transaction_local": local_clock("transaction_at", "_zone_transaction"),
    }).drop("_zone_transaction")


def enriched(cat: Catalog, with_position: bool = False) -> DataFrame:
    """Every referral row left-joined to all six lookups, with derived fields.

    Adds ``referral_source_category`` (before title-casing), the four local
    clocks and ``S``-ready labels; with ``with_position`` also carries the
    storage positions of the fact row and of its status, reward and
    transaction rows, which order fan-out rows.

    Only a referral's storage position and key go to each of the four large
    lookups, so its other columns are shuffled once.
    """
    referrals = cleaned(cat, "user_referrals", with_position=True)
    df = join_reward(join_status(referrals, cat, with_position), cat, with_position)
    df = left_lookups(df, referrals, POSITION, [
        ("referral_id", grant_logs(cat), "_log_key"),
        ("transaction_id", transactions(cat, with_position), "_tx_key"),
        ("referrer_id", referrers(cat), "_user_key"),
        ("referee_id", leads(cat), "_lead_key"),
    ])
    df = with_local_times(df.withColumn("referral_source_category", source_category()))
    return df if with_position else df.drop(POSITION)


def enriched_without_lead(cat: Catalog) -> DataFrame:
    """The rows of ``enriched`` without the lead's columns and the source category.

    Every table is read once and the lead history not at all: the lookups are
    joined one after the other. The payments, which bring the most columns, come last.
    """
    df = join_reward(join_status(cleaned(cat, "user_referrals"), cat), cat)
    df = df.withColumn(SPREAD, F.pmod(F.xxhash64(*SPREAD_BY), F.lit(NULL_SPREAD)).cast("int"))
    df = join_referrer(join_grant_log(df, cat, [SPREAD]), cat, [SPREAD])
    return with_local_times(join_transaction(df, cat, [SPREAD]).drop(SPREAD))


def labelled(df: DataFrame) -> DataFrame:
    """Title-case the five human-readable labels the report prints."""
    for name in ("referral_status", "referral_source", "referral_source_category",
                 "transaction_status", "transaction_type"):
        df = df.withColumn(name, title_case(name))
    return df
