"""Signs of referral fraud that show across rows: bursts, refunds and leads that changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refmark.functions.cleaning import parse_instant
from refmark.functions.text import equals_ignoring_case
from refmark.operators.as_of import as_of
from refmark.plans import enrich
from refmark.plans import sql_common as sql
from refmark.plans.cleaned import _catalog, cleaned, newest_logs
from refmark.plans.sql_common import with_clean


def lead_as_of_referral(spark: SparkSession, folder: str) -> DataFrame:
    """Every referral with its referee's lead record as it stood when the referral was made.

    Of the versions written by then, the one with the highest id counts.
    """
    cat = _catalog(spark, folder)
    referrals = cleaned(cat, "user_referrals").select("referral_id", "referral_at", "referee_id")
    versions = cleaned(cat, "lead_log").select(
        F.col("lead_id").alias("referee_id"), parse_instant(F.col("created_at")).alias("referral_at"),
        F.col("id").alias("lead_version_id"), F.col("source_category").alias("lead_source_category"),
        F.col("timezone_location").alias("timezone_lead"), F.col("current_status").alias("lead_status"))
    payload = ["lead_version_id", "lead_source_category", "timezone_lead", "lead_status"]
    return as_of(referrals, versions, "referee_id", "referral_at", payload).drop("referee_id")


def referral_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least two referrals by one member with at most 24 hours from each to the next.

    Referrals of one UTC day always belong together, so each day becomes one row
    before days are compared: a very active member has no more rows than days.
    """
    referrals = cleaned(_catalog(spark, folder), "user_referrals").where(
        "referral_id is not null and referrer_id is not null and referral_at is not null")
    days = (referrals.select("referral_id", "referrer_id", "referral_at").distinct()
            .groupBy("referrer_id", F.to_date("referral_at").alias("day"))
            .agg(F.min("referral_at").alias("first"), F.max("referral_at").alias("last"), F.count(F.lit(1)).alias("n")))
    in_time = Window.partitionBy("referrer_id").orderBy("day")
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_time) + F.expr("interval 24 hours"), F.lit(True))
    return (days.withColumn("begins", begins.cast("int")).withColumn("burst", F.sum("begins").over(in_time))
            .groupBy("referrer_id", "burst")
            .agg(F.min("first").alias("first_referral_at"), F.max("last").alias("last_referral_at"), F.sum("n").alias("referral_count"))
            .where("referral_count >= 2").drop("burst"))


def refunded_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Rewards granted on referrals whose payment was refunded, to be reclaimed."""
    cat = _catalog(spark, folder)
    refunds = (cleaned(cat, "paid_transactions").where(equals_ignoring_case("transaction_status", "refunded"))
               .groupBy("transaction_id").agg(F.min("transaction_at").alias("refunded_at")))
    granted = newest_logs(cat).where("is_reward_granted").select(F.col("user_referral_id").alias("referral_id"))
    referrals = cleaned(cat, "user_referrals").where("transaction_id is not null and referral_id is not null")
    owed = enrich.join_reward(referrals, cat).where("num_reward_days > 0")
    return (owed.join(refunds, "transaction_id").join(granted, "referral_id")
            .groupBy("referral_id").agg(F.min("referrer_id").alias("referrer_id"), F.min("refunded_at").alias("refunded_at"),
                                        F.max("num_reward_days").alias("reward_days")))


# --- Reference SQL -----------------------------------------------------------

LEAD_AS_OF_REFERRAL_SQL = with_clean(f""",
numbered AS (SELECT row_number() OVER () AS n, * FROM refs)
SELECT r.referral_id, {sql.utc('r.referral_at')} AS referral_at, d.id AS lead_version_id,
       d.source_category AS lead_source_category, d.timezone_location AS timezone_lead, d.current_status AS lead_status
FROM numbered r LEFT JOIN leads_all d ON r.referee_id = d.lead_id AND {sql.instant('d.created_at')} <= r.referral_at
QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY d.id DESC NULLS LAST) = 1""")

REFERRAL_BURSTS_SQL = with_clean(f""",
made AS (SELECT DISTINCT referral_id, referrer_id, referral_at FROM refs
         WHERE referral_id IS NOT NULL AND referrer_id IS NOT NULL AND referral_at IS NOT NULL),
gaps AS (SELECT *, coalesce(epoch_us(referral_at) - lag(epoch_us(referral_at)) OVER w > 86400000000, TRUE) AS begins
         FROM made WINDOW w AS (PARTITION BY referrer_id ORDER BY referral_at, referral_id)),
bursts AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY referrer_id ORDER BY referral_at, referral_id) AS burst FROM gaps)
SELECT referrer_id, {sql.utc('min(referral_at)')} AS first_referral_at, {sql.utc('max(referral_at)')} AS last_referral_at,
       count(*) AS referral_count
FROM bursts GROUP BY referrer_id, burst HAVING count(*) >= 2""")

REFUNDED_REWARDS_SQL = with_clean(f"""
SELECT r.referral_id, any_value(r.referrer_id) AS referrer_id, {sql.utc('min(t.transaction_at)')} AS refunded_at,
       max(w.num_reward_days) AS reward_days
FROM refs r JOIN txs t ON r.transaction_id = t.transaction_id AND lower({sql.strip('t.transaction_status')}) = 'refunded'
JOIN logs l ON r.referral_id = l.user_referral_id AND l.is_reward_granted
JOIN rewards w ON r.referral_reward_id = w.id AND w.num_reward_days > 0
GROUP BY r.referral_id""")
