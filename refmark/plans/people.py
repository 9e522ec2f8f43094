"""The people behind the referrals: leads, repeated referees and waiting members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.functions.text import title_case
from refmark.operators.lookup import left_lookup
from refmark.operators.median import exact_median
from refmark.plans import enrich
from refmark.plans import sql_common as sql
from refmark.plans.cleaned import _catalog, cleaned, current_leads
from refmark.plans.rules import status_label
from refmark.plans.sql_common import with_clean

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = MICROS_PER_DAY // 24


def lead_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Leads, referred leads and successfully referred leads per source category and club.

    A lead counts once in each column, however often it was referred.
    """
    cat = _catalog(spark, folder)
    referees = (
        enrich.join_status(cleaned(cat, "user_referrals"), cat)
        .where("referee_id is not null")
        .groupBy("referee_id")
        .agg(F.max(F.coalesce(status_label() == "Berhasil", F.lit(False))).alias("_successful"))
    )
    leads = current_leads(cat)
    return (
        leads.join(referees, leads["lead_id"] == referees["referee_id"], "left")
        .groupBy(title_case("source_category").alias("source_category"), "preferred_location")
        .agg(F.count(F.lit(1)).alias("leads"),
             F.count("referee_id").alias("referred_leads"),
             F.count_if("_successful").alias("successful_leads"))
    )


def repeated_referees(spark: SparkSession, folder: str) -> DataFrame:
    """People brought in by at least two referrals, found by member id or by phone.

    Counts their referrals, the members who referred them, and the referrals
    whose newest grant row says rewarded.
    """
    cat = _catalog(spark, folder)
    referrals = enrich.join_grant_log(cleaned(cat, "user_referrals"), cat)
    identities = F.array(
        F.struct(F.lit("id").alias("kind"), F.col("referee_id").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.col("referee_phone").alias("value")),
    )
    return (
        referrals.select("referral_id", "referrer_id", "is_reward_granted", F.explode(identities).alias("identity"))
        .where("identity.value is not null")
        .groupBy(F.col("identity.kind").alias("identity_kind"), F.col("identity.value").alias("identity_value"))
        .agg(F.count_distinct("referral_id").alias("referral_count"),
             F.count_distinct("referrer_id").alias("referrer_count"),
             F.count_distinct(F.when(F.col("is_reward_granted"), F.col("referral_id"))).alias("granted_count"))
        .where("referral_count >= 2")
    )


def reward_waiting_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of referral, how long successful referrals wait for their first grant.

    Only referrals that owe a reward count. The median is exact, in days with
    fractions, and negative where a grant precedes its referral.
    """
    cat = _catalog(spark, folder)
    owed = enrich.join_reward(enrich.join_status(cleaned(cat, "user_referrals"), cat), cat)
    owed = (owed.where((status_label() == "Berhasil") & (F.col("num_reward_days") > 0) & F.col("referral_id").isNotNull())
            .groupBy("referral_id").agg(F.min("referral_at").alias("referral_at")))
    grants = (cleaned(cat, "user_referral_logs").where("is_reward_granted and user_referral_id is not null")
              .groupBy("user_referral_id").agg(F.min("created_at").alias("first_grant")))
    waits = left_lookup(owed, grants, "referral_id", "user_referral_id").select(
        F.date_format("referral_at", "yyyy-MM").alias("referral_month"), "first_grant",
        (F.unix_micros("first_grant") - F.unix_micros("referral_at")).alias("wait"))
    months = waits.groupBy("referral_month").agg(
        F.count(F.lit(1)).alias("rewarded_referrals"),
        F.count("first_grant").alias("granted_referrals"),
        F.count_if(F.col("first_grant").isNull()).alias("waiting_referrals"))
    medians = exact_median(waits, "referral_month", "wait", MICROS_PER_HOUR, "_median")
    # Without a month a referral has no time to wait from, so that group has no median to find.
    return months.join(medians, "referral_month", "left").select(
        *months.columns, (F.col("_median") / MICROS_PER_DAY).alias("median_wait_days"))


# --- Reference SQL -----------------------------------------------------------

_SUCCESSFUL = f"coalesce({sql.strip(sql.title('s.description'))} = 'Berhasil', FALSE)"

LEAD_CONVERSION_SQL = with_clean(f""",
referees AS (
  SELECT r.referee_id, bool_or({_SUCCESSFUL}) AS successful
  FROM refs r LEFT JOIN statuses s ON r.user_referral_status_id = s.id GROUP BY 1)
SELECT {sql.title('d.source_category')} AS source_category, d.preferred_location, count(*) AS leads,
       count(e.referee_id) AS referred_leads, count(*) FILTER (WHERE e.successful) AS successful_leads
FROM leads d LEFT JOIN referees e ON d.lead_id = e.referee_id GROUP BY 1, 2""")

REPEATED_REFEREES_SQL = with_clean(""",
people AS (
  SELECT 'id' AS identity_kind, referee_id AS identity_value, referral_id, referrer_id FROM refs
  UNION ALL SELECT 'phone', referee_phone, referral_id, referrer_id FROM refs)
SELECT p.identity_kind, p.identity_value, count(DISTINCT p.referral_id) AS referral_count,
       count(DISTINCT p.referrer_id) AS referrer_count,
       count(DISTINCT p.referral_id) FILTER (WHERE l.is_reward_granted) AS granted_count
FROM people p LEFT JOIN logs l ON p.referral_id = l.user_referral_id
WHERE p.identity_value IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT p.referral_id) >= 2""")

REWARD_WAITING_TIME_SQL = with_clean(f""",
owed AS (
  SELECT r.referral_id, min(r.referral_at) AS referral_at
  FROM refs r JOIN statuses s ON r.user_referral_status_id = s.id JOIN rewards w ON r.referral_reward_id = w.id
  WHERE {_SUCCESSFUL} AND w.num_reward_days > 0 AND r.referral_id IS NOT NULL GROUP BY 1),
grants AS (SELECT user_referral_id, min(created_at) AS first_grant FROM logs_all WHERE is_reward_granted GROUP BY 1)
SELECT strftime(timezone('UTC', o.referral_at), '%Y-%m') AS referral_month, count(*) AS rewarded_referrals,
       count(g.first_grant) AS granted_referrals, count(*) - count(g.first_grant) AS waiting_referrals,
       median((epoch_us(g.first_grant) - epoch_us(o.referral_at)) / 86400000000.0) AS median_wait_days
FROM owed o LEFT JOIN grants g ON o.referral_id = g.user_referral_id GROUP BY 1""")
