"""Verdicts per referral and their summaries.

Every summary here is one aggregate over the enriched, flagged referral rows.
Aggregates have a partial phase, so a group holding a large share of the rows
(the null referrer, one very active member) is combined inside each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.functions.text import title_case
from refmark.functions.time import format_clock
from refmark.plans import enrich, joins
from refmark.plans import sql_common as sql
from refmark.plans.cleaned import _catalog, cleaned
from refmark.plans.rules import (
    FLAG_COLUMNS,
    failed_checks,
    status_label,
    suspicious_scenarios,
    transaction_after_referral,
    with_rule_flags,
)
from refmark.plans.sql_common import with_clean, with_verdicts
from refmark.sources.tables import Catalog


def verdict_rows(cat: Catalog, with_lead: bool = True) -> DataFrame:
    """The enriched referral rows with every rule flag and the verdict."""
    return with_rule_flags(enrich.enriched(cat) if with_lead else enrich.enriched_without_lead(cat))


def _rows(spark: SparkSession, folder: str, with_lead: bool = True) -> DataFrame:
    return verdict_rows(_catalog(spark, folder), with_lead=with_lead)


def _count_valid(valid: str = "is_business_logic_valid"):
    return (
        F.count_if(F.col(valid)).cast("long").alias("valid_rows"),
        F.count_if(~F.col(valid)).cast("long").alias("invalid_rows"),
    )


def referral_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each joined referral row with its ten named business-rule flags."""
    return _rows(spark, folder, with_lead=False).select("referral_id", "transaction_id", *FLAG_COLUMNS)


def referral_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Each joined referral row marked valid or invalid."""
    return _rows(spark, folder, with_lead=False).select("referral_id", "transaction_id", "is_business_logic_valid")


def valid_successful(spark: SparkSession, folder: str) -> DataFrame:
    """Rows valid because every success check passes, with their reward days."""
    return _rows(spark, folder).where("success").select("referral_id", "transaction_id", "num_reward_days")


def valid_unrewarded(spark: SparkSession, folder: str) -> DataFrame:
    """Pending or failed referrals that correctly carry no reward.

    Only statuses, rewards and transactions are joined: nothing else is examined.
    """
    cat = _catalog(spark, folder)
    df = cleaned(cat, "user_referrals")
    df = enrich.join_status(df, cat)
    df = enrich.join_reward(df, cat)
    df = enrich.join_transaction(df, cat)
    s = status_label()
    keep = s.isin("Menunggu", "Tidak Berhasil") & ~F.coalesce(F.col("num_reward_days") > 0, F.lit(False))
    return df.where(keep).select("referral_id", s.alias("referral_status"))


def verdict_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Each invalid row with the success checks it fails, in check order."""
    return (
        _rows(spark, folder)
        .where(~F.col("is_business_logic_valid"))
        .select("referral_id", "transaction_id", failed_checks().alias("failed_checks"))
    )


def referral_verdict_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict with the documented extra rule: payment strictly after the referral."""
    df = _rows(spark, folder)
    strict = (F.col("success") & transaction_after_referral()) | F.col("unrewarded")
    return df.select("referral_id", "transaction_id", strict.alias("is_business_logic_valid"))


def invalid_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """The five documented kinds of suspicious reward that hold for each row."""
    return _rows(spark, folder).select("referral_id", "transaction_id", suspicious_scenarios().alias("scenarios"))


def dedup_after_join(spark: SparkSession, folder: str) -> DataFrame:
    """One row per referral id: how many joined rows it had, and a verdict of one of them."""
    return _rows(spark, folder).groupBy("referral_id").agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.max("is_business_logic_valid").alias("is_business_logic_valid"),
    )


def verdict_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, invalid and total row counts of the report."""
    return _rows(spark, folder, with_lead=False).agg(
        F.count_if(F.col("is_business_logic_valid")).cast("long").alias("valid_count"),
        F.count_if(~F.col("is_business_logic_valid")).cast("long").alias("invalid_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


def verdict_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid rows per title-cased, stripped status."""
    df = _rows(spark, folder, with_lead=False).withColumn("referral_status", status_label())
    return df.groupBy("referral_status").agg(*_count_valid())


def verdict_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid rows per local month of the referral."""
    df = _rows(spark, folder).withColumn("referral_month", F.date_format("referral_local", "yyyy-MM"))
    return df.groupBy("referral_month").agg(*_count_valid())


def verdict_by_source_category(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid rows per title-cased source and Online/Offline category.

    Shows which acquisition channel produces invalid rewards.
    """
    df = _rows(spark, folder)
    return df.groupBy(
        title_case("referral_source").alias("referral_source"),
        title_case("referral_source_category").alias("referral_source_category"),
    ).agg(*_count_valid())


def referrer_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Referrers ranked by how many invalid referral rewards they produce."""
    df = _rows(spark, folder)
    return (
        df.groupBy("referrer_id")
        .agg(F.count(F.lit(1)).alias("referral_rows"), F.count_if(~F.col("is_business_logic_valid")).cast("long").alias("invalid_rows"))
        .orderBy(F.desc("invalid_rows"), F.desc("referral_rows"), F.asc_nulls_last("referrer_id"))
    )


def homeclub_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid rows per referrer's home club."""
    return _rows(spark, folder).groupBy("referrer_homeclub").agg(*_count_valid())


def rewarded_days_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reward days owed on validly successful referrals per local referral month."""
    df = _rows(spark, folder).where("success")
    return (
        df.groupBy(F.date_format("referral_local", "yyyy-MM").alias("referral_month"))
        .agg(F.count(F.lit(1)).alias("success_rows"), F.sum("num_reward_days").cast("long").alias("reward_days"))
    )


def verdict_by_referrer_month(spark: SparkSession, folder: str) -> DataFrame:
    """Referral rows and invalid ones per referrer and local referral month.

    Shows members whose invalid rewards cluster in time.
    """
    return _rows(spark, folder).groupBy("referrer_id", F.date_format("referral_local", "yyyy-MM").alias("referral_month")).agg(
        F.count(F.lit(1)).alias("referral_rows"),
        F.count_if(~F.col("is_business_logic_valid")).cast("long").alias("invalid_rows"),
    )


def reward_liability_by_club(spark: SparkSession, folder: str) -> DataFrame:
    """Reward days owed on validly successful referrals per referrer's home club and local month."""
    df = _rows(spark, folder).where("success")
    return df.groupBy("referrer_homeclub", F.date_format("referral_local", "yyyy-MM").alias("referral_month")).agg(
        F.count(F.lit(1)).alias("success_rows"),
        F.sum("num_reward_days").cast("long").alias("reward_days"),
    )


def reward_days_by_referrer(spark: SparkSession, folder: str) -> DataFrame:
    """Reward days owed per referrer on validly successful referrals: the payout list."""
    df = _rows(spark, folder).where("success")
    return df.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("success_rows"),
        F.sum("num_reward_days").cast("long").alias("reward_days"),
    )


def invalid_reward_exposure_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reward days carried by invalid rows per local referral month: the fraud exposure."""
    df = _rows(spark, folder).where(~F.col("is_business_logic_valid") & F.col("has_reward"))
    return df.groupBy(F.date_format("referral_local", "yyyy-MM").alias("referral_month")).agg(
        F.count(F.lit(1)).alias("invalid_rewarded_rows"),
        F.sum("num_reward_days").cast("long").alias("invalid_reward_days"),
    )


def reward_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Referral rows and rewarded rows per status description as stored."""
    cat = _catalog(spark, folder)
    df = enrich.join_reward(enrich.join_status(cleaned(cat, "user_referrals"), cat), cat)
    return df.groupBy("referral_status").agg(
        F.count(F.lit(1)).alias("referral_rows"),
        F.count_if(F.coalesce(F.col("num_reward_days") > 0, F.lit(False))).cast("long").alias("rewarded_rows"),
    )


def referrals_by_source_category(spark: SparkSession, folder: str) -> DataFrame:
    """Referral rows per title-cased source and derived Online/Offline category."""
    cat = _catalog(spark, folder)
    df = enrich.join_lead(cleaned(cat, "user_referrals"), cat)
    df = df.withColumn("referral_source_category", enrich.source_category())
    return df.groupBy(
        title_case("referral_source").alias("referral_source"),
        title_case("referral_source_category").alias("referral_source_category"),
    ).agg(F.count(F.lit(1)).alias("referral_rows"))


def status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Referral rows per UTC month of referral and status id."""
    df = cleaned(_catalog(spark, folder), "user_referrals")
    return (
        df.groupBy(F.date_format("referral_at", "yyyy-MM").alias("referral_month"), "user_referral_status_id")
        .agg(F.count(F.lit(1)).alias("referral_rows"))
    )


def local_report_times(df: DataFrame) -> DataFrame:
    """Replace the four report timestamps by their formatted local clocks."""
    return df.withColumns({
        "referral_at": format_clock("referral_local"),
        "updated_at": format_clock("updated_local"),
        "transaction_at": format_clock("transaction_local"),
        "reward_granted_at": format_clock("reward_granted_local"),
    })


# --- Reference SQL -----------------------------------------------------------

REFERRAL_RULE_FLAGS_SQL = with_verdicts("""
SELECT referral_id, transaction_id, status_successful, status_open, has_reward, has_transaction, is_paid,
       is_new, same_month, membership_active, referrer_active, reward_granted
FROM verdicts""")

REFERRAL_VERDICT_SQL = with_verdicts("""
SELECT referral_id, transaction_id, is_business_logic_valid FROM verdicts""")

VALID_SUCCESSFUL_SQL = with_verdicts("""
SELECT referral_id, transaction_id, num_reward_days FROM verdicts WHERE success""")

VALID_UNREWARDED_SQL = with_clean(f"""
SELECT r.referral_id, {sql.strip(sql.title('s.description'))} AS referral_status
FROM refs r
LEFT JOIN statuses s ON r.user_referral_status_id = s.id
LEFT JOIN rewards w ON r.referral_reward_id = w.id
LEFT JOIN txs t ON r.transaction_id = t.transaction_id
WHERE {sql.strip(sql.title('s.description'))} IN ('Menunggu', 'Tidak Berhasil')
  AND NOT coalesce(w.num_reward_days > 0, FALSE)""")

VERDICT_FAILURE_REASONS_SQL = with_verdicts("""
SELECT referral_id, transaction_id,
       list_filter([CASE WHEN NOT status_successful THEN 'successful' END,
                    CASE WHEN NOT has_reward THEN 'reward' END,
                    CASE WHEN NOT has_transaction THEN 'transaction' END,
                    CASE WHEN NOT is_paid THEN 'paid' END,
                    CASE WHEN NOT is_new THEN 'new' END,
                    CASE WHEN NOT same_month THEN 'same_month' END,
                    CASE WHEN NOT membership_active THEN 'membership' END,
                    CASE WHEN NOT referrer_active THEN 'referrer_active' END,
                    CASE WHEN NOT reward_granted THEN 'granted' END], lambda x: x IS NOT NULL) AS failed_checks
FROM verdicts WHERE NOT is_business_logic_valid""")

REFERRAL_VERDICT_STRICT_SQL = with_verdicts("""
SELECT referral_id, transaction_id,
       (success AND coalesce(transaction_at > referral_at, FALSE)) OR unrewarded AS is_business_logic_valid
FROM verdicts""")

INVALID_SCENARIOS_SQL = with_verdicts("""
SELECT referral_id, transaction_id,
       list_filter([CASE WHEN has_reward AND NOT status_successful THEN 'reward_without_success' END,
                    CASE WHEN has_reward AND transaction_id IS NULL THEN 'reward_without_transaction' END,
                    CASE WHEN is_paid AND NOT has_reward THEN 'paid_without_reward' END,
                    CASE WHEN status_successful AND NOT has_reward THEN 'success_without_reward' END,
                    CASE WHEN coalesce(transaction_at < referral_at, FALSE) THEN 'transaction_before_referral' END],
                   lambda x: x IS NOT NULL) AS scenarios
FROM verdicts""")

DEDUP_AFTER_JOIN_SQL = with_verdicts("""
SELECT referral_id, count(*) AS joined_rows, bool_or(is_business_logic_valid) AS is_business_logic_valid
FROM verdicts GROUP BY referral_id""")

VERDICT_COUNTS_SQL = with_verdicts("""
SELECT CAST(count(*) FILTER (WHERE is_business_logic_valid) AS BIGINT) AS valid_count,
       CAST(count(*) FILTER (WHERE NOT is_business_logic_valid) AS BIGINT) AS invalid_count,
       CAST(count(*) AS BIGINT) AS total_count
FROM verdicts""")

_VALID_INVALID = """CAST(count(*) FILTER (WHERE is_business_logic_valid) AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (WHERE NOT is_business_logic_valid) AS BIGINT) AS invalid_rows"""

VERDICT_BY_STATUS_SQL = with_verdicts(f"""
SELECT s_label AS referral_status, {_VALID_INVALID} FROM verdicts GROUP BY s_label""")

VERDICT_BY_MONTH_SQL = with_verdicts(f"""
SELECT strftime(referral_local, '%Y-%m') AS referral_month, {_VALID_INVALID}
FROM verdicts GROUP BY 1""")

REFERRER_VERDICTS_SQL = with_verdicts("""
SELECT referrer_id, CAST(count(*) AS BIGINT) AS referral_rows,
       CAST(count(*) FILTER (WHERE NOT is_business_logic_valid) AS BIGINT) AS invalid_rows
FROM verdicts GROUP BY referrer_id""")

VERDICT_BY_REFERRER_MONTH_SQL = with_verdicts("""
SELECT referrer_id, strftime(referral_local, '%Y-%m') AS referral_month, count(*) AS referral_rows,
       count(*) FILTER (WHERE NOT is_business_logic_valid) AS invalid_rows
FROM verdicts GROUP BY 1, 2""")

REWARD_LIABILITY_BY_CLUB_SQL = with_verdicts("""
SELECT referrer_homeclub, strftime(referral_local, '%Y-%m') AS referral_month, count(*) AS success_rows,
       CAST(sum(num_reward_days) AS BIGINT) AS reward_days
FROM verdicts WHERE success GROUP BY 1, 2""")

HOMECLUB_VERDICTS_SQL = with_verdicts(f"""
SELECT referrer_homeclub, {_VALID_INVALID} FROM verdicts GROUP BY referrer_homeclub""")

REWARDED_DAYS_BY_MONTH_SQL = with_verdicts("""
SELECT strftime(referral_local, '%Y-%m') AS referral_month, CAST(count(*) AS BIGINT) AS success_rows,
       CAST(sum(num_reward_days) AS BIGINT) AS reward_days
FROM verdicts WHERE success GROUP BY 1""")

REWARD_BY_STATUS_SQL = with_clean("""
SELECT s.description AS referral_status, CAST(count(*) AS BIGINT) AS referral_rows,
       CAST(count(*) FILTER (WHERE w.num_reward_days > 0) AS BIGINT) AS rewarded_rows
FROM refs r
LEFT JOIN statuses s ON r.user_referral_status_id = s.id
LEFT JOIN rewards w ON r.referral_reward_id = w.id
GROUP BY 1""")

REFERRALS_BY_SOURCE_CATEGORY_SQL = with_clean(f"""
SELECT {sql.title('r.referral_source')} AS referral_source,
       {sql.title(joins._CATEGORY)} AS referral_source_category, CAST(count(*) AS BIGINT) AS referral_rows
FROM refs r LEFT JOIN leads d ON r.referee_id = d.lead_id
GROUP BY 1, 2""")

STATUS_BY_MONTH_SQL = with_clean("""
SELECT strftime(timezone('UTC', referral_at), '%Y-%m') AS referral_month, user_referral_status_id,
       CAST(count(*) AS BIGINT) AS referral_rows
FROM refs GROUP BY 1, 2""")

VERDICT_BY_SOURCE_CATEGORY_SQL = with_verdicts(f"""
SELECT {sql.title('referral_source')} AS referral_source, {sql.title('referral_source_category')} AS referral_source_category,
       {_VALID_INVALID}
FROM verdicts GROUP BY 1, 2""")

REWARD_DAYS_BY_REFERRER_SQL = with_verdicts("""
SELECT referrer_id, CAST(count(*) AS BIGINT) AS success_rows, CAST(sum(num_reward_days) AS BIGINT) AS reward_days
FROM verdicts WHERE success GROUP BY referrer_id""")

INVALID_REWARD_EXPOSURE_BY_MONTH_SQL = with_verdicts("""
SELECT strftime(referral_local, '%Y-%m') AS referral_month, CAST(count(*) AS BIGINT) AS invalid_rewarded_rows,
       CAST(sum(num_reward_days) AS BIGINT) AS invalid_reward_days
FROM verdicts WHERE NOT is_business_logic_valid AND has_reward GROUP BY 1""")
