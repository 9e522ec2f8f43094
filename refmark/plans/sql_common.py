"""Reference SQL (DuckDB dialect) shared by the per-query reference statements.

Each query module keeps a SQL statement that states what its Spark job
returns, written directly from the rules rather than from the Spark code;
tests run both over the same small tables and compare. This module holds the
pieces they share: the cleaning expressions and the cleaned, reduced and
joined tables as common table expressions. The raw tables are expected as
views under their own names.
"""

from __future__ import annotations

from refmark.functions.cleaning import HAS_OFFSET, ISO_DATE, ISO_INSTANT, NULL_TOKENS, sql_in_list
from refmark.functions.time import iana_zone_names

_TOKENS = sql_in_list(NULL_TOKENS)
_ZONES = sql_in_list(iana_zone_names())
_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]"


def nn(x: str) -> str:
    """Missing text as NULL."""
    return f"(CASE WHEN CAST({x} AS VARCHAR) IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def missing(x: str) -> str:
    return f"({x} IS NULL OR CAST({x} AS VARCHAR) IN ({_TOKENS}))"


def instant(x: str) -> str:
    """ISO-8601 text as a TIMESTAMPTZ; no offset means UTC."""
    iso = ISO_INSTANT.strip("^$")
    return (
        f"(CASE WHEN regexp_full_match({x}, '{iso}') THEN try_cast(CASE WHEN regexp_matches({x}, '{HAS_OFFSET}') "
        f"THEN {x} ELSE {x} || 'Z' END AS TIMESTAMPTZ) END)"
    )


def utc(x: str) -> str:
    """A TIMESTAMPTZ as a naive UTC timestamp, for output."""
    return f"timezone('UTC', {x})"


def ident(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(CAST({x} AS VARCHAR), '[+-]?[0-9]+([.]0*)?') THEN try_cast(regexp_extract(CAST({x} AS VARCHAR), '^[+-]?[0-9]+') AS BIGINT) END)"


def flag(x: str) -> str:
    return f"(CASE upper({x}) WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END)"


def date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{ISO_DATE.strip('^$')}') THEN try_cast({x} AS DATE) END)"


def days(x: str) -> str:
    return f"try_cast(nullif(regexp_extract({x}, '([0-9]+)', 1), '') AS BIGINT)"


def title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda r: upper(r[1]) || lower(r[2:])), '')")


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def zone_ok(z: str) -> str:
    return f"({z} IN ({_ZONES}))"


def local(ts: str, z: str) -> str:
    """Local wall clock (naive timestamp) of an instant in a checked zone."""
    return f"(CASE WHEN {zone_ok(z)} THEN timezone({z}, {ts}) END)"


def clock_text(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%d %H:%M:%S')"


CLEAN_CTES = f"""
refs AS (
  SELECT {instant(nn('referral_at'))} AS referral_at, {nn('referral_id')} AS referral_id,
         {nn('referee_id')} AS referee_id, {nn('referee_name')} AS referee_name,
         {nn('referee_phone')} AS referee_phone, {ident(nn('referral_reward_id'))} AS referral_reward_id,
         {nn('referral_source')} AS referral_source, {nn('referrer_id')} AS referrer_id,
         {nn('transaction_id')} AS transaction_id, {instant(nn('updated_at'))} AS updated_at,
         {ident(nn('user_referral_status_id'))} AS user_referral_status_id
  FROM user_referrals),
statuses AS (SELECT CAST(id AS BIGINT) AS id, {nn('description')} AS description FROM user_referral_statuses),
rewards AS (SELECT CAST(id AS BIGINT) AS id, {nn('reward_value')} AS reward_value,
                   {days(nn('reward_value'))} AS num_reward_days FROM referral_rewards),
txs AS (
  SELECT {nn('transaction_id')} AS transaction_id, {nn('transaction_status')} AS transaction_status,
         {instant(nn('transaction_at'))} AS transaction_at, {nn('transaction_location')} AS transaction_location,
         {nn('timezone_transaction')} AS timezone_transaction, {nn('transaction_type')} AS transaction_type
  FROM paid_transactions),
users_all AS (
  SELECT CAST(id AS BIGINT) AS id, {nn('user_id')} AS user_id, {nn('name')} AS name,
         {nn('phone_number')} AS phone_number, {nn('homeclub')} AS homeclub,
         {nn('timezone_homeclub')} AS timezone_homeclub,
         {date(nn('membership_expired_date'))} AS membership_expired_date,
         {flag(nn('is_deleted'))} AS is_deleted
  FROM user_logs),
users AS (SELECT * FROM users_all QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id DESC) = 1),
leads_all AS (
  SELECT CAST(id AS BIGINT) AS id, {nn('lead_id')} AS lead_id, {nn('source_category')} AS source_category,
         {nn('created_at')} AS created_at, {nn('preferred_location')} AS preferred_location,
         {nn('timezone_location')} AS timezone_location, {nn('current_status')} AS current_status
  FROM lead_log),
leads AS (SELECT * FROM leads_all QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY id DESC) = 1),
logs_all AS (
  SELECT CAST(id AS BIGINT) AS id, {nn('user_referral_id')} AS user_referral_id,
         {nn('source_transaction_id')} AS source_transaction_id, {instant(nn('created_at'))} AS created_at,
         {flag(nn('is_reward_granted'))} AS is_reward_granted
  FROM user_referral_logs),
logs AS (SELECT * FROM logs_all
         QUALIFY row_number() OVER (PARTITION BY user_referral_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1)
"""

ENRICHED_CTES = CLEAN_CTES + f""",
joined AS (
  SELECT r.*, s.description AS referral_status, w.reward_value, w.num_reward_days,
         l.created_at AS reward_granted_at, l.is_reward_granted,
         t.transaction_status, t.transaction_at, t.transaction_location, t.timezone_transaction, t.transaction_type,
         u.name AS referrer_name, u.phone_number AS referrer_phone_number, u.homeclub AS referrer_homeclub,
         u.timezone_homeclub AS timezone_referrer, u.membership_expired_date AS referrer_membership_expired,
         u.is_deleted AS referrer_is_deleted,
         d.source_category AS lead_source_category, d.timezone_location AS timezone_lead
  FROM refs r
  LEFT JOIN statuses s ON r.user_referral_status_id = s.id
  LEFT JOIN rewards w ON r.referral_reward_id = w.id
  LEFT JOIN logs l ON r.referral_id = l.user_referral_id
  LEFT JOIN txs t ON r.transaction_id = t.transaction_id
  LEFT JOIN users u ON r.referrer_id = u.user_id
  LEFT JOIN leads d ON r.referee_id = d.lead_id),
enriched AS (
  SELECT *,
         CASE WHEN referral_source = 'User Sign Up' THEN 'Online'
              WHEN referral_source = 'Draft Transaction' THEN 'Offline'
              WHEN referral_source = 'Lead' THEN lead_source_category END AS referral_source_category,
         {local('referral_at', 'timezone_referrer')} AS referral_local,
         {local('updated_at', 'timezone_referrer')} AS updated_local,
         {local('reward_granted_at', 'timezone_referrer')} AS reward_granted_local,
         {local('transaction_at', 'coalesce(timezone_transaction, timezone_referrer)')} AS transaction_local
  FROM joined),
flagged AS (
  SELECT *,
         {strip(title('referral_status'))} AS s_label,
         coalesce({strip(title('referral_status'))} = 'Berhasil', FALSE) AS status_successful,
         coalesce({strip(title('referral_status'))} IN ('Menunggu', 'Tidak Berhasil'), FALSE) AS status_open,
         coalesce(num_reward_days > 0, FALSE) AS has_reward,
         transaction_id IS NOT NULL AS has_transaction,
         coalesce(lower({strip('transaction_status')}) = 'paid', FALSE) AS is_paid,
         coalesce(lower({strip('transaction_type')}) = 'new', FALSE) AS is_new,
         coalesce(year(transaction_local) * 12 + month(transaction_local)
                  = year(referral_local) * 12 + month(referral_local), FALSE) AS same_month,
         coalesce(referrer_membership_expired >= CAST(referral_local AS DATE), FALSE) AS membership_active,
         coalesce(referrer_is_deleted = FALSE, FALSE) AS referrer_active,
         coalesce(is_reward_granted = TRUE, FALSE) AS reward_granted
  FROM enriched),
judged AS (
  SELECT *,
         status_successful AND has_reward AND has_transaction AND is_paid AND is_new AND same_month
           AND membership_active AND referrer_active AND reward_granted AS success,
         status_open AND NOT has_reward AS unrewarded
  FROM flagged),
verdicts AS (SELECT *, success OR unrewarded AS is_business_logic_valid FROM judged)
"""


def with_clean(body: str) -> str:
    """A statement over the cleaned and reduced tables."""
    return f"WITH {CLEAN_CTES}{body}"


def with_verdicts(body: str) -> str:
    """A statement over the joined, flagged referral rows (``verdicts``)."""
    return f"WITH {ENRICHED_CTES}{body}"
