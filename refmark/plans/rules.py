"""The programme's fraud rules as named, two-valued flags and a verdict.

A referral reward is valid when either

- *Success*: the status is ``Berhasil``, it carries reward days above 0, a
  transaction id, a paid transaction of type new in the same local month as
  the referral, the referrer's membership had not expired on the referral's
  local date, the referrer is not deleted and the newest grant-log row says
  the reward was granted; or
- *Unrewarded*: the status is ``Menunggu`` (pending) or ``Tidak Berhasil``
  (failed) and there are no reward days.

Every flag treats missing input as failing, so flags and verdict are never
null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refmark.functions.text import equals_ignoring_case, strip, title_case
from refmark.functions.time import month_index

SUCCESS_STATUS = "Berhasil"
# Pending and failed statuses, which must carry no reward.
OPEN_STATUSES = ("Menunggu", "Tidak Berhasil")


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def status_label(status: str = "referral_status") -> Column:
    """``S``: the status description title-cased, outer white space removed."""
    return strip(title_case(status))


# Success checks in the order they are reported, with the flag column each reads.
SUCCESS_CHECKS = (
    ("successful", "status_successful"),
    ("reward", "has_reward"),
    ("transaction", "has_transaction"),
    ("paid", "is_paid"),
    ("new", "is_new"),
    ("same_month", "same_month"),
    ("membership", "membership_active"),
    ("referrer_active", "referrer_active"),
    ("granted", "reward_granted"),
)
FLAG_COLUMNS = (
    "status_successful", "status_open", "has_reward", "has_transaction", "is_paid",
    "is_new", "same_month", "membership_active", "referrer_active", "reward_granted",
)


def with_rule_flags(df: DataFrame) -> DataFrame:
    """Add every named flag, ``success``, ``unrewarded`` and ``is_business_logic_valid``."""
    s = status_label()
    flags = {
        "status_successful": _flag(s == SUCCESS_STATUS),
        "status_open": _flag(s.isin(*OPEN_STATUSES)),
        "has_reward": _flag(F.col("num_reward_days") > 0),
        "has_transaction": F.col("transaction_id").isNotNull(),
        "is_paid": _flag(equals_ignoring_case("transaction_status", "paid")),
        "is_new": _flag(equals_ignoring_case("transaction_type", "new")),
        "same_month": _flag(month_index("transaction_local") == month_index("referral_local")),
        "membership_active": _flag(F.col("referrer_membership_expired") >= F.to_date("referral_local")),
        "referrer_active": F.col("referrer_is_deleted").eqNullSafe(F.lit(False)),
        "reward_granted": F.col("is_reward_granted").eqNullSafe(F.lit(True)),
    }
    df = df.withColumns(flags)
    success = F.lit(True)
    for _, flag in SUCCESS_CHECKS:
        success = success & F.col(flag)
    return df.withColumns({
        "success": success,
        "unrewarded": F.col("status_open") & ~F.col("has_reward"),
    }).withColumn("is_business_logic_valid", F.col("success") | F.col("unrewarded"))


def transaction_after_referral() -> Column:
    """The payment instant is strictly after the referral instant (UTC, not local clocks)."""
    return _flag(F.col("transaction_at") > F.col("referral_at"))


def failed_checks() -> Column:
    """Names of the failing Success checks, in their reporting order."""
    return F.array_compact(F.array(*[F.when(~F.col(flag), F.lit(name)) for name, flag in SUCCESS_CHECKS]))


# The five documented kinds of suspicious reward, in reporting order.
def suspicious_scenarios() -> Column:
    r = F.col("has_reward")
    ok = F.col("status_successful")
    checks = (
        ("reward_without_success", r & ~ok),
        ("reward_without_transaction", r & F.col("transaction_id").isNull()),
        ("paid_without_reward", F.col("is_paid") & ~r),
        ("success_without_reward", ok & ~r),
        ("transaction_before_referral", _flag(F.col("transaction_at") < F.col("referral_at"))),
    )
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))
