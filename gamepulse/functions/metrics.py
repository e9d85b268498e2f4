"""Small column expressions: dates, revenue, event classes, exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamepulse.functions.params import param_num

# Event names the analytics SDK logs by itself; everything else (and not
# starting with "firebase_") is a game-specific custom event.
AUTOMATIC_EVENTS = (
    "app_clear_data",
    "app_exception",
    "app_remove",
    "app_store_refund",
    "app_store_subscription_cancel",
    "app_store_subscription_convert",
    "app_store_subscription_renew",
    "app_update",
    "dynamic_link_app_open",
    "dynamic_link_first_open",
    "error",
    "firebase_campaign",
    "first_open",
    "first_visit",
    "notification_dismiss",
    "notification_foreground",
    "notification_open",
    "notification_receive",
    "os_update",
    "screen_view",
    "session_start",
    "user_engagement",
)

# Precision used to add money exactly; the sum of 10^18 dollars still fits.
MONEY_DECIMAL = "decimal(28,10)"

# Unicode white space: ASCII controls tab to carriage return and the file,
# group, record and unit separators, space, next line, no-break space, ogham
# space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space. The same
# class is valid in Java and RE2 regular expressions.
UNICODE_SPACE = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def event_date_as_date(col: str | Column = "event_date") -> Column:
    """Shard day ``yyyyMMdd`` as a date; invalid text reads as null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, "yyyyMMdd")


def is_integer_text(col: Column) -> Column:
    """True when text is an optional sign followed by digits only."""
    return F.coalesce(col.rlike(r"^[+-]?[0-9]+$"), F.lit(False))


def event_revenue() -> Column:
    """Revenue a row earns: purchase USD on ``in_app_purchase``, the ``value``
    parameter on ``ad_impression_MAX``, 0 otherwise; nulls count 0. The other
    impression events duplicate the MAX one and earn nothing."""
    name = F.col("event_name")
    return (
        F.when(name == "in_app_purchase", F.coalesce(F.col("event_value_in_usd"), F.lit(0.0)))
        .when(name == "ad_impression_MAX", F.coalesce(param_num("value"), F.lit(0.0)))
        .otherwise(F.lit(0.0))
    )


def is_custom_event(col: str | Column = "event_name", automatic=AUTOMATIC_EVENTS) -> Column:
    """Game-specific event: not an automatic name and not ``firebase_``-prefixed.
    Case-sensitive; ``startswith`` rather than LIKE, where ``_`` is a wildcard."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.isin(list(automatic)) & ~c.startswith("firebase_")


def sum_exact(col: Column) -> Column:
    """Sum of doubles carried in fixed-point decimal so the total does not
    depend on the order rows arrive in. Returns a decimal column."""
    return F.sum(col.cast(MONEY_DECIMAL))


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero and return a double. The value is taken as a
    decimal first, so 1.005 rounds to 1.01 as written."""
    return F.round(col.cast("decimal(38,10)"), places).cast("double")


def round_to_long(col: Column) -> Column:
    """Round half away from zero to a whole number, as a bigint."""
    return F.round(col.cast("decimal(38,10)"), 0).cast("bigint")


def pct1(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to one place, in exact
    integer arithmetic; null when whole is 0. Both are non-negative counts.

    The tenths are ``floor((2000 * part + whole) / (2 * whole))``; taking the
    remainder off first makes the division exact for counts of any size.
    """
    part = part.cast("bigint")
    whole = whole.cast("bigint")
    numerator = part * F.lit(2000) + whole
    denominator = whole * F.lit(2)
    tenths = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(whole > 0, tenths / F.lit(10.0))


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim keeps tabs,
    newlines and no-break spaces). Null reads as the empty string."""
    pattern = rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$"
    return F.regexp_replace(F.coalesce(col, F.lit("")), pattern, "")


def wilson_bounds(successes: Column, trials: Column, z: float = 1.96) -> tuple[Column, Column, Column]:
    """Share and Wilson score interval (Wilson, 1927); all null when trials = 0."""
    n = trials.cast("double")
    p = successes.cast("double") / n
    z2 = z * z
    centre = p + F.lit(z2) / (F.lit(2.0) * n)
    spread = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n))
    denom = F.lit(1.0) + F.lit(z2) / n
    valid = trials > 0
    # Rounding must not put the share itself outside its interval.
    lower = F.least(p, F.greatest(F.lit(0.0), (centre - spread) / denom))
    upper = F.greatest(p, F.least(F.lit(1.0), (centre + spread) / denom))
    return F.when(valid, p), F.when(valid, lower), F.when(valid, upper)
