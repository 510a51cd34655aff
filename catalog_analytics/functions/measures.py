"""Aggregate column builders shared by every mart.

Rounding is done on scaled whole numbers: a mean of cents is rounded to a
whole cent and then divided by 100, a mean score or percentage is scaled by 10,
rounded and divided by 10. ``round`` rounds halves away from zero, and since
sums of whole-valued doubles are exact, results do not depend on row order or
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marts' price guard: only prices in this currency, above zero and at most
# this many cents enter a mean price.
GUARD_CURRENCY = "USD"
GUARD_MAX_CENTS = 20000


def price_guard(
    price: str = "mat_final_price",
    currency: str = "mat_currency",
    max_cents: float = GUARD_MAX_CENTS,
    guard_currency: str = GUARD_CURRENCY,
) -> Column:
    """True for rows whose price may enter a mean: exact currency, 0 < price <= cap."""
    p = F.col(price)
    return (F.col(currency) == F.lit(guard_currency)) & (p > 0) & (p <= max_cents)


def guarded_price_cents(price: str = "mat_final_price", currency: str = "mat_currency", **guard) -> Column:
    """The price in cents where the guard holds, NULL elsewhere."""
    return F.when(price_guard(price, currency, **guard), F.col(price))


def avg_price_usd(price: str = "mat_final_price", currency: str = "mat_currency", **guard) -> Column:
    """Mean guarded price in dollars, rounded to a whole cent; NULL when no row passes."""
    return F.round(F.avg(guarded_price_cents(price, currency, **guard))) / 100


def count_true(flag: str) -> Column:
    """Rows where the flag is TRUE; NULL counts in neither this nor ``count_false``."""
    return F.count_if(F.col(flag))


def count_false(flag: str) -> Column:
    """Rows where the flag is FALSE."""
    return F.count_if(~F.col(flag))


def rounded_mean(column: str | Column, digits: int = 1) -> Column:
    """Mean of non-NULL values, rounded to ``digits`` decimals; NULL if none."""
    c = F.col(column) if isinstance(column, str) else column
    scale = 10**digits
    return F.round(F.avg(c * scale)) / scale


def rounded_pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded to ``digits`` decimals; NULL when whole is 0 or NULL."""
    scale = 10**digits
    return F.round(F.try_divide(part * (100 * scale), whole)) / scale


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """``numerator / denominator`` rounded; NULL when the denominator is 0 or NULL."""
    scale = 10**digits
    return F.round(F.try_divide(numerator * scale, denominator)) / scale
