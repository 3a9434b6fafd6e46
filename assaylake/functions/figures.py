"""Sums, ratios and display formatting for KPIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(38,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum an amount as an exact decimal, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(REVENUE_TYPE)


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum `count_col` over the rows that match `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def safe_ratio(
    numerator: Column, denominator: Column, default: float | None = None
) -> Column:
    """Divide as doubles, returning `default` if `denominator` is 0 or either operand is null."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def percent(
    numerator: Column, denominator: Column, default: float | None = None
) -> Column:
    """Return `safe_ratio` as a percentage."""
    return safe_ratio(numerator.cast("double") * 100, denominator, default)


def rounded_ratio(amount: Column, count: Column, scale: int) -> Column:
    """Return `amount / count` rounded half to even to `scale` decimals; null if `count` is 0.

    `amount` must be non-negative with at most `scale` decimals. Spark's decimal division rounds
    to six places first, which can turn a near tie into a tie, so rounding uses the remainder.
    """
    scaled = (amount.cast(REVENUE_TYPE) * 10**scale).cast("decimal(38,0)")
    remainder = F.try_mod(scaled, count)
    quotient = F.try_divide(scaled - remainder, count).cast("decimal(30,0)")
    round_up = (remainder * 2 > count) | (
        (remainder * 2 == count) & (quotient % 2 == 1)
    )
    return ((quotient + round_up.cast("int")) / 10**scale).cast(f"decimal(38,{scale})")


def format_count(count: Column) -> Column:
    """Format a count with thousands separators: `45,210`."""
    return F.format_number(count, 0)


def revenue_text(revenue: Column) -> Column:
    """Format as whole euros, rounded half to even, with thousands separators: `1,234,568 €`."""
    return F.concat(F.format_number(revenue, 0), F.lit(" €"))


def format_average_sale(revenue: Column, n_sales: Column) -> Column:
    """Format the average sale with two decimals and no thousands separators: `1234.50 €`."""
    average = rounded_ratio(revenue, n_sales, 2).cast("string")
    return F.concat(F.coalesce(average, F.lit("0.00")), F.lit(" €"))


def format_valid_rate(n_valid: Column, n_total: Column) -> Column:
    """Format the valid row rate with one decimal (`89.5%`), or as `100%` if there are no rows."""
    valid_pct = rounded_ratio(n_valid * 100, n_total, 1).cast("string")
    return F.concat(F.coalesce(valid_pct, F.lit("100")), F.lit("%"))
