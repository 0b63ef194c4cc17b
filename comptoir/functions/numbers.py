"""Exact decimal amounts: parsing, tax calculations and shared report aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.text import is_full_match, extract_full_match
from comptoir.rules import Rules

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_NUMBER_PATTERN = r"[+-]?[0-9]{1,7}(?:\.[0-9]{1,4})?"


def parse_number(text: Column | str) -> Column:
    """Parse a plain decimal (up to 7 integer and 4 fractional digits), or return null. Ignores outer whitespace."""
    # A failed cast throws a costly Java exception, so only cast values that match the pattern.
    exact_match = F.when(
        is_full_match(text, _NUMBER_PATTERN),
        F.col(text) if isinstance(text, str) else text,
    )
    numeric_text = exact_match.when(
        is_full_match(text, _NUMBER_PATTERN, padded=True),
        extract_full_match(text, _NUMBER_PATTERN),
    )
    return numeric_text.try_cast("decimal(12,4)")


def is_positive(number: Column) -> Column:
    """Return whether the number is greater than zero; false for null."""
    return F.coalesce(number > 0, F.lit(False))


def add_tax(amount: Column, rules: Rules) -> Column:
    """Return the tax-inclusive amount without rounding."""
    return amount * F.lit(1 + rules.tax_rate)


def has_tax_mismatch(net_amount: Column, gross_amount: Column, rules: Rules) -> Column:
    """Return whether the gross amount differs from net plus tax beyond the rounding tolerance; false for null."""
    return F.coalesce(
        F.abs(gross_amount - add_tax(net_amount, rules)) > F.lit(rules.tax_tolerance),
        F.lit(False),
    )


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning null for empty input."""
    return F.sum(amount).cast(TOTAL_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `TOTAL_TYPE`, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts or counts without rounding, returning null if the denominator is zero.

    Whole cents are exactly representable as doubles, so equal ratios produce identical results.
    """
    return F.try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )


def mean(amount: Column | str) -> Column:
    """Compute the unrounded mean of an amount column. The result does not depend on row order."""
    return safe_divide(F.sum(amount), F.count(amount))


def percentage(count: Column, total_count: Column) -> Column:
    """Return `count` as a percentage of `total_count`, rounded half up to two decimal places."""
    return F.try_divide(
        count.cast("decimal(16,0)") * 100, total_count.cast("decimal(16,0)")
    ).cast("decimal(5,2)")
