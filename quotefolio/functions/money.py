"""Exact decimal arithmetic for prices, share counts and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_multiply
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 12)
ROUNDED_MONEY = DecimalType(38, 6)
SHARES = DecimalType(38, 6)
TRADE_SHARES = DecimalType(18, 6)

_PRICE = DecimalType(24, 6)
# Spark loses one digit of scale when adding two precision-38 decimals. Precision 37 avoids this.
_MONEY_OPERAND = DecimalType(37, 12)


def is_finite(number: Column) -> Column:
    """Return whether a double is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(number) < float("inf")


def is_valid_price(price: Column) -> Column:
    """Return whether a double is finite and positive. Supports Parquet predicate pushdown."""
    return (price > 0) & (price < float("inf"))


def exact_price(price: Column) -> Column:
    """Cast a quoted price to a decimal with scale 6; null on NaN or overflow."""
    return price.try_cast(_PRICE)


def price_difference(trade_price: Column, quoted_price: Column) -> Column:
    """Return trade minus quoted price, at a precision low enough to multiply exactly by shares."""
    return (trade_price - exact_price(quoted_price)).try_cast(DecimalType(19, 6))


def whole_shares(quantity: Column) -> Column:
    """Round a quantity to whole shares, half away from zero. A plain cast would truncate."""
    return F.round(quantity).cast("bigint")


def market_value(price: Column, shares: Column) -> Column:
    """Return the exact market value of a whole number of shares at a quoted price."""
    return try_multiply(exact_price(price), shares).try_cast(MONEY)


def add(left: Column, right: Column) -> Column:
    """Add two amounts, preserving all 12 decimal places."""
    return left.try_cast(_MONEY_OPERAND) + right.try_cast(_MONEY_OPERAND)


def subtract(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left``, preserving all 12 decimal places."""
    return left.try_cast(_MONEY_OPERAND) - right.try_cast(_MONEY_OPERAND)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles; null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def average_price() -> Column:
    """Return net cash invested per share held, the ``pm`` column of every positions table."""
    return ratio(col("total_position"), col("total_quantity")).alias("pm")


def coalesce_zero(number: Column | str) -> Column:
    """Replace nulls in ``number`` with zero."""
    return coalesce(number, lit(0))
