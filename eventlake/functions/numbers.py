"""Numeric parsing and money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation, optionally signed; no hex floats,
# no type suffixes, no thousands separators, no NaN or Infinity.
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

MONEY = "decimal(18,2)"


def parse_amount(text: Column) -> Column:
    """Amount text to a finite double; null for null or any other text."""
    value = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def money(amount: Column) -> Column:
    """A double amount taken at two decimals, for exact sums; null if too large to be an amount of money."""
    return amount.try_cast(MONEY)
