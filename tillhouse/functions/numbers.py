"""Numeric string parsing. Anything other than digits with an optional sign and fractional part parses to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

# Decimal types for source database amounts, amounts parsed for aggregation, and aggregated totals, respectively.
PRICE_TYPE = "decimal(16,2)"
AMOUNT_TYPE = "decimal(36,2)"
TOTAL_TYPE = "decimal(38,2)"


def parse_integer(text: ColumnOrName) -> Column:
    text = as_column(text)
    return F.when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def parse_amount(text: ColumnOrName, decimal_type: str = AMOUNT_TYPE) -> Column:
    """Parse a monetary amount, rounding half up to two decimal places by default."""
    text = as_column(text)
    return F.when(
        text.rlike(r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"), text.try_cast(decimal_type)
    )


def parse_amount_or_zero(text: ColumnOrName, decimal_type: str = AMOUNT_TYPE) -> Column:
    return F.coalesce(parse_amount(text, decimal_type), F.lit(0).cast(decimal_type))


def total(amounts: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amounts), F.lit(0)).cast(TOTAL_TYPE)
