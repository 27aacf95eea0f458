"""Exact money arithmetic with four decimal places.

Sources store prices as doubles. Converting each one to a decimal and summing wide decimals costs
Spark over ten times as much as integer arithmetic, so line-level calculations use *ticks* (integer
ten-thousandths) and only the results are cast to decimal. Both approaches give identical results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.names import ColumnOrName, as_column

PRICE = "decimal(18,4)"
AMOUNT = "decimal(29,4)"
TOTAL = "decimal(38,4)"


def to_ticks(column: str) -> Column:
    """Convert a double to ticks, rounding its shortest decimal representation half away from zero.

    NaN becomes null. Infinity, or a value that overflows the price type, fails the job.
    """
    return F.expr(_ticks_sql(column))


def to_price(column: str) -> Column:
    """Convert a double to ``decimal(18,4)``, with the same rounding as `to_ticks`."""
    return F.expr(price_sql(column))


def price_sql(column: str) -> str:
    """Return the `to_price` expression as a SQL string for use in a query."""
    return f"CAST({_ticks_sql(column)} * 0.0001 AS {PRICE})"


def _ticks_sql(column: str) -> str:
    # Below 1e9, floating-point error stays under 0.01 ticks, so only near-ties need a decimal cast.
    number = f"double({column})"
    scaled = f"(double({column}) * 10000)"
    return f"""CASE
        WHEN abs({scaled} - rint({scaled})) < 0.49D AND abs({number}) < 1e9
            THEN bigint(rint({scaled}))
        WHEN {number} IS NOT NULL AND NOT isnan({number})
            THEN coalesce(bigint(try_cast({number} AS {PRICE}) * 10000),
                          raise_error('the number ' || {number} || ' does not fit {PRICE}'))
    END"""


def line_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Return quantity times a decimal price, before discounts, or null if either is null."""
    return (as_column(quantity).cast("decimal(19,0)") * as_column(price)).cast(AMOUNT)


def sum_line_amounts(quantity: str, price_ticks: str) -> Column:
    """Compute the exact sum of quantity times price, ignoring nulls and defaulting to 0.

    Each price is split into millions, remaining whole units and fractional ticks, which are summed
    separately. This supports any line that fits the fact table, and 9 * 10^14 units per group at
    typical prices. Beyond that the job fails with an overflow.
    """
    millions = f"sum({quantity} * ({price_ticks} div 10000000000))"
    units = f"sum({quantity} * ({price_ticks} div 10000 % 1000000))"
    remainder = f"sum({quantity} * ({price_ticks} % 10000))"
    total = f"{millions} * 1000000BD + {units} + {remainder} * 0.0001"
    return F.expr(f"CAST(coalesce({total}, 0) AS {TOTAL})")


def sum_money(amount: ColumnOrName) -> Column:
    """Sum decimal amounts, ignoring nulls and defaulting to 0."""
    return zero_if_null(F.sum(amount))


def zero_if_null(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is null or 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
