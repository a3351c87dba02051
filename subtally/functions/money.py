"""Exact decimal money arithmetic, with a floating-point fallback for very large values.

Sums of doubles depend on row order, so a half-cent total could round differently between runs.
Amounts and rates are therefore cast to decimals with scale 6. Values too large for a double to
represent to the cent are tracked in a separate double and added at the end.
Recurring revenue is carried as an *annual* value, which defers division to that final step.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

# Amounts, rates and their products are exact below these limits. This leaves enough headroom to
# sum a hundred billion maximum-size values without decimal overflow.
MAX_EXACT_AMOUNT = 1e14
MAX_EXACT_PRODUCT = 1e15
AMOUNT_TYPE = DecimalType(20, 6)
EUR_VALUE_TYPE = DecimalType(38, 12)

# Two ways to split Spark's 38 digits of precision between an amount and a rate while preserving
# scale 12. Every exact product fits one of them.
FACTOR_TYPES = (
    (DecimalType(27, 6), DecimalType(10, 6)),
    (DecimalType(17, 6), DecimalType(20, 6)),
)

# Gives the quotient three extra decimal places, which avoids double rounding when rounding to cents.
DIVIDEND_TYPE = DecimalType(34, 12)


@dataclass(frozen=True)
class Money:
    """A monetary value stored as the sum of an ``exact`` decimal and a ``rough`` double.

    ``rough`` holds any overflow and is normally 0. Both are null when the amount is unknown.
    """

    exact: Column
    rough: Column

    @classmethod
    def of(cls, amount: Column | str) -> "Money":
        """Create an amount or a rate from a double column."""
        amount = col(amount) if isinstance(amount, str) else amount
        magnitude = F.abs(amount)
        exact = when(magnitude >= MAX_EXACT_AMOUNT, 0.0).otherwise(amount)
        return cls(
            exact.cast(AMOUNT_TYPE),
            when(magnitude < MAX_EXACT_AMOUNT, 0.0).otherwise(amount),
        )

    @classmethod
    def column(cls, name: str) -> "Money":
        """Reference the pair of columns produced by :meth:`named`."""
        return cls(col(name), col(f"{name}_rough"))

    def named(self, name: str) -> list[Column]:
        """Return both components as aliased columns, for ``select`` or ``agg``."""
        return [self.exact.alias(name), self.rough.alias(f"{name}_rough")]

    def map(self, func: Callable[[Column], Column]) -> "Money":
        """Apply an aggregate, a window function or another linear operation to both components."""
        return Money(func(self.exact), func(self.rough))

    def where(self, condition: Column) -> "Money":
        """Return the value where the condition is true, otherwise null."""
        return self.map(lambda component: when(condition, component))

    def times(self, multiplier: Column) -> "Money":
        """Multiply by an integer of at most two digits, such as a number of months."""
        return Money(
            self.exact * multiplier.cast(DecimalType(2, 0)), self.rough * multiplier
        )

    def at(self, rate: "Money") -> "Money":
        """Convert at an exchange rate; the result is null if the amount or the rate is null."""
        amount = self.exact.cast("double")
        approx_product = amount * rate.exact.cast("double")
        candidates = [
            self.exact.try_cast(amount_type) * rate.exact.try_cast(rate_type)
            for amount_type, rate_type in FACTOR_TYPES
        ]
        product = coalesce(*candidates)
        fits_decimal = (F.abs(approx_product) < MAX_EXACT_PRODUCT) & product.isNotNull()
        overflow = when(fits_decimal, 0.0).otherwise(approx_product)
        return Money(
            when(fits_decimal, product).when(approx_product.isNotNull(), 0),
            overflow + self.rough * rate.value() + amount * rate.rough,
        )

    def value(self) -> Column:
        """Return the unrounded value as a double."""
        return self.exact.cast("double") + self.rough

    def cents(self) -> Column:
        """Return the value as a double, rounded to cents (half away from zero)."""
        return F.round(self.exact, 2).cast("double") + self.rough

    def cents_per_month(self) -> Column:
        """Return the value divided by 12 as a double, rounded to cents (half away from zero)."""
        rounded = F.round(self.exact.try_cast(DIVIDEND_TYPE) / 12, 2).cast("double")
        return coalesce(rounded + self.rough / 12, self.value() / 12)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def convert_to_eur(amount: Column | str) -> Money:
    """Convert an amount to EUR by multiplying it by the ``rate`` column."""
    return Money.of(amount).at(Money.of("rate"))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
