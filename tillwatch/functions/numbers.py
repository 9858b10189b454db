"""Arithmetic whose result does not depend on how rows are ordered or partitioned."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.schemas import DOUBLE, MONEY


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def sanitize_doubles(schema: StructType) -> dict[str, Column]:
    """Return a `withColumns` mapping that nulls out non-finite values in every double column."""
    return {
        field.name: finite_or_null(F.col(field.name))
        for field in schema
        if field.dataType == DOUBLE
    }


def zero_if_null(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


@dataclass(frozen=True)
class Money:
    """A monetary amount split into a decimal part (`exact`) and a double residual (`rest`).

    The residual is 0 unless the amount is at least 1e20 or has more than six decimal places. Sums
    of typical amounts are therefore exact in any order, and no finite amount is lost.
    """

    exact: Column
    rest: Column

    @classmethod
    def of(cls, amount: Column | str = "amt") -> "Money":
        amount = F.col(amount) if isinstance(amount, str) else amount
        exact = amount.try_cast(MONEY)
        zero_or_null = F.when(amount.isNotNull(), 0)
        return cls(
            F.coalesce(exact, zero_or_null), amount - zero_if_null(exact.cast("double"))
        )

    @classmethod
    def named(cls, name: str = "amount") -> "Money":
        """Reconstruct an amount from the columns produced by `columns`."""
        return cls(F.col(name), F.col(f"{name}_rest"))

    def columns(self, name: str = "amount") -> list[Column]:
        return [self.exact.alias(name), self.rest.alias(f"{name}_rest")]

    def map(self, linear_func: Callable[[Column], Column]) -> "Money":
        """Apply a linear function, such as a sum or scaling, to both parts."""
        return Money(linear_func(self.exact), linear_func(self.rest))

    def __add__(self, other: "Money") -> "Money":
        return Money(self.exact + other.exact, self.rest + other.rest)

    def __mul__(self, factor: Column | int) -> "Money":
        return self.map(lambda part: part * factor)

    def total(self) -> "Money":
        """Return the aggregate sum, or 0 if there are no non-null amounts."""
        return self.map(lambda part: zero_if_null(F.sum(part)))

    def mean(self) -> "Money":
        """Return the aggregate mean, with enough precision that equal means compare equal."""
        total, count = self.map(F.sum), F.count(self.rest)
        rescaled_total = total.exact.try_cast("decimal(38,16)")
        residual = F.when(rescaled_total.isNull(), total.as_double()).otherwise(
            total.rest
        )
        return Money(zero_if_null(rescaled_total), residual).map(
            lambda part: F.try_divide(part, count)
        )

    def as_double(self) -> Column:
        return self.exact.cast("double") + self.rest

    def in_cents(self) -> Column:
        """Return the amount as a double, rounded half up to two decimal places."""
        rounded = F.round(self.exact, 2).cast("double")
        return F.when(self.rest == 0, rounded).otherwise(F.round(self.as_double(), 2))


def total_amount(amount: Column | str = "amt") -> Column:
    """Return the exact aggregate sum as a double, or 0 if there are no non-null amounts."""
    return Money.of(amount).total().as_double()


def percent(count: Column, total: Column) -> Column:
    """Return 100 * count / total, rounded half up to two decimal places; null if `total` is 0.

    Uses decimal division, because with doubles 23 out of 160 evaluates to just under 14.375.
    """
    return F.round(F.try_divide(count.cast("decimal(19,0)") * 100, total), 2).cast(
        "double"
    )


def as_flag(condition: Column) -> Column:
    """Return 1 where `condition` is true, and 0 where it is false or null."""
    return condition.eqNullSafe(True).cast("int")
