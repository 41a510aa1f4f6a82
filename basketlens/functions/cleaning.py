"""Row predicates of the cleaning recipes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.schema import SOURCE_FIELDS
from pyspark.sql.types import DoubleType


def is_complete(columns=None) -> Column:
    """True when none of the source columns is null, and no double is NaN."""
    fields = SOURCE_FIELDS if columns is None else [f for f in SOURCE_FIELDS if f.name in columns]
    checks = []
    for field in fields:
        col = F.col(field.name)
        checks.append(col.isNotNull())
        if isinstance(field.dataType, DoubleType):
            checks.append(~F.isnan(col))
    return reduce(lambda a, b: a & b, checks)


def is_cancelled(invoice: str | Column = "invoice") -> Column:
    """True when the invoice number contains an upper-case ``C`` anywhere.

    Lower-case ``c`` does not count and a missing invoice is not cancelled.
    """
    col = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(col.contains("C"), F.lit(False))


def line_total(quantity: str = "quantity", price: str = "price") -> Column:
    """Revenue of one line."""
    return F.col(quantity) * F.col(price)


def exact_sum(col: Column) -> Column:
    """Sum of doubles without order-dependent rounding.

    Each value is held as a decimal with 8 fractional digits, so partial sums
    merged in any order give the same total, and a customer whose lines net to
    zero sums to exactly zero.
    """
    return F.sum(col.cast("decimal(28,8)")).cast("double")


def quality_reason() -> Column:
    """The first failed value-model check of a line, or null if it passes."""
    return (
        F.when(~is_complete(), F.lit("incomplete"))
        .when(is_cancelled(), F.lit("cancelled"))
        .when(F.col("quantity") <= 0, F.lit("non_positive_quantity"))
    )
