"""Exact money arithmetic.

Line values are decimal products of a whole quantity and a two-decimal
price, cast to the fact's ``decimal(10,2)``.  A value that does not fit
raises an error whatever the session's ANSI setting, instead of turning
into NULL.  Doubles are never summed.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"


def _ansi_session() -> bool:
    session = SparkSession.getActiveSession()
    return session is not None and session.conf.get("spark.sql.ansi.enabled") == "true"


def checked_cast(value: Column, dtype: str, what: str) -> Column:
    """Cast that raises, rather than yielding NULL, when a non-NULL value does
    not convert.

    Under ANSI mode a plain cast already raises, and is cheaper; otherwise
    the failure is detected with ``try_cast`` and raised explicitly.
    """
    if _ansi_session():
        return value.cast(dtype)
    cast = value.try_cast(dtype)
    return F.when(value.isNotNull() & cast.isNull(),
                  F.raise_error(F.lit(f"{what} does not fit {dtype}"))).otherwise(cast)


def line_value(quantity: Column, price: Column) -> Column:
    """Quantity × price, exact; NULL when either is NULL."""
    return checked_cast(quantity * price, MONEY, "line value")


def whole_units(price: Column) -> Column:
    """The price rounded to whole currency units, halves away from zero."""
    return F.round(price, 0).cast(MONEY)


def null_as_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))
