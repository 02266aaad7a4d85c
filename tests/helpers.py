"""Small frames with the declared staging layouts, built in the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart.schemas import SPECS


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SPECS[name].struct)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(s: str) -> Decimal:
    return Decimal(s)
