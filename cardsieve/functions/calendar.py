"""Calendar and cyclical features derived from the payment time.

Payment time is an offset in seconds from a fixed midnight. It has no time zone, so neither the session time zone
nor daylight saving time can shift a payment to another hour.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.sqltext import literal_array
from cardsieve.sources.schemas import TIME_OFFSET

# Reference timestamp for payment time offsets.
EPOCH = datetime(2017, 11, 30)


def payment_time(offset: str = TIME_OFFSET, epoch: datetime = EPOCH) -> str:
    return f"(TIMESTAMP_NTZ '{epoch}' + {offset} * INTERVAL '1' SECOND)"


def payment_date(offset: str = TIME_OFFSET) -> str:
    return f"date({payment_time(offset)})"


def week_start(offset: str = TIME_OFFSET) -> str:
    """Return SQL for the Monday on or before the payment date."""
    return f"date_sub({payment_date(offset)}, weekday({payment_date(offset)}))"


def hour_start(offset: str = TIME_OFFSET) -> str:
    """Truncate the payment time to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return payment_time(f"({offset} - pmod({offset}, 3600))")


def time_expressions(
    offset: str = TIME_OFFSET, epoch: datetime = EPOCH, decimals: int | None = None
) -> dict[str, str]:
    """Return SQL for weekday (Monday is 0), hour, month and a cyclical hour encoding that puts 23:00 next to 00:00."""
    timestamp = payment_time(offset, epoch)

    def encode_hour(trig_func: Callable[[float], float]) -> str:
        values = (trig_func(2 * math.pi * hour / 24) for hour in range(24))
        return f"{literal_array(x if decimals is None else round(x, decimals) + 0.0 for x in values)}[hour({timestamp})]"

    return {
        "dow": f"tinyint(weekday({timestamp}))",
        "hour": f"tinyint(hour({timestamp}))",
        "month": f"tinyint(month({timestamp}))",
        "hour_sin": encode_hour(math.sin),
        "hour_cos": encode_hour(math.cos),
    }


TIME_FEATURES = tuple(time_expressions())


def with_time_features(
    df: DataFrame,
    offset: str = TIME_OFFSET,
    epoch: datetime = EPOCH,
    decimals: int | None = None,
) -> DataFrame:
    """Add the five time feature columns to ``df``."""
    return df.withColumns(
        {
            name: F.expr(sql)
            for name, sql in time_expressions(offset, epoch, decimals).items()
        }
    )
