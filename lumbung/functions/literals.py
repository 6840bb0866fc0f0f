"""Zone-free literals.

A Python `datetime` passed to `F.lit` becomes a zoned timestamp read in the
driver's local zone; warehouse times are zone-less wall times, so they are built
from their text instead and mean the same in every session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: _dt.datetime | _dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal; a date means its midnight."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")
