"""Ordered threshold bands (price classes, service priorities)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """A label that applies while the value is below (or, if `inclusive`, at most) `upper`."""

    label: str
    upper: float | int
    inclusive: bool = False


def assign_band(col: str | Column, bands: Sequence[Band], default: str) -> Column:
    """Labels a value by the first band whose bound it meets; `default` above all bands.

    A NULL value gets NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for band in bands:
        cond = c <= band.upper if band.inclusive else c < band.upper
        expr = F.when(cond, band.label) if expr is None else expr.when(cond, band.label)
    expr = expr.when(c.isNotNull(), default) if expr is not None else F.when(c.isNotNull(), default)
    return expr


# Sale price classes in whole rupiah: LOW below 250 million, MEDIUM up to and
# including 400 million, HIGH above.
PRICE_CLASSES = (Band("LOW", 250_000_000), Band("MEDIUM", 400_000_000, inclusive=True))
PRICE_CLASS_DEFAULT = "HIGH"

# Yearly service priority by ticket count: LOW below 5, MED from 5 to 10, HIGH above 10.
SERVICE_PRIORITIES = (Band("LOW", 5), Band("MED", 10, inclusive=True))
SERVICE_PRIORITY_DEFAULT = "HIGH"


def price_class(col: str | Column) -> Column:
    """LOW, MEDIUM or HIGH by sale price."""
    return assign_band(col, PRICE_CLASSES, PRICE_CLASS_DEFAULT)


def service_priority(col: str | Column) -> Column:
    """LOW, MED or HIGH by yearly ticket count."""
    return assign_band(col, SERVICE_PRIORITIES, SERVICE_PRIORITY_DEFAULT)
