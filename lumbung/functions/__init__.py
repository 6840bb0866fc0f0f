"""Column expressions built from Spark's built-in functions."""

from lumbung.functions.bands import Band, assign_band, price_class, service_priority
from lumbung.functions.calendar import (
    add_calendar_attributes,
    epoch_seconds_utc,
    from_epoch,
    localize,
    months_between_boundaries,
    periods_since,
    round_to_day,
)
from lumbung.functions.literals import ntz
from lumbung.functions.parsing import parse_amount, parse_date, parse_timestamp, standardize_dob
from lumbung.functions.text import company_flag, normalize_codes, normalize_places, sentence_case

__all__ = [
    "Band",
    "add_calendar_attributes",
    "assign_band",
    "company_flag",
    "epoch_seconds_utc",
    "from_epoch",
    "localize",
    "months_between_boundaries",
    "normalize_codes",
    "normalize_places",
    "ntz",
    "parse_amount",
    "parse_date",
    "parse_timestamp",
    "periods_since",
    "price_class",
    "round_to_day",
    "sentence_case",
    "service_priority",
    "standardize_dob",
]
