"""Column-level building blocks: delay cleaning, time parts, labels, measures."""

from tarmac.functions.columns import (
    DAY_NAMES,
    DOMESTIC_CODES,
    FOREIGN_LABEL,
    HOME_LABEL,
    clean_delay,
    date_text,
    destination_type,
    fill_delay,
    is_digits,
    parse_date,
    parse_instant,
    parse_number,
    utc_date,
    utc_hour,
    week_start,
    weekday_label,
)
from tarmac.functions.measures import MEASURE_NAMES, delay_measures

__all__ = [
    "DAY_NAMES",
    "DOMESTIC_CODES",
    "FOREIGN_LABEL",
    "HOME_LABEL",
    "MEASURE_NAMES",
    "clean_delay",
    "date_text",
    "delay_measures",
    "destination_type",
    "fill_delay",
    "is_digits",
    "parse_date",
    "parse_instant",
    "parse_number",
    "utc_date",
    "utc_hour",
    "week_start",
    "weekday_label",
]
