"""Shared column expressions."""

from gearwatch.functions.expressions import (
    clean_label,
    floor_to,
    parse_integer,
    parse_number,
    seconds_between,
    uniform_draw,
    utc_date,
    utc_instant,
)

__all__ = [
    "clean_label",
    "floor_to",
    "parse_integer",
    "parse_number",
    "seconds_between",
    "uniform_draw",
    "utc_date",
    "utc_instant",
]
