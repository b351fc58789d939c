"""Column expressions shared by the jobs."""

from reelbase.functions.columns import (
    country_items,
    is_all_digits,
    list_items,
    parse_date_added,
    person_items,
    year_from_text,
)

__all__ = [
    "country_items",
    "is_all_digits",
    "list_items",
    "parse_date_added",
    "person_items",
    "year_from_text",
]
