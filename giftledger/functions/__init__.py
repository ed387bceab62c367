"""Column expressions shared by every job: exact money, rounding, text and calendar rules."""

from giftledger.functions.numeric import (
    amount_from_cents,
    cents_of,
    div_half_away,
    exact_price,
    floor_div,
    mean_cents,
    percent_string,
    round_half_away,
    whole_half_even,
)
from giftledger.functions.text import STRIP_CHARS, clean_text, strip_spaces
from giftledger.functions.dates import hour_start, month_start, months_between_months, seconds_between, weekday_monday1

__all__ = [
    "STRIP_CHARS",
    "amount_from_cents",
    "cents_of",
    "clean_text",
    "div_half_away",
    "exact_price",
    "floor_div",
    "hour_start",
    "month_start",
    "mean_cents",
    "months_between_months",
    "percent_string",
    "round_half_away",
    "seconds_between",
    "strip_spaces",
    "weekday_monday1",
    "whole_half_even",
]
