"""Column expressions shared by the operators, and the streamed case fingerprint."""

from payoutwatch.functions.columns import (
    breach_condition,
    date_lit,
    day_of,
    money_lit,
    normalised_text,
    preference_order,
)

__all__ = [
    "breach_condition",
    "date_lit",
    "day_of",
    "money_lit",
    "normalised_text",
    "preference_order",
]
