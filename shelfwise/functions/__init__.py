"""Column helpers built from Spark's built-in functions (all stay inside whole-stage codegen)."""

from shelfwise.functions.conditional import count_when, sum_when
from shelfwise.functions.text import contains_text, normal_name, starts_with_ci

__all__ = [
    "count_when",
    "sum_when",
    "contains_text",
    "normal_name",
    "starts_with_ci",
]
