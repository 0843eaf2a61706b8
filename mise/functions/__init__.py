"""Column-level helpers. Each returns a built-in Spark expression, so it stays
inside whole-stage code generation; none of them is a Python UDF."""

from mise.functions.parsing import (
    DAY_MONTH_YEAR,
    date_parts,
    lesson_shift,
    parse_date,
    parse_date_strict,
    parse_int_strict,
    parse_money_strict,
)

__all__ = [
    "DAY_MONTH_YEAR",
    "date_parts",
    "lesson_shift",
    "parse_date",
    "parse_date_strict",
    "parse_int_strict",
    "parse_money_strict",
]
