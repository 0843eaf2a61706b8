"""Reusable DataFrame operators with the null, order and size rules the
reports depend on."""

from mise.operators.core import (
    attach_branch_label,
    broadcast_if_small,
    count_where,
    first_in_source_order,
    not_equal_keep_null,
    spread_by,
    sum_or_zero,
)

__all__ = [
    "attach_branch_label",
    "broadcast_if_small",
    "count_where",
    "first_in_source_order",
    "not_equal_keep_null",
    "spread_by",
    "sum_or_zero",
]
