"""Helpers for ordered aggregation and expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
)


def prevent_inlining(value: Column) -> Column:
    """Prevent Catalyst from inlining ``value`` into downstream filters and projections.

    Predicate pushdown copies a column's expression into each pushed filter. Catalyst doesn't do
    this through a generator, so parsers and long regex chains are evaluated only once per row.
    """
    return explode(array(value))


def collect_in_order(value: Column, *order_by: Column | str) -> Column:
    """Collect each group's values into an array sorted by ``order_by``. Use only for groups of bounded size."""
    return sort_array(collect_list(struct(*order_by, value.alias("_value"))))["_value"]


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set, for storing small sets as bitmasks."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)
