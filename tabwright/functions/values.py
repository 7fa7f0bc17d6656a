"""Column helpers for missing values, flags and small literal lookups."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions import sql


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return F.expr(sql.quote_identifier(name))


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(sql.finite(name))


def round_flag(name: str) -> Column:
    """Round an interpolated flag back to an integer. Exactly 0.5 rounds to 0."""
    return F.bround(column(name)).cast("int")


def index_of(value: Column, values: Iterable) -> Column:
    """Return the zero-based index of ``value`` in a short list, -1 if not found, or null for null input."""
    return F.array_position(F.expr(sql.array(values)), value).cast("int") - 1


def value_at(
    values: Iterable, index: Column | str, value_type: str | None = None
) -> Column:
    """Return the value at a zero-based index in a short list, or null if the index is out of bounds."""
    return F.get(F.expr(sql.array(values, value_type)), index)


def map_lookup(key: Column, mapping: Mapping, value_type: str) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is not found."""
    return value_at(mapping.values(), index_of(key, mapping), value_type)
