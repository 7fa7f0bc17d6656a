"""Helpers for building Spark SQL expression strings.

Every operation on a Python ``Column`` makes several calls into the JVM, which adds up to seconds when
an expression is repeated over many columns. Building such expressions as strings avoids that overhead.
"""

import math
import re
from collections.abc import Iterable, Mapping
from numbers import Integral, Real

from pyspark.sql.types import DoubleType, FloatType, StructField

_PLAIN_TEXT = re.compile(r"[\w .,:;&+/()\"-]*")


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, since CSV headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Return an exact SQL literal. Strings with special characters are hex-encoded so no parser setting alters them."""
    if value is None:
        return "NULL"
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    raise TypeError(f"Expected a number, a boolean or text, not {value!r}.")


def double(number: float | None) -> str:
    return "double(NULL)" if number is None else literal(float(number))


def array(values: Iterable, element_type: str | None = None) -> str:
    array_expr = f"array({', '.join(map(literal, values))})"
    return (
        f"cast({array_expr} AS array<{element_type}>)" if element_type else array_expr
    )


def struct(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def let(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates ``value`` once and binds it to ``name`` within ``body``.

    A projection that uses this is compiled column by column. Whole-stage codegen would fuse a wide
    projection into a single method that exceeds the JVM's size limit for JIT compilation.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def finite(name: str) -> str:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = f"double({quote_identifier(name)})"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def nan_as_null(field: StructField) -> str:
    """Replace NaN with null, preserving the column's data type."""
    value = quote_identifier(field.name)
    return (
        f"if(isnan({value}), NULL, {value})"
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value
    )


def is_flag(name: str) -> str:
    """Build a predicate that is true for 0 and 1 and false for any other value, including null."""
    return f"coalesce({quote_identifier(name)} IN (0, 1), false)"


def first_failure(checks: Iterable[tuple[str, str]]) -> str:
    """Build a CASE expression over (message, condition) pairs that yields the first matching message, or null."""
    when_clauses = "".join(
        f" WHEN {condition} THEN {literal(message)}" for message, condition in checks
    )
    return f"CASE{when_clauses} END" if when_clauses else "string(NULL)"
