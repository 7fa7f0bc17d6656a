"""Column-level checks that fail a job, and row-level checks that only mark invalid rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import FlagIntegrityError, MissingColumnsError
from tabwright.functions import sql
from tabwright.operators.profile import aggregate_rows


def require_columns(columns: Iterable[str], required: Iterable[str]) -> None:
    """Fail fast if required columns are missing, listing all of them in sorted order."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(missing)


def row_error(flags: Sequence[str], numeric: Sequence[str]) -> Column:
    """Return ``flag:<name>`` for the first invalid flag, else ``value:<name>`` for the first invalid number."""
    return F.expr(
        sql.first_failure(
            (error, f"NOT {check}")
            for error, check in _row_checks(flags, numeric).items()
        )
    )


def row_is_valid(flags: Sequence[str], numeric: Sequence[str]) -> Column:
    """Return a boolean column that is true where ``row_error`` is null."""
    return F.expr(" AND ".join(["true", *_row_checks(flags, numeric).values()]))


def check_flags(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Add ``accepted``, plus ``bad_column`` and ``bad_value`` for the first flag that is not 0 or 1."""
    invalid = {name: f"NOT {sql.is_flag(name)}" for name in flags}
    cases = "".join(
        f" WHEN {condition} THEN {sql.quote_identifier(name)}"
        for name, condition in invalid.items()
    )
    checked = df.selectExpr(
        "*",
        f"{sql.first_failure(invalid.items())} AS bad_column",
        f"CASE{cases} END AS bad_value",
    )
    return checked.withColumn("accepted", F.isnull("bad_column"))


def flag_integrity(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return value counts per flag, with ``passed`` true if it contains both 0 and 1 and nothing else."""
    predicates = {
        "zeros": "= 0",
        "ones": "= 1",
        "nulls": "IS NULL",
        "other_values": "NOT IN (0, 1)",
    }

    def build_count_exprs(name: str) -> dict[str, str]:
        counts = {
            key: f"count_if({sql.quote_identifier(name)} {predicate})"
            for key, predicate in predicates.items()
        }
        return {"column_name": sql.literal(name), **counts}

    passed = F.expr("zeros > 0 AND ones > 0 AND nulls + other_values = 0")
    return aggregate_rows(df, map(build_count_exprs, flags)).withColumn(
        "passed", passed
    )


def require_binary_flags(df: DataFrame, flags: Sequence[str]) -> None:
    """Raise ``FlagIntegrityError`` unless every flag contains both 0 and 1 and nothing else."""
    failed = [
        row.column_name for row in flag_integrity(df, flags).collect() if not row.passed
    ]
    if failed:
        raise FlagIntegrityError(
            f"Flags must hold exactly the values 0 and 1: {', '.join(failed)}"
        )


def _row_checks(flags: Sequence[str], numeric: Sequence[str]) -> dict[str, str]:
    """Map each error code, in order of precedence, to the SQL predicate that valid rows satisfy."""
    finite_checks = {
        f"value:{name}": f"isnotnull({sql.finite(name)})" for name in numeric
    }
    return {f"flag:{name}": sql.is_flag(name) for name in flags} | finite_checks
