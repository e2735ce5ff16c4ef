"""Validate raw string cells and parse them as dates and numbers.

Leading and trailing spaces in a numeric cell are ignored. It is *missing* if it is null, empty or `NaN`
(case-insensitive), and *valid* if it has an optional sign and one to nine digits, plus an optional
fractional part for measures. Anything else is *invalid*, including formats that a plain cast would
accept, such as `1e2` or `inf`.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import COLUMN_TYPES

NAN_PATTERN = "[nN][aA][nN]"

# Missing-value markers written by spreadsheets, statistics packages and C libraries.
MISSING_MARKERS = (
    *("NaN", "nan", "-NaN", "-nan"),
    *("NA", "N/A", "n/a", "<NA>"),
    *("NULL", "null", "None"),
    *("#NA", "#N/A", "#N/A N/A"),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Anchor with `\z` because `$` would accept a trailing newline.
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Patterns matching a valid or missing number, keyed by column type.
_VALID_NUMBER_PATTERNS = {
    "int": rf" *+(?:[+-]?[0-9]{{1,9}}+|{NAN_PATTERN})?+ *+",
    "double": rf" *+(?:[+-]?[0-9]{{1,9}}+(?:\.[0-9]++)?+|{NAN_PATTERN})?+ *+",
}

# These formats cover nearly all cells. Trying them first halves the cost of validating a record.
_FAST_PATH_PATTERNS = {"int": r"\d{1,9}+", "double": r"-?+\d{1,9}+\.0"}


def matches_date_format(name: str) -> Column:
    """Check whether the cell exactly matches yyyy-mm-dd in ASCII digits."""
    return F.col(name).rlike(_DATE_PATTERN)


def is_valid_date(name: str) -> Column:
    """Check whether the cell is a valid yyyy-mm-dd date on or after 0001-01-01. Never returns null."""
    is_calendar_date = F.expr(f"try_cast({name} AS date) >= DATE '0001-01-01'")
    return F.coalesce(matches_date_format(name) & is_calendar_date, F.lit(False))


def is_invalid_number(name: str) -> Column:
    """Check whether the cell is neither a valid number nor missing. Never returns null."""
    return F.expr(
        rf"{name} IS NOT NULL AND {name} NOT RLIKE r'\A{_VALID_NUMBER_PATTERNS[COLUMN_TYPES[name]]}\z'"
    )


def has_no_invalid_numbers(column_names: Sequence[str]) -> Column:
    """Check whether all cells are valid or missing, using one regex match per record instead of one per cell.

    Each cell is terminated with a semicolon. The pattern expects exactly one per cell, so an
    embedded semicolon correctly fails the match.
    """
    cells_sql = ", ".join(f"coalesce({name}, '')" for name in column_names)
    dtypes = [COLUMN_TYPES[name] for name in column_names]
    pattern = "".join(
        f"(?>{_FAST_PATH_PATTERNS[dtype]};|;|{_VALID_NUMBER_PATTERNS[dtype]};)"
        for dtype in dtypes
    )
    return F.expr(f"concat_ws(';', {cells_sql}, '')").rlike(rf"\A{pattern}\z")


def cast_cell(name: str, data_type: str) -> Column:
    """Cast an already validated cell to `data_type`. Missing values become null and -0 becomes 0."""
    if data_type == "string":
        return F.expr(name)
    cast_sql = f"try_cast({name} AS {data_type})"
    if data_type in ("float", "double"):
        cast_sql = f"nanvl({cast_sql}, NULL) + cast(0 AS {data_type})"
    return F.expr(f"{cast_sql} AS {name}")


def typed_or_null(name: str) -> Column:
    """Cast a date or numeric cell to its schema type, returning null if it is missing or invalid."""
    data_type = COLUMN_TYPES[name]
    is_parseable = (
        is_valid_date(name) if data_type == "date" else ~is_invalid_number(name)
    )
    return F.when(is_parseable, cast_cell(name, data_type)).alias(name)
