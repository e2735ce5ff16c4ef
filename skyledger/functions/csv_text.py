"""Parse raw lines from delivered CSV files.

Fields are comma-delimited. A quoted field may contain commas and doubled quotes, and runs to the end
of the line if it is unterminated. A field with text after its closing quote keeps its quotes and runs
to the next comma. Backslashes and spaces are treated as literal characters.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import ascii_lower
from skyledger.schema import RAW_COLUMNS, string_schema

MALFORMED_COLUMN = "malformed_line"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_PATTERN = '"(?:[^"]++|"")*+"?'

# Matches one field and its leading comma.
_FIELD_PATTERN = f",((?:{_QUOTED_PATTERN})?+[^,]*+)"


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark, if present."""
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or all spaces, and therefore contains no record."""
    return F.trim(line) == ""


def field_count(line: Column) -> Column:
    """Count the fields in the line."""
    unquoted = F.regexp_replace(F.concat(F.lit(","), line), f",{_QUOTED_PATTERN}", ",")
    return F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(",")))


def parse_header(line: Column) -> Column:
    """Parse a header line into an array of unquoted, lowercase column names."""
    normalized_line = F.concat(F.lit(","), ascii_lower(strip_byte_order_mark(line)))
    fields = F.regexp_extract_all(normalized_line, F.lit(_FIELD_PATTERN))
    return F.transform(
        fields, lambda field: F.regexp_replace(field, r'(?s)\A"(.*?)"?\z', "$1")
    )


def is_expected_header(line: Column) -> Column:
    """Check whether the line lists exactly `RAW_COLUMNS` in order, ignoring case and quoting."""
    header_pattern = ",".join(rf'(?:{name}|"{name}(?:"|\z))' for name in RAW_COLUMNS)
    return line.rlike(rf"(?i)\A{BYTE_ORDER_MARK}?{header_pattern}\z")


def parse_fields(line: Column, column_names: Sequence[str]) -> Column:
    """Parse the line into one string column per name, for use in `select`.

    Empty and missing fields become null and extra fields are dropped. An additional column,
    `MALFORMED_COLUMN`, is non-null when the field count does not match.
    """
    options = {"escape": '"', "columnNameOfCorruptRecord": MALFORMED_COLUMN}
    schema = string_schema([*column_names, MALFORMED_COLUMN]).simpleString()
    record = F.from_csv(_close_trailing_quote(line), schema, options)
    # Use a generator to block predicate pushdown. Filters pushed through a plain projection
    # would re-parse the line for every column they reference.
    return F.inline(F.array(record))


def _close_trailing_quote(line: Column) -> Column:
    """Close a field truncated right after its opening quote, which Spark would otherwise keep as literal text."""
    quote_count = F.length(line) - F.length(F.replace(line, F.lit('"')))
    is_truncated = (line.endswith(',"') | (line == '"')) & (
        quote_count.bitwiseAND(1) == 1
    )
    return F.when(is_truncated, F.concat(line, F.lit('"'))).otherwise(line)
