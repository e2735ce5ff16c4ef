"""Case conversions that leave non-ASCII characters unchanged."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Convert the ASCII letters in `text` to lowercase."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def tidy_code(name: str) -> Column:
    """Normalize an airline or airport code by trimming spaces and uppercasing ASCII letters."""
    return F.translate(F.trim(name), ascii_lowercase, ascii_uppercase).alias(name)
