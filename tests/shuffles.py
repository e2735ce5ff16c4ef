"""Test helper for inspecting shuffles in a physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def count_shuffles(df: DataFrame, column: str) -> int:
    """Count the shuffle exchanges in the physical plan of `df` whose input includes `column`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(
        re.findall(
            rf"^\(\d+\) Exchange\s+Input .*\b{column}#", plan.getvalue(), re.MULTILINE
        )
    )
