"""Reference implementations of the queries in plain DuckDB SQL.

Each statement lives in the `sql` directory next to the code it describes. The statements favor
clarity over scalability, and the tests compare the Spark results against them. Within a statement,
`${name}` expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definitions(*extra_roots: Path) -> dict[str, str]:
    """Load all SQL statements from this package and `extra_roots`, keyed by name, with includes expanded."""
    roots = [Path(__file__).parent, *extra_roots]
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for root in roots
        for path in root.glob("*/sql/*.sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in sorted(templates)}
