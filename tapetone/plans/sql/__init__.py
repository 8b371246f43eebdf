"""DuckDB SQL reference implementations of the named queries, used for expected results in tests.

Each statement reads the input tables by name, and ``{{name}}`` includes another statement from
this directory. Generated ids and run timestamps are omitted because they are non-deterministic.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining the statements it references as subqueries."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
