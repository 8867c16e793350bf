"""Load the reference `.sql` files, which define each job's result in unoptimized DuckDB SQL.

Each file sits next to its job and documents what it computes; the tests compare their results.
Queries read the input tables by name, and `{{package/name}}` includes another file as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load `<package>/<name>.sql`, given as `<package>/<name>`, and expand its includes."""
    return expand_includes(
        files("ledgerloom").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(query: str) -> str:
    return re.sub(r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_sql(match[1])})", query)
