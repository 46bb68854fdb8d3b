"""What the queries return, stated a second time in DuckDB SQL so that tests can compare the two.

``<query>.sql`` reads the input tables as views under their own names. ``{{name}}`` stands for the
text of ``shared/<name>.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def list_sql_queries() -> list[str]:
    """The names of the queries that have SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """The SQL of a query as one self-contained statement."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: render_sql(f"shared/{match[1]}"), text)
