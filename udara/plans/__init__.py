"""Jobs over a tables folder: each takes (spark, tables_dir, **params) and returns a DataFrame.

Some jobs have a DuckDB statement of their result beside them
(``<job>.sql``); ``reference_sql`` returns it, for tests that compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the result of job ``name`` over the tables as views."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
