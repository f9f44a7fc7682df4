"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

The tests compare each job with the query of the same name. A query may select from other queries by declaring them as
dependencies in a ``-- uses:`` comment.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent


def build_query(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Build a self-contained query with its dependencies as CTEs, searching ``SQL_DIR`` and then ``extra_dirs``."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        paths = [
            path
            for directory in (SQL_DIR, *extra_dirs)
            if (path := directory / f"{cte_name}.sql").exists()
        ]
        if not paths:
            raise KeyError(f"there is no statement named {cte_name}")
        sql = paths[0].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
