"""Load the DuckDB statements in ``sql/``, each of which defines a result in straightforward SQL.

A statement reads the exports as views and can depend on the statements listed in its ``-- uses:`` line.
In that line, ``source AS alias`` makes all later references to ``alias`` resolve to ``source``.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_statement(name: str, extra_folders: Sequence[Path] = ()) -> str:
    """Return the named statement as a self-contained query, with its dependencies prepended as CTEs."""
    files = {
        path.stem: path
        for folder in (SQL_FOLDER, *extra_folders)
        for path in folder.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(source: str, alias: str | None = None) -> None:
        if (alias or source) in ctes:
            return
        sql = files[source].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(*dependency.split(" AS "))
        ctes[alias or source] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
