"""Reference queries in plain DuckDB SQL, used to validate the Spark implementations.

Each query is stored in a ``sql`` directory next to the code it specifies and runs on views named after
the tables. A ``-- uses: a, b as c`` directive includes other queries as named CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_LIBRARY = Path(__file__).parent
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _files(extra_dirs: tuple[Path, ...]) -> dict[str, Path]:
    return {
        file.stem: file
        for directory in (_LIBRARY, *extra_dirs)
        for file in directory.rglob("*.sql")
    }


def spec_names(*extra_dirs: Path) -> set[str]:
    return set(_files(extra_dirs))


def sql_spec(name: str, *extra_dirs: Path) -> str:
    """Build the SQL for query ``name``, with its transitive dependencies as CTEs."""
    files = _files(extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str, alias: str) -> None:
        sql = files[spec_name].read_text(encoding="utf-8")
        for dependency in (
            entry.split() for line in _USES.findall(sql) for entry in line.split(",")
        ):
            if dependency[-1] not in ctes:
                add_cte(dependency[0], dependency[-1])
        ctes[alias] = sql

    add_cte(name, name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nFROM {name}"
    )
