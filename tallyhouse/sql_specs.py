"""Reference SQL for each query's expected output, in DuckDB's dialect, used for testing and documentation.

Each statement is in the ``sql`` directory next to its query's code and favors clarity over scalability.
Non-deterministic columns (surrogate keys, load timestamps, predictions) are omitted, and approximations are
computed exactly. A ``-- Uses: a, b`` line declares the other statements it depends on.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = (
        package / "sql" for package in files(__package__).iterdir() if package.is_dir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- Uses: (.+)$", _load_statements()[name], re.MULTILINE)
    deps = (
        [
            dep
            for direct_dep in match[1].split(", ")
            for dep in _resolve_dependencies(direct_dep)
        ]
        if match
        else []
    )
    return list(dict.fromkeys([*deps, name]))


def sql_spec(name: str) -> str:
    """Build a self-contained query over the ``raw_`` and ``landing_`` tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
