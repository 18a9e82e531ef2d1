"""Reference implementations of the queries in plain DuckDB SQL over the stored tables.

The files in `sql/` favour clarity over performance and share no code with the Spark jobs, so tests can
compare the two implementations. A file declares its dependencies on other files in a "-- uses:" line.
`sql/shared/` holds intermediate steps that are not standalone queries. All files assume the default run date.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_FOLDER.iterdir()
        if path.name.endswith(".sql")
    )


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    folder = _SQL_FOLDER if name in list_defined_queries() else _SQL_FOLDER / "shared"
    sql = (folder / f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _load_sql_with_dependencies(dependency)
    return sql_by_name | {name: sql}
