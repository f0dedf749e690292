"""Reference SQL definitions of the library's results, used as documentation and for cross-checking with DuckDB.

Each query lives in the `sql/` directory of the package that computes the result. It reads the raw exports by
table name and can declare dependencies on other queries with a `-- uses: a, b` line. The queries favour
clarity and correctness over performance.
"""

import re
from importlib.resources import files

_SQL_PACKAGES = ("plans", "jobs", "streaming")


def get_sql_definition(name: str) -> str:
    """Return a self-contained SQL query for the named result, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _read_sql(cte_name)
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _read_sql(name: str) -> str:
    for package in _SQL_PACKAGES:
        sql_file = files("recurra") / package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return sql_file.read_text(encoding="utf-8")
    raise KeyError(f"No SQL statement is named {name}.")
