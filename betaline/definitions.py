"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each `sql/<name>.sql` defines a query's expected result, favouring simplicity over scalability.
Tests validate the Spark jobs against them. A first line of `-- uses: a, b` declares the other
definitions that a file reads as tables.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def sql_definition(name: str) -> str:
    """Build a single SQL statement over the input tables, with dependencies inlined as CTEs."""
    files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        header = sql.splitlines()[0]
        if header.startswith(_USES_PREFIX):
            for dependency in header.removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
