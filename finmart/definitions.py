"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each ``<package>/sql/<name>.sql`` defines an expected result over the export tables, favoring simplicity
over scalability. Tests compare the Spark output against these results. A first line ``-- uses: a, b``
declares the other definitions that a statement reads as tables.
"""

from pathlib import Path

_USES = "-- uses:"
_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def defined_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_FILES)


def definition(name: str) -> str:
    """Return the definition of ``name`` as a self-contained SQL statement."""
    return resolve_dependencies(_FILES[name].read_text(encoding="utf-8"))


def resolve_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        first_line = sql.partition("\n")[0]
        dependencies = (
            first_line.removeprefix(_USES).replace(",", " ").split()
            if sql.startswith(_USES)
            else []
        )
        for name in dependencies:
            if name not in ctes:
                cte_sql = _FILES[name].read_text(encoding="utf-8")
                collect_dependencies(cte_sql)
                ctes[name] = cte_sql

    collect_dependencies(statement)
    if not ctes:
        return statement
    clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{statement})"
