"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its `sql` folder, one file per query. They specify the expected results
that the Spark plans are tested against. A file declares its dependencies in a `-- uses:` line.
"""

from __future__ import annotations

from pathlib import Path

USES_DIRECTIVE = "-- uses:"
SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement that computes the named result from the input tables alone."""
    return with_dependency_ctes(SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependency_ctes(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        lines = [
            line.removeprefix(USES_DIRECTIVE)
            for line in sql.splitlines()
            if line.startswith(USES_DIRECTIVE)
        ]
        for name in " ".join(lines).replace(",", " ").split():
            if name not in dependencies:
                dependency_sql = SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} as (\n{sql})" for name, sql in dependencies.items())
    return f"with {ctes}\nselect * from (\n{statement})" if dependencies else statement
