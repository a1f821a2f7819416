"""Reference SQL queries that specify the expected job results.

Each job with an exact result has a DuckDB ``.sql`` file of the same name next to it. The query is a
straightforward implementation that assumes default settings and ignores scalability; tests compare
the job's output against it. A query declares its dependencies on a ``-- uses:`` line.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


class Specifications:
    """Registry of the SQL files in this package and any extra folders, keyed by name."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._files = {
            file.stem: file for folder in folders for file in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def text(self, name: str) -> str:
        """Return a query's SQL text, without its dependencies."""
        return self._files[name].read_text(encoding="utf-8")

    def prerequisites(self, name: str) -> list[str]:
        """Return a query's transitive dependencies in topological order."""
        lines = (
            line
            for line in self.text(name).splitlines()
            if line.startswith(_USES_PREFIX)
        )
        direct_deps = (
            dep.strip()
            for line in lines
            for dep in line.removeprefix(_USES_PREFIX).split(",")
        )
        return list(
            dict.fromkeys(
                n for dep in direct_deps for n in (*self.prerequisites(dep), dep)
            )
        )

    def statement(self, name: str) -> str:
        """Build one statement with dependencies as CTEs, requiring only the input table views."""
        names = (*self.prerequisites(name), name)
        ctes = (
            f"{cte_name} AS MATERIALIZED (\n{self.text(cte_name)})"
            for cte_name in names
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
