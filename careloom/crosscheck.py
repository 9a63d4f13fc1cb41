"""Reference implementations of each job, as DuckDB SQL over the source tables.

The ``.sql`` files alongside the jobs favour clarity over scalability. The tests compare each job with
its reference query, and teams can do the same on a small sample of their own data. A file declares
its dependencies in a comment such as ``-- uses: patient_extract, packed_entries``.
"""

import re
from pathlib import Path

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlLibrary:
    """Registry of the ``.sql`` files in the package and any extra directories, keyed by file stem."""

    def __init__(self, *extra_dirs: Path) -> None:
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for directory in search_dirs
            for path in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Return a self-contained query with all its dependencies inlined as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in self._needed(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _needed(self, name: str) -> list[str]:
        """Return ``name`` and its transitive dependencies in topological order."""
        direct_deps = [
            dep
            for line in USES_DIRECTIVE_PATTERN.findall(self._texts[name])
            for dep in line.split(", ")
        ]
        all_deps = [resolved for dep in direct_deps for resolved in self._needed(dep)]
        return list(dict.fromkeys([*all_deps, name]))
