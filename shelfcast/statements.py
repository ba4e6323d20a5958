"""Reference SQL queries that define each job's expected results.

The ``.sql`` file next to a job defines its output in straightforward SQL (DuckDB dialect), without
optimizing for scale. It documents the job, and tests compare the job's output against it. A
``-- uses: a, b`` directive makes other queries available as tables.
"""

import re
from collections.abc import Sequence
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent
USES_LINE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_query(name: str, extra_folders: Sequence[Path] = ()) -> str:
    """Return the named SQL query with all of its dependencies included as CTEs."""
    folders = (PACKAGE_FOLDER, *extra_folders)
    files = {file.stem: file for folder in folders for file in folder.rglob("*.sql")}
    queries: dict[str, str] = {}

    def add_query(query_name: str) -> None:
        sql = files[query_name].read_text(encoding="utf-8")
        for line in USES_LINE.findall(sql):
            for dependency in line.split(", "):
                add_query(dependency)
        queries.setdefault(query_name, sql)

    add_query(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
