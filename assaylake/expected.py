"""Reference DuckDB SQL for each query, used as a specification and as expected results in tests.

The statements live in the `sql` folder next to each query's code. They favour obvious correctness
over performance, and a statement can select from another by its file name.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def load_statements(root: Path = Path(__file__).parent) -> dict[str, str]:
    """Load all SQL statements under `root`, keyed by file name without the extension."""
    return {
        file.stem: file.read_text(encoding="utf-8") for file in root.glob("*/sql/*.sql")
    }


def build_standalone_sql(name: str, statements: Mapping[str, str]) -> str:
    """Build a statement that reads only the raw tables, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[cte_name]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = statements[cte_name]

    add_cte(name)
    cte_sql = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
