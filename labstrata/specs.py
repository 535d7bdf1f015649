"""Reference SQL, in DuckDB's dialect, that defines the expected result of each query.

Each package keeps these statements in its ``sql`` folder. They read the source tables by name and
compute the result directly, without loads or persisted tables, so tests can validate the Spark
jobs against them. A statement may reference another by its file name.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def load_statements(root: Path) -> dict[str, str]:
    """Load the SQL statements of all packages in ``root``, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8") for path in root.glob("*/sql/*.sql")
    }


STATEMENTS = load_statements(Path(__file__).parent)


def _resolve_dependencies(name: str, statements: Mapping[str, str]) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[name])
    direct_deps = dict.fromkeys(table for table in tables if table in statements)
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in (*_resolve_dependencies(table, statements), table)
        )
    )


def build_spec_sql(name: str, statements: Mapping[str, str] = STATEMENTS) -> str:
    """Build the named statement as one query over the source tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{statements[dep]})"
        for dep in _resolve_dependencies(name, statements)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
        if ctes
        else statements[name]
    )
