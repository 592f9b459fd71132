"""DuckDB reference SQL for validating selected queries independently of Spark.

Statements read the input tables as views. A ``-- uses:`` line declares dependencies on other
statements.
"""

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def build_statement(name: str) -> str:
    """Build a query's full SQL statement, inlining its dependencies as CTEs."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{build_statement(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
