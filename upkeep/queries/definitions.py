"""Reference implementation of each query, in plain DuckDB SQL over a dataset's tables.

The SQL is deliberately naive, using self-joins or processing deliveries sequentially, so that it
validates the optimized Spark code. ``{{name}}`` in a file references the result of ``name.sql``;
files prefixed with an underscore are helpers that are only referenced this way.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    names = (file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
    return sorted(name for name in names if not name.startswith("_"))


def get_query_sql(name: str) -> str:
    """Return a self-contained SQL statement, with the query's dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            ctes[cte_name] = re.sub(
                r"\{\{(\w+)\}\}", lambda match: resolve_cte(match[1]), sql
            )
        return cte_name

    query = ctes.pop(resolve_cte(name))
    if not ctes:
        return query
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"
