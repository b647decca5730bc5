"""Reference DuckDB SQL that defines each query's expected result for its default arguments.

The files in ``sql/`` prioritize clear correctness over performance, and tests compare query results
against them; ``sql/steps/`` holds shared CTEs. Within a file, ``$name`` refers to the result of
``name.sql``, and ``$name(other)`` refers to that result with its ``$input`` bound to ``$other``.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_PLACEHOLDER_PATTERN = re.compile(r"\$(\w+)(?:\((\w+)\))?")


def has_expected_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Fitted models and estimates cannot be expressed this way."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def render_expected_sql(name: str) -> str:
    """Render the reference SQL as one self-contained statement over views named after the source tables."""
    ctes: dict[str, str] = {}

    def register_cte(template_name: str, input_name: str | None = None) -> str:
        cte_name = (
            f"{template_name}_of_{input_name}"
            if input_name
            else f"{template_name}_rows"
        )
        if cte_name not in ctes:
            sql = _read_sql_file(template_name).replace("$input", f"${input_name}")
            ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(
                lambda match: register_cte(*match.groups()), sql
            )
        return cte_name

    final_cte = register_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {final_cte}"


def _read_sql_file(name: str) -> str:
    directory = _SQL_DIR if has_expected_sql(name) else _SQL_DIR / "steps"
    return (directory / f"{name}.sql").read_text(encoding="utf-8")
