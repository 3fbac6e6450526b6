"""Reference SQL definitions that specify each job's expected output, without regard to scale.

They run on DuckDB against views of the source tables and are stored next to the jobs, one `.sql` file
each. A definition may select from another by name. The tests compare every job with its definition.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from string import Template

from duebook.settings import DEFAULTS, Settings


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def build_definition_sql(name: str, settings: Settings = DEFAULTS) -> str:
    """Build a single query for the named definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return Template(f"WITH {ctes}\nSELECT * FROM {name}").safe_substitute(
        client_id=settings.client_id,
        attribute_type=settings.attribute_type,
        as_of=f"DATE '{settings.as_of}'",
    )


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[name])
    dependencies = [
        dep
        for table in tables
        if table in definitions()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))
