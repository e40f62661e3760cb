"""Reference SQL definitions of each job's output under the protocol config.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect. They favor clarity over
scalability and serve as both documentation and the test oracle. Two comment directives let a
definition depend on others::

    -- uses: first, second
    -- variant name: some_definition with one_of_its_inputs = SELECT ...
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_VARIANT_PATTERN = re.compile(
    r"^-- variant (\w+): (\w+) with (\w+) = (.+)$", re.MULTILINE
)


def _resolve_ctes(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_ctes(dependency)
    for variant, base, input_name, replacement in _VARIANT_PATTERN.findall(sql):
        ctes[variant] = build_definition_query(base, **{input_name: replacement})
    return {**ctes, name: sql}


def build_definition_query(name: str, **replacements: str) -> str:
    """Build a self-contained query over the input tables, replacing named inputs with queries."""
    ctes = replacements | _resolve_ctes(name) | replacements
    clauses = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql}\n)" for cte, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
