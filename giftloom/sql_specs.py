"""Reference SQL in the DuckDB dialect, used to verify query results.

Each spec is stored in the ``sql`` folder next to its query. A ``-- uses:`` line lists the specs it
depends on. ``rules(table = other) AS name`` applies the ``rules`` spec with ``other`` substituted
for its ``table`` input.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# Regexes for the formats accepted during cleaning, referenced in the SQL files as :name.
# Group 1 captures the value without surrounding whitespace.
_VALUE_PATTERNS = {
    "decimal_shape": r"([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)",
    "double_shape": r"((?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity))",
    "date_shape": r"(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?)",
    "instant_shape": r"(\d{4}-\d\d?-\d\d?)[T ](\d\d?:\d\d?:\d\d?)([+-])(\d\d)(?::?([0-5]\d))?",
}

_USES_LINE = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?:\(([^)]*)\) AS (\w+))?")


def has_spec(name: str) -> bool:
    return name in _SQL_FILES


def render_spec(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Render a spec as a self-contained SQL statement over the source tables.

    ``overrides`` maps dependency names to the specs that replace them.
    """
    overrides = overrides or {}
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for placeholder, pattern in _VALUE_PATTERNS.items():
        sql = sql.replace(f":{placeholder}", f"'^[[:space:]]*{pattern}[[:space:]]*$'")
    ctes = []
    for dependency, bindings, alias in _DEPENDENCY_PATTERN.findall(
        " ".join(_USES_LINE.findall(sql))
    ):
        if dependency in overrides:
            remaining_overrides = {
                table: spec for table, spec in overrides.items() if table != dependency
            }
            ctes.append(
                f"{dependency} AS ({render_spec(overrides[dependency], remaining_overrides)})"
            )
        elif has_spec(dependency):
            merged_overrides = {
                **overrides,
                **dict(re.findall(r"(\w+) = (\w+)", bindings)),
            }
            ctes.append(
                f"{alias or dependency} AS ({render_spec(dependency, merged_overrides)})"
            )
    return f"WITH {', '.join(ctes)} SELECT * FROM (\n{sql})" if ctes else f"\n{sql}"
