"""Reference SQL definitions of the reports, in DuckDB's dialect, used by tests to validate Spark's output.

Each is stored in the `sql` directory next to the report's code. `${name}` references another definition.
"""

from pathlib import Path
from string import Template

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _FILES


def get_definition(name: str) -> str:
    """Return the named definition as a fully expanded SQL statement over the input tables."""
    return expand_definitions(_FILES[name].read_text(encoding="utf-8"))


def expand_definitions(statement: str) -> str:
    """Replace each `${name}` placeholder with its definition as a parenthesised subquery."""
    template = Template(statement)
    return template.safe_substitute(
        {name: f"(\n{get_definition(name)})" for name in template.get_identifiers()}
    )
