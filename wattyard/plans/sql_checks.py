"""Plain DuckDB statements of what the queries return, for testing them independently.

Each package keeps them in its ``sql`` folder. A statement may read the result of others by
naming them in a line ``-- uses: first, second``.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_check_sql(name: str) -> bool:
    return name in _files()


def build_check_sql(name: str) -> str:
    """One self-contained statement over views that are named after the source tables."""
    steps = dict.fromkeys(_resolve_dependencies(name))
    definitions = ",\n".join(f"{step} AS (\n{_read_statement(step)})" for step in steps)
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    used = [
        part
        for line in _USES_PATTERN.findall(_read_statement(name))
        for part in line.split(", ")
    ]
    return [step for other in used for step in _resolve_dependencies(other)] + [name]


def _read_statement(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}
