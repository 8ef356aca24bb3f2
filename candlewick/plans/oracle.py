"""Reference SQL for the jobs, written for DuckDB over the landed tables.

Each ``sql/<job>.sql`` states in plain SQL what the job of that name returns,
in a different form from the Spark plan (self-joins, IN lists, brute-force
joins over every report time), over views named after the landed tables.
Tests run both and compare. ``{fragment}`` inside a statement stands for the
body of ``sql/_fragment.sql``, filled in recursively.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _read(name: str) -> str:
    return resources.files("candlewick.plans").joinpath("sql", f"{name}.sql").read_text()


def _body(name: str) -> str:
    return "\n".join(line for line in _read(name).splitlines() if not line.startswith("--"))


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("candlewick.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The statement for job ``name``, with fragments filled in."""
    text = _read(name)
    for _ in range(20):
        expanded = _PLACEHOLDER.sub(lambda m: _body("_" + m.group(1)), text)
        if expanded == text:
            return text
        text = expanded
    raise ValueError(f"fragments nest too deeply in {name}")
