"""Reference SQL of the jobs, for checking the Spark plans against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL what the job of that name returns, over
views named after the input tables. Shared steps live in ``sql/_<step>.sql`` and are
spliced in where a file writes ``{{step}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with its shared steps spliced in."""
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def _expand(text: str) -> str:
    def repl(m: re.Match[str]) -> str:
        return _expand((SQL_DIR / f"_{m.group(1)}.sql").read_text().strip())

    return _INCLUDE.sub(repl, text)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
