"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``NAME.sql`` file computes the result of the job of the same name over the
catalog tables registered as views under their table names. ``{other}``
placeholders splice in the text of ``other.sql`` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent
_REF = re.compile(r"\{([a-z_][a-z0-9_]*)\}")


@cache
def _raw(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of the jobs that have reference SQL (helper fragments excluded)."""
    helpers = {"card_order", "card_features", "ok_messages", "strict_payloads", "first_copies"}
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in helpers)


def sql_text(name: str) -> str:
    """The full SQL of ``name`` with every placeholder expanded."""

    def expand(text: str, depth: int) -> str:
        if depth > 20:
            raise ValueError("placeholder nesting too deep")
        return _REF.sub(lambda m: expand(_raw(m.group(1)), depth + 1), text)

    body = expand(_raw(name), 0).strip()
    return body[:-1] if body.endswith(";") else body
