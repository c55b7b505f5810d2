"""Reference SQL shipped beside the jobs: plain statements over the landed tables,
registered as views under their table names.  They state what a job returns in a
second, independent form and are used by the tests to check the Spark jobs.

Statements may embed others as ``${name}``; ``reference_sql`` expands them.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS = Path(__file__).parent / "plans"
_ALIASES = {"articles": "articles", "grid": "article_grid"}


def _raw(name: str) -> str:
    return (_PLANS / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The statement ``name`` with every ``${other}`` replaced by its own statement."""
    text = _raw(name)

    def expand(m: re.Match) -> str:
        inner = _ALIASES.get(m.group(1), m.group(1))
        return reference_sql(inner)

    text = re.sub(r"\$\{(\w+)\}", expand, text)
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines)


def available() -> list[str]:
    return sorted(p.stem for p in _PLANS.glob("*.sql"))
