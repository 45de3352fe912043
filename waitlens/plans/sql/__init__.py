"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file is a full query over views named as the tables.  The
shared steps (observations, cleaning, operators, event flags) live in
``_<step>.sql`` files holding one common table expression each; a line
``-- with: a b c`` at the top of a query file names the steps it builds on,
and :func:`load` prepends them as a ``WITH`` clause.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(os.path.abspath(__file__))
_STEPS = ("obs", "zones", "clean", "ops", "cal", "flags")


def _step(name: str) -> str:
    with open(os.path.join(_DIR, f"_{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def load(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    wanted = first.split(":", 1)[1].split()
    ctes = ",\n".join(_step(s) for s in _STEPS if s in wanted)
    body = rest.lstrip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and not f.startswith("_"))


def reference_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
